"""Score document quality using two heuristic rules and boosted trees over text statistics."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerlens.llm.batches import (
    Fields,
    add_worker_columns,
    iter_slices,
    text_or_empty,
)
from ledgerlens.llm.boosting import Booster, Forest
from ledgerlens.llm.characters import LETTER, NUMBER, CharacterClasses
from ledgerlens.llm.ragged import Ragged, distinct_pairs
from ledgerlens.llm.training import SAMPLE_BYTES, sample_binary_labelled_texts
from ledgerlens.llm.words import Words, split_after

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MIN_SCORE = 0.5
SAMPLE_PER_LABEL = 3000

# Model features, each defined as a (numerator, denominator) pair of counts.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbols": ("n_symbols", "word_chars"),
    "letters": ("n_letters", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "shouting": ("n_upper_words", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_phrases": ("n_repeat_words", "n_words"),
    "stutter": ("n_doubled_words", "n_words"),
}
# Monotonic constraints: the score is non-increasing (-1) or non-decreasing (1) in the feature.
DIRECTIONS = {
    "symbols": -1,
    "letters": 1,
    "shouting": -1,
    "duplicate_lines": -1,
    "repeated_phrases": -1,
    "stutter": -1,
}

_OUTPUT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "score double"
)

Counts = dict[str, np.ndarray]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    doc_id: str = "doc_id",
    text: str = "text",
    monotonic_constraints: Mapping[str, int] = DIRECTIONS,
    booster: Booster = Booster(),
    sample_per_label: int = SAMPLE_PER_LABEL,
    sample_bytes: int = SAMPLE_BYTES,
) -> Forest:
    """Fit on up to ``sample_per_label`` full texts per label, capped at ``sample_bytes`` in total.

    Label 1 marks a high-quality document. Null labels and labels with no matching document are
    ignored. With no labels, every document scores 0.5, so only the heuristic rules reject any.
    """
    sample = sample_binary_labelled_texts(
        docs, labels, label, doc_id, text, sample_per_label, sample_bytes
    )
    char_classes = CharacterClasses()
    features = [
        _build_features(compute_text_counts(texts, char_classes))
        for texts in iter_slices(sample.texts)
    ]
    return booster.fit(
        np.vstack([np.empty((0, len(RATIOS))), *features]),
        sample.marked,
        sample.weights,
        [monotonic_constraints.get(name, 0) for name in RATIOS],
    )


def score_quality(
    docs: DataFrame, model: Forest, min_score: float = MIN_SCORE, text: str = "text"
) -> DataFrame:
    """Add the main :func:`compute_text_counts` counts, ``score``, ``base_failed`` and ``kept``.

    ``base_failed`` flags texts with fewer than ``MIN_WORDS`` words or with more than
    ``MAX_REPEAT_PERCENT`` percent of their words in repeated phrases. Any other text is ``kept`` if
    its model score is at least ``min_score``. Null texts have no words, so they get zero counts and
    fail. Duplicate rows get identical results. Long texts are never truncated, empty input produces
    empty output, and existing columns with the same name as an output column are overwritten.
    """

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[Fields]:
        char_classes = CharacterClasses()
        for texts in batches:
            counts = compute_text_counts(texts, char_classes)
            yield {**counts, "score": model.probability(_build_features(counts))}

    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    return add_worker_columns(
        docs, text_or_empty(text), _OUTPUT_SCHEMA, score_batches
    ).withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & (col("score") >= min_score)}
    )


def compute_text_counts(texts: pa.Array, char_classes: CharacterClasses) -> Counts:
    """Compute exact counts over each full text, splitting words on ASCII whitespace.

    ``word_chars`` counts the code points in words, and ``n_symbols`` counts those in ``SYMBOLS``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words covered by any n-gram of ``WINDOW_WORDS`` words that occurs more than once in the text.
    """
    texts = Ragged.from_binary(texts)
    data = texts.values
    words = Words.find(
        texts, (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    )
    word_ids = words.ids
    text_indices = words.ids.owners
    repeats_previous = (word_ids.values[1:] == word_ids.values[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    per_word_counts = _compute_word_counts(words.distinct, char_classes)
    return {
        "n_words": word_ids.lengths,
        "n_repeat_words": word_ids.sums(
            _repeated_window_mask(word_ids.values, text_indices)
        ),
        "n_doubled_words": np.bincount(
            text_indices[1:][repeats_previous], minlength=len(texts)
        ),
        **{
            name: word_ids.sums(counts[word_ids.values])
            for name, counts in per_word_counts.items()
        },
        **_compute_line_counts(texts, words),
    }


def _compute_word_counts(words: pa.Array, char_classes: CharacterClasses) -> Counts:
    word_bytes = Ragged.from_binary(words)
    byte_classes = char_classes.of_bytes(word_bytes.values)
    is_char_start = word_bytes.values & 0xC0 != 0x80
    word_lengths = word_bytes.sums(is_char_start)
    return {
        "word_chars": word_lengths,
        "n_symbols": word_bytes.sums(
            np.isin(word_bytes.values, np.frombuffer(SYMBOLS, np.uint8))
        ),
        "n_letters": word_bytes.sums(is_char_start & (byte_classes == LETTER)),
        "n_digits": word_bytes.sums(is_char_start & (byte_classes == NUMBER)),
        "n_upper_words": pc.utf8_is_upper(words).to_numpy(zero_copy_only=False)
        & (word_lengths > 1),
    }


def _compute_line_counts(texts: Ragged, words: Words) -> Counts:
    lines, lines_by_text = split_after(texts, texts.values == ord("\n"))
    nonblank_indices = np.flatnonzero(np.diff(words.starts.searchsorted(lines.offsets)))
    stripped_lines = pc.ascii_rtrim(
        lines.to_binary().take(nonblank_indices).view(pa.large_string()), "\n"
    )
    text_indices = lines_by_text.owners[nonblank_indices]
    distinct_line_text_indices, _ = distinct_pairs(
        text_indices, stripped_lines.dictionary_encode().indices.to_numpy()
    )
    n_lines = np.bincount(text_indices, minlength=len(texts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - np.bincount(distinct_line_text_indices, minlength=len(texts)),
    }


def _repeated_window_mask(word_ids: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(
        text_indices[: 1 - WINDOW_WORDS] == text_indices[WINDOW_WORDS - 1 :]
    )
    columns = [
        text_indices[starts],
        *(word_ids[starts + shift] for shift in range(WINDOW_WORDS)),
    ]
    windows = np.stack(columns, axis=1, dtype=np.int32)
    window_keys = Ragged(
        windows.ravel(), np.arange(len(starts) + 1) * len(columns)
    ).to_binary()
    window_ids = window_keys.dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    in_repeated_window = np.zeros(len(word_ids), bool)
    for shift in range(WINDOW_WORDS):
        in_repeated_window[repeated_starts + shift] = True
    return in_repeated_window


def _build_features(counts: Counts) -> np.ndarray:
    ratios = [
        counts[numerator] / np.maximum(counts[denominator], 1)
        for numerator, denominator in RATIOS.values()
    ]
    return np.column_stack(ratios)
