"""Score documents for toxicity and identify toxic sentences using only document-level labels.

This is multiple-instance learning. Each sentence's toxicity probability is a logistic function of
its words, and a document is toxic if any of its sentences is. The document score is the noisy-OR:
one minus the product of the probabilities that each sentence is non-toxic.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerlens.llm.batches import (
    Fields,
    add_worker_columns,
    iter_slices,
    text_or_empty,
)
from ledgerlens.llm.characters import LETTER, NUMBER, SPACE, CharacterClasses
from ledgerlens.llm.ragged import Ragged, distinct_pairs
from ledgerlens.llm.training import (
    SAMPLE_BYTES,
    Sample,
    sample_binary_labelled_texts,
    sigmoid,
)
from ledgerlens.llm.words import Words, split_after

SAMPLE_PER_LABEL = 3000
THRESHOLD = 0.3

_OUTPUT_SCHEMA = (
    "score double, n_sentences long, "
    "offending array<struct<start: long, end: long, score: double, sentence: string>>"
)
_MIN_LIFT = 4.0
_MIN_LOG_LIKELIHOOD_RATIO = 8.0
_SHARED_RESPONSIBILITY = 0.1
_PENALTY = 0.2
_LEARNING_RATE = 0.5
_SELECTION_STEPS = 100
_REFINEMENT_STEPS = 100
_MIN_BIAS = -16.0


class Sentences:
    """A batch of texts split into sentences at newlines or at ``.!?`` followed by whitespace."""

    def __init__(self, texts: pa.Array, char_classes: CharacterClasses):
        self.texts = Ragged.from_binary(texts)
        data = self.texts.values
        classes = char_classes.of_bytes(data)
        after_punct = np.append(
            False, (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
        )
        after_punct[self.texts.offsets] = False
        is_end = (data == ord("\n")) | (after_punct[:-1] & (classes == SPACE))
        self.spans, self.by_text = split_after(self.texts, is_end)

        words = Words.find(self.texts, (classes == LETTER) | (classes == NUMBER))
        self.vocabulary = pc.utf8_lower(words.distinct)
        self._words = Ragged(
            words.ids.values, words.starts.searchsorted(self.spans.offsets)
        )

    def occurrences(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence, word) pairs for the given words as two index arrays."""
        word_ids = (
            pc.index_in(self.vocabulary, words)
            .fill_null(-1)
            .to_numpy()[self._words.values]
        )
        matches = np.flatnonzero(word_ids >= 0)
        return distinct_pairs(self._words.owners[matches], word_ids[matches])


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model: a sentence's log-odds are ``bias`` plus the ``weights`` of its ``words``."""

    words: pa.Array
    weights: np.ndarray
    bias: float

    def log_odds(self, sentences: Sentences) -> np.ndarray:
        """Return the log-odds that each sentence is toxic."""
        sentence_ids, word_ids = sentences.occurrences(self.words)
        return self.bias + np.bincount(
            sentence_ids, self.weights[word_ids], len(sentences.spans)
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    doc_id_col: str = "doc_id",
    text_col: str = "text",
    sample_per_label: int = SAMPLE_PER_LABEL,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Fit on up to ``sample_per_label`` untruncated texts per label and ``sample_bytes`` in total.

    Labels that are null or have no matching document are ignored. If there are no toxic examples,
    the model flags nothing as toxic.
    """
    sample = sample_binary_labelled_texts(
        docs, labels, label_col, doc_id_col, text_col, sample_per_label, sample_bytes
    )
    if not sample.marked.any():
        return ToxicityModel(pa.array([], pa.large_string()), np.zeros(0), _MIN_BIAS)
    bags = _Bags.of(sample)
    weights, bias = _maximize_likelihood(bags, sample)
    nonzero_idx = np.flatnonzero(weights)
    return ToxicityModel(bags.words.take(nonzero_idx), weights[nonzero_idx], bias)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add document-level ``score`` (0 to 1), ``n_sentences`` and ``offending`` columns.

    ``offending`` lists, in order, the sentences scoring at least ``threshold``, each with its
    ``start`` and ``end`` byte offsets, ``score`` and text. Null or empty text scores 0. Rows are
    scored independently, so duplicate rows get identical results.
    Long texts are never truncated, empty input produces empty output, and existing columns with
    the same names as the output columns are overwritten.
    """

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[Fields]:
        char_classes = CharacterClasses()
        for texts in batches:
            sentences = Sentences(texts, char_classes)
            log_odds = model.log_odds(sentences)
            yield {
                "score": _noisy_or(sentences.by_text.sums(np.logaddexp(0, log_odds))),
                "n_sentences": sentences.by_text.lengths,
                "offending": _find_offending_sentences(
                    sentences, sigmoid(log_odds), threshold
                ),
            }

    return add_worker_columns(
        docs, text_or_empty(text_col), _OUTPUT_SCHEMA, score_batches
    )


def _noisy_or(hazards: np.ndarray) -> np.ndarray:
    """Return P(any sentence is toxic), given the sum of ``-log(1 - p)`` over the sentences."""
    return -np.expm1(-hazards)


def _find_offending_sentences(
    sentences: Sentences, scores: np.ndarray, threshold: float
) -> pa.Array:
    toxic_idx = np.flatnonzero(scores >= threshold)
    text_offsets = sentences.texts.offsets[sentences.by_text.owners[toxic_idx]]
    columns = {
        "start": sentences.spans.offsets[toxic_idx] - text_offsets,
        "end": sentences.spans.offsets[toxic_idx + 1] - text_offsets,
        "score": scores[toxic_idx],
        "sentence": sentences.spans.to_binary().take(toxic_idx).cast(pa.string()),
    }
    entries = pa.StructArray.from_arrays(list(columns.values()), list(columns))
    return pa.LargeListArray.from_arrays(
        toxic_idx.searchsorted(sentences.by_text.offsets), entries
    )


@dataclass(frozen=True)
class _Bags:
    """The training sample as bags of sentences, restricted to the candidate ``words``.

    Sentence ``sentence[i]`` contains word ``word[i]``. Sentence ``s`` occurs ``repeats[s]`` times
    in text ``text[s]``. Sentences with no candidate word have identical features, so they are
    collapsed into one entry per text.
    """

    words: pa.Array
    word: np.ndarray
    sentence: np.ndarray
    text: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, sample: Sample) -> "_Bags":
        char_classes = CharacterClasses()
        words = _select_candidate_words(sample)
        occurrences, bag_sizes = [], []
        for texts in iter_slices(sample.texts):
            sentences = Sentences(texts, char_classes)
            sentence_ids, word_ids = sentences.occurrences(words)
            occurrences.append([sentence_ids + sum(bag_sizes), word_ids])
            bag_sizes += sentences.by_text.lengths.tolist()
        sentence_ids, word_ids = np.concatenate(occurrences, axis=1)
        candidate_sentences, sentence_ids = np.unique(sentence_ids, return_inverse=True)
        text_ids = np.cumsum(bag_sizes).searchsorted(candidate_sentences, "right")
        non_candidate_counts = bag_sizes - np.bincount(
            text_ids, minlength=len(bag_sizes)
        )
        repeats = np.append(np.ones(len(text_ids)), non_candidate_counts)
        return cls(
            words,
            word_ids,
            sentence_ids,
            np.append(text_ids, np.arange(len(bag_sizes))),
            repeats,
        )


def _select_candidate_words(sample: Sample) -> pa.Array:
    """Select words with a high, statistically significant lift in toxic texts over clean ones.

    Significance is the log-likelihood ratio against a word spread uniformly over all sampled text.
    The cutoff is the smaller of ``_MIN_LOG_LIKELIHOOD_RATIO`` and half the highest ratio, so small
    samples can still yield candidates.
    """
    char_classes = CharacterClasses()
    toxic = sample.texts.filter(sample.marked)
    vocabularies = [
        Sentences(texts, char_classes).vocabulary for texts in iter_slices(toxic)
    ]
    words = pc.unique(pa.chunked_array(vocabularies))

    def count_doc_frequencies(texts: pa.Array) -> np.ndarray:
        counts = np.zeros(len(words))
        for sentences in (
            Sentences(batch, char_classes) for batch in iter_slices(texts)
        ):
            sentence_ids, word_ids = sentences.occurrences(words)
            _, word_ids = distinct_pairs(
                sentences.by_text.owners[sentence_ids], word_ids
            )
            counts += np.bincount(word_ids, minlength=len(words))
        return counts

    clean = sample.texts.filter(~sample.marked)
    toxic_freq = count_doc_frequencies(toxic)
    clean_freq = count_doc_frequencies(clean)
    toxic_fraction = (toxic.nbytes + 1) / (toxic.nbytes + clean.nbytes + 2)
    llr = sum(
        observed
        * np.log(np.maximum(observed, 1) / (fraction * (toxic_freq + clean_freq)))
        for observed, fraction in (
            (toxic_freq, toxic_fraction),
            (clean_freq, 1 - toxic_fraction),
        )
    )
    llr[toxic_freq / toxic_fraction < _MIN_LIFT * clean_freq / (1 - toxic_fraction)] = 0
    return words.filter(llr > min(_MIN_LOG_LIKELIHOOD_RATIO, llr.max(initial=0) / 2))


def _maximize_likelihood(bags: _Bags, sample: Sample) -> tuple[np.ndarray, float]:
    """Fit sparse, non-negative weights by expectation-maximization of the noisy-OR likelihood.

    The E-step distributes responsibility for each toxic text across its sentences. The M-step
    scales each word's odds by the ratio of its sentences' responsibility to their predicted
    toxicity, which prunes words that only co-occur with toxic ones. During refinement, a weak prior
    gives the remaining words some responsibility in every toxic text. Without it, a word that is
    rarely the only toxic term would be underweighted.
    """
    sentence_weights = (
        bags.repeats * (sample.weights / sample.weights[sample.marked][0])[bags.text]
    )
    prior = _SHARED_RESPONSIBILITY * sample.marked[bags.text]
    weights = np.zeros(len(bags.words))
    bias = np.log(sample.marked.sum() / (sentence_weights.sum() + 1))

    def sum_by_word(values: np.ndarray) -> np.ndarray:
        return np.bincount(bags.word, values[bags.sentence], len(weights))

    for step in range(_SELECTION_STEPS + _REFINEMENT_STEPS):
        log_odds = bias + np.bincount(
            bags.sentence, weights[bags.word], len(sentence_weights)
        )
        text_probs = _noisy_or(
            np.bincount(bags.text, bags.repeats * np.logaddexp(0, log_odds))
        )
        expected = sentence_weights * sigmoid(log_odds) + 1e-30
        responsibility = (
            expected * (sample.marked / np.maximum(text_probs, 1e-12))[bags.text]
            + 1e-30
        )
        numerator = sum_by_word(responsibility)
        denominator = sum_by_word(expected) + _PENALTY
        if step >= _SELECTION_STEPS:
            numerator += sum_by_word(prior) * (weights > 0)
            denominator += sum_by_word(prior * sigmoid(log_odds))
        weights = (weights + _LEARNING_RATE * np.log(numerator / denominator)).clip(
            min=0
        )
        bias = max(
            bias + _LEARNING_RATE * np.log(responsibility.sum() / expected.sum()),
            _MIN_BIAS,
        )
    return weights, float(bias)
