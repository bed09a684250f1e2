"""Remove duplicate passages from a corpus using suffix sorting.

A window of ``min_bytes`` bytes is a duplicate if its suffix shares a prefix of that length with an
adjacent suffix in sorted order. A single corpus-wide index cannot be distributed, so
:mod:`ledgerlens.llm.anchors` splits the texts into pieces. Identical windows fall in pieces with
the same anchor, so each task indexes the pieces for a subset of anchors with
:mod:`ledgerlens.llm.bwt`. Before any text is shuffled, pieces with a unique anchor are filtered out
and identical pieces are deduplicated. Each task splits its pieces again with longer anchors and
compresses each anchor run into a short phrase before indexing.

A word count has no fixed byte length, so windows of ``min_words`` words are found in a separate
pass of the same algorithm, with words as symbols.

Size-bounded Bloom filters prune unmatched pieces and texts before the exact joins. Both joins on
the anchor are between materialized tables, so adaptive query execution can split skewed anchors.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
)

from ledgerlens.llm.anchors import compress_anchor_runs, split_into_pieces
from ledgerlens.llm.batches import (
    SLICE_ROWS,
    Fields,
    add_worker_columns,
    iter_slices,
    bytes_or_empty,
    rebatch_by_key,
)
from ledgerlens.llm.bwt import build_index
from ledgerlens.llm.ragged import Ragged, concat_ranges, run_starts
from ledgerlens.llm.symbols import ByteSymbols, Symbols, WordSymbols
from ledgerlens.operators.skew import skew_lookup_join, apply_bloom_filter
from ledgerlens.sources.folders import qualify_path
from ledgerlens.sources.scratch import (
    drop_materialized,
    get_scratch_dir,
    stash,
    materialize_with_counts,
    stash_scope,
)

MIN_BYTES = 400
PASSAGE_WORDS = 51
PIECES_PER_ANCHOR = 1024

_PIECES_SCHEMA = "key binary, start int, end int, copies long, anchor long, digest binary, periodic boolean"
_CANDIDATES_SCHEMA = (
    "key binary, start int, copies long, anchor long, crowded boolean, data binary"
)
_SPANS_SCHEMA = "key binary, start int, end int"
_RUNS_TYPE = "array<struct<start: long, end: long>>"
_STRIDE_DIVISOR = 16
_PART_DIVISOR = 8
_PIECES_PER_TASK = 4096
_PIECES_PER_INDEX = 1024
_MAX_TASKS = 200_000


def find_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    keep: Sequence[str] = ("*",),
    text: str = "text",
    work_dir: str | None = None,
    pieces_per_anchor: int = PIECES_PER_ANCHOR,
    min_words: int | None = None,
    cut_passages: bool = False,
) -> DataFrame:
    """Return ``row``, ``n_bytes``, the removed ``spans`` and the ``kept`` segments per document.

    ``row`` is a struct of the columns in ``keep``, which may have any name. A byte is removed if it
    lies in a window of ``min_bytes`` that also occurs elsewhere, in the same text or another. All
    occurrences are removed, so duplicate rows of at least that length lose their entire text.
    ``spans`` holds the maximal removed ranges as ``start`` and ``end`` byte offsets, and ``kept``
    holds the bytes before, between and after them. Null text is treated as empty, and texts shorter
    than ``min_bytes`` are left intact. Long texts are searched in full, and empty input produces
    empty output.

    Setting ``min_words`` adds ``passages``, with the same schema as ``spans``: the ranges covered
    by duplicate windows of that many words, regardless of byte length or the whitespace between
    words. They are only reported, unless ``cut_passages`` merges them into ``spans``. Both searches
    run on the original input.

    Index files are stored under ``work_dir`` (default: the shared scratch directory) for the
    duration of a task. It must be accessible to PyArrow and should be fast, since the files are
    rewritten on every iteration.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    if min_words is not None and min_words < 1:
        raise ValueError("min_words must be positive")
    spark = docs.sparkSession
    texts = docs.select(struct(*keep).alias("row"), bytes_or_empty(text).alias("data"))
    texts = texts.withColumn("key", _content_key("data"))
    index_dir = qualify_path(spark, work_dir or get_scratch_dir(spark))
    strings = texts.select("key", "data", lit(1).cast("long").alias("copies"))

    def find_spans(symbols: type[Symbols], width: int) -> DataFrame:
        finder = _RepeatFinder(
            symbols, width, max(width // 3, 1), pieces_per_anchor, index_dir
        )
        return finder.spans(strings).withColumn(
            "by_words", lit(int(symbols is WordSymbols))
        )

    with stash_scope(spark) as retain:
        spans = find_spans(ByteSymbols, min_bytes)
        if min_words:
            spans = spans.union(find_spans(WordSymbols, min_words))
        sorted_spans = sort_array(
            collect_list(array("start", "end", "by_words"))
        ).alias("covers")
        spans_by_text = retain(
            stash(spans.repartition("key").groupBy("key").agg(sorted_spans))
        )
    joined = skew_lookup_join(texts, spans_by_text, ["key"])
    worker_input = struct("data", flatten("covers").alias("covers"))
    schema = f"spans {_RUNS_TYPE}, kept array<binary>, passages {_RUNS_TYPE}"
    result = add_worker_columns(
        joined, worker_input, schema, partial(_remove_spans, cut_passages)
    )
    output_cols = ["spans", "kept", "passages"] if min_words else ["spans", "kept"]
    return result.select(
        "row", octet_length("data").cast("long").alias("n_bytes"), *output_cols
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    text: str = "text",
    min_words: int | None = None,
) -> DataFrame:
    """Remove the spans and passages found by :func:`find_repeats` from each row's text.

    Characters partially covered by a span are removed entirely, and rows with no text left are
    dropped. Rows without spans, including those with null or empty text, are unchanged.
    """

    def concat_segments(slices: Iterator[pa.Array]) -> Iterator[Fields]:
        for chunk in slices:
            texts = (segments or () for segments in chunk.to_pylist())
            yield {
                "rest": [
                    "".join(seg.decode(errors="ignore") for seg in segments)
                    for segments in texts
                ]
            }

    has_spans = size("spans") > 0
    repeats = find_repeats(
        docs, min_bytes, text=text, min_words=min_words, cut_passages=True
    )
    rebuilt = add_worker_columns(
        repeats, when(has_spans, col("kept")), "rest string", concat_segments
    )
    cleaned_text = when(has_spans, col("rest")).otherwise(col("row")[text])
    remaining = rebuilt.filter(~has_spans | (col("rest") != ""))
    return remaining.select(
        col("row").withField(text, cleaned_text).alias("row")
    ).select("row.*")


def _content_key(col_name: str) -> Column:
    return substring(unhex(sha2(col_name, 256)), 1, 16)


@dataclass(frozen=True)
class _RepeatFinder:
    """Finds duplicate windows of ``width`` symbols, using pieces of up to ``stride`` windows."""

    symbols: type[Symbols]
    width: int
    stride: int
    pieces_per_anchor: int
    work_dir: str

    def spans(self, strings: DataFrame) -> DataFrame:
        """Map ``(key, data, copies)`` rows to overlapping duplicate spans ``(key, start, end)``."""
        occurrences = self._pieces_with_shared_anchor(strings)
        distinct_pieces = stash(
            occurrences.groupBy("anchor", "digest").agg(
                F.sum("copies").alias("copies"),
                F.min(struct("key", "start", "end")).alias("place"),
            )
        )
        candidates = self._candidates(strings, distinct_pieces)
        candidates, counts = materialize_with_counts(candidates, crowded=col("crowded"))
        # Indexing costs far more per byte than Spark assumes when it sizes partitions.
        num_partitions = min(counts["rows"] // _PIECES_PER_TASK + 1, _MAX_TASKS)
        partitioned = candidates.filter(~col("crowded")).repartition(
            num_partitions, "anchor"
        )
        match_fn = partial(_match, self.symbols, self.width, self.stride, self.work_dir)
        matched = partitioned.sortWithinPartitions("anchor").mapInArrow(
            match_fn, _SPANS_SCHEMA
        )
        result = matched.union(_find_duplicate_pieces(occurrences, distinct_pieces))
        if counts["crowded"]:
            result = result.union(self._crowded_spans(candidates.filter("crowded")))
        return result

    def _pieces_with_shared_anchor(self, strings: DataFrame) -> DataFrame:
        split_fn = partial(
            _split_batches_into_pieces, self.symbols, self.width, self.stride
        )
        pieces = stash(strings.mapInArrow(split_fn, _PIECES_SCHEMA))
        is_shared = (F.sum("copies") > 1) | bool_or("periodic")
        anchors = pieces.groupBy("anchor").agg(is_shared.alias("is_shared"))
        shared_anchors = stash(anchors.filter("is_shared").select("anchor"))
        prefiltered = apply_bloom_filter(pieces, shared_anchors, ["anchor"])
        occurrences = stash(prefiltered.join(shared_anchors, "anchor", "left_semi"))
        drop_materialized(pieces, shared_anchors)
        return occurrences

    def _candidates(self, strings: DataFrame, distinct_pieces: DataFrame) -> DataFrame:
        """Fetch the bytes of all distinct pieces for anchors with a piece that occurs only once."""
        is_skewed = (count("*") > self.pieces_per_anchor) & lit(self.stride > 1)
        anchor_stats = distinct_pieces.groupBy("anchor").agg(
            is_skewed.alias("crowded"), F.min("copies").alias("fewest")
        )
        candidate_anchors = stash(
            anchor_stats.filter(col("fewest") == 1).drop("fewest")
        )
        pieces = distinct_pieces.join(candidate_anchors, "anchor")
        request = struct("place.start", "place.end", "copies", "anchor", "crowded")
        requests = stash(
            pieces.groupBy("place.key").agg(collect_list(request).alias("requests"))
        )
        # The explode stops the optimizer from rehashing the text for each Bloom filter bit.
        keyed = strings.select(explode(array("key")).alias("key"), "data")
        texts = apply_bloom_filter(keyed, requests, ["key"])
        return (
            texts.dropDuplicates(["key"])
            .join(requests, "key")
            .mapInArrow(_fetch_pieces, _CANDIDATES_SCHEMA)
        )

    def _crowded_spans(self, candidates: DataFrame) -> DataFrame:
        """Recursively search pieces of skewed anchors as separate strings, using longer anchors.

        Longer anchors extend past a shared passage into the differing context. At a stride of 1
        the anchor is the whole window, so no anchor has many distinct pieces.
        """
        pieces = candidates.select(
            col("key").alias("origin"),
            col("start").alias("offset"),
            _content_key("data").alias("key"),
            "data",
            "copies",
        )
        finder = replace(self, stride=max(self.stride // _STRIDE_DIVISOR, 1))
        piece_spans = finder.spans(pieces.select("key", "data", "copies")).join(
            pieces, "key"
        )
        text_bounds = [
            (col("offset") + col(bound)).alias(bound) for bound in ("start", "end")
        ]
        return piece_spans.select(col("origin").alias("key"), *text_bounds)


def _find_duplicate_pieces(
    occurrences: DataFrame, distinct_pieces: DataFrame
) -> DataFrame:
    """Return the spans of duplicate pieces by excluding pieces that occur only once.

    This avoids a join on content, where a common passage would be a hot key.
    """
    singletons = distinct_pieces.filter(col("copies") == 1).select(
        "place.*", lit(False).alias("copied")
    )
    spans = singletons.union(occurrences.select("key", "start", "end", lit(True)))
    flagged = spans.groupBy("key", "start", "end").agg(
        bool_and("copied").alias("copied")
    )
    return flagged.filter("copied").drop("copied")


def _split_batches_into_pieces(
    symbols: type[Symbols], width: int, stride: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_slices(
            batch.select(["data", "key", "copies"]).to_struct_array()
        ):
            texts = symbols(rows.field("data"))
            pieces = split_into_pieces(texts.strings, width, stride)
            ends = pieces.start + pieces.windows + width - 1
            contents = _iter_substrings(texts.strings, pieces.owner, pieces.start, ends)
            yield pa.record_batch(
                {
                    "key": rows.field("key").take(pieces.owner),
                    **texts.locate(pieces.owner, pieces.start, ends),
                    "copies": rows.field("copies").take(pieces.owner),
                    "anchor": pieces.anchor,
                    "digest": pa.array(
                        map(xxhash.xxh3_128_digest, contents), pa.binary()
                    ),
                    "periodic": pieces.periodic,
                }
            )


def _match(
    symbols: type[Symbols],
    width: int,
    stride: int,
    work_dir: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Index each batch of complete anchor groups and yield spans of adjacent duplicate windows."""
    chunks = (
        chunk
        for batch in batches
        for chunk in pa.table(batch).to_batches(_PIECES_PER_INDEX)
    )
    for batch in rebatch_by_key(chunks, "anchor"):
        texts = symbols(batch["data"])
        row_ids, windows = _find_repeated_windows(texts, width, stride, work_dir)
        runs = run_starts(windows - np.arange(len(windows)), row_ids)
        row_ids, starts = row_ids[runs], windows[runs]
        ends = starts + np.diff(runs, append=len(windows)) + width - 1
        spans = texts.locate(row_ids, starts, ends)
        offsets = batch["start"].to_numpy()[row_ids]
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_ids),
                "start": offsets + spans["start"],
                "end": offsets + spans["end"],
            }
        )
    # Release memory, since this worker stays idle while downstream workers remove the spans.
    pa.default_memory_pool().release_unused()


def _find_repeated_windows(
    texts: Symbols, width: int, stride: int, work_dir: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and start offset of each duplicate window, in ascending order.

    The index is rewritten once per column, so its cost is quadratic in string length. Texts are
    therefore indexed as short parts whose anchors span nearly the whole window.
    """
    stride = max(stride // _PART_DIVISOR, 1)
    row_ids, starts, counts, anchors, _ = split_into_pieces(
        texts.strings, width, stride, aperiodic=True
    )
    _, anchor_ids, anchor_counts = np.unique(
        anchors, return_inverse=True, return_counts=True
    )
    row_ids, starts, counts = np.stack([row_ids, starts, counts])[
        :, anchor_counts[anchor_ids] > 1
    ]
    if not len(row_ids):
        return row_ids, starts
    substrings = _iter_substrings(
        texts.strings, row_ids, starts, starts + counts + width - 1
    )
    encoded = pa.array(substrings, pa.large_binary()).dictionary_encode()
    distinct = Ragged.from_binary(encoded.dictionary, texts.strings.values.dtype)
    parts = compress_anchor_runs(distinct, np.ones(len(distinct), bool), width, stride)

    # Index at most two copies of each part; further copies add no matches.
    part_ids = encoded.indices.to_numpy()
    copies = np.minimum(np.bincount(part_ids), 2)
    indexed_parts = parts.take(np.repeat(np.arange(len(parts)), copies))
    part_bytes, symbol_size = texts.spell(indexed_parts)
    match_lengths = (
        build_index(part_bytes, work_dir).longest_matches(part_bytes)[::symbol_size]
        // symbol_size
    )

    offsets = indexed_parts.offsets[np.cumsum(copies) - 1][part_ids]
    widths = parts.lengths[part_ids] - counts + 1
    is_repeated = match_lengths[concat_ranges(offsets, counts)] >= np.repeat(
        widths, counts
    )
    return (
        np.repeat(row_ids, counts)[is_repeated],
        concat_ranges(starts, counts)[is_repeated],
    )


def _iter_substrings(
    strings: Ragged, row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[memoryview]:
    offsets = strings.offsets[row_ids]
    slices = map(slice, (offsets + starts).tolist(), (offsets + ends).tolist())
    return map(memoryview(strings.values).__getitem__, slices)


def _fetch_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract the byte ranges listed in each text's ``requests``."""
    for batch in batches:
        strings = Ragged.from_binary(batch["data"])
        request_lists = batch["requests"]
        requests = pa.RecordBatch.from_struct_array(request_lists.flatten())
        requests = requests.append_column("owner", request_lists.value_parent_indices())
        for chunk in pa.table(requests).to_batches(SLICE_ROWS):
            locations = (chunk[name].to_numpy() for name in ("owner", "start", "end"))
            pieces = chunk.drop_columns(["end", "owner"])
            pieces = pieces.add_column(0, "key", batch["key"].take(chunk["owner"]))
            yield pieces.append_column(
                "data", pa.array(_iter_substrings(strings, *locations), pa.binary())
            )


def _remove_spans(cut_passages: bool, parts: Iterator[pa.Array]) -> Iterator[Fields]:
    """Merge each text's sorted ranges into spans and extract the bytes outside them."""
    for part in parts:
        all_spans, all_segments, all_passages = [], [], []
        ranges_by_text = Ragged.from_list_array(part.field("covers"))
        for data, flat_ranges in zip(
            part.field("data").to_pylist(), ranges_by_text, strict=True
        ):
            ranges = flat_ranges.reshape(-1, 3).tolist()
            spans = _merge_spans(
                (a, b) for a, b, by_words in ranges if cut_passages or not by_words
            )
            gaps = pairwise([(0, 0), *spans, (len(data), len(data))])
            all_spans.append(spans)
            all_segments.append([data[end:start] for (_, end), (start, _) in gaps])
            all_passages.append(
                _merge_spans((a, b) for a, b, by_words in ranges if by_words)
            )
        yield {"spans": all_spans, "kept": all_segments, "passages": all_passages}


def _merge_spans(ranges: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
    spans = []
    for start, end in ranges:
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans
