"""Group near-duplicate documents by the SimHash fingerprints of their word shingles."""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    shiftleft,
    struct,
    xxhash64,
)

from ledgerlens.llm.batches import (
    Fields,
    add_worker_columns,
    bytes_or_empty,
    rebatch_by_key,
)
from ledgerlens.llm.bitslices import LANES, find_pairs_within_radius, from_bits, to_bits
from ledgerlens.operators.identity import connected_components
from ledgerlens.operators.skew import skew_lookup_join
from ledgerlens.sources.scratch import stash, materialize_with_counts

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
BUCKET_SIZE = 2048

_HASH_BATCH_SIZE = 1 << 15


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    keep: Sequence[str] = ("*",),
    doc_id: str = "doc_id",
    text: str = "text",
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return ``row``, ``fingerprint``, ``component_id`` and ``is_first`` for each document.

    ``row`` is a struct of the columns in ``keep``, which may have any name. Documents are connected
    if their fingerprints are within Hamming distance ``max_distance``, and ``component_id`` is the
    smallest id in the connected component. ``is_first`` is true for exactly one row with that id,
    even among duplicate rows. Texts with no words, including nulls, have fingerprint 0 and so form
    one group. Null ids sort last. Long texts are never truncated, and empty input produces empty
    output.
    """
    texts = docs.select(
        struct(*keep).alias("row"),
        col(doc_id).alias("id"),
        bytes_or_empty(text).alias("text"),
    )

    def compute_fingerprints(slices: Iterator[pa.Array]) -> Iterator[Fields]:
        for chunk in slices:
            yield {
                "fingerprint": [
                    fingerprint(text, shingle_words) for text in chunk.to_pylist()
                ]
            }

    sort_key = struct(
        col("id").isNull().alias("unnamed"),
        "id",
        xxhash64("text").alias("content"),
        monotonically_increasing_id().alias("position"),
    )
    hashed = add_worker_columns(
        texts, col("text"), "fingerprint long", compute_fingerprints
    )
    rows = stash(hashed.select("row", "fingerprint", sort_key.alias("place")))
    representatives, lookup_size = _find_group_representatives(
        rows, max_distance, bucket_size
    )
    representative = coalesce("first", "place")
    return skew_lookup_join(
        rows, representatives, ["fingerprint"], fact_count=lookup_size
    ).select(
        "row",
        "fingerprint",
        representative["id"].alias("component_id"),
        (representative["position"] == col("place.position")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`group_near_duplicates` group, unchanged."""
    groups = group_near_duplicates(
        docs, shingle_words, max_distance, doc_id=doc_id, text=text
    )
    return groups.filter("is_first").select("row.*")


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle counts. A text with
    fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(LANES, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _HASH_BATCH_SIZE), np.uint64)):
        bit_counts += to_bits(batch).sum(axis=0, dtype=np.uint16)
        num_shingles += len(batch)
    return int(from_bits(2 * bit_counts > num_shingles).view(np.int64))


def build_hamming_edges(
    fingerprints: DataFrame, radius: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Build edges ``(a, b)`` that transitively connect distinct fingerprints within ``radius``.

    For each bucket larger than ``bucket_size``, the bits that vary among its members are split into
    ``radius + 1`` bands, and each member is assigned to one new bucket per band. Fingerprints
    within the radius match on at least one band, so no pair is missed. This starts from a single
    bucket and repeats until none is oversized, so larger corpora get longer keys and dense clusters
    of near-duplicates are split further.
    """
    if not 0 <= radius < LANES or bucket_size < 2**radius:
        raise ValueError(
            "the radius must be from 0 to 63, and bucket_size at least 2 ** radius"
        )
    members = fingerprints.select("fingerprint", lit(0).cast("long").alias("bucket"))
    small_buckets = []
    while True:
        varying_bits = (
            bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
        )
        buckets = members.groupBy("bucket").agg(count("*").alias("size"), varying_bits)
        oversized, counts = materialize_with_counts(
            buckets.filter(col("size") > bucket_size).select(
                "bucket", _split_bit_masks("varying", radius + 1).alias("masks")
            )
        )
        if not counts["rows"]:
            break
        members = skew_lookup_join(
            members, oversized, ["bucket"], fact_count=counts["rows"]
        )
        small_buckets.append(members.filter(col("masks").isNull()).drop("masks"))
        bucket_key = xxhash64(
            "bucket", "mask", col("fingerprint").bitwiseAND(col("mask"))
        )
        exploded = members.withColumn("mask", explode("masks"))
        members = stash(exploded.select("fingerprint", bucket_key.alias("bucket")))

    partitioned = reduce(DataFrame.union, small_buckets, members).repartition("bucket")
    return partitioned.sortWithinPartitions("bucket", "fingerprint").mapInArrow(
        partial(_spanning_edges, radius), "a long, b long"
    )


def _split_bit_masks(col_name: str, num_bands: int) -> Column:
    """Distribute a column's set bits round-robin across ``num_bands`` masks."""
    bits = array(*[shiftleft(lit(1).cast("long"), bit) for bit in range(LANES)])
    set_bits = F.filter(bits, lambda bit: bit.bitwiseAND(col(col_name)) != 0)

    def build_mask(band: int) -> Column:
        band_bits = F.filter(set_bits, lambda _, i: i % num_bands == band)
        return aggregate(
            band_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return array(*map(build_mask, range(num_bands)))


def _spanning_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one edge from each non-root fingerprint to its component's root within the bucket."""
    for batch in rebatch_by_key(batches, "bucket"):
        fingerprints = batch["fingerprint"].to_numpy()
        roots = np.arange(len(fingerprints))
        for pairs in find_pairs_within_radius(
            fingerprints.view(np.uint64), batch["bucket"].to_numpy(), radius
        ):
            roots = _union_pairs(roots, *pairs)
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {"a": fingerprints[non_roots], "b": fingerprints[roots[non_roots]]}
        )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find: attach larger roots to smaller ones, then compress paths."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _find_group_representatives(
    df: DataFrame, radius: int, bucket_size: int
) -> tuple[DataFrame, int]:
    """Map each fingerprint in a multi-row group to the group's smallest sort key, ``first``.

    Return the lookup table and its row count.
    """
    distinct = stash(
        df.groupBy("fingerprint").agg(
            F.min("place").alias("place"), count("*").alias("copies")
        )
    )
    components = connected_components(
        build_hamming_edges(distinct, radius, bucket_size)
    )
    members, counts = materialize_with_counts(
        distinct.join(components, col("fingerprint") == col("node"), "left")
        .filter((col("copies") > 1) | col("node").isNotNull())
        .select(
            "fingerprint",
            "place",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    representatives = members.groupBy("component").agg(F.min("place").alias("first"))
    joined = skew_lookup_join(
        members, representatives, ["component"], fact_count=counts["rows"]
    )
    return joined.select("fingerprint", "first"), counts["rows"]
