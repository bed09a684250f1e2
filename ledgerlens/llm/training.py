"""Draw size-limited samples of labelled texts for training the classifiers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    create_map,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from ledgerlens.llm.batches import text_or_empty

SAMPLE_BYTES = 48 << 20
MAX_LABELS = 1000

FOLDS = 4
HELD_OUT_FOLD = 2


@dataclass(frozen=True)
class Sample:
    """Untruncated texts and their ``classes``, which are indices into the sorted ``labels``.

    ``weights`` correct for the class-balanced sampling and have a mean of 1.
    """

    texts: pa.Array
    classes: np.ndarray
    labels: list
    weights: np.ndarray

    @property
    def marked(self) -> np.ndarray:
        """Boolean mask of the texts with label 1. Assumes binary (0 or 1) labels."""
        return np.array(self.labels, bool)[self.classes]


def is_held_out(doc_id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 25% test split. Null ids are never held out."""
    fold = crc32(col(doc_id_col).cast("string").cast("binary")) % FOLDS
    return fold.eqNullSafe(HELD_OUT_FOLD)


def sample_texts(
    docs: DataFrame,
    label_col: str,
    text_col: str,
    per_label: int,
    max_bytes: int = SAMPLE_BYTES,
) -> Sample:
    """Sample about ``per_label`` distinct texts per non-null label by hashing the text.

    The sample is capped at ``per_label`` rows times the number of labels, and at ``max_bytes``.
    """
    labelled_df = docs.select(
        col(label_col).alias("label"), text_or_empty(text_col).alias("text")
    ).dropna()
    counts = _count_labels(labelled_df)
    return _collect_sample(
        _sample_per_label(labelled_df, "text", counts, per_label),
        counts,
        per_label,
        max_bytes,
    )


def sample_binary_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    doc_id_col: str,
    text_col: str,
    per_label: int,
    max_bytes: int = SAMPLE_BYTES,
) -> Sample:
    """Like :func:`sample_texts`, for 0/1 labels in a separate table. Other values are ignored.

    The labels are sampled first and broadcast, so the documents are scanned without a shuffle.
    """
    labels_df = labels.select(
        col(doc_id_col).alias("id"), col(label_col).cast("int").alias("label")
    )
    labels_df = labels_df.filter(col("label").isin(0, 1) & col("id").isNotNull())
    counts = _count_labels(labels_df)
    sampled_labels = (
        _sample_per_label(labels_df, "id", counts, per_label)
        .distinct()
        .orderBy("turn")
        .limit(2 * per_label)
    )
    texts_df = docs.select(
        col(doc_id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    return _collect_sample(
        texts_df.join(broadcast(sampled_labels), "id"), counts, per_label, max_bytes
    )


def _count_labels(df: DataFrame) -> dict:
    counts = dict(df.groupBy("label").count().take(MAX_LABELS + 1))
    if len(counts) > MAX_LABELS:
        raise ValueError(
            f"a label column may hold at most {MAX_LABELS} different values"
        )
    return counts


def _sample_per_label(
    df: DataFrame, key_col: str, counts: dict, per_label: int
) -> DataFrame:
    """Keep rows whose hash-based position within their label (``turn``) is below ``per_label``."""
    count_map = create_map(*[lit(value) for entry in counts.items() for value in entry])
    hash_fraction = pmod(xxhash64(key_col), lit(1 << 52)) / (1 << 52)
    position = hash_fraction * count_map[col("label")] if counts else hash_fraction
    return df.withColumn("turn", position).filter(col("turn") < per_label)


def _collect_sample(
    sampled_df: DataFrame, counts: dict, per_label: int, max_bytes: int
) -> Sample:
    sort_cols = ["turn", "label", "text"]
    cumulative_bytes = F.sum(octet_length("text")).over(Window.orderBy(*sort_cols))
    table = (
        sampled_df.groupBy("label", "text")
        .agg(F.min("turn").alias("turn"))
        .filter(octet_length("text") <= max_bytes)
        .orderBy(*sort_cols)
        .limit(per_label * len(counts))
        .withColumn("bytes_so_far", cumulative_bytes)
        .filter(col("bytes_so_far") <= max_bytes)
        .toArrow()
    )
    labels, classes, class_sizes = np.unique(
        table["label"].to_numpy(), return_inverse=True, return_counts=True
    )
    population_counts = np.array([counts[label] for label in labels.tolist()], float)
    weights = (
        population_counts / population_counts.sum() * len(classes) / class_sizes
    )[classes]
    return Sample(table["text"].combine_chunks(), classes, labels.tolist(), weights)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))
