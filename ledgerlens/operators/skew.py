"""Skew-aware joins for data where one key accounts for a large share of the rows.

Placeholder ids and shared visitor ids make hot keys common here. Adaptive query execution cannot
split them in a full outer join or next to an aggregation, and it detects skew from input bytes, not
join fan-out. These joins therefore count rows per key first and salt the hot keys. Only the top
``MAX_HOT_KEYS`` are broadcast; every other key joins unsalted, with the same result.

Counting scans an input a second time, so pass inputs that are materialized or cheap to recompute.
"""

import math
import operator
import re
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from ledgerlens.functions.amounts import total
from ledgerlens.functions.times import floor_div

SLICE_ROWS_CONF_KEY = "spark.ledgerlens.sliceRows"
DEFAULT_SLICE_ROWS = 20_000
MAX_HOT_KEYS = 10_000
MAX_SLICES = 20_000
MAX_BROADCAST_SLICES = 5
MAX_BROADCAST_BYTES = 32 << 20
BLOOM_WORDS = 1 << 21

_CELLS_PER_TASK = 50
_MAX_GRID_TASKS = 200_000


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return how many rows of one key a task should process before the key is split."""
    return int(spark.conf.get(SLICE_ROWS_CONF_KEY, str(DEFAULT_SLICE_ROWS)))


def top_hot_keys(key_stats: DataFrame, metric_col: str) -> DataFrame:
    """Return the top ``MAX_HOT_KEYS`` rows by ``metric_col``, few enough to broadcast."""
    return key_stats.orderBy(desc(metric_col), *key_stats.columns).limit(MAX_HOT_KEYS)


def _slices(row_count: Column, rows_per_slice: int) -> Column:
    return greatest(least(ceil(row_count / rows_per_slice), lit(MAX_SLICES)), lit(1))


def _with_salt(
    df: DataFrame, keys: Sequence[str], slices_col: str, into: str
) -> DataFrame:
    """Salt hot keys by row position, so that duplicate rows are also spread across slices.

    Each partition is first sorted by a hash of the rows to be salted, so salts are deterministic
    across task retries. Rows with a null key never match and can take any salt.
    """
    has_null_key = reduce(operator.or_, [col(key).isNull() for key in keys])
    is_hot = col(slices_col) > 1
    sorted_df = df.sortWithinPartitions(when(has_null_key | is_hot, _row_hash(df)))
    position_hash = xxhash64(into)
    return sorted_df.withColumn(into, monotonically_increasing_id()).withColumn(
        into,
        when(has_null_key, position_hash)
        .when(is_hot, pmod(position_hash, slices_col))
        .otherwise(0),
    )


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns, casting maps and variants to strings as Spark cannot hash them directly."""
    return xxhash64(
        *[
            col(name).cast("string") if "map<" in dtype or "variant" in dtype else name
            for name, dtype in df.dtypes
        ]
    )


def _explode_salts(slices_col: str) -> Column:
    return explode(sequence(lit(0).cast("bigint"), coalesce(slices_col, lit(1)) - 1))


def skew_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    fact_count: int | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup``, which must have at most one row per join key.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Hot keys are salted and their
    lookup rows replicated for each salt; without hot keys this is a plain join. If the row count
    of ``lookup`` is known, pass it as ``fact_count``: a lookup within ``MAX_BROADCAST_SLICES``
    slices and ``MAX_BROADCAST_BYTES`` is then broadcast instead.
    """
    keys = list(keys)
    rows_per_slice = get_rows_per_slice(df.sparkSession)
    is_small = (
        fact_count is not None and fact_count <= MAX_BROADCAST_SLICES * rows_per_slice
    )
    if is_small and _variable_width_bytes(lookup) <= MAX_BROADCAST_BYTES:
        joined = df.join(broadcast(lookup), keys, how)
    elif (hot_keys := _find_hot_keys(df.select(*keys), rows_per_slice)) is None:
        joined = df.join(lookup, keys, how)
    else:
        salted = _with_salt(
            df.join(hot_keys, keys, "left"), keys, "_slices", into="_salt"
        )
        replicated = lookup.join(hot_keys, keys, "left").withColumn(
            "_salt", _explode_salts("_slices")
        )
        joined = salted.drop("_slices").join(
            replicated.drop("_slices"), [*keys, "_salt"], how
        )
    lookup_cols = [
        name for name in joined.columns if name not in [*df.columns, "_salt"]
    ]
    return joined.select(*df.columns, *lookup_cols)


def _variable_width_bytes(df: DataFrame) -> int:
    """Estimate the total size of the variable-width columns in bytes."""
    var_width_cols = [
        name for name, dtype in df.dtypes if re.search("string|binary|array|map", dtype)
    ]
    if not var_width_cols:
        return 0
    return df.agg(total(octet_length(struct(*var_width_cols).cast("string")))).first()[
        0
    ]


def _find_hot_keys(keys_df: DataFrame, rows_per_slice: int) -> DataFrame | None:
    """Return the keys (including nulls) that need multiple ``_slices``, or ``None`` if none do."""
    slice_counts = keys_df.groupBy(*keys_df.columns).agg(
        _slices(F.count("*"), rows_per_slice).alias("_slices")
    )
    hot_keys = top_hot_keys(
        slice_counts.filter(col("_slices") > 1), "_slices"
    ).toArrow()
    return (
        broadcast(keys_df.sparkSession.createDataFrame(hot_keys, slice_counts.schema))
        if len(hot_keys)
        else None
    )


def apply_bloom_filter(
    df: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose keys occur in ``wanted``, plus false positives, without shuffling ``df``.

    Uses a blocked Bloom filter in which each key sets four bits of one word, so at most
    ``BLOOM_WORDS`` words are broadcast. The false positive rate climbs beyond roughly ten million
    keys.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(key_hash, lit(BLOOM_WORDS)).alias("_word")
    bit_positions = [
        pmod(shiftright(key_hash, shift), lit(64)) for shift in (32, 40, 48, 56)
    ]
    bit_masks = [
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions
    ]
    key_mask = reduce(Column.bitwiseOR, bit_masks)
    bloom_words = wanted.groupBy(word_index).agg(bit_or(key_mask).alias("_bits"))
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(key_mask) == key_mask
    )
    return df.join(broadcast(bloom_words), might_contain, "left_semi")


def skew_join(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    keep_unpaired: bool = False,
) -> DataFrame:
    """Perform a many-to-many inner join, or a full outer join if ``keep_unpaired`` is set.

    The two sides must not share a column name. Without hot keys this is a plain join. Each hot key
    is salted over a grid: left rows are assigned to one grid row and right rows to one grid column,
    so every pair matches in exactly one cell and no cell outputs much more than a slice of rows.
    """
    how = "full" if keep_unpaired else "inner"
    grid_plan = _plan_salt_grid(left.select(*left_keys), right.select(*right_keys))
    if not grid_plan.num_rows:
        return left.join(right, _equi_join_conditions(left_keys, right_keys), how)

    grid = broadcast(left.sparkSession.createDataFrame(grid_plan))
    left_salted_keys = [*left_keys, "_left_own", "_left_other"]
    right_salted_keys = [*right_keys, "_right_other", "_right_own"]
    # Cells have small inputs but large outputs. An explicit partition count stops Spark from
    # coalescing them, or from broadcasting one side to a few partitions of the other.
    num_tasks = _compute_task_count(
        left.sparkSession, cells=sum(grid_plan["_cells"].to_pylist())
    )
    salted_left = _salt_and_replicate(
        left, left_keys, grid, "left", "right"
    ).repartition(num_tasks, *left_salted_keys)
    salted_right = _salt_and_replicate(
        right, right_keys, grid, "right", "left"
    ).repartition(num_tasks, *right_salted_keys)
    joined = salted_left.join(
        salted_right, _equi_join_conditions(left_salted_keys, right_salted_keys), how
    )
    if keep_unpaired:
        # Drop rows that are unmatched within their cell but whose key matches in other cells.
        is_matched = col("_left_own").isNotNull() & col("_right_own").isNotNull()
        joined = joined.filter(
            is_matched | ~coalesce("_left_shared", "_right_shared", lit(False))
        )
    return joined.select(*left.columns, *right.columns)


def find_skewed_keys(left_keys_df: DataFrame, right_keys_df: DataFrame) -> list:
    """Return the single-column key values (including null) that :func:`skew_join` would salt."""
    return _plan_salt_grid(left_keys_df, right_keys_df)["_key0"].to_pylist()


def _equi_join_conditions(
    left_keys: Sequence[str], right_keys: Sequence[str]
) -> list[Column]:
    return [col(a) == col(b) for a, b in zip(left_keys, right_keys, strict=True)]


def _grid_key_names(count: int) -> list[str]:
    return [f"_key{index}" for index in range(count)]


def _compute_task_count(spark: SparkSession, cells: int) -> int:
    min_tasks = spark.conf.get("spark.sql.shuffle.partitions")
    min_tasks = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", min_tasks
    )
    return max(int(min_tasks), min(cells // _CELLS_PER_TASK, _MAX_GRID_TASKS))


def _plan_salt_grid(left_keys_df: DataFrame, right_keys_df: DataFrame) -> pa.Table:
    """Return each hot key, its slice count per side, and whether it occurs on both sides."""
    rows_per_cell = get_rows_per_slice(left_keys_df.sparkSession)
    keys = _grid_key_names(len(left_keys_df.columns))
    tagged_keys = left_keys_df.select("*", lit(True)).union(
        right_keys_df.select("*", lit(False))
    )
    left_count = count_if("_is_left")
    right_count = count_if(~col("_is_left"))

    def count_slices(row_count: Column, other: Column) -> Column:
        matches_per_cell = greatest(
            least(other, lit(math.isqrt(rows_per_cell))), lit(1)
        )
        return _slices(row_count * matches_per_cell, rows_per_cell)

    grid = (
        tagged_keys.toDF(*keys, "_is_left")
        .groupBy(*keys)
        .agg(
            count_slices(left_count, right_count).alias("_left_slices"),
            count_slices(right_count, left_count).alias("_right_slices"),
            ((left_count > 0) & (right_count > 0)).alias("_shared"),
        )
        .withColumn("_cells", col("_left_slices") * col("_right_slices"))
    )
    return top_hot_keys(grid.filter(col("_cells") > 1), "_cells").toArrow()


def _salt_and_replicate(
    df: DataFrame, keys: Sequence[str], grid: DataFrame, side: str, other: str
) -> DataFrame:
    """Assign each row one salt for ``side`` and replicate it for every salt of ``other``."""
    join_conditions = _equi_join_conditions(keys, _grid_key_names(len(keys)))
    salted = _with_salt(
        df.join(grid, join_conditions, "left"), keys, f"_{side}_slices", f"_{side}_own"
    )
    return salted.select(
        *df.columns,
        f"_{side}_own",
        col("_shared").alias(f"_{side}_shared"),
        _explode_salts(f"_{other}_slices").alias(f"_{side}_other"),
    )


def repeat_rows(
    df: DataFrame, count_col: str, index_col: str | None = None
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, and drop that column.

    Large counts are split into slices that are exploded by different tasks. If ``index_col`` is
    given, it numbers each row's copies starting from 1.
    """
    rows_per_slice = get_rows_per_slice(df.sparkSession)
    output_cols = [name for name in df.columns if name != count_col]
    last_slice = floor_div(col(count_col) - 1, rows_per_slice)
    sliced = df.withColumn("_slice", explode(sequence(lit(0), last_slice)))
    slice_size = least(
        col(count_col) - col("_slice") * rows_per_slice, lit(rows_per_slice)
    )
    repartitioned = sliced.repartition(*output_cols, "_slice")
    offset = col("_slice") * rows_per_slice
    copies = repartitioned.select(
        *output_cols,
        explode(sequence(offset + 1, offset + slice_size)).alias("_number"),
    )
    return (
        copies.withColumnRenamed("_number", index_col)
        if index_col
        else copies.drop("_number")
    )
