"""Row numbers and running aggregates over groups that are too large for one task.

A standard window sorts each group in a single task. These helpers split the sort range into blocks,
process the blocks in parallel and propagate only one summary row per block across the group.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from ledgerlens.functions.amounts import null_to_zero
from ledgerlens.functions.times import floor_div
from ledgerlens.sources.scratch import checkpoint

# monotonically_increasing_id stores a row's index within its partition in the low 33 bits.
_INDEX_MASK = (1 << 33) - 1


def sort_into_blocks(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort rows into balanced range partitions, adding ``_block`` and a per-block ``_index``.

    Rows that tie on ``order`` must be interchangeable. Ties are broken by input partition id, so
    even heavily duplicated rows are split across blocks. Checkpointing freezes the sampled
    partition boundaries for all downstream consumers.
    """
    sorted_df = rows.withColumn("_origin", spark_partition_id()).orderBy(
        *order, "_origin"
    )
    return checkpoint(
        sorted_df.select(
            *rows.columns,
            spark_partition_id().alias("_block"),
            monotonically_increasing_id().bitwiseAND(_INDEX_MASK).alias("_index"),
        )
    )


def number_rows(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> tuple[DataFrame, int]:
    """Add a global 1-based row number as ``name``. Return the sorted rows and the row count."""
    blocks = sort_into_blocks(rows, order)
    block_sizes = dict(sorted(blocks.groupBy("_block").count().collect()))
    block_starts = list(accumulate(block_sizes.values(), initial=1))
    offsets = pa.table(
        {
            "_block": pa.array(block_sizes, pa.int32()),
            "_start": pa.array(block_starts[:-1], pa.int64()),
        }
    )
    with_offsets = blocks.join(
        broadcast(rows.sparkSession.createDataFrame(offsets)), "_block"
    )
    row_number = col("_start") + col("_index")
    return (
        with_offsets.select(*rows.columns, row_number.alias(name)),
        block_starts[-1] - 1,
    )


@dataclass(frozen=True)
class BlockedWindow:
    """Running aggregates partitioned by ``keys`` and ordered by an integer ``position``.

    Keys and positions must be non-null. Pre-aggregate the input to a few rows per position, which
    bounds each block at a small multiple of ``block_width`` rows regardless of table size. Only
    rows matching the ``wanted`` predicate are returned, and blocks with none are never sorted.
    """

    keys: Sequence[str]
    position: Column
    block_width: int
    wanted: Column | bool = True

    def sums(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add the cumulative sum of each value, up to and including each row's position."""
        return self._run(
            rows, values, F.sum, lambda a, b: null_to_zero(a) + null_to_zero(b)
        )

    def minima(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add the running minimum of each value, ignoring nulls.

        For a struct whose first field is the negated position, this is an as-of lookup.
        """
        return self._run(rows, values, F.min, least)

    def _run(
        self,
        rows: DataFrame,
        values: Mapping[str, Column],
        agg_fn: Callable[[Column], Column],
        merge_fn: Callable[[Column, Column], Column],
    ) -> DataFrame:
        block_keys = [*self.keys, "_block"]
        # A nullable join key would add a null filter to one branch and prevent shuffle reuse.
        blocked = rows.withColumn(
            "_block", null_to_zero(floor_div(self.position, self.block_width))
        )
        summaries = blocked.groupBy(*block_keys).agg(
            bool_or(lit(self.wanted)).alias("_wanted"),
            *[agg_fn(value).alias(name) for name, value in values.items()],
        )
        cross_block_window = Window.partitionBy(*self.keys).orderBy("_block")
        preceding_blocks = cross_block_window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_aggs = summaries.withColumns(
            {name: agg_fn(name).over(preceding_blocks) for name in values}
        )

        block_window = Window.partitionBy(*block_keys).orderBy(self.position)
        running_aggs = {
            name: merge_fn(col(name), agg_fn(value).over(block_window))
            for name, value in values.items()
        }
        joined = blocked.join(prefix_aggs.filter("_wanted"), block_keys).withColumns(
            running_aggs
        )
        return joined.filter(lit(self.wanted)).select(*rows.columns, *values)
