"""Look at physical plans."""

import re
import threading
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter


def get_physical_plan(rows: DataFrame) -> str:
    """The physical plan as text; once the rows have been fetched, the one that really ran."""
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(rows: DataFrame) -> int:
    """How many rows were shuffled while ``rows`` were fetched."""

    def below(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return below(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        own = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return own + sum(
            below(node.children().apply(i)) for i in range(node.children().size())
        )

    return below(rows._jdf.queryExecution().executedPlan())


@contextmanager
def recording_writes() -> Iterator[defaultdict[int, list[DataFrame]]]:
    """Note, by thread, the rows of every table that is written."""
    written = defaultdict(list)
    create = DataFrameWriter.__init__

    def recording(writer: DataFrameWriter, rows: DataFrame) -> None:
        written[threading.get_ident()].append(rows)
        create(writer, rows)

    with patch.object(DataFrameWriter, "__init__", recording):
        yield written


def assert_plan_scales(plan: str) -> None:
    """No all-pairs join, no Python per row, no window in one task, no second scan of the events."""
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert not re.search(
        r"Window .*\n.*Sort .*\n(.*QueryStage.*\n)?.*SinglePartition", plan
    )
    assert len(re.findall(r"FileScan .*web_events\.parquet", plan)) <= 1
