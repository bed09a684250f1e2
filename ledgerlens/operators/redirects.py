"""Resolve redirect chains to their final destinations."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from ledgerlens.functions.amounts import null_to_zero
from ledgerlens.operators.skew import skew_lookup_join
from ledgerlens.sources.scratch import materialize_with_counts


def trace_redirect_chains(redirects: DataFrame) -> DataFrame:
    """Return each rule's final path, hop count and the first path that strips campaign tags.

    Uses pointer jumping: each iteration extends every unresolved trace with the trace of its
    current destination, so a chain of n hops takes about log2(n) iterations. A chain's suffix is
    itself a shorter chain, so once an iteration resolves nothing, the rest all lead into cycles.
    """
    traces = redirects.select(
        "from_path",
        col("to_path").alias("reached"),
        lit(1).cast("bigint").alias("hops"),
        when(~col("keeps_query"), col("from_path")).alias("stripped_at"),
        lit(False).alias("closed"),
    )
    resolved_traces: list[DataFrame] = []
    rule_count = None
    while True:
        all_traces = reduce(DataFrame.unionByName, resolved_traces, traces)
        resolved_traces.append(traces.filter("closed"))
        extended = _extend_traces(traces.filter(~col("closed")), all_traces, rule_count)
        traces, counts = materialize_with_counts(extended, closed=col("closed"))
        rule_count = rule_count or counts["rows"]
        if counts["closed"] in (0, counts["rows"]):
            break

    is_resolved = col("closed")
    return reduce(DataFrame.unionByName, resolved_traces, traces).select(
        "from_path",
        (~is_resolved).alias("loops"),
        when(is_resolved, col("reached")).alias("final_path"),
        when(is_resolved, col("hops")).alias("hops"),
        when(is_resolved, col("stripped_at")).alias("stripped_at"),
    )


def _extend_traces(
    unresolved_traces: DataFrame, all_traces: DataFrame, rule_count: int | None
) -> DataFrame:
    trace_lookup = all_traces.select(
        col("from_path").alias("reached"),
        struct("reached", "hops", "stripped_at", "closed").alias("onward"),
    )
    return skew_lookup_join(
        unresolved_traces, trace_lookup, ["reached"], fact_count=rule_count
    ).select(
        "from_path",
        coalesce("onward.reached", "reached").alias("reached"),
        (col("hops") + null_to_zero("onward.hops")).alias("hops"),
        coalesce("stripped_at", "onward.stripped_at").alias("stripped_at"),
        coalesce("onward.closed", lit(True)).alias("closed"),
    )
