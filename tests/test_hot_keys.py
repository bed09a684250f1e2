"""Tests that skew-aware operators match plain joins and windows and keep partitions balanced."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit, spark_partition_id, when

from ledgerlens.operators import skew
from ledgerlens.operators.ordered import BlockedWindow, number_rows
from ledgerlens.operators.referrers import with_paid_source
from ledgerlens.session import settings
from ledgerlens.sources.scratch import checkpoint
from tests.compare import assert_tables_equal
from tests.plans import get_physical_plan
from tests.rows import make_df, collect_sorted_tuples


def make_keyed_df(spark, side: str, num_rows: int):
    rng = random.Random(side)
    keys = ["hot"] * 5 + [f"hot {side}"] * 3 + [None, "", *"abcdefghij"]
    rows = [(rng.choice(keys), rng.choice([None, 1, 2, 3])) for _ in range(num_rows)]
    return make_df(spark, f"{side}_key string, {side}_value int", rows)


def max_partition_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "full"])
@pytest.mark.parametrize("max_hot_keys", [1, 100])
def test_skew_join_matches_plain_join(crowded_spark, monkeypatch, how, max_hot_keys):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", max_hot_keys)
    left_df = make_keyed_df(crowded_spark, "a", 90)
    right_df = make_keyed_df(crowded_spark, "b", 30)
    joined_df = skew.skew_join(
        left_df, right_df, ["a_key"], ["b_key"], keep_unpaired=how == "full"
    )
    assert_tables_equal(
        joined_df, left_df.join(right_df, col("a_key") == col("b_key"), how)
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_lookup_join_matches_plain_join(crowded_spark, how):
    df = make_keyed_df(crowded_spark, "a", 90)
    lookup_df = make_df(
        crowded_spark,
        "a_key string, fact int",
        [("hot", 1), ("", 2), (None, 3), ("z", 4)],
    )
    assert_tables_equal(
        skew.skew_lookup_join(df, lookup_df, ["a_key"], how),
        df.join(lookup_df, "a_key", how),
    )


def test_lookup_without_hot_keys_uses_single_unsalted_join(crowded_spark):
    plan = get_physical_plan(
        skew.skew_lookup_join(
            crowded_spark.range(50), crowded_spark.range(9), ["id"], "inner"
        )
    )
    assert plan.count("Join") == 1 and "_salt" not in plan


@pytest.mark.parametrize("width, broadcast", [(10, True), (10_000, False)])
def test_lookup_table_is_broadcast_only_within_byte_limit(
    crowded_spark, monkeypatch, width, broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1000)
    lookup_df = crowded_spark.range(3).withColumn("path", lit("/" * width))
    joined_df = skew.skew_lookup_join(
        crowded_spark.range(50), lookup_df, ["id"], fact_count=3
    )
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == broadcast


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "BLOOM_WORDS", 256)
    filtered_df = skew.apply_bloom_filter(
        spark.range(50_000), spark.range(1000), ["id"]
    )
    assert filtered_df.filter("id < 1000").count() == 1000 < filtered_df.count() < 1500


def test_duplicate_rows_are_balanced_across_partitions(crowded_spark):
    def make_duplicates_df(num_partitions):
        df = crowded_spark.range(0, 6400, 1, num_partitions)
        return checkpoint(df.select(lit("hot").alias("key")))

    lookup_df = make_df(crowded_spark, "other string", [("hot",), ("cold",)])
    conf_overrides = {
        "spark.sql.shuffle.partitions": "16",
        skew.SLICE_ROWS_CONF_KEY: "50",
    }
    with settings(crowded_spark, conf_overrides):
        skewed_df = make_duplicates_df(num_partitions=1)
        assert (
            max_partition_share(
                skew.skew_join(skewed_df, lookup_df, ["key"], ["other"], True)
            )
            < 0.2
        )
        assert (
            max_partition_share(
                skew.skew_lookup_join(
                    skewed_df, lookup_df.toDF("key"), ["key"], "inner"
                )
            )
            < 0.2
        )
        assert (
            max_partition_share(
                skew.repeat_rows(skewed_df.groupBy("key").count(), "count")
            )
            < 0.2
        )
        assert (
            max_partition_share(
                number_rows(make_duplicates_df(num_partitions=64), ["key"], "number")[0]
            )
            < 0.2
        )


def test_join_fanout_from_small_inputs_is_balanced_with_default_config(spark):
    left_df = make_df(spark, "a string", [("",)] * 1000).coalesce(1)
    joined_df = skew.skew_join(left_df, left_df.toDF("b"), ["a"], ["b"])
    assert joined_df.count() == 1_000_000 and max_partition_share(joined_df) < 0.3


def test_partition_assignment_is_stable_when_retry_reorders_rows(crowded_spark):
    def get_partition_assignments(sort_order):
        df = crowded_spark.range(0, 500, 1, 1).sortWithinPartitions(sort_order)
        keyed_df = checkpoint(df.withColumn("key", when(col("id") % 5 > 0, "hot")))
        joined_df = skew.skew_lookup_join(
            keyed_df, make_df(crowded_spark, "key string", [("hot",)]), ["key"]
        )
        return collect_sorted_tuples(joined_df.select("id", spark_partition_id()))

    assert get_partition_assignments(asc("id")) == get_partition_assignments(desc("id"))


def test_repeat_rows_inverts_group_by_count(crowded_spark):
    df = make_keyed_df(crowded_spark, "a", 200)
    assert_tables_equal(skew.repeat_rows(df.groupBy(*df.columns).count(), "count"), df)


def test_number_rows_matches_global_sort(crowded_spark):
    df = make_keyed_df(crowded_spark, "a", 200)
    numbered_df, row_count = number_rows(df, df.columns, "number")
    assert row_count == 200
    expected = [
        (*row, row_number)
        for row_number, row in enumerate(collect_sorted_tuples(df), start=1)
    ]
    assert [tuple(row) for row in numbered_df.collect()] == expected


@pytest.mark.parametrize(
    "running, aggregate", [(BlockedWindow.sums, F.sum), (BlockedWindow.minima, F.min)]
)
def test_running_aggregates_match_plain_window(crowded_spark, running, aggregate):
    rng = random.Random(3)
    rows = [
        (rng.choice("aab"), rng.randint(-40, 40), rng.randint(-9, 99))
        for _ in range(150)
    ]
    df = make_df(crowded_spark, "key string, at bigint, value bigint", rows)
    expected_col = aggregate("value").over(Window.partitionBy("key").orderBy("at"))
    output_filter = col("value") > 50
    actual_df = running(
        BlockedWindow(["key"], col("at"), 7, output_filter), df, so_far=col("value")
    )
    assert_tables_equal(
        actual_df, df.withColumn("so_far", expected_col).filter(output_filter)
    )


@pytest.mark.parametrize("more_hosts", [0, 300])
def test_paid_source_prefers_longest_host_with_lexicographic_tiebreak(
    crowded_spark, more_hosts
):
    hosts = [("a.b", "first"), ("b.a", "second"), ("x.a.b", "longest"), ("", "any")]
    hosts += [(f"unused-{i}.example", "unused") for i in range(more_hosts)]
    expected = [
        (None, None),
        ("", "any"),
        ("A.B axb", "any"),
        ("b.a.b", "first"),
        ("éx.a.b", "longest"),
    ]
    referrers_df = make_df(
        crowded_spark, "page_referrer string", [row[:1] for row in expected]
    )
    actual_df = with_paid_source(
        referrers_df, make_df(crowded_spark, "paid_referrers", hosts)
    )
    assert collect_sorted_tuples(actual_df) == expected
