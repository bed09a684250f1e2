"""Reading and writing files. The odd text in these rows is made up for the tests."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, md5, raise_error

from ledgerlens import schemas
from ledgerlens.session import settings
from ledgerlens.sources import csv_files, shards
from ledgerlens.sources.folders import exists
from ledgerlens.sources.scratch import get_scratch_dir, stash, stash_scope
from ledgerlens.sources.sinks import materialize
from ledgerlens.sources.tables import read_ledger
from ledgerlens.sources.upserts import UpsertTable
from ledgerlens.sources.views import create_parquet_view, create_or_replace_view
from tests.compare import assert_tables_equal
from tests.plans import count_shuffled_rows
from tests.rows import START, event, make_df, order, collect_sorted_tuples

DAY = 86_400


def test_ledger_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path):
    rng = random.Random(5)
    tokens = [
        *" \t\r\n,\"'\\#aé\0\x1a\x85\u2028\ufeff\U0001f600",
        "\r\n",
        '""',
        "null",
        "\\N",
    ]
    texts = [None, "", *tokens, "x" * 100_000]
    texts += ["".join(rng.choices(tokens, k=rng.randint(2, 5))) for _ in range(3000)]
    orders = [order(text, "-0.01", rng.choice(texts), 0.000001) for text in texts]
    orders += [order(None, None, None, None)] * 2 + [
        order("old", seconds=-600 * 365 * DAY)
    ]
    ledger = make_df(spark, schemas.LEDGER, orders)
    csv_files.write_ledger_csv(ledger.limit(1), str(tmp_path))
    csv_files.write_ledger_csv(ledger, str(tmp_path))
    assert_tables_equal(csv_files.read_ledger_csv(spark, str(tmp_path)), ledger)


def test_write_ledger_csv_uses_standard_format(spark, tmp_path):
    ledger = make_df(
        spark, "ledger_orders", [order("A,1", "5.50", "", 0.25, gateway="card")]
    )
    csv_files.write_ledger_csv(ledger, str(tmp_path))
    assert next(tmp_path.glob("*.csv")).read_text().splitlines() == [
        "order_id,total_price,financial_status,created_at_utc,has_ga4_match",
        '"A,1",5.50,"",2021-01-05 10:00:00.250000+00:00,',
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_external_csv_export_is_read_as_strings(spark, tmp_path, line_end):
    lines = [" transaction_id ,\tga4_revenue", "007, 12", '"a,b",', 'c,"5"']
    (tmp_path / "export.csv").write_bytes(
        "".join(line + line_end for line in lines).encode()
    )
    transactions = csv_files.read_transactions_csv(spark, str(tmp_path))
    assert transactions.columns == ["transaction_id", "ga4_revenue"]
    assert collect_sorted_tuples(transactions) == [
        ("007", " 12"),
        ("a,b", None),
        ("c", "5"),
    ]


@pytest.mark.parametrize("splittable", [False, True])
def test_reads_csv_files_with_different_line_endings(spark, tmp_path, splittable):
    (tmp_path / "a [1], 50%.csv").write_bytes(b'id,amount\r\nA,1\r\nB,"2"\r\n')
    (tmp_path / "b {x}.csv").write_bytes(b"id , amount\nC,3\nD,4")
    (tmp_path / "c.csv").write_bytes(b"id,amount\r\nE,\r\n")
    transactions = csv_files.read_transactions_csv(spark, str(tmp_path), splittable)
    assert collect_sorted_tuples(transactions) == [
        ("A", "1"),
        ("B", "2"),
        ("C", "3"),
        ("D", "4"),
        ("E", None),
    ]


@pytest.mark.parametrize("status, splittable", [('a,"b"\r', True), ("a\nb", False)])
def test_csv_is_split_into_partitions_only_when_splittable(
    spark, tmp_path, status, splittable
):
    orders = [order(order_id, status=status) for order_id in (None, "", " #1")] * 50
    ledger = make_df(spark, schemas.LEDGER, orders + [{}]).coalesce(1)
    csv_files.write_ledger_csv(ledger, str(tmp_path))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        actual = csv_files.read_ledger_csv(spark, str(tmp_path), splittable)
        assert_tables_equal(actual, ledger)
        assert (actual.rdd.getNumPartitions() > 1) == splittable


def test_read_ledger_accepts_external_csv(spark, tmp_path):
    lines = [
        ",".join(schemas.LEDGER_COLUMNS),
        "007,40.0,paid,2021-01-05 10:00:00+00:00,True",
    ]
    (tmp_path / "orders.csv").write_text("\n".join(lines))
    ledger = read_ledger(spark, f"{tmp_path}/orders.csv", "csv")
    assert collect_sorted_tuples(ledger) == [("007", 40, "paid", START, True)]


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json"])
def test_read_ledger_supports_non_csv_formats(spark, tmp_path, fmt):
    orders = make_df(
        spark, "ledger_orders", [order("007", gateway="card", has_ga4_match=True)]
    )
    orders.write.format(fmt).save(str(tmp_path / "ledger"))
    actual = read_ledger(spark, str(tmp_path / "ledger"), fmt)
    assert_tables_equal(actual, orders.select(*schemas.LEDGER_COLUMNS))


def test_scan_events_prunes_partitions_outside_date_range(spark, tmp_path):
    events = make_df(
        spark, "web_events", [event(seconds=day * DAY) for day in (0, 1, 3, 4)]
    )
    shards.write_event_shards(events, str(tmp_path))
    for file in (tmp_path / "event_date=20210109").glob("*.parquet"):
        file.write_bytes(b"damaged on purpose")
    scanned = shards.scan_events(spark, str(tmp_path), "20210106", "20210108")
    assert collect_sorted_tuples(scanned, "event_date") == [
        ("20210106",),
        ("20210108",),
    ]


@pytest.mark.parametrize(
    "start, end", [("2021-01-05", "20210106"), ("20210106", "20210105")]
)
def test_scan_events_rejects_invalid_date_range(spark, tmp_path, start, end):
    with pytest.raises(ValueError):
        shards.scan_events(spark, str(tmp_path), start, end)


@pytest.mark.parametrize("write", [materialize, csv_files.write_csv])
def test_writers_do_not_overwrite_unrelated_files(spark, tmp_path, write):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep me")
    for path in (tmp_path, unrelated_file):
        with pytest.raises(FileExistsError):
            write(spark.range(1), str(path))
    assert unrelated_file.read_text() == "keep me"


def test_failed_write_preserves_existing_table(spark, tmp_path):
    materialize(spark.range(3), str(tmp_path))
    with pytest.raises(Exception, match="on purpose"):
        materialize(
            spark.range(3).filter(raise_error("on purpose").isNull()), str(tmp_path)
        )
    assert spark.read.parquet(str(tmp_path)).count() == 3


def test_view_is_visible_to_other_sessions(spark):
    create_or_replace_view(spark, "three_rows", "SELECT * FROM range(3)")
    assert spark.newSession().sql("SELECT * FROM global_temp.three_rows").count() == 3


def test_qualified_name_creates_catalog_view_over_stored_table(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS reports")
    path = str(tmp_path / "odd `name`")
    other_session = spark.newSession()
    materialize(spark.range(2), path)
    create_parquet_view(spark, "reports.some_rows", path)
    assert spark.catalog.getTable("reports.some_rows").tableType == "VIEW"
    assert other_session.sql("SELECT * FROM reports.some_rows").count() == 2
    materialize(spark.range(3), path)
    assert other_session.sql("SELECT * FROM reports.some_rows").count() == 3


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    (tmp_path / "long.csv").write_text(
        "".join(f"{n if n % 7 else ''}\n" for n in range(1, 901))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines = collect_sorted_tuples(csv_files.read_csv_lines(spark, str(tmp_path)))
    assert lines == [("long.csv", n, str(n) if n % 7 else "") for n in range(1, 901)]


def test_stash_scope_deletes_only_its_own_files(spark):
    outer_files = stash(spark.range(1)).inputFiles()
    with stash_scope(spark):
        scoped_files = stash(spark.range(1)).inputFiles()
    assert exists(spark, outer_files[0]) and not exists(spark, scoped_files[0])


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "master, conf, chosen",
    [
        ("yarn", {"spark.checkpoint.dir": "/shared"}, "/shared"),
        ("local[2]", {}, "ledgerlens-"),
    ],
)
def test_scratch_dir_falls_back_to_temp_dir_only_in_local_mode(master, conf, chosen):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
        master=master,
    )
    assert chosen in get_scratch_dir(SimpleNamespace(sparkContext=context, conf=conf))


def test_upsert_replaces_all_rows_for_key_across_compactions(spark, tmp_path):
    schema = "key string, value int"
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], compact_after=3)
    assert collect_sorted_tuples(table.read()) == []
    table.replace(
        make_df(spark, schema, [("a", 1), ("a", 2), ("b", 1), ("b", 1), (None, 1)]),
        "start",
    )
    for batch_id in range(4):
        table.upsert(
            make_df(spark, schema, [("a", batch_id), (f"n{batch_id}", None)]),
            f"in/{batch_id}-x",
        )
        inserted_rows = [(f"n{i}", None) for i in range(batch_id + 1)]
        assert collect_sorted_tuples(table.read()) == [
            (None, 1),
            ("a", batch_id),
            ("b", 1),
            ("b", 1),
            *inserted_rows,
        ]
    assert table.labels() == ["start", "in/0-x", "in/1-x", "in/2-x", "in/3-x"]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_small_upserts_are_compacted_without_rewriting_large_table(spark, tmp_path):
    large_df = spark.range(50_000).select(
        "id", md5(col("id").cast("string")).alias("value")
    )
    table = UpsertTable(spark, str(tmp_path), large_df.schema, ["id"], compact_after=3)
    table.replace(large_df)
    for value in "abcde":
        table.upsert(
            make_df(
                spark, "id bigint, value string", [(1, value), (-ord(value), value)]
            )
        )

    upserted_rows = [(-ord(value), value) for value in "edcba"] + [(1, "e")]
    assert (
        collect_sorted_tuples(table.read().filter(length("value") == 1))
        == upserted_rows
    )
    assert table.read().count() == 50_005
    active_commits = {Path(file).parent.name for file in table.read().inputFiles()}
    assert active_commits == {"_commit=1", "_commit=8"}
    assert table.superseded_folders() == [
        f"{tmp_path}/_versions/_commit={n}" for n in (5, 6, 7)
    ]
    with pytest.raises(Exception, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(str(tmp_path))


def test_writer_expires_only_its_own_old_versions(spark, tmp_path):
    def make_writer():
        return UpsertTable(
            spark, str(tmp_path), "id long, n int", ["id"], 2, keep_labels=False
        )

    make_writer().upsert(make_df(spark, "id long, n int", [(0, 0)]))
    table = make_writer()
    for batch_id in range(8):
        table.upsert(
            make_df(spark, "id long, n int", [(1, batch_id)]), f"batch {batch_id}"
        )
    assert (
        collect_sorted_tuples(table.read()) == [(0, 0), (1, 7)]
        and table.labels()[-1] == "batch 7"
    )
    assert (
        len(list(tmp_path.glob("_commits/0*")))
        == len(list(tmp_path.glob("_versions/*")))
        == 5
    )
    assert (tmp_path / "_versions/_commit=1").exists()


def test_merge_shuffle_size_does_not_grow_with_table_size(spark, tmp_path):
    def measure_merge_shuffle(num_rows: int) -> int:
        df = spark.range(num_rows).withColumn("n", lit(1).cast("long"))
        table = UpsertTable(spark, f"{tmp_path}/{num_rows}", df.schema, ["id"])
        for write in (table.replace, table.upsert, table.upsert):
            write(df)
        merged = table.merged_with(stash(df.filter("id < 100")), n=F.sum("n"))
        assert sorted(merged.collect()) == [(key, 2) for key in range(100)]
        return count_shuffled_rows(merged)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert 0 < measure_merge_shuffle(5_000) == measure_merge_shuffle(50_000) < 1000
