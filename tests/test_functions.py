"""Single values through the column expressions. The damaged text is made up for the tests."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, length

from ledgerlens.functions import amounts, text, times
from ledgerlens.functions.params import param
from ledgerlens.operators.cleaning import parse_ledger_lines
from ledgerlens.operators.order_feed import parse_order_time
from ledgerlens.operators.staging import extract_params, normalize_event_time
from tests.rows import START, make_event_param, event, make_df, collect_sorted_tuples


def utc(*fields) -> datetime:
    return datetime(*fields, tzinfo=timezone.utc)


def assert_column_mapping(spark, column_fn, cases: dict, input_type="string"):
    df = make_df(spark, f"value {input_type}", [(value,) for value in cases])
    assert (
        dict(collect_sorted_tuples(df.select("value", column_fn(col("value")))))
        == cases
    )


def test_extract_params_reads_value_field_of_first_matching_key(spark):
    param_lists = [
        None,
        [],
        [make_event_param("other", "x")],
        [make_event_param("id", 7)],
        [make_event_param("id", None), make_event_param("id", "second")],
        [
            None,
            make_event_param(None, "x"),
            make_event_param("id", "first"),
            make_event_param("id", "second"),
        ],
    ]
    events_df = make_df(
        spark, "web_events", [event(params=params) for params in param_lists]
    )
    extracted_df = extract_params(events_df, {"id": ("id", "string_value")})
    assert [row.id for row in extracted_df.collect()] == [None] * 5 + ["first"]


def test_strict_extraction_raises_only_if_requested_key_is_duplicated(spark):
    params = [
        make_event_param("a", 1),
        make_event_param("b", 2),
        make_event_param("b", 3),
    ]
    events_df = make_df(spark, "web_events", [event(params=params)])
    assert (
        extract_params(events_df, {"a": ("a", "int_value")}, strict=True).first().a == 1
    )
    with pytest.raises(SparkRuntimeException, match="repeats the parameter b"):
        extract_params(events_df, {"b": ("b", "int_value")}, strict=True).count()


def test_param_rejects_unknown_value_field():
    with pytest.raises(ValueError, match="slot"):
        param("value", "float_value")


@pytest.mark.parametrize(
    "wall, instant",
    [
        (utc(2021, 1, 15, 12), utc(2021, 1, 15, 17)),
        (utc(2021, 7, 15, 12, 0, 0, 123456), utc(2021, 7, 15, 16, 0, 0, 123456)),
        (utc(2020, 3, 8, 2, 30), utc(2020, 3, 8, 7, 30)),
        (utc(2020, 11, 1, 1, 30), utc(2020, 11, 1, 5, 30)),
    ],
    ids=["winter", "summer", "skipped", "repeated"],
)
def test_normalize_event_time_handles_daylight_saving(spark, wall, instant):
    events_df = make_df(
        spark, "web_events", [event(seconds=(wall - START).total_seconds())]
    )
    normalized_df = normalize_event_time(events_df, zone="America/Toronto")
    assert collect_sorted_tuples(normalized_df, "event_timestamp_utc") == [(instant,)]


def test_parse_iso_time_requires_exact_format_and_valid_timestamp(spark):
    invalid = [
        "2021-02-29T00:00:00Z",
        "2021-01-05T24:00:00Z",
        "2021-01-05T10:00:00+00:00",
    ]
    invalid += [
        " 2021-01-05T10:00:00Z",
        "2021-01-05T10:00:00Z\n",
        "0000-01-01T00:00:00Z",
        None,
    ]
    cases = {"2026-05-25T19:00:00Z": utc(2026, 5, 25, 19), **dict.fromkeys(invalid)}
    assert_column_mapping(spark, times.parse_iso_time, cases)


def test_strict_parse_order_time_rejects_malformed_text_but_allows_null(spark):
    messages_df = make_df(
        spark, "created_at string", [(None,), ("2021-01-05T10:00:00Z",)]
    )
    parsed_df = parse_order_time(messages_df, "created_at", strict=True)
    assert collect_sorted_tuples(parsed_df, "created_at_utc") == [(None,), (START,)]
    with pytest.raises(SparkRuntimeException, match="malformed created_at: soon"):
        parse_order_time(
            messages_df.fillna("soon"), "created_at", strict=True
        ).collect()


def test_parse_export_time_supports_multiple_formats(spark):
    cases = {
        "2021-01-05 10:00:00.123456 UTC": utc(2021, 1, 5, 10, 0, 0, 123456),
        "2021-01-05T10:00:00.5Z": utc(2021, 1, 5, 10, 0, 0, 500000),
        "2021-01-05 10:00:00": START,
        "2021-01-05 05:00:00-05:00": START,
        "2021-01-05": None,
        "junk": None,
    }
    assert_column_mapping(spark, times.parse_export_time, cases)


def test_utc_date_rounds_down_before_and_after_epoch(spark):
    cases = {
        utc(1969, 12, 31, 23, 59, 59, 999999): date(1969, 12, 31),
        utc(2021, 1, 5, 23, 59, 59): date(2021, 1, 5),
    }
    assert_column_mapping(spark, times.utc_date, cases, "timestamp")


def test_parse_price_accepts_only_plain_decimals(spark):
    valid = {
        value: Decimal(value) for value in ["0", "-12.5", "007.10", "9" * 16 + ".99"]
    }
    invalid = ["1" * 17, "1.234", "1.", ".5", "+1", "1e3", " 1", "NaN", "١٢", ""]
    assert_column_mapping(
        spark, amounts.parse_price, {**valid, **dict.fromkeys(invalid)}
    )


def test_percentages_round_half_away_from_zero(spark):
    cases = [
        (201, 20000, 1.01),
        (-201, 20000, -1.01),
        (201, -20000, -1.01),
        (1, 3, 33.33),
    ]
    cases += [(2**62, 2**63 - 1, 50.0), (1, 0, None)]
    df = make_df(spark, "part bigint, whole bigint, wanted double", cases)
    rounded_df = df.select(
        amounts.rounded_percent(col("part"), col("whole"), 2), "wanted"
    )
    assert all(actual == expected for actual, expected in rounded_df.collect())


def test_normalize_id_changes_only_ascii_characters(spark):
    assert_column_mapping(
        spark,
        text.normalize_id,
        {" #ab1\t\n": "AB1", "##é": "#é", "# a": " A", "#": ""},
    )


def test_url_query_values_are_decoded_once(spark):
    cases = {
        "/?tag=new+year%21": "new year!",
        "/?tag=&mytag=no&tag=%C3%A9=1#tag=no": "é=1",
        "/?tag=%2541": "%41",
        "/?tag=cut+short%E": "cut+short%E",
        "/#?tag=no": None,
        "/tag=no": None,
    }
    assert_column_mapping(
        spark, lambda url: text.url_decode(text.url_query_value(url, "tag")), cases
    )


def test_long_csv_line_is_parsed_without_truncation(spark):
    escaped_field = 'ab""' * 200_000
    lines = [
        ("f", 2, f'"{escaped_field}",1,paid,,true'),
        ("f", 3, f'"{escaped_field},1,paid,,true'),
    ]
    parsed_df = parse_ledger_lines(make_df(spark, "ledger_csv_lines", lines))
    lengths_df = parsed_df.select("line_no", length("order_id"), "problem")
    assert collect_sorted_tuples(lengths_df) == [(2, 600_000, None), (3, None, "shape")]
