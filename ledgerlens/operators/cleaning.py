"""Parse raw CSV text into typed columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    when,
)

from ledgerlens import schemas
from ledgerlens.functions.amounts import parse_price
from ledgerlens.functions.text import empty_to_null, strip
from ledgerlens.functions.times import parse_export_time, parse_ledger_time

# Matches a quoted or unquoted field. Possessive quantifiers prevent backtracking on long lines.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'
_LEDGER_LINE_PATTERN = (
    rf"\A(?:{_CSV_FIELD_PATTERN},){{{len(schemas.LEDGER_COLUMNS)}}}\z"
)


def cast_transaction_columns(raw_transactions: DataFrame) -> DataFrame:
    """Cast the export's revenue and timestamp columns, setting invalid values to null."""
    return raw_transactions.select(
        "transaction_id",
        parse_price(strip(col("ga4_revenue"))).alias("ga4_revenue"),
        empty_to_null(col("event_date")).alias("event_date"),
        parse_export_time(col("event_timestamp_utc")).alias("event_timestamp_utc"),
    )


def clean_transactions(raw_transactions: DataFrame) -> DataFrame:
    """Drop export rows without an id, trim the remaining ids and cast the other columns.

    Ids remain strings to preserve leading zeros.
    """
    with_id = raw_transactions.filter(col("transaction_id") != "")
    return cast_transaction_columns(
        with_id.withColumn("transaction_id", strip(col("transaction_id")))
    )


def parse_ledger_lines(lines: DataFrame) -> DataFrame:
    """Add the five typed ledger fields and the first parse error (``problem``) to raw CSV lines.

    Headers and empty lines are skipped. All ledger fields are null on invalid lines. Spark's CSV
    parser is not used because it repairs stray quotes, and such lines must be quarantined.
    """
    text = col("line_text")
    records = lines.filter((col("line_no") != 1) & (text != ""))
    terminated_line = concat(text, lit(","))
    raw_fields = when(
        terminated_line.rlike(_LEDGER_LINE_PATTERN),
        regexp_extract_all(terminated_line, lit(f"{_CSV_FIELD_PATTERN},")),
    )
    tokenized = records.withColumn("written", raw_fields).withColumns(
        {
            name: _unquote(get("written", i))
            for i, name in enumerate(schemas.LEDGER_COLUMNS)
        }
    )

    flag = col("has_ga4_match")
    typed_cols = {
        "order_id": col("order_id"),
        "total_price": parse_price(col("total_price")),
        "financial_status": col("financial_status"),
        "created_at_utc": parse_ledger_time(col("created_at_utc")),
        "has_ga4_match": when(
            flag.rlike(r"(?i)\A(?:true|false)\z"), flag.try_cast("boolean")
        ),
    }

    def is_malformed(name: str) -> Column:
        return col(name).isNotNull() & typed_cols[name].isNull()

    parse_error = (
        when(col("written").isNull(), "shape")
        .when(is_malformed("total_price"), "price")
        .when(is_malformed("created_at_utc"), "time")
        .when(is_malformed("has_ga4_match"), "flag")
    )
    is_valid = col("problem").isNull()
    fields = [when(is_valid, value).alias(name) for name, value in typed_cols.items()]
    return tokenized.withColumn("problem", parse_error).select(
        *lines.columns, *fields, "problem"
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return empty_to_null(when(field.startswith('"'), unescaped).otherwise(field))
