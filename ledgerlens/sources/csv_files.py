"""CSV readers and writers that round-trip data losslessly.

The dialect is RFC 4180 with a header: quotes are escaped by doubling and quoted fields may span
lines. Null is an empty field, and an empty string is a pair of quotes. Each file may use LF or CRLF
line endings.

Multiline fields require one task to read each whole file. For large files without them, pass
``splittable=True`` to read each file in parallel; whitespace-only lines are then treated as blank.
"""

import re
import uuid
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, monotonically_increasing_id

from ledgerlens import schemas
from ledgerlens.sources.scratch import stash
from ledgerlens.sources.sinks import check_replaceable

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite a directory of CSV files. Each task writes its own file with a header."""
    check_replaceable(rows.sparkSession, path)
    writer = rows.write.mode("overwrite").options(**_CSV_OPTIONS)
    writer.csv(path, lineSep="\n", timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSSxxx")


def _read(
    spark: SparkSession,
    path: str,
    splittable: bool,
    schema: str | None = None,
    **options,
) -> DataFrame:
    """Read the CSV files at ``path`` and strip whitespace from the column names.

    Spark's line ending auto-detection also rewrites line breaks inside quoted fields, so files are
    grouped by line ending and each group is read with an explicit ``lineSep``.
    """
    dfs = []
    for line_ending, paths in _group_paths_by_line_ending(spark, path).items():
        reader = spark.read.options(
            **_CSV_OPTIONS,
            **options,
            lineSep=line_ending,
            # Use a null marker that matches no field, or quoted empty strings would read as null.
            nullValue=uuid.uuid4().hex,
            # The default is the NUL character, which would be dropped from quoted fields.
            charToEscapeQuoteEscaping='"',
        )
        df = reader.csv(
            paths, schema or reader.csv(paths).schema, multiLine=not splittable
        )
        dfs.append(df.toDF(*[name.strip() for name in df.columns]))
    return reduce(DataFrame.unionByName, dfs)


def _group_paths_by_line_ending(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Group the input paths by the line ending of each file's header."""
    first_splits = spark.read.text(path, lineSep="\n").filter(
        col("_metadata.file_block_start") == 0
    )
    lines = first_splits.select(
        "_metadata.file_path",
        col("value").endswith("\r").alias("is_crlf"),
        monotonically_increasing_id().alias("serial"),
    )
    paths_by_ending: dict[str, list[str]] = {}
    for file_path, is_crlf in (
        lines.groupBy("file_path").agg(min_by("is_crlf", "serial")).collect()
    ):
        escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file_path))
        paths_by_ending.setdefault("\r\n" if is_crlf else "\n", []).append(escaped_path)
    return (
        paths_by_ending
        if len(paths_by_ending) > 1
        else {min(paths_by_ending, default="\n"): [path]}
    )


def write_ledger_csv(ledger: DataFrame, path: str) -> None:
    """Write the five ledger columns, overwriting existing output."""
    write_csv(ledger.select(*schemas.LEDGER_COLUMNS), path)


def read_ledger_csv(
    spark: SparkSession, path: str, splittable: bool = False
) -> DataFrame:
    """Read ledger files with the declared schema, failing on malformed rows."""
    return _read(spark, path, splittable, schemas.LEDGER, mode="FAILFAST")


def write_transactions_csv(purchases: DataFrame, path: str) -> None:
    """Export each purchase's ID, revenue, date and timestamp, overwriting existing output."""
    write_csv(purchases.select(*schemas.EXPORT_COLUMNS), path)


def read_transactions_csv(
    spark: SparkSession, path: str, splittable: bool = False
) -> DataFrame:
    """Read a purchase export as string columns, stripping whitespace from the column names."""
    return _read(spark, path, splittable)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read files as ``file_name``, ``line_no`` and ``line_text`` so bad lines can be quarantined.

    Large files are read in multiple splits. Lines are numbered within each split, then offset by
    the cumulative line count of the preceding splits.
    """
    split_keys = ["file_name", "file_block_start"]
    lines = stash(
        spark.read.text(path).select(
            *[f"_metadata.{name}" for name in split_keys],
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )
    )
    split_stats = lines.groupBy(*split_keys).agg(
        count("*").alias("lines"), F.max("serial").alias("last")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("file_block_start")
    )
    offsets = split_stats.select(
        *split_keys, (cumulative_lines - col("last")).alias("shift")
    )
    line_no = (col("serial") + col("shift")).alias("line_no")
    return lines.join(offsets, split_keys).select("file_name", line_no, "line_text")
