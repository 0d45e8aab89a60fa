"""File sinks: Parquet tables, delimited text and JSON documents.

Every writer takes the save mode from the caller and defaults to
``errorifexists``, so nothing is replaced unless the caller asks for it.
Text writers set the options that make a write-then-read round trip exact:
no trimming of leading or trailing spaces, NULL distinct from empty text,
UTF-8, quotes escaped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Written in place of NULL in delimited text (the common \N convention), so that
# NULL stays distinct from empty text, which is written quoted ("").
TEXT_NULL = "\\N"

CSV_ROUND_TRIP_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": TEXT_NULL,
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
}


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def store_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Store a query result as a Parquet table at ``path`` and return a scan of the stored table."""
    write_parquet(df, path, mode=mode)
    return df.sparkSession.read.parquet(path)


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = ",",
    mode: str = "errorifexists",
    header: bool = True,
    single_file: bool = False,
) -> None:
    """Delimited UTF-8 text with a header line.

    ``single_file`` gathers the rows into one file; use it only for results of
    bounded size such as summaries, never for fact tables.
    """
    out = df.repartition(1) if single_file else df
    options = dict(CSV_ROUND_TRIP_OPTIONS, sep=sep, header=str(header).lower())
    out.write.mode(mode).options(**options).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", header: bool = True) -> DataFrame:
    options = dict(CSV_ROUND_TRIP_OPTIONS, sep=sep, header=str(header).lower())
    options.pop("quoteAll")
    return spark.read.schema(schema).options(**options).csv(path)


def write_sorted_report(df: DataFrame, path: str, order: list[str], sep: str = "\t", mode: str = "errorifexists") -> None:
    """A bounded summary as one delimited file with header, rows in ``order``."""
    out = df.repartition(1).sortWithinPartitions(*order)
    options = dict(CSV_ROUND_TRIP_OPTIONS, sep=sep)
    out.write.mode(mode).options(**options).csv(path)


def write_documents(
    df: DataFrame,
    path: str,
    fmt: str = "json",
    mode: str = "errorifexists",
    options: dict[str, str] | None = None,
) -> None:
    """One document per row through any DataFrame writer format; options come from the caller.

    With the default JSON format a NULL field is left out of its document.
    """
    df.write.format(fmt).mode(mode).options(**(options or {})).save(path)
