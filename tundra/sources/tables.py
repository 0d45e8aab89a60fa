"""Readers for the source tables, bound to their fixed schemas.

A table can arrive as Parquet (a file or a folder of files) or as delimited
text. Text is read with the fixed schema in permissive mode, so a malformed
cell becomes NULL and the rest of its row survives. Parquet is read with the
same schema, so later operators always see the same column types and Catalyst
can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tundra import schemas

# File suffix of each supported text layout and its field separator.
TEXT_SEPARATORS = {".csv": ",", ".tsv": "\t"}


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str | None = None,
    header: bool = True,
    sep: str | None = None,
) -> DataFrame:
    """Read ``path`` with ``schema``.

    ``fmt`` is ``parquet``, ``csv`` or ``tsv``; when omitted it follows the
    path's suffix and defaults to Parquet. Text columns bind by position, as a
    headerless or fixed-layout file demands.
    """
    if fmt is None:
        lowered = path.lower().rstrip("/")
        fmt = next((s[1:] for s in TEXT_SEPARATORS if lowered.endswith(s)), "parquet")
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt in ("csv", "tsv"):
        return (
            spark.read.schema(schema)
            .option("header", header)
            .option("sep", sep or TEXT_SEPARATORS["." + fmt])
            .option("mode", "PERMISSIVE")
            .option("encoding", "UTF-8")
            .csv(path)
        )
    return spark.read.schema(schema).format(fmt).load(path)


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Delimited text whose header names the columns and whose types are inferred from the data.

    Inference reads the data an extra time; jobs on large inputs should pass a fixed schema instead.
    """
    return spark.read.option("header", True).option("inferSchema", True).option("sep", sep).csv(path)


def read_headerless(spark: SparkSession, path: str, names: list[str], sep: str = "\t") -> DataFrame:
    """Headerless delimited text with the given column names, all columns as text."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return read_table(spark, path, schema, fmt="csv", header=False, sep=sep)


def sql_over_views(spark: SparkSession, sql: str, **views: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view under its keyword and run ``sql`` over them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder holding one Parquet file per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the source table ``name`` from ``data_dir`` with its fixed schema."""
    return read_table(spark, table_path(data_dir, name), schemas.TABLES[name])


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "readings")


def country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "country_codes")


def emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "emissions")


def vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "vehicles")


def glaciers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "glaciers")


def glims(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "glims")


def places(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "places")


def station_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "station_lines")
