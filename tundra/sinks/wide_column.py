"""Wide-column layout: a row key plus column families holding qualified cells.

A catalog maps flat columns to the stored layout, in the JSON shape used by
wide-column connectors::

    {"table": "panel",
     "rowkey": "row_key",
     "columns": {"row_key": {"cf": "rowkey", "col": "key", "type": "string"},
                 "country": {"cf": "cf", "col": "country", "type": "string"}, ...}}

Writing builds one struct column per family (qualifier = struct field) next
to the row key and saves through any DataFrame writer format; reading selects
the struct fields back into flat, typed columns. The physical store is the
caller's choice of format and options.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWKEY_FAMILY = "rowkey"


def catalog_for(table: str, rowkey: str, columns: dict[str, str], family: str = "cf") -> str:
    """A catalog placing every column of ``columns`` (name to type) in one family under its own name."""
    cols = {rowkey: {"cf": ROWKEY_FAMILY, "col": "key", "type": "string"}}
    for name, dtype in columns.items():
        cols[name] = {"cf": family, "col": name, "type": dtype}
    return json.dumps({"table": table, "rowkey": rowkey, "columns": cols})


def row_key(*parts: Column) -> Column:
    """Row key from key parts: each part's text, joined by a unit separator that text keys do not contain."""
    return F.concat_ws("\u001f", *[p.cast("string") for p in parts])


def to_wide(df: DataFrame, catalog: str) -> DataFrame:
    spec = json.loads(catalog)
    rowkey = spec["rowkey"]
    families: dict[str, list[Column]] = {}
    for name, c in spec["columns"].items():
        if c["cf"] == ROWKEY_FAMILY:
            continue
        families.setdefault(c["cf"], []).append(F.col(name).alias(c["col"]))
    return df.select(F.col(rowkey).alias("key"), *[F.struct(*cols).alias(fam) for fam, cols in families.items()])


def from_wide(wide: DataFrame, catalog: str) -> DataFrame:
    spec = json.loads(catalog)
    out = []
    for name, c in spec["columns"].items():
        src = F.col("key") if c["cf"] == ROWKEY_FAMILY else F.col(c["cf"]).getField(c["col"])
        out.append(src.cast(c["type"]).alias(name))
    return wide.select(*out)


def write_wide(df: DataFrame, catalog: str, path: str, fmt: str = "parquet", mode: str = "errorifexists", options=None) -> None:
    to_wide(df, catalog).write.format(fmt).mode(mode).options(**(options or {})).save(path)


def read_wide(spark: SparkSession, catalog: str, path: str, fmt: str = "parquet", options=None) -> DataFrame:
    return from_wide(spark.read.format(fmt).options(**(options or {})).load(path), catalog)
