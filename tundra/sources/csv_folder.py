"""Folders of delimited files whose headers list the same columns in different orders.

One multi-file CSV read binds columns by position and would silently swap the
values of files with reordered headers. Here the header line of every file is
read first, files are
grouped by header layout, each group is read with the schema re-ordered to its
header, and the groups are stacked with ``unionByName``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tundra.sources import fs


def union_by_name(frames: list[DataFrame], allow_missing: bool = True) -> DataFrame:
    """Stack frames aligning columns by name; absent columns are NULL when ``allow_missing``."""
    if not frames:
        raise ValueError("union_by_name needs at least one frame")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), frames)


def header_layouts(spark: SparkSession, folder: str, suffix: str = ".csv") -> dict[tuple, list[str]]:
    """Map each distinct header (as a tuple of names) to the files that carry it.

    Only the first line of each file is read, on the driver; the driver lists
    the files of a read anyway, so this adds one short read per file.
    """
    layouts: dict[tuple, list[str]] = {}
    for path in fs.list_files(spark, folder, suffix):
        header = fs.first_line(spark, path).lstrip("\ufeff").rstrip("\r")
        names = tuple(n.strip().strip('"') for n in header.split(","))
        layouts.setdefault(names, []).append(path)
    if not layouts:
        raise FileNotFoundError(f"no {suffix} files in {folder}")
    return layouts


def read_csv_folder(
    spark: SparkSession, folder: str, schema: T.StructType, suffix: str = ".csv"
) -> DataFrame:
    """Every ``suffix`` file of ``folder`` with a header, columns aligned by name and typed by ``schema``.

    A column the schema does not know is dropped; a schema column a file lacks is NULL.
    """
    by_name = {f.name: f for f in schema.fields}
    frames = []
    for names, files in header_layouts(spark, folder, suffix).items():
        file_schema = T.StructType(
            [by_name.get(n, T.StructField(n, T.StringType())) for n in names]
        )
        df = (
            spark.read.schema(file_schema)
            .option("header", True)
            .option("mode", "PERMISSIVE")
            .option("encoding", "UTF-8")
            .csv(files)
        )
        frames.append(df.select(*[n for n in names if n in by_name]))
    stacked = union_by_name(frames)
    return stacked.select(
        *[
            (F.col(f.name) if f.name in stacked.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
