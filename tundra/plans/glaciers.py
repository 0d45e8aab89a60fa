"""Glacier inventory: typed loading, audits, name statistics, elevation bands and summaries.

Inventory rows that share an ``RGIId`` are copies of one glacier, so
"distinct glaciers" is a ``dropDuplicates`` on that key (partial, map-side).
Missing values arrive as codes: ``-9999999`` for a date, ``99``/``9999`` for an
unknown month or day, ``-999`` for elevations and ``-9`` for slope, aspect and
flowline length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tundra import schemas, workspace
from tundra.functions.dates import calendar_date
from tundra.functions.geo import coordinate_key
from tundra.operators.ordering import with_position
from tundra.sinks import files
from tundra.sources import tables

# Missing-value codes of the inventory.
MISSING_DATE = "-9999999"
MISSING_ELEVATION = -999
MISSING_SHAPE = -9  # slope, aspect, longest flowline
ELEVATIONS = ["Zmin", "Zmax", "Zmed"]
SHAPES = ["Slope", "Aspect", "Lmax"]
SUMMARY_MEASURES = ["Area", "Zmin", "Zmax", "Zmed", "Slope"]


def distinct_glaciers(glaciers: DataFrame) -> DataFrame:
    """One row per glacier (rows sharing an RGIId are copies)."""
    return glaciers.dropDuplicates(["RGIId"])


def survey_year(bgn_date: Column) -> Column:
    """First four characters of the begin date: ``'-9999999'`` gives ``'-999'``, ``'20019999'`` gives ``'2001'``."""
    return F.substring(bgn_date, 1, 4)


def typed_inventory(glaciers: DataFrame) -> DataFrame:
    """Distinct glaciers with real dates and missing-value codes turned into NULL."""
    out = []
    for f in schemas.GLACIERS.fields:
        c = F.col(f.name)
        if f.name in ("BgnDate", "EndDate"):
            c = calendar_date(c)
        elif f.name in ELEVATIONS:
            c = F.when(c != MISSING_ELEVATION, c)
        elif f.name in SHAPES:
            c = F.when(c != MISSING_SHAPE, c)
        out.append(c.alias(f.name))
    return distinct_glaciers(glaciers).select(*out)


def _typed_sql() -> str:
    cols = []
    for f in schemas.GLACIERS.fields:
        n = f.name
        if n in ("BgnDate", "EndDate"):
            cols.append(f"CASE WHEN regexp_matches({n}, '^[0-9]{{8}}$') THEN CAST(try_strptime({n}, '%Y%m%d') AS DATE) END AS {n}")
        elif n in ELEVATIONS:
            cols.append(f"CASE WHEN {n} <> -999 THEN {n} END AS {n}")
        elif n in SHAPES:
            cols.append(f"CASE WHEN {n} <> -9 THEN {n} END AS {n}")
        else:
            cols.append(n)
    return "SELECT DISTINCT " + ", ".join(cols) + " FROM glaciers"


GLACIER_INVENTORY_LOAD_SQL = _typed_sql()


def run_inventory_load(spark: SparkSession, source: str, target: str, fmt: str | None = None) -> DataFrame:
    """Read inventory records with the 22-column schema, type them, write and read back the typed table."""
    raw = tables.read_table(spark, source, schemas.GLACIERS, fmt=fmt, header=True)
    files.write_parquet(typed_inventory(raw), target)
    return spark.read.parquet(target)


def preview(glaciers: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` rows in RGIId order with their position; a top-n per partition, then a merge."""
    top = glaciers.orderBy("RGIId").limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy("RGIId")))


GLACIER_PREVIEW_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY RGIId) AS INT) AS position FROM glaciers ORDER BY RGIId LIMIT 20
"""


def sentinel_audit(glaciers: DataFrame) -> DataFrame:
    """NULLs, missing-value codes, partial dates and empty names per audited column."""
    g = distinct_glaciers(glaciers)
    zero = F.lit(0).cast("long")

    def count_if(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    specs = []
    for name in ("BgnDate", "EndDate"):
        c = F.col(name)
        partial = (c != MISSING_DATE) & ((F.substring(c, 5, 2) == "99") | (F.substring(c, 7, 2) == "99"))
        specs.append((name, count_if(c == MISSING_DATE), count_if(partial), zero))
    specs.append(("CenLat", zero, zero, zero))
    for name in ELEVATIONS:
        specs.append((name, count_if(F.col(name) == MISSING_ELEVATION), zero, zero))
    for name in SHAPES:
        specs.append((name, count_if(F.col(name) == MISSING_SHAPE), zero, zero))
    specs.append(("Name", zero, zero, count_if(F.col("Name") == "")))
    aggs = []
    for i, (name, missing, partial, empty) in enumerate(specs):
        aggs += [
            F.count(F.when(F.col(name).isNull(), F.lit(1))).alias(f"n{i}"),
            missing.alias(f"m{i}"),
            partial.alias(f"p{i}"),
            empty.alias(f"e{i}"),
        ]
    wide = g.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"n{i}").alias("n_null"),
            F.col(f"m{i}").alias("n_missing_code"),
            F.col(f"p{i}").alias("n_partial"),
            F.col(f"e{i}").alias("n_empty"),
        )
        for i, (name, *_rest) in enumerate(specs)
    ]
    return wide.select(F.inline(F.array(*rows)))


def _audit_sql() -> str:
    parts = []
    for n in ("BgnDate", "EndDate"):
        parts.append(
            f"SELECT '{n}' AS column_name, count(*) FILTER (WHERE {n} IS NULL) AS n_null, "
            f"count(*) FILTER (WHERE {n} = '-9999999') AS n_missing_code, "
            f"count(*) FILTER (WHERE {n} <> '-9999999' AND (substr({n}, 5, 2) = '99' OR substr({n}, 7, 2) = '99')) AS n_partial, "
            f"CAST(0 AS BIGINT) AS n_empty FROM g"
        )
    parts.append("SELECT 'CenLat', count(*) FILTER (WHERE CenLat IS NULL), 0, 0, 0 FROM g")
    for n in ELEVATIONS:
        parts.append(f"SELECT '{n}', count(*) FILTER (WHERE {n} IS NULL), count(*) FILTER (WHERE {n} = -999), 0, 0 FROM g")
    for n in SHAPES:
        parts.append(f"SELECT '{n}', count(*) FILTER (WHERE {n} IS NULL), count(*) FILTER (WHERE {n} = -9), 0, 0 FROM g")
    parts.append("SELECT 'Name', count(*) FILTER (WHERE Name IS NULL), 0, 0, count(*) FILTER (WHERE Name = '') FROM g")
    return "WITH g AS (SELECT DISTINCT * FROM glaciers)\n" + "\nUNION ALL\n".join(parts)


GLACIER_SENTINEL_AUDIT_SQL = _audit_sql()


def named_count(glaciers: DataFrame) -> DataFrame:
    """Named rows (repeats counted), with the smallest name and, for it, the smallest begin date."""
    sample = F.min(F.when(F.col("Name").isNotNull(), F.struct("Name", "BgnDate"))).alias("s")
    return glaciers.agg(F.count("Name").alias("n"), sample).select("n", F.col("s.Name").alias("Name"), F.col("s.BgnDate").alias("BgnDate"))


GLACIER_NAMED_COUNT_SQL = """
WITH m AS (SELECT min(Name) AS mn FROM glaciers)
SELECT (SELECT count(Name) FROM glaciers) AS n, (SELECT mn FROM m) AS Name,
       (SELECT min(BgnDate) FROM glaciers WHERE Name = (SELECT mn FROM m)) AS BgnDate
"""


def repeated_names(glaciers: DataFrame) -> DataFrame:
    """Non-empty names used by more than one row, most frequent first, with a sample begin date."""
    counted = (
        glaciers.where(F.length("Name") > 0)
        .groupBy("Name")
        .agg(F.count(F.lit(1)).alias("n"), F.min("BgnDate").alias("BgnDate"))
        .where(F.col("n") > 1)
    )
    return with_position(counted, [F.col("n").desc(), F.col("Name").asc()])


GLACIER_REPEATED_NAMES_SQL = """
SELECT Name, n, BgnDate, CAST(row_number() OVER (ORDER BY n DESC, Name) AS INT) AS position FROM (
  SELECT Name, count(*) AS n, min(BgnDate) AS BgnDate FROM glaciers WHERE length(Name) > 0
  GROUP BY 1 HAVING count(*) > 1)
"""


def elevation_bands(glaciers: DataFrame, width: int = 500) -> DataFrame:
    """Glacier count and area per region and band of median elevation."""
    g = distinct_glaciers(glaciers).where(F.col("Zmed") != MISSING_ELEVATION)
    band = (F.floor(F.col("Zmed") / F.lit(width)) * width).cast("int")
    return g.groupBy("O1Region", band.alias("band")).agg(
        F.count(F.lit(1)).alias("n_glaciers"), F.sum(F.col("Area").cast("double")).alias("total_area")
    )


GLACIER_ELEVATION_BANDS_SQL = """
SELECT O1Region, CAST(floor(Zmed / 500) * 500 AS INT) AS band, count(*) AS n_glaciers,
       sum(CAST(Area AS DOUBLE)) AS total_area
FROM (SELECT DISTINCT * FROM glaciers) WHERE Zmed <> -999 GROUP BY 1, 2
"""


def summary_by(glaciers: DataFrame, keys: list[Column]) -> DataFrame:
    """Plain means of area, elevations and slope per key; missing-value codes are averaged in as numbers."""
    return glaciers.groupBy(*keys).agg(*[F.avg(F.col(m).cast("double")).alias(m) for m in SUMMARY_MEASURES])


def id_year_summary(glaciers: DataFrame) -> DataFrame:
    return summary_by(glaciers, [F.col("GLIMSId"), survey_year(F.col("BgnDate")).alias("Year")])


GLACIER_ID_YEAR_SUMMARY_SQL = """
SELECT GLIMSId, substr(BgnDate, 1, 4) AS Year, avg(CAST(Area AS DOUBLE)) AS Area, avg(Zmin) AS Zmin,
       avg(Zmax) AS Zmax, avg(Zmed) AS Zmed, avg(CAST(Slope AS DOUBLE)) AS Slope
FROM glaciers GROUP BY 1, 2
"""

SUMMARY_SCHEMA = "{key} string, Year string, Area double, Zmin double, Zmax double, Zmed double, Slope double"


def point_keys(glaciers: DataFrame) -> DataFrame:
    """Distinct centre points with a text key and the number of glaciers there."""
    pts = glaciers.where(F.col("CenLat").isNotNull() & F.col("CenLon").isNotNull())
    return pts.groupBy("CenLat", "CenLon").agg(F.count_distinct("RGIId").alias("n_glaciers")).select(
        coordinate_key(F.col("CenLat"), F.col("CenLon")).alias("coord_key"),
        "CenLat",
        "CenLon",
        "n_glaciers",
    )


# ------------------------------------------------------- (spark, data_dir) entry points


def glacier_inventory_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_inventory_load(spark, tables.table_path(data_dir, "glaciers"), workspace.fresh_dir(spark, "glaciers"))


def glacier_preview_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview(tables.glaciers(spark, data_dir))


def glacier_sentinel_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentinel_audit(tables.glaciers(spark, data_dir))


def glacier_named_count_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return named_count(tables.glaciers(spark, data_dir))


def glacier_repeated_names_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_names(tables.glaciers(spark, data_dir))


def glacier_elevation_bands_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return elevation_bands(tables.glaciers(spark, data_dir))


def glacier_id_year_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise per GLIMS id and year, write one tab-separated file with header, and read it back."""
    target = workspace.fresh_dir(spark, "glacier-id-year")
    files.write_sorted_report(id_year_summary(tables.glaciers(spark, data_dir)), target, ["GLIMSId", "Year"])
    return files.read_delimited(spark, target, SUMMARY_SCHEMA.format(key="GLIMSId"), sep="\t")


def glacier_point_keys_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return point_keys(tables.glaciers(spark, data_dir))
