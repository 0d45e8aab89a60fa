"""Repeated glacier surveys: latest record, area change, name histories and survey counts.

Survey counts per glacier are very skewed, so every per-glacier result is a
grouped aggregate (``max`` of a struct, sums and counts) that Spark combines
map-side before the shuffle; no plan sorts one glacier's surveys in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tundra import schemas
from tundra.operators.ordering import with_position
from tundra.sources import tables

GLIMS_COLUMNS = [f.name for f in schemas.GLIMS.fields]

# Glacier whose area history the name-history query reports.
HISTORY_NAME = "Halvik"


def latest_survey(glims: DataFrame) -> DataFrame:
    """Per glacier the record with the greatest survey date (NULL lowest), then the greatest analysis id."""
    best = F.max(
        F.struct(
            F.col("src_date").isNotNull().alias("_dated"),
            F.col("src_date").alias("_date"),
            F.col("anlys_id").alias("_id"),
            F.struct(*GLIMS_COLUMNS).alias("row"),
        )
    )
    return glims.groupBy("glac_id").agg(best.alias("b")).select("b.row.*")


GLIMS_LATEST_SURVEY_SQL = """
SELECT anlys_id, glac_id, glac_name, area, src_date, cen_lon, cen_lat FROM (
  SELECT *, row_number() OVER (PARTITION BY glac_id ORDER BY src_date DESC NULLS LAST, anlys_id DESC) AS rn FROM glims)
WHERE rn = 1
"""


def area_change(glims: DataFrame) -> DataFrame:
    """Per glacier: first and latest survey dates, mean area on each, their difference and the date count."""
    dated = glims.where(F.col("src_date").isNotNull()).select(
        "glac_id", F.try_to_date(F.substring("src_date", 1, 10), "yyyy-MM-dd").alias("d"), "area"
    ).where(F.col("d").isNotNull())
    per_date = dated.groupBy("glac_id", "d").agg(F.avg("area").alias("a"))
    return (
        per_date.groupBy("glac_id")
        .agg(
            F.min("d").alias("first_date"),
            F.max("d").alias("last_date"),
            F.min_by("a", "d").alias("first_area"),
            F.max_by("a", "d").alias("last_area"),
            F.count(F.lit(1)).alias("n_dates"),
        )
        .select(
            "glac_id", "first_date", "last_date", "first_area", "last_area",
            (F.col("last_area") - F.col("first_area")).alias("area_change"), "n_dates",
        )
    )


GLIMS_AREA_CHANGE_SQL = """
WITH d AS (SELECT glac_id, CAST(try_strptime(substr(src_date, 1, 10), '%Y-%m-%d') AS DATE) AS d, area
           FROM glims WHERE src_date IS NOT NULL),
p AS (SELECT glac_id, d, avg(area) AS a FROM d WHERE d IS NOT NULL GROUP BY 1, 2)
SELECT glac_id, min(d) AS first_date, max(d) AS last_date, arg_min(a, d) AS first_area, arg_max(a, d) AS last_area,
       arg_max(a, d) - arg_min(a, d) AS area_change, count(*) AS n_dates
FROM p GROUP BY 1
"""


def name_history(glims: DataFrame, name: str = HISTORY_NAME) -> DataFrame:
    """One area (the smallest) per survey date of the glacier with exactly this name."""
    return (
        glims.where(F.col("glac_name") == name)
        .groupBy("glac_name", "src_date")
        .agg(F.min("area").alias("area"))
    )


GLIMS_NAME_HISTORY_SQL = f"""
SELECT glac_name, src_date, min(area) AS area FROM glims WHERE glac_name = '{HISTORY_NAME}' GROUP BY 1, 2
"""


def repeated_names(glims: DataFrame) -> DataFrame:
    """Non-empty names of more than one record: count, earliest date, position by count then name."""
    counted = (
        glims.where(F.length("glac_name") > 0)
        .groupBy("glac_name")
        .agg(F.count(F.lit(1)).alias("n"), F.min("src_date").alias("src_date"))
        .where(F.col("n") > 1)
    )
    return with_position(counted, [F.col("n").desc(), F.col("glac_name").asc()])


GLIMS_REPEATED_NAMES_SQL = """
SELECT glac_name, n, src_date, CAST(row_number() OVER (ORDER BY n DESC, glac_name) AS INT) AS position FROM (
  SELECT glac_name, count(*) AS n, min(src_date) AS src_date FROM glims WHERE length(glac_name) > 0
  GROUP BY 1 HAVING count(*) > 1)
"""


def rows_of_repeated_names(df: DataFrame, name: str = "glac_name") -> DataFrame:
    """Rows whose non-empty name occurs in more than one row (a semi-join against the repeated names)."""
    named = df.where(F.length(name) > 0)
    repeated = named.groupBy(name).count().where(F.col("count") > 1).select(name)
    return named.join(repeated, name, "left_semi")


def survey_counts(glims: DataFrame) -> DataFrame:
    """For names of more than one record: distinct survey dates (NULL counts as one), most surveyed first."""
    per_date = glims.where(F.length("glac_name") > 0).groupBy("glac_name", "src_date").agg(F.count(F.lit(1)).alias("c"))
    counted = (
        per_date.groupBy("glac_name")
        .agg(F.sum("c").alias("rows"), F.count(F.lit(1)).alias("num"))
        .where(F.col("rows") > 1)
        .select("glac_name", "num")
    )
    return with_position(counted, [F.col("num").desc(), F.col("glac_name").asc()])


GLIMS_SURVEY_COUNTS_SQL = """
SELECT glac_name, num, CAST(row_number() OVER (ORDER BY num DESC, glac_name) AS INT) AS position FROM (
  SELECT glac_name, count(DISTINCT coalesce(src_date, '<null>')) AS num FROM glims
  WHERE length(glac_name) > 0 GROUP BY 1 HAVING count(*) > 1)
"""


# ------------------------------------------------------- (spark, data_dir) entry points


def glims_latest_survey_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_survey(tables.glims(spark, data_dir))


def glims_area_change_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_change(tables.glims(spark, data_dir))


def glims_name_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_history(tables.glims(spark, data_dir))


def glims_repeated_names_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_names(tables.glims(spark, data_dir))


def glims_survey_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_counts(tables.glims(spark, data_dir))
