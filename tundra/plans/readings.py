"""Quality work on the raw readings: repeats, re-sent versions, validation, outliers, gaps, lateness, layout.

Readings are the fact table (millions of rows per unit of scale, one station
holding a large share). Every operator here either works per row (no
shuffle), or shuffles on a fine key after map-side reduction, or joins the
rows to a small per-group statistic; none gathers a station's rows into one
task except where the group is bounded by the calendar (daily gaps).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tundra import schemas, workspace
from tundra.functions.dates import (
    calendar_date,
    day_start_micros,
    next_month_start,
    whole_days_since,
)
from tundra.functions.keys import country_code, year_text
from tundra.plans.temperature import clean_temperatures
from tundra.sinks import files
from tundra.sources import tables

COLUMNS = schemas.READINGS_COLUMNS

# Plausible value ranges per element, in the element's stored unit.
VALUE_RANGES = {
    ("TMAX", "TMIN", "TAVG", "TOBS"): (-900, 600),  # tenths of a degree Celsius
    ("PRCP", "SNOW", "SNWD"): (0, 20000),  # tenths of mm, mm, mm
}

# Days after a month's end during which its readings still count.
GRACE_DAYS = 30


def distinct_readings(readings: DataFrame) -> DataFrame:
    """One row per distinct combination of the nine columns (NULLs equal)."""
    return readings.distinct()


READINGS_DISTINCT_SQL = "SELECT DISTINCT * FROM readings"


def latest_versions(readings: DataFrame) -> DataFrame:
    """Most recently received version of each (station, date, observation).

    Ties on ``received_at`` go to the greatest value, then to the smallest
    flags (NULL lowest). ``row_number() = 1`` lets Spark keep only the top row
    per key on the map side before the shuffle.
    """
    w = Window.partitionBy("station", "date", "observation").orderBy(
        F.col("received_at").desc(),
        F.col("value").desc(),
        F.col("mflag").asc_nulls_first(),
        F.col("qflag").asc_nulls_first(),
        F.col("sflag").asc_nulls_first(),
        F.col("obstime").asc_nulls_first(),
    )
    return readings.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


READINGS_LATEST_VERSION_SQL = """
SELECT station, date, observation, value, mflag, qflag, sflag, obstime, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY station, date, observation
    ORDER BY received_at DESC, value DESC, mflag ASC NULLS FIRST, qflag ASC NULLS FIRST,
             sflag ASC NULLS FIRST, obstime ASC NULLS FIRST) AS rn
  FROM readings) WHERE rn = 1
"""


def validation_reason(known_code) -> F.Column:
    """First rule a reading breaks, or NULL: bad_date, unknown_country, flagged, out_of_range."""
    out_of_range = F.lit(False)
    for elements, (lo, hi) in VALUE_RANGES.items():
        out_of_range = out_of_range | (F.col("observation").isin(*elements) & ~F.col("value").between(lo, hi))
    return (
        F.when(calendar_date(F.col("date")).isNull(), "bad_date")
        .when(known_code.isNull(), "unknown_country")
        .when(F.col("qflag").isNotNull(), "flagged")
        .when(out_of_range, "out_of_range")
    )


def classify_readings(readings: DataFrame, countries: DataFrame) -> DataFrame:
    """Readings with ``reason`` (NULL for a valid row). The code lookup is a small dimension join."""
    codes = countries.select(F.col("code").alias("_code")).distinct()
    joined = readings.join(codes, country_code() == codes["_code"], "left")
    return joined.select(*COLUMNS, validation_reason(F.col("_code")).alias("reason"))


READINGS_VALIDATION_SQL = """
SELECT * FROM (
  SELECT r.*,
    CASE WHEN NOT regexp_matches(r.date, '^[0-9]{8}$') OR try_strptime(r.date, '%Y%m%d') IS NULL THEN 'bad_date'
         WHEN c.code IS NULL THEN 'unknown_country'
         WHEN r.qflag IS NOT NULL THEN 'flagged'
         WHEN r.observation IN ('TMAX', 'TMIN', 'TAVG', 'TOBS') AND (r.value < -900 OR r.value > 600) THEN 'out_of_range'
         WHEN r.observation IN ('PRCP', 'SNOW', 'SNWD') AND (r.value < 0 OR r.value > 20000) THEN 'out_of_range'
    END AS reason
  FROM readings r LEFT JOIN (SELECT DISTINCT code FROM country_codes) c ON c.code = substr(r.station, 1, 2))
WHERE reason IS NOT NULL
"""


def run_readings_validation(spark: SparkSession, readings: DataFrame, countries: DataFrame, target: str) -> DataFrame:
    """Split readings in one pass: valid rows to ``target/status=clean``, quarantined rows with reason to
    ``target/status=quarantine``; each folder reads as its own table.

    Valid plus quarantined rows are exactly the input. Returns the quarantine table.
    """
    classified = classify_readings(readings, countries).withColumn(
        "status", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    )
    files.write_parquet(classified, target, partition_by=["status"])
    return read_status(spark, target, "quarantine")


def read_status(spark: SparkSession, target: str, status: str) -> DataFrame:
    """Readings with ``reason`` written under ``status``; none if no reading had it."""
    schema = T.StructType([*schemas.READINGS.fields, T.StructField("reason", T.StringType()), T.StructField("status", T.StringType())])
    return spark.read.schema(schema).parquet(target).where(F.col("status") == status).drop("status")


def read_clean(spark: SparkSession, target: str) -> DataFrame:
    """The valid rows written by ``run_readings_validation``."""
    return read_status(spark, target, "clean").drop("reason")


def suspect_readings(readings: DataFrame, min_rows: int = 10, threshold: float = 4.0) -> DataFrame:
    """Clean temperatures more than ``threshold`` standard deviations from their station-element-month mean.

    Statistics are aggregated per (station, element, calendar month), then
    joined back to the rows: one small row per group, so the join never
    gathers a station's rows in one task (adaptive execution splits a hot key).
    """
    rows = clean_temperatures(readings).select(
        "station", "date", "observation", "value", F.substring("date", 5, 2).alias("cal_month")
    )
    keys = ["station", "observation", "cal_month"]
    stats = (
        rows.groupBy(*keys)
        .agg(
            F.count("value").alias("n"),
            F.sum("value").alias("s"),
            F.stddev_samp(F.col("value") / 10.0).alias("sd"),
        )
        .where((F.col("n") >= min_rows) & (F.col("sd") > 0))
        .select(*keys, (F.col("s").cast("double") / (F.col("n") * 10.0)).alias("mean"), "sd")
    )
    v = F.col("value") / 10.0
    return (
        rows.join(stats, keys)
        .where(F.abs(v - F.col("mean")) > F.lit(threshold) * F.col("sd"))
        .select("station", "date", "observation", v.alias("value"), "mean", "sd", ((v - F.col("mean")) / F.col("sd")).alias("zscore"))
    )


SUSPECT_READINGS_SQL = """
WITH r AS (SELECT station, date, observation, value, substr(date, 5, 2) AS m FROM readings
           WHERE qflag IS NULL AND observation IN ('TMAX', 'TMIN')),
s AS (SELECT station, observation, m, CAST(sum(value) AS DOUBLE) / (10.0 * count(*)) AS mean,
             stddev_samp(value / 10.0) AS sd
      FROM r GROUP BY 1, 2, 3 HAVING count(*) >= 10)
SELECT r.station, r.date, r.observation, r.value / 10.0 AS value, s.mean, s.sd,
       (r.value / 10.0 - s.mean) / s.sd AS zscore
FROM r JOIN s USING (station, observation, m)
WHERE s.sd > 0 AND abs(r.value / 10.0 - s.mean) > 4 * s.sd
"""


def station_daily_gaps(readings: DataFrame) -> DataFrame:
    """Longest run of missing days in each station's unflagged daily-maximum record.

    Dates are deduplicated per station first, so a window partition holds at
    most one row per calendar day of the record, whatever the station's size.
    """
    days = (
        readings.where(F.col("qflag").isNull() & (F.col("observation") == "TMAX"))
        .select("station", calendar_date(F.col("date")).alias("day"))
        .where(F.col("day").isNotNull())
        .distinct()
    )
    w = Window.partitionBy("station").orderBy("day")
    gaps = days.withColumn("gap", F.datediff("day", F.lag("day").over(w)) - 1)
    return gaps.groupBy("station").agg(
        F.count("day").alias("n_days"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("longest_gap"),
    )


STATION_DAILY_GAPS_SQL = """
WITH d AS (SELECT DISTINCT station, CAST(try_strptime(date, '%Y%m%d') AS DATE) AS day FROM readings
           WHERE qflag IS NULL AND observation = 'TMAX' AND regexp_matches(date, '^[0-9]{8}$')
             AND try_strptime(date, '%Y%m%d') IS NOT NULL),
g AS (SELECT station, day, datediff('day', lag(day) OVER (PARTITION BY station ORDER BY day), day) - 1 AS gap FROM d)
SELECT station, count(*) AS n_days, min(day) AS first_date, max(day) AS last_date,
       CAST(coalesce(max(gap), 0) AS INT) AS longest_gap
FROM g GROUP BY 1
"""


def late_readings(readings: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Rows received at or after 00:00 UTC of day ``grace_days + 1`` after their month's end, with days late."""
    next_month = next_month_start(F.col("date"))
    deadline = day_start_micros(F.date_add(next_month, grace_days))
    return readings.where(F.unix_micros("received_at") >= deadline).select(
        *COLUMNS, whole_days_since(F.col("received_at"), next_month).alias("days_late")
    )


READINGS_LATE_QUARANTINE_SQL = """
WITH r AS (SELECT *, CAST(try_strptime(substr(date, 1, 6) || '01', '%Y%m%d') + INTERVAL 1 MONTH AS DATE) AS nm
           FROM readings)
SELECT station, date, observation, value, mflag, qflag, sflag, obstime, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(CAST(nm AS TIMESTAMP))) / 86400000000) AS INT) AS days_late
FROM r WHERE epoch_us(received_at) >= epoch_us(CAST(nm + 30 AS TIMESTAMP))
"""


def write_by_year(readings: DataFrame, target: str, mode: str = "errorifexists") -> None:
    """Write readings as Parquet partitioned by year; with ``mode="overwrite"`` only the years
    present in ``readings`` are replaced, the other years of ``target`` stay.

    Range partitioning on (year, station, date) gives each task a contiguous
    slice, so each writes few files of one or two years, and a hot station is
    split across tasks by date. The input split is the last range key, so even
    a large group of identical rows spreads over tasks (a retried task keeps
    its split). Rows are stored sorted by station and date, which tightens
    Parquet statistics for station and date filters.
    """
    out = readings.withColumn("year", year_text().try_cast("int")).withColumn("_split", F.spark_partition_id())
    (
        out.repartitionByRange("year", "station", "date", "_split")
        .sortWithinPartitions("year", "station", "date")
        .drop("_split")
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year")
        .parquet(target)
    )


READINGS_BY_YEAR_LAYOUT_SQL = """
SELECT CAST(substr(date, 1, 4) AS INT) AS year, count(*) AS n FROM readings GROUP BY 1
"""


# ------------------------------------------------------- (spark, data_dir) entry points


def readings_distinct_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_readings(tables.readings(spark, data_dir))


def readings_latest_version_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_versions(tables.readings(spark, data_dir))


def readings_validation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_readings_validation(
        spark,
        tables.readings(spark, data_dir),
        tables.country_codes(spark, data_dir),
        workspace.fresh_dir(spark, "readings-validation"),
    )


def suspect_readings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return suspect_readings(tables.readings(spark, data_dir))


def station_daily_gaps_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_daily_gaps(tables.readings(spark, data_dir))


def readings_late_quarantine_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the late rows to a quarantine table and return it."""
    target = workspace.fresh_dir(spark, "late-quarantine")
    files.write_parquet(late_readings(tables.readings(spark, data_dir)), target)
    return spark.read.parquet(target)


def readings_by_year_layout_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite readings by year into a new folder, then count the rows stored under each year."""
    target = workspace.fresh_dir(spark, "readings-by-year")
    write_by_year(tables.readings(spark, data_dir), target, mode="overwrite")
    return spark.read.parquet(target).groupBy(F.col("year").cast("int").alias("year")).agg(F.count(F.lit(1)).alias("n"))
