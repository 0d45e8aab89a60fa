"""Other views of the daily readings: precipitation per country and year, monthly
temperature normals per station, and the per-station element inventory that tells which
series a station can supply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tundra.functions.keys import country_code, year_text
from tundra.plans.temperature import country_names
from tundra.sources import tables


def country_year_precipitation(readings: DataFrame, countries: DataFrame) -> DataFrame:
    """Mean daily precipitation (mm) and share of wet days per country and year, unflagged PRCP rows pooled.

    Reduced per (code, year) with map-side partial aggregation before the country lookup.
    """
    prcp = readings.where(F.col("qflag").isNull() & (F.col("observation") == "PRCP"))
    by_code = prcp.groupBy(country_code().alias("code"), year_text().alias("year")).agg(
        F.sum("value").alias("s"), F.count("value").alias("n"), F.count(F.when(F.col("value") > 0, 1)).alias("wet")
    )
    merged = (
        by_code.join(country_names(countries), "code")
        .groupBy("country", "year")
        .agg(F.sum("s").alias("s"), F.sum("n").alias("n_days"), F.sum("wet").alias("wet"))
    )
    return merged.select(
        "country",
        "year",
        (F.col("s").cast("double") / (F.col("n_days") * 10.0)).alias("prcp_mean_mm"),
        (F.col("wet").cast("double") / F.col("n_days")).alias("wet_share"),
        "n_days",
    )


COUNTRY_YEAR_PRECIPITATION_SQL = """
SELECT trim(c.country) AS country, substr(r.date, 1, 4) AS year,
       CAST(sum(value) AS DOUBLE) / (10.0 * count(value)) AS prcp_mean_mm,
       CAST(count(*) FILTER (WHERE value > 0) AS DOUBLE) / count(value) AS wet_share,
       count(value) AS n_days
FROM readings r JOIN country_codes c ON c.code = substr(r.station, 1, 2)
WHERE r.qflag IS NULL AND r.observation = 'PRCP'
GROUP BY 1, 2
"""


def station_element_inventory(readings: DataFrame) -> DataFrame:
    """Per station and element: first and last year with a reading, row count and flagged share."""
    year = year_text().try_cast("int")
    return readings.groupBy("station", "observation").agg(
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
        F.count(F.lit(1)).alias("n_rows"),
        (F.count("qflag").cast("double") / F.count(F.lit(1))).alias("flagged_share"),
    )


STATION_ELEMENT_INVENTORY_SQL = """
SELECT station, observation, min(TRY_CAST(substr(date, 1, 4) AS INT)) AS first_year,
       max(TRY_CAST(substr(date, 1, 4) AS INT)) AS last_year, count(*) AS n_rows,
       CAST(count(qflag) AS DOUBLE) / count(*) AS flagged_share
FROM readings GROUP BY 1, 2
"""


def station_monthly_normals(readings: DataFrame) -> DataFrame:
    """Per station, element and calendar month: row count, mean and sample standard deviation of
    unflagged daily max and min temperature in degrees, over all years (the station's climate normals).
    """
    clean = readings.where(F.col("qflag").isNull() & F.col("observation").isin("TMAX", "TMIN"))
    return clean.groupBy("station", "observation", F.substring("date", 5, 2).alias("month")).agg(
        F.count("value").alias("n"),
        (F.sum("value").cast("double") / (F.count("value") * 10.0)).alias("mean_c"),
        F.stddev_samp(F.col("value") / 10.0).alias("sd_c"),
    )


STATION_MONTHLY_NORMALS_SQL = """
SELECT station, observation, substr(date, 5, 2) AS month, count(value) AS n,
       CAST(sum(value) AS DOUBLE) / (10.0 * count(value)) AS mean_c, stddev_samp(value / 10.0) AS sd_c
FROM readings WHERE qflag IS NULL AND observation IN ('TMAX', 'TMIN')
GROUP BY 1, 2, 3
"""


def station_monthly_normals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_monthly_normals(tables.readings(spark, data_dir))


def country_year_precipitation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_year_precipitation(tables.readings(spark, data_dir), tables.country_codes(spark, data_dir))


def station_element_inventory_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_element_inventory(tables.readings(spark, data_dir))
