"""Whether a station measures the same thing over time and the same as its surroundings.

A moved station or a new instrument shifts a series although every reading
passes the station's own checks. ``station_shifts`` finds the year of the largest
shift in a station's yearly means. ``neighbour_check`` sets each daily value beside
those of the stations around it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tundra.functions.units import tenths_mean
from tundra.operators.spatial import means_within
from tundra.plans.geo import STATION_POSITIONS_SQL, haversine_sql
from tundra.plans.temperature import STATION_ANNUAL_TEMPERATURE_SQL, clean_temperatures, station_annual_temperature
from tundra.sources import fixed_width, tables

NEIGHBOUR_KM = 100.0
SUSPECT_DEGREES = 10.0

# Differences up to this size come from rounding.
SAME = 1e-9


def station_shifts(annual: DataFrame) -> DataFrame:
    """The most marked shift of level in each series of yearly means (station, year, observation, mean_c).

    For every split of a series into earlier and later years, running sums give
    the statistic k * (mean of the k earlier)^2 + (n - k) * (mean of the later)^2
    over standardised means. ``shift_year`` is the first year after the split with
    the largest one, the earliest split if several are equal. Series of fewer than
    three years and constant ones have no row.
    """
    series = ["station", "observation"]
    whole = Window.partitionBy(*series)
    before = whole.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    m = F.col("mean_c")
    splits = (
        annual.where(F.col("year").isNotNull())
        .select(
            *series,
            "year",
            F.count(m).over(whole).alias("n"),
            F.avg(m).over(whole).alias("level"),
            F.stddev_samp(m).over(whole).alias("spread"),
            (F.max(m).over(whole) - F.min(m).over(whole)).alias("range"),
            F.count(m).over(before).alias("k"),
            F.avg(m).over(before).alias("earlier"),
        )
        .where((F.col("n") >= 3) & (F.col("range") > SAME) & (F.col("k") > 0))
    )
    k, rest = F.col("k"), F.col("n") - F.col("k")
    later = (F.col("level") * F.col("n") - F.col("earlier") * k) / rest
    rated = splits.select(
        *series, "year", "n", (later - F.col("earlier")).alias("shift"),
        (k * F.pow((F.col("earlier") - F.col("level")) / F.col("spread"), 2)
         + rest * F.pow((later - F.col("level")) / F.col("spread"), 2)).alias("t"),
    )
    largest = rated.withColumn("statistic", F.max("t").over(whole)).where(F.col("t") >= F.col("statistic") - SAME)
    return largest.groupBy(*series).agg(
        F.first("n").alias("n_years"), F.first("statistic").alias("statistic"),
        F.min(F.struct(F.col("year").alias("shift_year"), "shift")).alias("first"),
    ).select(*series, "n_years", "statistic", "first.*")


STATION_SHIFT_DETECTION_SQL = f"""
WITH a AS (SELECT station, observation, year, mean_c AS m FROM ({STATION_ANNUAL_TEMPERATURE_SQL})),
s AS (SELECT station, observation, count(*) AS n, avg(m) AS mu, stddev_samp(m) AS sd FROM a
      GROUP BY 1, 2 HAVING count(*) >= 3 AND max(m) - min(m) > 1e-9),
t AS (SELECT x.station, x.observation, x.year, s.n,
             count(*) FILTER (WHERE y.year < x.year) * pow(avg((y.m - mu) / sd) FILTER (WHERE y.year < x.year), 2)
             + count(*) FILTER (WHERE y.year >= x.year) * pow(avg((y.m - mu) / sd) FILTER (WHERE y.year >= x.year), 2) AS t,
             avg(y.m) FILTER (WHERE y.year >= x.year) - avg(y.m) FILTER (WHERE y.year < x.year) AS shift
      FROM a x JOIN a y USING (station, observation) JOIN s USING (station, observation) GROUP BY 1, 2, 3, 4),
b AS (SELECT station, observation, max(t) AS statistic FROM t GROUP BY 1, 2)
SELECT station, observation, n AS n_years, statistic, year AS shift_year, shift FROM t JOIN b USING (station, observation)
WHERE t >= statistic - 1e-9 QUALIFY row_number() OVER (PARTITION BY station, observation ORDER BY year) = 1
"""


def daily_values(readings: DataFrame) -> DataFrame:
    """(station, date, observation, value): the mean of each station's usable temperatures of a day, in degrees."""
    days = clean_temperatures(readings).groupBy("station", "date", "observation")
    return days.agg(tenths_mean(F.sum("value"), F.count("value")).alias("value"))


def station_neighbours(daily: DataFrame, lines: DataFrame, km: float = NEIGHBOUR_KM) -> DataFrame:
    """``daily`` (station, date, observation, value) plus ``n_neighbours`` and ``neighbour_mean``, of the stations nearby that day.

    Stations are neighbours if some of their listed positions are within ``km``. Values without any are left out.
    """
    positions = fixed_width.station_positions(lines).withColumnRenamed("station_id", "station")
    near = means_within(daily, positions, km, "station", "value", ["date", "observation"])
    return near.withColumnsRenamed({"n_near": "n_neighbours", "mean_near": "neighbour_mean"})


def neighbour_check(readings: DataFrame, lines: DataFrame, degrees: float = SUSPECT_DEGREES) -> DataFrame:
    """Each station's daily value beside the mean of its neighbours' values for the same date and element.

    Readings are reduced to one value per station, date and element first. Only
    stations that report on the same day are compared, so silent ones cost nothing.
    """
    days = clean_temperatures(readings).groupBy("station", "date", "observation")
    daily = days.agg(tenths_mean(F.sum("value"), F.count("value")).alias("value")).where("value is not null")
    suspect = F.abs(F.col("value") - F.col("neighbour_mean")) > degrees + SAME
    columns = ["station", "date", "observation", "value", "n_neighbours", "neighbour_mean"]
    return station_neighbours(daily, lines).select(*columns, suspect.alias("suspect"))


NEIGHBOUR_TEMPERATURE_CHECK_SQL = f"""
WITH p AS ({STATION_POSITIONS_SQL}),
g AS (SELECT DISTINCT a.station_id AS station, b.station_id AS neighbour FROM p a JOIN p b ON a.station_id <> b.station_id
      WHERE {haversine_sql('a.lat', 'a.lon', 'b.lat', 'b.lon')} <= 100),
d AS (SELECT station, date, observation, CAST(sum(value) AS DOUBLE) / (10.0 * count(value)) AS value
      FROM readings WHERE qflag IS NULL AND observation IN ('TMAX', 'TMIN') GROUP BY 1, 2, 3)
SELECT d.station, d.date, d.observation, d.value, count(*) AS n_neighbours, avg(o.value) AS neighbour_mean,
       abs(d.value - avg(o.value)) > 10 + 1e-9 AS suspect
FROM d JOIN g ON g.station = d.station
JOIN d o ON o.station = g.neighbour AND o.date = d.date AND o.observation = d.observation
GROUP BY 1, 2, 3, 4
"""


# ------------------------------------------------------- (spark, data_dir) entry points


def station_shift_detection_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_shifts(station_annual_temperature(tables.readings(spark, data_dir)))


def neighbour_temperature_check_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbour_check(tables.readings(spark, data_dir), tables.station_lines(spark, data_dir))
