"""A global temperature anomaly that weighs the measured area, not the number of stations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tundra.functions.keys import month_text
from tundra.functions.units import tenths_mean
from tundra.plans.temperature import clean_temperatures
from tundra.sources import fixed_width, tables

CELL_DEGREES = 5
BASE_YEARS = (2005, 2014)
LEAST_BASE_YEARS = 5


def grid_row(lat: Column, size: int = CELL_DEGREES) -> Column:
    """Row of the cell, counted from the south pole; the north pole belongs to the top row."""
    return F.least(F.floor((lat + 90) / size), F.lit(180 // size - 1)).cast("int")


def grid_column(lon: Column, size: int = CELL_DEGREES) -> Column:
    """Column of the cell, counted from the date line eastwards; 180 degrees is the same meridian as -180."""
    return (F.floor((lon + 180) / size) % (360 // size)).cast("int")


def station_cells(lines: DataFrame) -> DataFrame:
    """(station, row, col) of every station with a usable position; of several lines the first in binary order counts."""
    _, lat_field, lon_field = fixed_width.STATION_LAYOUT[:3]
    line = F.col("line")
    lat, lon = fixed_width.coordinate(line, lat_field, 90.0), fixed_width.coordinate(line, lon_field, 180.0)
    station = F.trim(fixed_width.cut(line, fixed_width.STATION_LAYOUT[0])).alias("station")
    first = lines.where(lat.isNotNull() & lon.isNotNull()).groupBy(station).agg(F.min("line").alias("line"))
    return first.select("station", grid_row(lat).alias("row"), grid_column(lon).alias("col"))


def gridded_anomaly(readings: DataFrame, lines: DataFrame) -> DataFrame:
    """Per month the mean anomaly of all grid cells, each weighted by the cosine of its centre latitude.

    An anomaly is a station's monthly mean minus its normal, the mean of that
    calendar month over the base years; stations with too few of these years have
    none. Months, stations and cells are summed up in this order, so each step
    works on the few rows that the one before leaves.
    """
    monthly = (
        clean_temperatures(readings)
        .groupBy("station", "observation", month_text().alias("month"))
        .agg(tenths_mean(F.sum("value"), F.count("value")).alias("m"))
    )
    calendar = Window.partitionBy("station", "observation", F.substring("month", 5, 2))
    in_base = F.when(F.substring("month", 1, 4).try_cast("int").between(*BASE_YEARS), F.col("m"))
    normal = F.when(F.count(in_base).over(calendar) >= LEAST_BASE_YEARS, F.avg(in_base).over(calendar))
    anomalies = monthly.withColumn("anomaly", F.col("m") - normal).where(F.col("anomaly").isNotNull())
    by_station = anomalies.groupBy("station", "month").agg(F.sum("anomaly").alias("total"), F.count(F.lit(1)).alias("n"))
    cells = by_station.join(station_cells(lines), "station").groupBy("month", "row", "col").agg(
        (F.sum("total") / F.sum("n")).alias("value"), F.count(F.lit(1)).alias("stations")
    )
    weight = F.cos(F.radians((F.col("row") + 0.5) * CELL_DEGREES - 90))
    return cells.groupBy("month").agg(
        (F.sum(F.col("value") * weight) / F.sum(weight)).alias("anomaly"),
        F.count(F.lit(1)).alias("n_cells"),
        F.sum("stations").alias("n_stations"),
    )


GRIDDED_TEMPERATURE_ANOMALY_SQL = """
WITH s AS (SELECT station, min(line) AS line FROM (
        SELECT trim(substr(line, 1, 11)) AS station, line, TRY_CAST(trim(substr(line, 13, 8)) AS DOUBLE) AS lat,
               TRY_CAST(trim(substr(line, 22, 9)) AS DOUBLE) AS lon FROM station_lines)
      WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 GROUP BY 1),
c AS (SELECT station, least(floor((CAST(trim(substr(line, 13, 8)) AS DOUBLE) + 90) / 5), 35) AS row,
             floor((CAST(trim(substr(line, 22, 9)) AS DOUBLE) + 180) / 5) % 72 AS col FROM s),
m AS (SELECT station, observation, substr(date, 1, 6) AS month, avg(value / 10.0) AS m FROM readings
      WHERE qflag IS NULL AND observation IN ('TMAX', 'TMIN') GROUP BY 1, 2, 3),
n AS (SELECT station, observation, substr(month, 5, 2) AS cal, avg(m) AS normal FROM m
      WHERE CAST(substr(month, 1, 4) AS INT) BETWEEN 2005 AND 2014 GROUP BY 1, 2, 3 HAVING count(*) >= 5),
v AS (SELECT month, row, col, avg(m - normal) AS value, count(DISTINCT m.station) AS stations
      FROM m JOIN n ON n.station = m.station AND n.observation = m.observation AND n.cal = substr(month, 5, 2)
      JOIN c ON c.station = m.station GROUP BY 1, 2, 3)
SELECT month, sum(value * cos(radians(row * 5 - 87.5))) / sum(cos(radians(row * 5 - 87.5))) AS anomaly,
       count(*) AS n_cells, sum(stations) AS n_stations FROM v GROUP BY 1
"""


def gridded_temperature_anomaly_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return gridded_anomaly(tables.readings(spark, data_dir), tables.station_lines(spark, data_dir))
