"""Vehicles in use per country: the wide table reshaped to country-year rows.

The vehicles table is one row per country (a fixed-size dimension); every
reshape here is a projection with ``Expand``, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tundra import schemas
from tundra.operators.reshape import unpivot_years
from tundra.sources import tables

YEAR_COLUMNS = {y: f"Y{y}" for y in schemas.VEHICLE_YEARS}


def vehicles_long(vehicles: DataFrame) -> DataFrame:
    """One row per vehicles row and year 2005-2015; NULL counts, empty names and repeats stay."""
    return unpivot_years(vehicles, [F.col("COUNTRY").alias("country")], YEAR_COLUMNS, "cars_in_use")


VEHICLES_LONG_SQL = """
SELECT COUNTRY AS country, CAST(substr(y, 2) AS INT) AS year, cars_in_use
FROM vehicles UNPIVOT INCLUDE NULLS (cars_in_use FOR y IN
  (Y2005, Y2006, Y2007, Y2008, Y2009, Y2010, Y2011, Y2012, Y2013, Y2014, Y2015))
"""


def cars_table(vehicles: DataFrame, count_name: str = "cars") -> DataFrame:
    """Distinct (country, year, count) triples of rows whose COUNTRY is neither NULL nor empty."""
    named = vehicles.where(F.length("COUNTRY") > 0)
    return unpivot_years(named, [F.col("COUNTRY").alias("country")], YEAR_COLUMNS, count_name).distinct()


CARS_TABLE_SQL = """
SELECT DISTINCT COUNTRY AS country, CAST(substr(y, 2) AS INT) AS year, cars
FROM (SELECT * FROM vehicles WHERE length(COUNTRY) > 0) UNPIVOT INCLUDE NULLS (cars FOR y IN
  (Y2005, Y2006, Y2007, Y2008, Y2009, Y2010, Y2011, Y2012, Y2013, Y2014, Y2015))
"""


def panel_vehicles(vehicles: DataFrame) -> DataFrame:
    """Vehicle counts keyed for the panel: distinct rows, trimmed name, one row per year."""
    return unpivot_years(
        vehicles.distinct(), [F.trim("COUNTRY").alias("vcountry")], YEAR_COLUMNS, "cars_in_use", "vyear"
    )


def vehicle_growth(vehicles: DataFrame) -> DataFrame:
    """Year-on-year change in vehicles per country row (2006-2015), repeated rows once."""
    rows = vehicles.where(F.length(F.trim("COUNTRY")) > 0).distinct()
    pairs = [
        F.struct(
            F.lit(y).alias("year"), F.col(f"Y{y}").alias("cars"), F.col(f"Y{y - 1}").alias("prev")
        )
        for y in schemas.VEHICLE_YEARS[1:]
    ]
    long = rows.select(F.trim("COUNTRY").alias("country"), F.inline(F.array(*pairs)))
    change = F.col("cars").cast("long") - F.col("prev").cast("long")
    pct = F.when(F.col("prev") != 0, F.lit(100.0) * change / F.col("prev").cast("double"))
    return long.select("country", "year", "cars", change.alias("change"), pct.alias("pct_change"))


VEHICLE_GROWTH_SQL = """
WITH v AS (SELECT DISTINCT * FROM vehicles WHERE length(trim(COUNTRY)) > 0),
l AS (
  SELECT trim(COUNTRY) AS country, y.year, y.cars, y.prev FROM v,
  LATERAL (VALUES (2006, Y2006, Y2005), (2007, Y2007, Y2006), (2008, Y2008, Y2007), (2009, Y2009, Y2008),
                  (2010, Y2010, Y2009), (2011, Y2011, Y2010), (2012, Y2012, Y2011), (2013, Y2013, Y2012),
                  (2014, Y2014, Y2013), (2015, Y2015, Y2014)) AS y(year, cars, prev))
SELECT country, year, cars, CAST(cars AS BIGINT) - CAST(prev AS BIGINT) AS change,
       CASE WHEN prev <> 0 THEN 100.0 * (CAST(cars AS BIGINT) - CAST(prev AS BIGINT)) / CAST(prev AS DOUBLE) END
         AS pct_change
FROM l
"""


def vehicles_long_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return vehicles_long(tables.vehicles(spark, data_dir))


def vehicle_growth_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return vehicle_growth(tables.vehicles(spark, data_dir))
