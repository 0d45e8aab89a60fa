"""How published temperatures change as late and corrected readings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tundra import workspace
from tundra.functions.dates import utc_year
from tundra.functions.keys import country_code, year_text
from tundra.functions.units import tenths_mean
from tundra.plans.temperature import TEMPERATURE_ELEMENTS, country_names
from tundra.sources import tables


def temperature_vintages(readings: DataFrame, countries: DataFrame) -> DataFrame:
    """Each country-year's mean temperatures as known at every year-end from its first arrival on.

    One scan reduces the readings to sums per country code, year and arrival year;
    running totals over the arrival years then give every state. The last one is
    the latest arrival year of all readings, so years without arrivals repeat the
    state before them.
    """
    clean = F.col("qflag").isNull() & F.col("observation").isin(*TEMPERATURE_ELEMENTS)
    sums = []
    for e in TEMPERATURE_ELEMENTS:
        value = F.when(F.col("qflag").isNull() & (F.col("observation") == e), F.col("value"))
        sums += [F.sum(value).alias(f"{e.lower()}_sum"), F.count(value).alias(f"{e.lower()}_n")]
    arrivals = workspace.materialize(
        readings.groupBy(country_code().alias("code"), year_text().alias("year"), utc_year(F.col("received_at")).alias("vintage"))
        .agg(F.count(F.when(clean, 1)).alias("n_new"), *sums),
        "arrivals",
    )
    measures = ["n_new"] + [f"{e.lower()}_{part}" for e in TEMPERATURE_ELEMENTS for part in ("sum", "n")]
    known = (
        arrivals.where(F.col("n_new") > 0)
        .join(country_names(countries), "code")
        .groupBy("country", F.col("year").try_cast("int").alias("year"), "vintage")
        .agg(*[F.sum(c).alias(c) for c in measures])
    )
    last = F.lit(arrivals.agg(F.max("vintage")).first()[0]).cast("int")
    states = known.groupBy("country", "year").agg(F.min("vintage").alias("first")).select(
        "country", "year", F.explode(F.sequence("first", last)).alias("vintage")
    )
    so_far = Window.partitionBy("country", "year").orderBy("vintage").rowsBetween(Window.unboundedPreceding, 0)
    means = [
        tenths_mean(F.sum(f"{e.lower()}_sum").over(so_far), F.sum(F.coalesce(f"{e.lower()}_n", F.lit(0))).over(so_far)).alias(f"{e.lower()}_avg")
        for e in TEMPERATURE_ELEMENTS
    ]
    return states.join(known, ["country", "year", "vintage"], "left").select(
        "country", "year", "vintage", F.coalesce("n_new", F.lit(0)).cast("long").alias("n_new"), *means
    )


TEMPERATURE_VINTAGES_SQL = """
WITH r AS (SELECT trim(c.country) AS country, CAST(substr(date, 1, 4) AS INT) AS year, year(received_at) AS arrived,
                  observation, value
           FROM readings JOIN country_codes c ON c.code = substr(station, 1, 2)
           WHERE qflag IS NULL AND observation IN ('TMAX', 'TMIN')),
k AS (SELECT country, year, unnest(generate_series(min(arrived), (SELECT max(year(received_at)) FROM readings))) AS vintage
      FROM r GROUP BY 1, 2)
SELECT country, year, CAST(vintage AS INT) AS vintage, count(*) FILTER (WHERE arrived = vintage) AS n_new,
       CAST(sum(value) FILTER (WHERE observation = 'TMAX') AS DOUBLE) / (10.0 * count(*) FILTER (WHERE observation = 'TMAX')) AS tmax_avg,
       CAST(sum(value) FILTER (WHERE observation = 'TMIN') AS DOUBLE) / (10.0 * count(*) FILTER (WHERE observation = 'TMIN')) AS tmin_avg
FROM k JOIN r USING (country, year) WHERE arrived <= vintage GROUP BY 1, 2, 3
"""


def temperature_vintages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return temperature_vintages(tables.readings(spark, data_dir), tables.country_codes(spark, data_dir))
