"""Temperature aggregates from daily station readings.

Clean readings are unflagged ``TMAX``/``TMIN`` rows; every row counts, repeats
included, and stations are pooled (a station with more rows weighs more).

Plan shape: readings are reduced to sums and counts per (country code,
period) first, with map-side partial aggregation, so the shuffle carries a
few rows per code and period whatever the size or skew of the readings. Only
that small result meets ``country_codes``; a second tiny aggregation merges
codes that share a country name. Means come from the merged sums, so they are
exact doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tundra.functions.keys import country_code, month_text, year_text
from tundra.functions.units import tenths_mean, tenths_to_degrees
from tundra.sources import tables

TEMPERATURE_ELEMENTS = ("TMAX", "TMIN")


def clean_temperatures(readings: DataFrame, elements=TEMPERATURE_ELEMENTS) -> DataFrame:
    """Unflagged readings of the given elements (case-sensitive)."""
    return readings.where(F.col("qflag").isNull() & F.col("observation").isin(*elements))


def country_names(countries: DataFrame) -> DataFrame:
    """(code, country) with the country name trimmed."""
    return countries.select("code", F.trim("country").alias("country"))


def element_sums(readings: DataFrame, keys: list, elements=TEMPERATURE_ELEMENTS, more=()) -> DataFrame:
    """Sum and count of tenths per key and element, one column pair per element, and the aggregates ``more``."""
    aggs = []
    for e in elements:
        v = F.when(F.col("observation") == e, F.col("value"))
        aggs += [F.sum(v).alias(f"{e.lower()}_sum"), F.count(v).alias(f"{e.lower()}_n")]
    return clean_temperatures(readings, elements).groupBy(*keys).agg(*aggs, *more)


def country_sums(
    readings: DataFrame, countries: DataFrame, period, period_name: str, elements=TEMPERATURE_ELEMENTS, more=()
) -> DataFrame:
    """Per (country, period): sums and counts of each element and the further counts ``more``, codes of one name merged."""
    by_code = element_sums(
        readings.select(
            country_code().alias("code"), period.alias(period_name), "observation", "value", "qflag"
        ),
        ["code", period_name],
        elements,
        more,
    )
    sums = [c for c in by_code.columns if c not in ("code", period_name)]
    return (
        by_code.join(country_names(countries), "code")
        .groupBy("country", period_name)
        .agg(*[F.sum(c).alias(c) for c in sums])
    )


def with_means(sums: DataFrame, keys: list, elements=TEMPERATURE_ELEMENTS) -> DataFrame:
    return sums.select(
        *keys,
        *[
            tenths_mean(F.col(f"{e.lower()}_sum"), F.col(f"{e.lower()}_n")).alias(f"{e.lower()}_avg")
            for e in elements
        ],
    )


# ---------------------------------------------------------------- queries


def clean_temperature_readings(readings: DataFrame) -> DataFrame:
    """Unflagged daily max/min readings with country code, year and exact degrees."""
    return clean_temperatures(readings).select(
        "station",
        country_code().alias("countrycode"),
        year_text().alias("year"),
        "date",
        "observation",
        tenths_to_degrees("value").alias("value"),
    )


CLEAN_TEMPERATURE_READINGS_SQL = """
SELECT station, substr(station, 1, 2) AS countrycode, substr(date, 1, 4) AS year, date, observation,
       CAST(CAST(value AS DECIMAL(10,2)) / 10 AS DECIMAL(14,6)) AS value
FROM readings WHERE qflag IS NULL AND observation IN ('TMAX', 'TMIN')
"""


def country_year_temperature(readings: DataFrame, countries: DataFrame) -> DataFrame:
    """Mean daily max and min side by side per country and year (a missing element is NULL)."""
    sums = country_sums(readings, countries, year_text(), "year")
    return with_means(sums, ["country", "year"])


COUNTRY_YEAR_TEMPERATURE_SQL = """
SELECT trim(c.country) AS country, substr(r.date, 1, 4) AS year,
       CAST(sum(CASE WHEN observation = 'TMAX' THEN value END) AS DOUBLE)
         / (10.0 * NULLIF(count(CASE WHEN observation = 'TMAX' THEN value END), 0)) AS tmax_avg,
       CAST(sum(CASE WHEN observation = 'TMIN' THEN value END) AS DOUBLE)
         / (10.0 * NULLIF(count(CASE WHEN observation = 'TMIN' THEN value END), 0)) AS tmin_avg
FROM readings r JOIN country_codes c ON c.code = substr(r.station, 1, 2)
WHERE r.qflag IS NULL AND r.observation IN ('TMAX', 'TMIN')
GROUP BY 1, 2
"""


def country_year_element_mean(readings: DataFrame, countries: DataFrame) -> DataFrame:
    """Mean per country, year and element, stations pooled (long form of the pivot)."""
    wide = country_year_temperature(readings, countries)
    return wide.select(
        "country",
        "year",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(e).alias("observation"), F.col(f"{e.lower()}_avg").alias("average"))
                    for e in TEMPERATURE_ELEMENTS
                ]
            )
        ),
    ).where(F.col("average").isNotNull())


COUNTRY_YEAR_ELEMENT_MEAN_SQL = """
SELECT trim(c.country) AS country, substr(r.date, 1, 4) AS year, r.observation,
       CAST(sum(value) AS DOUBLE) / (10.0 * count(value)) AS average
FROM readings r JOIN country_codes c ON c.code = substr(r.station, 1, 2)
WHERE r.qflag IS NULL AND r.observation IN ('TMAX', 'TMIN')
GROUP BY 1, 2, 3
"""


def country_monthly_temperature(readings: DataFrame, countries: DataFrame) -> DataFrame:
    """Mean daily max and min per country and month (``yyyyMM``)."""
    sums = country_sums(readings, countries, month_text(), "month")
    return with_means(sums, ["country", "month"])


COUNTRY_MONTHLY_TEMPERATURE_SQL = """
SELECT trim(c.country) AS country, substr(r.date, 1, 6) AS month,
       CAST(sum(CASE WHEN observation = 'TMAX' THEN value END) AS DOUBLE)
         / (10.0 * NULLIF(count(CASE WHEN observation = 'TMAX' THEN value END), 0)) AS tmax_avg,
       CAST(sum(CASE WHEN observation = 'TMIN' THEN value END) AS DOUBLE)
         / (10.0 * NULLIF(count(CASE WHEN observation = 'TMIN' THEN value END), 0)) AS tmin_avg
FROM readings r JOIN country_codes c ON c.code = substr(r.station, 1, 2)
WHERE r.qflag IS NULL AND r.observation IN ('TMAX', 'TMIN')
GROUP BY 1, 2
"""


def station_annual_temperature(readings: DataFrame) -> DataFrame:
    """Mean and row count per station, year and element."""
    return (
        clean_temperatures(readings)
        .groupBy("station", year_text().try_cast("int").alias("year"), "observation")
        .agg(F.sum("value").alias("s"), F.count("value").alias("n"))
        .select("station", "year", "observation", tenths_mean(F.col("s"), F.col("n")).alias("mean_c"), "n")
    )


STATION_ANNUAL_TEMPERATURE_SQL = """
SELECT station, CAST(substr(date, 1, 4) AS INT) AS year, observation,
       CAST(sum(value) AS DOUBLE) / (10.0 * count(value)) AS mean_c, count(*) AS n
FROM readings WHERE qflag IS NULL AND observation IN ('TMAX', 'TMIN')
GROUP BY 1, 2, 3
"""


def station_coverage(readings: DataFrame, countries: DataFrame) -> DataFrame:
    """Stations, station-days and readings behind each country-year temperature.

    Three chained aggregations (station-day, station, code-year), each
    combined map-side, instead of distinct counts that would expand every
    row. A station belongs to exactly one code, so counts per code add up
    exactly when codes sharing a country name are merged.
    """
    days = (
        clean_temperatures(readings)
        .groupBy(country_code().alias("code"), year_text().alias("year"), "station", "date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    stations = days.groupBy("code", "year", "station").agg(F.count(F.lit(1)).alias("d"), F.sum("n").alias("n"))
    by_code = stations.groupBy("code", "year").agg(
        F.count(F.lit(1)).alias("n_stations"), F.sum("d").alias("n_station_days"), F.sum("n").alias("n_readings")
    )
    return (
        by_code.join(country_names(countries), "code")
        .groupBy("country", "year")
        .agg(*[F.sum(c).alias(c) for c in ("n_stations", "n_station_days", "n_readings")])
    )


STATION_COVERAGE_SQL = """
SELECT trim(c.country) AS country, substr(r.date, 1, 4) AS year,
       count(DISTINCT station) AS n_stations, count(DISTINCT (station, date)) AS n_station_days,
       count(*) AS n_readings
FROM readings r JOIN country_codes c ON c.code = substr(r.station, 1, 2)
WHERE r.qflag IS NULL AND r.observation IN ('TMAX', 'TMIN')
GROUP BY 1, 2
"""


def hottest_countries_by_year(readings: DataFrame, countries: DataFrame, k: int = 10) -> DataFrame:
    """Countries with the highest mean daily maximum per year, competition rank <= k, ties kept."""
    tmax = with_means(
        country_sums(readings, countries, year_text(), "year", ("TMAX",)), ["country", "year"], ("TMAX",)
    )
    w = Window.partitionBy("year").orderBy(F.desc("tmax_avg"))
    return (
        tmax.withColumn("rank", F.rank().over(w))
        .where(F.col("rank") <= k)
        .select("year", "rank", "country", "tmax_avg")
    )


HOTTEST_COUNTRIES_BY_YEAR_SQL = """
WITH t AS (
  SELECT trim(c.country) AS country, substr(r.date, 1, 4) AS year,
         CAST(sum(value) AS DOUBLE) / (10.0 * count(value)) AS tmax_avg
  FROM readings r JOIN country_codes c ON c.code = substr(r.station, 1, 2)
  WHERE r.qflag IS NULL AND r.observation = 'TMAX'
  GROUP BY 1, 2)
SELECT year, rank, country, tmax_avg FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY tmax_avg DESC) AS INT) AS rank FROM t)
WHERE rank <= 10
"""


def country_temperature_anomaly(
    readings: DataFrame, countries: DataFrame, first_year: int = 2005, last_year: int = 2014
) -> DataFrame:
    """Yearly mean temperature of each country against its own baseline period."""
    t = country_year_temperature(readings, countries).select(
        "country", "year", ((F.col("tmax_avg") + F.col("tmin_avg")) / 2).alias("t")
    )
    in_base = F.when(F.col("year").try_cast("int").between(first_year, last_year), F.col("t"))
    based = t.withColumn("baseline", F.avg(in_base).over(Window.partitionBy("country")))
    return based.withColumn("anomaly", F.col("t") - F.col("baseline"))


COUNTRY_TEMPERATURE_ANOMALY_SQL = f"""
WITH y AS ({COUNTRY_YEAR_TEMPERATURE_SQL}),
t AS (SELECT country, year, (tmax_avg + tmin_avg) / 2 AS t FROM y),
b AS (SELECT country, avg(t) AS baseline FROM t
      WHERE CAST(year AS INT) BETWEEN 2005 AND 2014 GROUP BY 1)
SELECT t.country, t.year, t.t, b.baseline, t.t - b.baseline AS anomaly
FROM t LEFT JOIN b ON t.country = b.country
"""


def approx_station_count(readings: DataFrame, countries: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct stations per country and year (all readings rows).

    One HyperLogLog sketch per (code, year) is built with map-side partial
    aggregation, the sketches of codes that share a country name are merged,
    and the merged sketch is estimated. ``lg_k = 14`` gives a relative standard
    error near 0.8%; small groups are counted exactly by the sketch.
    """
    by_code = readings.groupBy(country_code().alias("code"), year_text().alias("year")).agg(
        F.hll_sketch_agg("station", lg_k).alias("sketch")
    )
    return (
        by_code.join(country_names(countries), "code")
        .groupBy("country", "year")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("approx_stations"))
    )


def approx_tmax_percentiles(
    readings: DataFrame, countries: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Row count and approximate median and 90th percentile of daily maxima per country and year.

    Rank error is at most n / accuracy. The code-to-name lookup is a
    broadcast-size dimension (one row per country code), so the join stays map-side.
    """
    rows = clean_temperatures(readings, ("TMAX",)).select(
        country_code().alias("code"), year_text().alias("year"), (F.col("value") / 10.0).alias("v")
    )
    return (
        rows.join(country_names(countries), "code")
        .groupBy("country", "year")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("v", [0.5, 0.9], accuracy).alias("p"),
        )
        .select("country", "year", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"))
    )


# ------------------------------------------------------- (spark, data_dir) entry points


def clean_temperature_readings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_temperature_readings(tables.readings(spark, data_dir))


def country_year_temperature_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_year_temperature(tables.readings(spark, data_dir), tables.country_codes(spark, data_dir))


def country_year_element_mean_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_year_element_mean(tables.readings(spark, data_dir), tables.country_codes(spark, data_dir))


def country_monthly_temperature_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_monthly_temperature(tables.readings(spark, data_dir), tables.country_codes(spark, data_dir))


def station_annual_temperature_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_annual_temperature(tables.readings(spark, data_dir))


def station_coverage_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_coverage(tables.readings(spark, data_dir), tables.country_codes(spark, data_dir))


def hottest_countries_by_year_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return hottest_countries_by_year(tables.readings(spark, data_dir), tables.country_codes(spark, data_dir))


def country_temperature_anomaly_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_temperature_anomaly(tables.readings(spark, data_dir), tables.country_codes(spark, data_dir))


def approx_station_count_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_station_count(tables.readings(spark, data_dir), tables.country_codes(spark, data_dir))


def approx_tmax_percentiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_tmax_percentiles(tables.readings(spark, data_dir), tables.country_codes(spark, data_dir))
