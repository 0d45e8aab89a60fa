"""Greenhouse-gas emissions per country and year: loading, normalising, validating, sector shares.

The emissions table is a fixed-size national dimension (countries times
years), so its joins are planned by Spark's size-checked broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tundra import schemas
from tundra.functions.keys import four_digit_year, is_blank
from tundra.operators.joins import outer_merge
from tundra.operators.reshape import measures_long, unpivot_years
from tundra.plans.vehicles import VEHICLES_LONG_SQL, YEAR_COLUMNS
from tundra.sinks import files
from tundra.sources import tables
from tundra import workspace

MEASURES = schemas.EMISSION_MEASURES


def load_emissions(emissions: DataFrame) -> DataFrame:
    """Rows that name a country, all 22 columns as stored (junk rows under the header dropped)."""
    return emissions.where(F.col("country").isNotNull())


EMISSIONS_LOAD_SQL = "SELECT * FROM emissions WHERE country IS NOT NULL"


def normalized_emissions(emissions: DataFrame) -> DataFrame:
    """Typed rows: trimmed country, int year (four digits only), 20 measures; repeats after trimming once."""
    return (
        emissions.where(F.col("country").isNotNull())
        .select(
            F.trim("country").alias("country"),
            four_digit_year(F.col("year")).alias("year"),
            *MEASURES,
        )
        .where(F.col("year").isNotNull())
        .distinct()
    )


EMISSIONS_NORMALIZED_SQL = f"""
SELECT DISTINCT trim(country) AS country, CAST(trim(year) AS INT) AS year, {", ".join(MEASURES)}
FROM emissions
WHERE country IS NOT NULL AND regexp_matches(trim(year), '^[0-9]{{4}}$')
"""


def emissions_validation(emissions: DataFrame, countries: DataFrame) -> DataFrame:
    """One row per distinct emissions row that breaks a rule, with the first rule broken and its copy count."""
    cols = emissions.columns
    known = countries.select(F.trim("country").alias("_known")).distinct()
    grouped = emissions.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    checked = grouped.join(known, F.trim(grouped["country"]) == known["_known"], "left")
    reason = (
        F.when(is_blank(F.col("country")), "no_country")
        .when(four_digit_year(F.col("year")).isNull(), "bad_year")
        .when(F.col("copies") > 1, "repeated")
        .when(F.col("_known").isNull(), "unknown_country")
    )
    return (
        checked.select("country", "year", reason.alias("reason"), "copies")
        .where(F.col("reason").isNotNull())
    )


EMISSIONS_VALIDATION_SQL = f"""
WITH g AS (SELECT {", ".join(["country", "year"] + MEASURES)}, count(*) AS copies
           FROM emissions GROUP BY ALL),
k AS (SELECT DISTINCT trim(country) AS known FROM country_codes),
r AS (
  SELECT g.country, g.year,
         CASE WHEN g.country IS NULL OR length(trim(g.country)) = 0 THEN 'no_country'
              WHEN NOT regexp_matches(coalesce(trim(g.year), ''), '^[0-9]{{4}}$') THEN 'bad_year'
              WHEN g.copies > 1 THEN 'repeated'
              WHEN k.known IS NULL THEN 'unknown_country' END AS reason,
         g.copies
  FROM g LEFT JOIN k ON trim(g.country) = k.known)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def sector_shares(emissions: DataFrame, sectors=tuple(schemas.MAIN_SECTORS)) -> DataFrame:
    """Share of each main sector in the total excluding land use, per country and year."""
    norm = normalized_emissions(emissions)
    long = measures_long(norm, ["country", "year", "tot_ghg_ex_lucf"], list(sectors), "sector", "value")
    total = F.col("tot_ghg_ex_lucf").cast("double")
    share = F.when(total != 0, F.col("value").cast("double") / total)
    return long.select("country", "year", "sector", "value", share.alias("share"))


SECTOR_SHARES_SQL = f"""
WITH n AS ({EMISSIONS_NORMALIZED_SQL})
SELECT country, year, sector, value,
       CASE WHEN tot_ghg_ex_lucf <> 0 THEN CAST(value AS DOUBLE) / CAST(tot_ghg_ex_lucf AS DOUBLE) END AS share
FROM n UNPIVOT INCLUDE NULLS (value FOR sector IN (energy, industrial_process, agriculture, waste))
"""


def emissions_vehicles_merge(emissions: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Emissions and vehicles in use per country and year, with the rows that only one of them has.

    Names match whatever their case and padding; rows without a name are left
    out. ``source`` says where a row comes from: both, emissions or vehicles.
    """
    def named(df: DataFrame) -> DataFrame:
        return df.where(F.length("country") > 0).distinct()

    gas = named(
        emissions.select(F.upper(F.trim("country")).alias("country"), four_digit_year(F.col("year")).alias("year"), *MEASURES)
    ).where(F.col("year").isNotNull())
    cars = named(unpivot_years(vehicles, [F.upper(F.trim("COUNTRY")).alias("country")], YEAR_COLUMNS, "cars_in_use"))
    merged = outer_merge(gas.withColumn("in_gas", F.lit(True)), cars.withColumn("in_cars", F.lit(True)))
    source = F.when(F.col("in_cars").isNull(), "emissions").when(F.col("in_gas").isNull(), "vehicles").otherwise("both")
    return merged.select(*schemas.PANEL_KEYS, *schemas.PANEL_MEASURES, "cars_in_use", source.alias("source"))


EMISSIONS_VEHICLES_MERGE_SQL = f"""
WITH e AS (SELECT DISTINCT upper(trim(country)) AS country, CAST(trim(year) AS INT) AS year, {", ".join(schemas.PANEL_MEASURES)}
           FROM emissions WHERE length(trim(country)) > 0 AND regexp_matches(trim(year), '^[0-9]{{4}}$')),
v AS (SELECT DISTINCT upper(trim(country)) AS country, year, cars_in_use FROM ({VEHICLES_LONG_SQL}) WHERE length(trim(country)) > 0)
SELECT coalesce(e.country, v.country) AS country, coalesce(e.year, v.year) AS year,
       {", ".join("e." + m for m in schemas.PANEL_MEASURES)}, v.cars_in_use,
       CASE WHEN v.year IS NULL THEN 'emissions' WHEN e.year IS NULL THEN 'vehicles' ELSE 'both' END AS source
FROM e FULL JOIN v ON e.country = v.country AND e.year = v.year
"""

# Years for which the vehicles table has a motorization rate.
RATE_YEARS = (2014, 2015)


def emissions_per_person(emissions: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Tonnes of greenhouse gas per person, with the population that vehicles in use and vehicles per 1000 people imply."""
    by_year = [
        F.struct(F.lit(y).alias("year"), F.col(f"Y{y}").alias("cars"), F.trim(f"MotorizationRate{y}").try_cast("double").alias("rate"))
        for y in RATE_YEARS
    ]
    cars = vehicles.where(F.length(F.trim("COUNTRY")) > 0).select(F.trim("COUNTRY").alias("name"), F.inline(F.array(*by_year)))
    counted = (F.col("cars") > 0) & (F.col("rate") > 0) & (F.col("rate") < float("inf"))
    people = cars.select(F.upper("name").alias("country"), "year", F.when(counted, F.col("cars") * 1000.0 / F.col("rate")).alias("people"))
    gas = emissions.select(
        F.upper(F.trim("country")).alias("country"), four_digit_year(F.col("year")).alias("year"), F.col("tot_ghg_ex_lucf").cast("double").alias("mt")
    )
    return people.join(gas, ["country", "year"]).select(
        "country", "year", "people", (F.col("mt") * 1_000_000 / F.col("people")).alias("tonnes_per_person")
    ).distinct()


EMISSIONS_PER_PERSON_SQL = """
WITH v AS (SELECT upper(trim(COUNTRY)) AS country, 2014 AS year, Y2014 AS cars, MotorizationRate2014 AS rate FROM vehicles
           UNION ALL SELECT upper(trim(COUNTRY)), 2015, Y2015, MotorizationRate2015 FROM vehicles),
p AS (SELECT country, year, CASE WHEN cars > 0 AND TRY_CAST(trim(rate) AS DOUBLE) > 0
             THEN 1000.0::DOUBLE * cars / TRY_CAST(trim(rate) AS DOUBLE) END AS people FROM v WHERE length(country) > 0)
SELECT DISTINCT p.country, p.year, people, CAST(tot_ghg_ex_lucf AS DOUBLE) * 1000000 / people AS tonnes_per_person
FROM p JOIN emissions e ON upper(trim(e.country)) = p.country AND trim(e.year) = CAST(p.year AS VARCHAR)
"""


def run_emissions_load(spark: SparkSession, source: str, target: str, fmt: str | None = None) -> DataFrame:
    """Read an emissions file with the fixed schema, drop rows without a country, write and read back."""
    raw = tables.read_table(spark, source, schemas.EMISSIONS, fmt=fmt, header=True)
    files.write_parquet(load_emissions(raw), target)
    return spark.read.schema(schemas.EMISSIONS).parquet(target)


# ------------------------------------------------------- (spark, data_dir) entry points


def emissions_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_emissions_load(
        spark, tables.table_path(data_dir, "emissions"), workspace.fresh_dir(spark, "emissions")
    )


def emissions_normalized_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalized_emissions(tables.emissions(spark, data_dir))


def emissions_validation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return emissions_validation(tables.emissions(spark, data_dir), tables.country_codes(spark, data_dir))


def sector_shares_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return sector_shares(tables.emissions(spark, data_dir))


def emissions_vehicles_merge_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return emissions_vehicles_merge(tables.emissions(spark, data_dir), tables.vehicles(spark, data_dir))


def emissions_per_person_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return emissions_per_person(tables.emissions(spark, data_dir), tables.vehicles(spark, data_dir))
