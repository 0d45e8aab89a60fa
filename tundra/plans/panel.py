"""The country-year panel: the main job of the library.

Daily station temperatures, country names, greenhouse-gas emissions and
vehicles in use are merged into one row per country and year.

Plan shape, chosen for very large readings tables:

* readings are reduced to per-(code, year) sums and counts with map-side
  partial aggregation before any join, so the only shuffle of the fact data
  carries pre-aggregated rows, and a hot station cannot skew a join;
* the three joins that follow work on national tables (countries times
  years); Spark's size-checked broadcast threshold keeps them map-side and
  falls back to a shuffle join if a side ever grows past it;
* emissions and vehicles are deduplicated on their raw rows, so exact
  repeats count once while distinct rows for one key each give a row.

Exports (documents, keyed table, CSV, wide-column) and the incremental
refresh reuse the same plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tundra import schemas, workspace
from tundra.functions.keys import country_code, four_digit_year, year_text
from tundra.functions.units import mean_text, tenths_mean
from tundra.plans import temperature
from tundra.plans.vehicles import cars_table, panel_vehicles, CARS_TABLE_SQL
from tundra.sinks import files, wide_column
from tundra.sinks.keyed import KeyedTable
from tundra.sources import tables

MEASURES = schemas.PANEL_MEASURES
SUM_COLUMNS = ["tmax_sum", "tmax_n", "tmin_sum", "tmin_n"]


def _temperature_emissions(sums: DataFrame, emissions: DataFrame, extra: list[str]) -> DataFrame:
    """Yearly country sums with their means and emissions; the columns ``extra`` of ``sums`` are kept."""
    temps = sums.select(
        "country",
        "year",
        *extra,
        tenths_mean(F.col("tmax_sum"), F.col("tmax_n")).alias("tmax_avg"),
        tenths_mean(F.col("tmin_sum"), F.col("tmin_n")).alias("tmin_avg"),
    )
    em = emissions.where(F.col("country").isNotNull()).distinct().select(
        F.trim("country").alias("ecountry"), F.trim("year").alias("eyear"), *MEASURES
    )
    joined = temps.join(em, (temps["country"] == em["ecountry"]) & (temps["year"] == em["eyear"]))
    return joined.select(
        F.upper("country").alias("country"),
        F.col("year").try_cast("int").alias("year"),
        "tmax_avg",
        "tmin_avg",
        *MEASURES,
        *extra,
    )


def temperature_emissions_join(readings: DataFrame, countries: DataFrame, emissions: DataFrame) -> DataFrame:
    """Yearly country temperatures joined to emissions by trimmed name (case-sensitive) and year."""
    return _temperature_emissions(temperature.country_sums(readings, countries, year_text(), "year"), emissions, [])


def _with_vehicles(te: DataFrame, vehicles: DataFrame, extra: list[str]) -> DataFrame:
    cars = panel_vehicles(vehicles)
    joined = te.join(cars, (cars["vcountry"] == te["country"]) & (cars["vyear"] == te["year"]))
    return joined.select(*schemas.PANEL_COLUMNS, *extra)


def country_year_panel(
    readings: DataFrame, countries: DataFrame, emissions: DataFrame, vehicles: DataFrame, keep_sums: bool = False
) -> DataFrame:
    """The 25-column panel; with ``keep_sums`` also the tenths sums and counts behind the means."""
    sums = temperature.country_sums(readings, countries, year_text(), "year")
    extra = SUM_COLUMNS if keep_sums else []
    return _with_vehicles(_temperature_emissions(sums, emissions, extra), vehicles, extra)


def panel_with_precipitation(
    readings: DataFrame, countries: DataFrame, emissions: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """The panel with mean daily precipitation in mm and the share of wet days, from the same scan of the readings.

    A panel row without precipitation readings stays, with NULL in both columns.
    """
    wet = F.count(F.when((F.col("observation") == "PRCP") & (F.col("value") > 0), 1)).alias("wet_n")
    sums = temperature.country_sums(readings, countries, year_text(), "year", ("TMAX", "TMIN", "PRCP"), [wet])
    measured = sums.where((F.col("tmax_n") > 0) | (F.col("tmin_n") > 0)).withColumns(
        {
            "prcp_avg": tenths_mean(F.col("prcp_sum"), F.col("prcp_n")),
            "wet_share": F.when(F.col("prcp_n") > 0, F.col("wet_n") / F.col("prcp_n")),
        }
    )
    extra = ["prcp_avg", "wet_share"]
    return _with_vehicles(_temperature_emissions(measured, emissions, extra), vehicles, extra)


# DuckDB statement of the temperature-emissions join and the panel.
TEMPERATURE_EMISSIONS_JOIN_SQL = f"""
WITH t AS ({temperature.COUNTRY_YEAR_TEMPERATURE_SQL}),
e AS (SELECT DISTINCT * FROM emissions WHERE country IS NOT NULL)
SELECT upper(t.country) AS country, CAST(t.year AS INT) AS year, t.tmax_avg, t.tmin_avg,
       {", ".join("e." + m for m in MEASURES)}
FROM t JOIN e ON trim(e.country) = t.country AND trim(e.year) = t.year
"""

COUNTRY_YEAR_PANEL_SQL = f"""
WITH te AS ({TEMPERATURE_EMISSIONS_JOIN_SQL}),
v AS (SELECT trim(COUNTRY) AS vcountry, CAST(substr(y, 2) AS INT) AS vyear, cars_in_use
      FROM (SELECT DISTINCT * FROM vehicles) UNPIVOT INCLUDE NULLS (cars_in_use FOR y IN
        (Y2005, Y2006, Y2007, Y2008, Y2009, Y2010, Y2011, Y2012, Y2013, Y2014, Y2015)))
SELECT te.*, v.cars_in_use FROM te JOIN v ON v.vcountry = te.country AND v.vyear = te.year
"""


PANEL_PRECIPITATION_JOIN_SQL = f"""
WITH p AS ({COUNTRY_YEAR_PANEL_SQL}),
w AS (SELECT upper(trim(c.country)) AS country, CAST(substr(date, 1, 4) AS INT) AS year, avg(value / 10.0) AS prcp_avg,
             CAST(count(*) FILTER (WHERE value > 0) AS DOUBLE) / count(*) AS wet_share
      FROM readings JOIN country_codes c ON c.code = substr(station, 1, 2)
      WHERE qflag IS NULL AND observation = 'PRCP' GROUP BY 1, 2)
SELECT p.*, w.prcp_avg, w.wet_share FROM p LEFT JOIN w USING (country, year)
"""


def one_row_per_key(panel: DataFrame) -> DataFrame:
    """The panel with one row per (country, year): the last when sorted by all columns, NULL lowest.

    Several emission rows can match one country and year; a keyed table holds
    only one of their panel rows. The choice depends on the rows alone, so
    building the table at once or by refreshes keeps the same one.
    """
    rest = [c for c in schemas.PANEL_COLUMNS if c not in schemas.PANEL_KEYS]
    last = panel.groupBy(*schemas.PANEL_KEYS).agg(F.max(F.struct(*rest)).alias("last"))
    return last.select(*schemas.PANEL_KEYS, *[F.col(f"last.{c}").alias(c) for c in rest])


KEYED_PANEL_SQL = f"""
SELECT * FROM ({COUNTRY_YEAR_PANEL_SQL}) QUALIFY row_number() OVER (PARTITION BY country, year
  ORDER BY {", ".join(c + " DESC NULLS LAST" for c in schemas.PANEL_COLUMNS)}) = 1
"""


def vehicles_country_only_join(te: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Trial join of the cars table to temperature-emissions rows on exact country only (many-to-many)."""
    cars = cars_table(vehicles)
    return cars.join(te.select(F.col("country").alias("te_country")), F.col("country") == F.col("te_country")).select(
        "country", "year"
    )


VEHICLES_COUNTRY_ONLY_JOIN_SQL = f"""
WITH te AS ({TEMPERATURE_EMISSIONS_JOIN_SQL}), c AS ({CARS_TABLE_SQL})
SELECT c.country, c.year FROM c JOIN te ON c.country = te.country
"""


def vehicles_merge(te: DataFrame, cars: DataFrame) -> DataFrame:
    """Temperature-emissions rows with the cars count of the same lower-cased country and year."""
    c = cars.select(F.lower("country").alias("ccountry"), F.col("year").alias("cyear"), "cars")
    return te.join(c, (F.lower(te["country"]) == c["ccountry"]) & (te["year"] == c["cyear"])).select(
        *te.columns, "cars"
    )


VEHICLES_MERGE_TABLE_SQL = f"""
WITH te AS ({TEMPERATURE_EMISSIONS_JOIN_SQL}), c AS ({CARS_TABLE_SQL})
SELECT te.*, c.cars FROM te JOIN c ON lower(te.country) = lower(c.country) AND te.year = c.year
"""


def panel_key_coverage(
    readings: DataFrame, countries: DataFrame, emissions: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Which source holds each (upper-cased trimmed country, year): explains rows lost in the joins."""
    temps = temperature.country_year_temperature(readings, countries).select(
        F.upper(F.trim("country")).alias("country"), four_digit_year(F.col("year")).alias("year")
    )
    em = emissions.where(F.col("country").isNotNull()).select(
        F.upper(F.trim("country")).alias("country"), four_digit_year(F.col("year")).alias("year")
    )
    cars = panel_vehicles(vehicles.where(F.length(F.trim("COUNTRY")) > 0)).select(
        F.upper("vcountry").alias("country"), F.col("vyear").alias("year")
    )
    tagged = (
        temps.where(F.col("year").isNotNull()).withColumn("src", F.lit(1))
        .unionByName(em.where(F.col("year").isNotNull()).withColumn("src", F.lit(2)))
        .unionByName(cars.withColumn("src", F.lit(3)))
    )
    return tagged.groupBy("country", "year").agg(
        F.bool_or(F.col("src") == 1).alias("has_temperature"),
        F.bool_or(F.col("src") == 2).alias("has_emissions"),
        F.bool_or(F.col("src") == 3).alias("has_vehicles"),
    )


PANEL_KEY_COVERAGE_SQL = f"""
WITH t AS ({temperature.COUNTRY_YEAR_TEMPERATURE_SQL}),
k AS (
  SELECT upper(trim(country)) AS country, CAST(trim(year) AS INT) AS year, 1 AS src FROM t
  WHERE regexp_matches(trim(year), '^[0-9]{{4}}$')
  UNION ALL
  SELECT upper(trim(country)), CAST(trim(year) AS INT), 2 FROM emissions
  WHERE country IS NOT NULL AND regexp_matches(trim(year), '^[0-9]{{4}}$')
  UNION ALL
  SELECT upper(trim(COUNTRY)), CAST(substr(y, 2) AS INT), 3
  FROM (SELECT * FROM vehicles WHERE length(trim(COUNTRY)) > 0) UNPIVOT INCLUDE NULLS (c FOR y IN
    (Y2005, Y2006, Y2007, Y2008, Y2009, Y2010, Y2011, Y2012, Y2013, Y2014, Y2015)))
SELECT country, year, bool_or(src = 1) AS has_temperature, bool_or(src = 2) AS has_emissions,
       bool_or(src = 3) AS has_vehicles
FROM k GROUP BY 1, 2
"""


# ----------------------------------------------------------------- exports


def panel_documents(panel_with_sums: DataFrame) -> DataFrame:
    """Panel rows as documents: text measures, exact 10-digit temperature means, integer cars."""
    return panel_with_sums.select(
        "country",
        F.lpad(F.col("year").cast("string"), 4, "0").alias("year"),
        mean_text(F.col("tmax_sum"), F.col("tmax_n")).alias("tmax_avg"),
        mean_text(F.col("tmin_sum"), F.col("tmin_n")).alias("tmin_avg"),
        *[F.col(m).cast("string").alias(m) for m in MEASURES],
        "cars_in_use",
    )


DOCUMENT_SCHEMA = schemas.T.StructType(
    [schemas.T.StructField(c, schemas.T.StringType()) for c in schemas.PANEL_COLUMNS[:-1]]
    + [schemas.T.StructField("cars_in_use", schemas.T.IntegerType())]
)


def export_documents(
    spark: SparkSession, panel_with_sums: DataFrame, target: str, fmt: str = "json", mode: str = "errorifexists", options=None
) -> DataFrame:
    """Write one document per panel row to ``target`` and read the documents back."""
    files.write_documents(panel_documents(panel_with_sums), target, fmt=fmt, mode=mode, options=options)
    return spark.read.schema(DOCUMENT_SCHEMA).format(fmt).options(**(options or {})).load(target)


def keyed_panel(spark: SparkSession, path: str) -> KeyedTable:
    """The keyed panel table at ``path``, key (country, year)."""
    return KeyedTable(spark, path, schemas.PANEL, schemas.PANEL_KEYS)


def export_csv(spark: SparkSession, panel: DataFrame, target: str, mode: str = "errorifexists") -> DataFrame:
    """Write the panel as CSV with a header line and read it back; ``mode="overwrite"`` replaces the folder's contents."""
    files.write_delimited(panel.select(*schemas.PANEL_COLUMNS), target, mode=mode)
    return files.read_delimited(spark, target, schemas.PANEL)


PANEL_CATALOG = wide_column.catalog_for(
    "country_year_panel",
    "row_key",
    {f.name: f.dataType.simpleString() for f in schemas.PANEL.fields},
)


def wide_column_roundtrip(spark: SparkSession, panel: DataFrame, target: str, catalog: str = PANEL_CATALOG) -> DataFrame:
    """Store the panel as row key plus family ``cf`` and read it back as flat columns."""
    keyed = panel.withColumn("row_key", wide_column.row_key(F.col("country"), F.col("year")))
    wide_column.write_wide(keyed, catalog, target)
    back = wide_column.read_wide(spark, catalog, target)
    return back.select("row_key", *schemas.PANEL_COLUMNS)


# --------------------------------------------------------- incremental refresh


def touched_keys(arrivals: DataFrame, countries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(code, year) pairs to recompute for the arriving readings, and the panel keys they map to.

    Codes that share a country's name share its rows, so all of them are recomputed.
    """
    arrived = arrivals.select(country_code().alias("code"), year_text().alias("year")).distinct()
    names = temperature.country_names(countries).select("code", F.upper("country").alias("country"))
    touched = arrived.join(names, "code").select("country", "year").distinct()
    codes = touched.join(names, "country").select("code", "year").distinct()
    return codes, touched.select("country", F.col("year").try_cast("int").alias("year")).distinct()


def refresh_panel(
    table: KeyedTable,
    arrivals: DataFrame,
    readings_so_far: DataFrame,
    countries: DataFrame,
    emissions: DataFrame,
    vehicles: DataFrame,
) -> int:
    """Recompute only the country-years that ``arrivals`` touch and upsert them.

    The touched (code, year) set is small (codes times years), so the readings
    are semi-joined against it; with readings stored by year the scan also
    prunes untouched years.
    """
    codes, keys = touched_keys(arrivals, countries)
    condition = (country_code() == codes["code"]) & (year_text() == codes["year"])
    if "year" in readings_so_far.columns:
        # Readings stored by year: matching on the partition column lets
        # dynamic partition pruning skip the years no arrival touches.
        condition = condition & (readings_so_far["year"] == codes["year"].try_cast("int"))
    affected = readings_so_far.join(codes, condition, "left_semi")
    rows = one_row_per_key(country_year_panel(affected, countries, emissions, vehicles))
    return table.upsert(rows, replace_keys=keys)


# ----------------------------------------------------------------- main job


def run_panel_job(
    spark: SparkSession,
    readings_path: str,
    countries_path: str,
    emissions_path: str,
    vehicles_path: str,
    target: str,
    fmt: str | None = None,
    document_format: str = "json",
    document_options: dict | None = None,
    mode: str = "errorifexists",
) -> KeyedTable:
    """Read the four sources with fixed schemas, build the panel, write documents and upsert the keyed table.

    ``target`` receives ``documents/`` and ``table/`` (the keyed panel).
    ``mode`` is the save mode of the documents: ``overwrite`` replaces those of
    an earlier run. A panel that repeats a key is rejected before anything is written.
    Text inputs are read permissively, so a malformed cell becomes NULL.
    """
    readings = tables.read_table(spark, readings_path, schemas.READINGS, fmt=fmt, header=False)
    countries = tables.read_table(spark, countries_path, schemas.COUNTRY_CODES, fmt=fmt, header=False)
    emissions = tables.read_table(spark, emissions_path, schemas.EMISSIONS, fmt=fmt, header=True)
    vehicles = tables.read_table(spark, vehicles_path, schemas.VEHICLES, fmt=fmt, header=True)
    panel = country_year_panel(readings, countries, emissions, vehicles, keep_sums=True).cache()
    try:
        table = keyed_panel(spark, f"{target}/table")
        table.check_unique(panel)
        files.write_documents(
            panel_documents(panel), f"{target}/documents", fmt=document_format, mode=mode, options=document_options
        )
        table.upsert(panel.select(*schemas.PANEL_COLUMNS))
    finally:
        panel.unpersist()
    return table


# ------------------------------------------------------- (spark, data_dir) entry points


def source_tables(spark: SparkSession, data_dir: str):
    return (
        tables.readings(spark, data_dir),
        tables.country_codes(spark, data_dir),
        tables.emissions(spark, data_dir),
        tables.vehicles(spark, data_dir),
    )


def country_year_panel_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_year_panel(*source_tables(spark, data_dir))


def panel_precipitation_join_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_with_precipitation(*source_tables(spark, data_dir))


def temperature_emissions_join_query(spark: SparkSession, data_dir: str) -> DataFrame:
    r, c, e, _ = source_tables(spark, data_dir)
    return temperature_emissions_join(r, c, e)


def vehicles_country_only_join_query(spark: SparkSession, data_dir: str) -> DataFrame:
    r, c, e, v = source_tables(spark, data_dir)
    return vehicles_country_only_join(temperature_emissions_join(r, c, e), v)


def vehicles_merge_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cars table, merge it with the temperature-emissions rows, store and return the merge."""
    r, c, e, v = source_tables(spark, data_dir)
    base = workspace.fresh_dir(spark, "vehicles-merge")
    cars = files.store_table(cars_table(v), f"{base}/cars")
    return files.store_table(vehicles_merge(temperature_emissions_join(r, c, e), cars), f"{base}/merged")


def panel_key_coverage_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_key_coverage(*source_tables(spark, data_dir))


def panel_documents_export_query(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = country_year_panel(*source_tables(spark, data_dir), keep_sums=True)
    return export_documents(spark, panel, workspace.fresh_dir(spark, "panel-documents"))


def panel_keyed_upsert_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """First batch: 2005-2009 rows with cars set to 0; second batch: the full panel."""
    panel = one_row_per_key(country_year_panel(*source_tables(spark, data_dir))).cache()
    try:
        table = keyed_panel(spark, workspace.fresh_dir(spark, "panel-keyed"))
        table.upsert(panel.where(F.col("year").between(2005, 2009)).withColumn("cars_in_use", F.lit(0)))
        table.upsert(panel)
    finally:
        panel.unpersist()
    return table.read()


def panel_csv_export_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export twice to one new folder: the second write replaces the first, leaving one copy."""
    panel = country_year_panel(*source_tables(spark, data_dir)).cache()
    target = workspace.fresh_dir(spark, "panel-csv")
    try:
        export_csv(spark, panel, target)
        back = export_csv(spark, panel, target, mode="overwrite")
    finally:
        panel.unpersist()
    return back


def panel_wide_column_roundtrip_query(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = country_year_panel(*source_tables(spark, data_dir))
    return wide_column_roundtrip(spark, panel, workspace.fresh_dir(spark, "panel-wide"))


# Arrival cut-off of the initial panel build, and the starts of later arrival batches.
REFRESH_CUTOFF = dt.datetime(2013, 1, 1, tzinfo=dt.timezone.utc)
REFRESH_BATCH_STARTS = [dt.datetime(2014, 1, 1, tzinfo=dt.timezone.utc)]


def incremental_panel_refresh_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build from readings received before the cut-off, then apply later arrivals batch by batch."""
    readings, countries, emissions, vehicles = source_tables(spark, data_dir)
    table = keyed_panel(spark, workspace.fresh_dir(spark, "panel-incremental"))
    received = F.col("received_at")
    known = readings.where(received < F.lit(REFRESH_CUTOFF))
    table.upsert(one_row_per_key(country_year_panel(known, countries, emissions, vehicles)))
    bounds = [REFRESH_CUTOFF, *REFRESH_BATCH_STARTS, None]
    for start, end in zip(bounds[:-1], bounds[1:]):
        in_batch = received >= F.lit(start)
        so_far = F.lit(True)
        if end is not None:
            in_batch = in_batch & (received < F.lit(end))
            so_far = received < F.lit(end)
        refresh_panel(table, readings.where(in_batch), readings.where(so_far), countries, emissions, vehicles)
    return table.read()
