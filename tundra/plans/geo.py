"""Glaciers placed on the map: nearest stations and places, station counts in a radius, complexes.

Every spatial match goes through ``tundra.operators.spatial`` (grid-cell
equi-joins), so no plan pairs every glacier with every station or place.
Countries come from the nearest gazetteer place, a reverse geocoder that the
caller supplies as a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tundra import schemas, workspace
from tundra.operators.components import connected_components
from tundra.operators.spatial import nearest, radius_links, within
from tundra.plans import temperature
from tundra.plans.glaciers import (
    ELEVATIONS,
    MISSING_ELEVATION,
    MISSING_SHAPE,
    SHAPES,
    SUMMARY_MEASURES,
    SUMMARY_SCHEMA,
    distinct_glaciers,
    summary_by,
    survey_year,
)
from tundra.sinks import files
from tundra.sources import fixed_width, tables
from tundra.sources.csv_folder import read_csv_folder

# Radius for counting nearby stations, and the distance that joins glaciers into one complex, in km.
STATION_RADIUS_KM = 100.0
COMPLEX_KM = 1.0


def located(glaciers: DataFrame) -> DataFrame:
    return glaciers.where(F.col("CenLat").isNotNull() & F.col("CenLon").isNotNull())


def _points(glaciers: DataFrame) -> DataFrame:
    return glaciers.select(F.col("CenLat").alias("lat"), F.col("CenLon").alias("lon"))


def _attach(glaciers: DataFrame, matches: DataFrame, how: str = "inner") -> DataFrame:
    """Glacier rows with their point's match (joined on the exact centre coordinates)."""
    m = matches.withColumnRenamed("lat", "CenLat").withColumnRenamed("lon", "CenLon")
    return glaciers.join(m, ["CenLat", "CenLon"], how)


def nearest_station(glaciers: DataFrame, lines: DataFrame) -> DataFrame:
    """Per distinct glacier centre: the nearest catalogue station and its distance."""
    positions = fixed_width.station_positions(lines)
    nn = nearest(_points(located(glaciers)), positions, "station_id")
    return nn.select(F.col("lat").alias("CenLat"), F.col("lon").alias("CenLon"), "station_id", "distance_km")


def nearest_place(glaciers: DataFrame, places: DataFrame) -> DataFrame:
    """Per distinct glacier centre: nearest place id, its country and the distance."""
    nn = nearest(_points(located(glaciers)), places.select("place_id", "lat", "lon"), "place_id")
    return nn.join(places.select("place_id", "country"), "place_id").select("lat", "lon", "place_id", "country", "distance_km")


def reverse_geocode(glaciers: DataFrame, places: DataFrame) -> DataFrame:
    """Per distinct glacier: the nearest place and its country (NULL without coordinates)."""
    g = distinct_glaciers(glaciers).select("RGIId", "CenLat", "CenLon")
    return _attach(g, nearest_place(glaciers, places), "left").select("RGIId", "place_id", "country", "distance_km")


def report_keys() -> list[Column]:
    """What the glacier report is grouped by: the country of the nearest place and the survey year."""
    return [F.col("country").alias("Country"), survey_year(F.col("BgnDate")).alias("Year")]


def country_year_report(glaciers: DataFrame, places: DataFrame) -> DataFrame:
    """Means of area, elevations and slope per country of the nearest place and survey year (every row counts)."""
    return summary_by(_attach(located(glaciers), nearest_place(glaciers, places)), report_keys())


def report_audit(published: DataFrame, placed: DataFrame) -> DataFrame:
    """The means of a published report beside those without repeated rows and missing-value codes.

    ``placed`` holds the report's glacier rows with their country. One row per
    country, year and measure also says how many glaciers stand behind it and
    how many of them have the measure's code instead of a value.
    """
    codes = {m: MISSING_ELEVATION if m in ELEVATIONS else MISSING_SHAPE if m in SHAPES else None for m in SUMMARY_MEASURES}
    checks = []
    for measure, code in codes.items():
        missing = F.lit(False) if code is None else F.col(measure) == code
        checks += [
            F.avg(F.when(~missing, F.col(measure).cast("double"))).alias(f"{measure}_mean"),
            F.count(F.when(missing, 1)).alias(f"{measure}_missing"),
        ]
    cleaned = distinct_glaciers(placed).groupBy(*report_keys()).agg(F.count(F.lit(1)).alias("n_glaciers"), *checks)
    measures = [
        F.struct(
            F.lit(m).alias("measure"), F.col(m).alias("published"), F.col(f"{m}_mean").alias("cleaned"), "n_glaciers",
            F.col(f"{m}_missing").alias("n_missing"),
        )
        for m in SUMMARY_MEASURES
    ]
    return published.join(cleaned, ["Country", "Year"]).select("Country", "Year", F.inline(F.array(*measures)))


def area_trend_by_country(surveys: DataFrame, places: DataFrame) -> DataFrame:
    """Surveyed glacier area per country and year, and how fast the country's glaciers change in km2 per year.

    Other glaciers are surveyed every year, so the slope compares each glacier
    only with itself: deviations from its own mean year and area are summed up
    per glacier first, then per country. It is NULL where no glacier has two years.
    """
    dated = surveys.where(F.col("src_date").rlike("^[0-9]{4}")).select(
        "glac_id", F.substring("src_date", 1, 4).cast("int").alias("year"), F.col("cen_lat").alias("lat"), F.col("cen_lon").alias("lon"), "area"
    )
    place = nearest(dated, places, "place_id").join(places.select("place_id", "country"), "place_id").select("lat", "lon", "country")
    yearly = workspace.materialize(
        dated.join(place, ["lat", "lon"]).groupBy("country", "glac_id", "year").agg(F.avg("area").alias("area")), "glacier-years"
    )
    own = yearly.groupBy("country", "glac_id").agg(
        F.regr_sxy("area", "year").alias("sxy"), F.regr_sxx("area", "year").alias("sxx")
    )
    slopes = own.groupBy("country").agg(F.sum("sxy").alias("sxy"), F.sum("sxx").alias("sxx"))
    totals = yearly.groupBy("country", "year").agg(F.count(F.lit(1)).alias("n_glaciers"), F.sum("area").alias("total_area"))
    return totals.join(slopes, "country").select(
        "country", "year", "n_glaciers", "total_area", F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx")).alias("slope")
    )


def country_area_totals(glaciers: DataFrame, places: DataFrame) -> DataFrame:
    rows = _attach(located(distinct_glaciers(glaciers)), nearest_place(glaciers, places))
    return rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_glaciers"),
        F.sum(F.col("Area").cast("double")).alias("total_area"),
        F.avg(F.when(F.col("Zmed") != -999, F.col("Zmed").cast("double"))).alias("mean_zmed"),
    )


def climate_panel(glaciers: DataFrame, places: DataFrame, readings: DataFrame, countries: DataFrame) -> DataFrame:
    """Glacier counts and mean area per country and year beside the national temperatures."""
    g = located(distinct_glaciers(glaciers)).where(~F.col("BgnDate").startswith("-"))
    rows = _attach(g, nearest_place(g, places))
    per = rows.groupBy(
        F.upper(F.trim("country")).alias("country"), F.substring("BgnDate", 1, 4).try_cast("int").alias("year")
    ).agg(F.count(F.lit(1)).alias("n_glaciers"), F.avg(F.col("Area").cast("double")).alias("mean_area"))
    temps = temperature.country_year_temperature(readings, countries).select(
        F.upper(F.trim("country")).alias("country"), F.col("year").try_cast("int").alias("year"), "tmax_avg", "tmin_avg"
    )
    return per.join(temps, ["country", "year"]).select("country", "year", "n_glaciers", "mean_area", "tmax_avg", "tmin_avg")


def stations_within_radius(glaciers: DataFrame, lines: DataFrame, km: float = STATION_RADIUS_KM) -> DataFrame:
    g = located(distinct_glaciers(glaciers)).select("RGIId", F.col("CenLat"), F.col("CenLon"))
    positions = fixed_width.station_positions(lines)
    near = within(
        g.select("RGIId", F.col("CenLat").alias("lat"), F.col("CenLon").alias("lon")), positions, km, "RGIId", "station_id"
    )
    counts = near.groupBy("RGIId").agg(F.count_distinct("station_id").alias("n_stations"))
    nn = nearest(_points(g), positions, "station_id").select("lat", "lon", F.col("distance_km").alias("nearest_km"))
    return (
        _attach(g, nn, "left")
        .join(counts, "RGIId", "left")
        .select("RGIId", F.coalesce("n_stations", F.lit(0)).alias("n_stations"), "nearest_km")
    )


def station_temperature(glaciers: DataFrame, lines: DataFrame, readings: DataFrame) -> DataFrame:
    """Yearly mean daily maximum at each glacier's nearest station (stations pre-aggregated per year).

    Readings are first semi-joined to the stations that are nearest to some
    glacier (a set bounded by the catalogue), so the other stations' rows are
    dropped on the map side before the aggregation.
    """
    g = located(distinct_glaciers(glaciers)).select("RGIId", "CenLat", "CenLon")
    nn = nearest(_points(g), fixed_width.station_positions(lines), "station_id")
    glacier_station = _attach(g, nn).select("RGIId", "station_id")
    needed = nn.select(F.col("station_id").alias("needed_station")).distinct()
    relevant = readings.join(needed, F.col("station") == F.col("needed_station"), "left_semi")
    yearly = (
        temperature.clean_temperatures(relevant, ("TMAX",))
        .groupBy(F.col("station").alias("station_id"), F.substring("date", 1, 4).try_cast("int").alias("year"))
        .agg(F.sum("value").alias("s"), F.count("value").alias("n"))
    )
    return glacier_station.join(yearly, "station_id").select(
        "RGIId", "station_id", "year", (F.col("s").cast("double") / (F.col("n") * 10.0)).alias("tmax_avg"), "n"
    )


def complexes(glaciers: DataFrame, km: float = COMPLEX_KM) -> DataFrame:
    """Glaciers whose centres lie within ``km``, closed under chains; complex id is the smallest RGIId."""
    g = located(distinct_glaciers(glaciers)).select("RGIId", F.col("CenLat").alias("lat"), F.col("CenLon").alias("lon"), "Area")
    comp = connected_components(g.select(F.col("RGIId").alias("id")), radius_links(g, km, "RGIId"))
    rows = comp.join(g.select(F.col("RGIId").alias("id"), "Area"), "id")
    sizes = rows.groupBy("component").agg(
        F.count(F.lit(1)).alias("complex_size"), F.sum(F.col("Area").cast("double")).alias("complex_area")
    )
    return rows.join(sizes, "component").select(
        F.col("id").alias("RGIId"), F.col("component").alias("complex_id"), "complex_size", "complex_area"
    )


# ------------------------------------------------ SQL statements of the results


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (
        f"2 * 6371.0 * asin(sqrt(pow(sin((radians(CAST({lat2} AS DOUBLE)) - radians(CAST({lat1} AS DOUBLE))) / 2), 2)"
        f" + cos(radians(CAST({lat1} AS DOUBLE))) * cos(radians(CAST({lat2} AS DOUBLE)))"
        f" * pow(sin((radians(CAST({lon2} AS DOUBLE)) - radians(CAST({lon1} AS DOUBLE))) / 2), 2)))"
    )


STATION_POSITIONS_SQL = """
SELECT DISTINCT station_id, lat, lon FROM (
  SELECT trim(substr(line, 1, 11)) AS station_id, TRY_CAST(trim(substr(line, 13, 8)) AS DOUBLE) AS lat,
         TRY_CAST(trim(substr(line, 22, 9)) AS DOUBLE) AS lon FROM station_lines)
WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
"""

_NEAREST_PLACE_SQL = f"""
SELECT lat, lon, place_id, country, distance_km FROM (
  SELECT p.lat, p.lon, pl.place_id, pl.country, {haversine_sql('p.lat', 'p.lon', 'pl.lat', 'pl.lon')} AS distance_km,
         row_number() OVER (PARTITION BY p.lat, p.lon ORDER BY {haversine_sql('p.lat', 'p.lon', 'pl.lat', 'pl.lon')}, pl.place_id) AS rn
  FROM (SELECT DISTINCT CenLat AS lat, CenLon AS lon FROM glaciers WHERE CenLat IS NOT NULL AND CenLon IS NOT NULL) p,
       places pl)
WHERE rn = 1
"""

GLACIER_NEAREST_STATION_SQL = f"""
WITH s AS ({STATION_POSITIONS_SQL})
SELECT CenLat, CenLon, station_id, distance_km FROM (
  SELECT p.CenLat, p.CenLon, s.station_id, {haversine_sql('p.CenLat', 'p.CenLon', 's.lat', 's.lon')} AS distance_km,
         row_number() OVER (PARTITION BY p.CenLat, p.CenLon
                            ORDER BY {haversine_sql('p.CenLat', 'p.CenLon', 's.lat', 's.lon')}, s.station_id) AS rn
  FROM (SELECT DISTINCT CenLat, CenLon FROM glaciers WHERE CenLat IS NOT NULL AND CenLon IS NOT NULL) p, s)
WHERE rn = 1
"""

GLACIER_REVERSE_GEOCODE_SQL = f"""
WITH n AS ({_NEAREST_PLACE_SQL})
SELECT g.RGIId, n.place_id, n.country, n.distance_km
FROM (SELECT DISTINCT RGIId, CenLat, CenLon FROM glaciers) g LEFT JOIN n ON n.lat = g.CenLat AND n.lon = g.CenLon
"""

GLACIER_COUNTRY_YEAR_REPORT_SQL = f"""
WITH n AS ({_NEAREST_PLACE_SQL})
SELECT n.country AS Country, substr(g.BgnDate, 1, 4) AS Year, avg(CAST(g.Area AS DOUBLE)) AS Area,
       avg(g.Zmin) AS Zmin, avg(g.Zmax) AS Zmax, avg(g.Zmed) AS Zmed, avg(CAST(g.Slope AS DOUBLE)) AS Slope
FROM glaciers g JOIN n ON n.lat = g.CenLat AND n.lon = g.CenLon
GROUP BY 1, 2
"""

GLACIER_REPORT_AUDIT_SQL = f"""
WITH n AS ({_NEAREST_PLACE_SQL}), r AS ({GLACIER_COUNTRY_YEAR_REPORT_SQL}),
p AS (SELECT * FROM r UNPIVOT (published FOR measure IN (Area, Zmin, Zmax, Zmed, Slope))),
v AS (SELECT * FROM (SELECT n.country AS Country, substr(g.BgnDate, 1, 4) AS Year, CAST(Area AS DOUBLE) AS Area, CAST(Zmin AS DOUBLE) AS Zmin,
             CAST(Zmax AS DOUBLE) AS Zmax, CAST(Zmed AS DOUBLE) AS Zmed, CAST(Slope AS DOUBLE) AS Slope
      FROM (SELECT DISTINCT * FROM glaciers) g JOIN n ON n.lat = g.CenLat AND n.lon = g.CenLon)
      UNPIVOT INCLUDE NULLS (x FOR measure IN (Area, Zmin, Zmax, Zmed, Slope))),
c AS (SELECT *, measure <> 'Area' AND x = CASE measure WHEN 'Slope' THEN -9 ELSE -999 END AS missing FROM v)
SELECT Country, Year, measure, any_value(published) AS published, avg(CASE WHEN NOT missing THEN x END) AS cleaned,
       count(*) AS n_glaciers, count(*) FILTER (WHERE missing) AS n_missing
FROM p JOIN c USING (Country, Year, measure) GROUP BY 1, 2, 3
"""

GLACIER_COUNTRY_AREA_TOTALS_SQL = f"""
WITH n AS ({_NEAREST_PLACE_SQL})
SELECT n.country, count(*) AS n_glaciers, sum(CAST(g.Area AS DOUBLE)) AS total_area,
       avg(CASE WHEN g.Zmed <> -999 THEN CAST(g.Zmed AS DOUBLE) END) AS mean_zmed
FROM (SELECT DISTINCT * FROM glaciers) g JOIN n ON n.lat = g.CenLat AND n.lon = g.CenLon
GROUP BY 1
"""

GLACIER_AREA_TREND_BY_COUNTRY_SQL = f"""
WITH g AS (SELECT *, CAST(substr(src_date, 1, 4) AS INT) AS year FROM glims WHERE regexp_matches(src_date, '^[0-9]{{4}}')),
n AS (SELECT lat, lon, country FROM (
        SELECT p.lat, p.lon, pl.country, row_number() OVER (PARTITION BY p.lat, p.lon
               ORDER BY {haversine_sql('p.lat', 'p.lon', 'pl.lat', 'pl.lon')}, pl.place_id) AS rn
        FROM (SELECT DISTINCT cen_lat AS lat, cen_lon AS lon FROM g) p, places pl) WHERE rn = 1),
y AS (SELECT n.country, g.glac_id, g.year, avg(g.area) AS area FROM g JOIN n ON n.lat = g.cen_lat AND n.lon = g.cen_lon GROUP BY 1, 2, 3),
d AS (SELECT country, year - avg(year) OVER w AS dy, area - avg(area) OVER w AS da FROM y WINDOW w AS (PARTITION BY country, glac_id)),
s AS (SELECT country, sum(dy * da) / nullif(sum(dy * dy), 0) AS slope FROM d GROUP BY 1)
SELECT y.country, y.year, count(*) AS n_glaciers, sum(y.area) AS total_area, any_value(s.slope) AS slope
FROM y JOIN s ON s.country = y.country GROUP BY 1, 2
"""

GLACIER_CLIMATE_PANEL_SQL = f"""
WITH n AS ({_NEAREST_PLACE_SQL}),
t AS ({temperature.COUNTRY_YEAR_TEMPERATURE_SQL}),
g AS (SELECT upper(trim(n.country)) AS country, TRY_CAST(substr(g.BgnDate, 1, 4) AS INT) AS year,
             count(*) AS n_glaciers, avg(CAST(g.Area AS DOUBLE)) AS mean_area
      FROM (SELECT DISTINCT * FROM glaciers WHERE NOT starts_with(BgnDate, '-')) g
      JOIN n ON n.lat = g.CenLat AND n.lon = g.CenLon GROUP BY 1, 2)
SELECT g.country, g.year, g.n_glaciers, g.mean_area, t.tmax_avg, t.tmin_avg
FROM g JOIN t ON upper(trim(t.country)) = g.country AND TRY_CAST(t.year AS INT) = g.year
"""

GLACIER_STATIONS_WITHIN_RADIUS_SQL = f"""
WITH s AS ({STATION_POSITIONS_SQL}),
g AS (SELECT DISTINCT RGIId, CenLat, CenLon FROM glaciers WHERE CenLat IS NOT NULL AND CenLon IS NOT NULL),
d AS (SELECT g.RGIId, s.station_id, {haversine_sql('g.CenLat', 'g.CenLon', 's.lat', 's.lon')} AS km FROM g, s)
SELECT RGIId, count(DISTINCT CASE WHEN km <= 100 THEN station_id END) AS n_stations, min(km) AS nearest_km
FROM d GROUP BY 1
"""

GLACIER_STATION_TEMPERATURE_SQL = f"""
WITH s AS ({STATION_POSITIONS_SQL}),
g AS (SELECT DISTINCT RGIId, CenLat, CenLon FROM glaciers WHERE CenLat IS NOT NULL AND CenLon IS NOT NULL),
n AS (SELECT RGIId, station_id FROM (
        SELECT g.RGIId, s.station_id, row_number() OVER (PARTITION BY g.RGIId
               ORDER BY {haversine_sql('g.CenLat', 'g.CenLon', 's.lat', 's.lon')}, s.station_id) AS rn FROM g, s) WHERE rn = 1),
y AS (SELECT station AS station_id, TRY_CAST(substr(date, 1, 4) AS INT) AS year,
             CAST(sum(value) AS DOUBLE) / (10.0 * count(value)) AS tmax_avg, count(value) AS n
      FROM readings WHERE qflag IS NULL AND observation = 'TMAX' GROUP BY 1, 2)
SELECT n.RGIId, n.station_id, y.year, y.tmax_avg, y.n FROM n JOIN y USING (station_id)
"""


# ------------------------------------------------------- (spark, data_dir) entry points


def glacier_nearest_station_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest_station(tables.glaciers(spark, data_dir), tables.station_lines(spark, data_dir))


def glacier_reverse_geocode_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return reverse_geocode(tables.glaciers(spark, data_dir), tables.places(spark, data_dir))


def publish_report(report: DataFrame, target: str) -> DataFrame:
    """Write a country-year report as one tab-separated UTF-8 file with header, sorted by Country then Year, and read it back."""
    files.write_sorted_report(report, target, ["Country", "Year"])
    return files.read_delimited(report.sparkSession, target, SUMMARY_SCHEMA.format(key="Country"), sep="\t")


def run_country_year_report(spark: SparkSession, inventory: DataFrame, places: DataFrame, target: str) -> DataFrame:
    """Build the report from an inventory and publish it at ``target``."""
    return publish_report(country_year_report(inventory, places), target)


def run_country_year_report_from_csv(spark: SparkSession, inventory_folder: str, places_path: str, target: str) -> DataFrame:
    """The report from every ``*.csv`` inventory file of a folder, columns aligned by header name."""
    inventory = read_csv_folder(spark, inventory_folder, schemas.GLACIERS)
    places = tables.read_table(spark, places_path, schemas.PLACES)
    return run_country_year_report(spark, inventory, places, target)


def glacier_country_year_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_country_year_report(
        spark,
        tables.glaciers(spark, data_dir),
        tables.places(spark, data_dir),
        workspace.fresh_dir(spark, "glacier-report"),
    )


def glacier_report_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report as a file, then set what the file says beside cleaned values."""
    glaciers, places = tables.glaciers(spark, data_dir), tables.places(spark, data_dir)
    placed = _attach(located(glaciers), nearest_place(glaciers, places))
    return report_audit(publish_report(summary_by(placed, report_keys()), workspace.fresh_dir(spark, "glacier-report")), placed)


def glacier_country_area_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_area_totals(tables.glaciers(spark, data_dir), tables.places(spark, data_dir))


def glacier_area_trend_by_country_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_trend_by_country(tables.glims(spark, data_dir), tables.places(spark, data_dir))


def glacier_climate_panel_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate_panel(
        tables.glaciers(spark, data_dir),
        tables.places(spark, data_dir),
        tables.readings(spark, data_dir),
        tables.country_codes(spark, data_dir),
    )


def glacier_stations_within_radius_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations_within_radius(tables.glaciers(spark, data_dir), tables.station_lines(spark, data_dir))


def glacier_station_temperature_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_temperature(
        tables.glaciers(spark, data_dir), tables.station_lines(spark, data_dir), tables.readings(spark, data_dir)
    )


def glacier_complexes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return complexes(tables.glaciers(spark, data_dir))
