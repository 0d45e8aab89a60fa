"""Station catalogue: typed loading, line validation and groups of co-located stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tundra import workspace
from tundra.operators.components import connected_components
from tundra.operators.spatial import radius_links
from tundra.sinks import files
from tundra.sources import fixed_width, tables

# Distance under which two catalogue stations count as co-located, in km.
COLOCATED_KM = 2.0


def run_catalog_load(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Parse the fixed-width catalogue, write the typed station table and read it back."""
    files.write_parquet(fixed_width.parse_stations(lines), target)
    return spark.read.parquet(target)


def _layout_sql() -> str:
    cols = []
    for f in fixed_width.STATION_LAYOUT:
        text = f"nullif(trim(substr(line, {f.start}, {f.length})), '')"
        if f.kind == "string":
            cols.append(f"{text} AS {f.name}")
        elif f.name == "elevation":
            cols.append(f"CASE WHEN TRY_CAST({text} AS DOUBLE) <> -999.9 THEN TRY_CAST({text} AS DOUBLE) END AS {f.name}")
        else:
            cols.append(f"TRY_CAST({text} AS {'INTEGER' if f.kind == 'int' else 'DOUBLE'}) AS {f.name}")
    return "SELECT " + ", ".join(cols) + " FROM (SELECT DISTINCT line FROM station_lines)"


STATION_CATALOG_LOAD_SQL = _layout_sql()


def lines_validation(lines: DataFrame) -> DataFrame:
    """Distinct lines with unusable coordinates, or whose id is listed on another distinct line."""
    line = F.col("line")
    lat_f, lon_f = fixed_width.STATION_LAYOUT[1], fixed_width.STATION_LAYOUT[2]
    distinct = lines.select("line").distinct().select(
        "line",
        F.trim(fixed_width.cut(line, fixed_width.STATION_LAYOUT[0])).alias("id"),
        fixed_width.coordinate(line, lat_f, 90.0).alias("lat"),
        fixed_width.coordinate(line, lon_f, 180.0).alias("lon"),
    )
    per_id = distinct.groupBy("id").agg(F.count(F.lit(1)).alias("lines_of_id"))
    reason = F.when(F.col("lat").isNull() | F.col("lon").isNull(), "bad_coordinates").when(
        F.col("lines_of_id") > 1, "conflicting_id"
    )
    return distinct.join(per_id, "id").select("line", "id", reason.alias("reason")).where(F.col("reason").isNotNull())


STATION_LINES_VALIDATION_SQL = """
WITH d AS (SELECT DISTINCT line FROM station_lines),
p AS (SELECT line, trim(substr(line, 1, 11)) AS id,
             TRY_CAST(trim(substr(line, 13, 8)) AS DOUBLE) AS lat, TRY_CAST(trim(substr(line, 22, 9)) AS DOUBLE) AS lon
      FROM d),
c AS (SELECT id, count(*) AS k FROM p GROUP BY 1)
SELECT line, id, reason FROM (
  SELECT p.line, p.id,
         CASE WHEN lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon) OR lat < -90 OR lat > 90
                   OR lon < -180 OR lon > 180 THEN 'bad_coordinates'
              WHEN c.k > 1 THEN 'conflicting_id' END AS reason
  FROM p JOIN c USING (id))
WHERE reason IS NOT NULL
"""


def run_lines_validation(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Quarantine the reported lines in their own table, apart from the station table."""
    files.write_parquet(lines_validation(lines), target)
    return spark.read.parquet(target)


def colocated_groups(lines: DataFrame, km: float = COLOCATED_KM) -> DataFrame:
    """Stations linked by listed positions within ``km``, closed under chains; group id is the smallest id."""
    positions = fixed_width.station_positions(lines).select(F.col("station_id").alias("id"), "lat", "lon")
    comp = connected_components(positions.select("id"), radius_links(positions, km))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("id").alias("station_id"), F.col("component").alias("group_id"), "group_size"
    )


# ------------------------------------------------------- (spark, data_dir) entry points


def station_catalog_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_catalog_load(spark, tables.station_lines(spark, data_dir), workspace.fresh_dir(spark, "stations"))


def station_lines_validation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_lines_validation(
        spark, tables.station_lines(spark, data_dir), workspace.fresh_dir(spark, "station-line-faults")
    )


def colocated_station_groups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return colocated_groups(tables.station_lines(spark, data_dir))
