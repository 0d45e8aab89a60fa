"""Fixed-width text: the station catalogue.

Each field is cut by 1-based position with ``substring``; a short line simply
yields empty fields, which become NULL, so no line can fail the job. Numbers
go through ``try_cast``: blank or unparsable text is NULL, never an error.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Field:
    name: str
    start: int  # 1-based first position
    length: int
    kind: str = "string"  # string, double or int


# Station catalogue layout: 1-based start and width of each field.
STATION_LAYOUT = (
    Field("id", 1, 11),
    Field("latitude", 13, 8, "double"),
    Field("longitude", 22, 9, "double"),
    Field("elevation", 32, 6, "double"),
    Field("state", 39, 2),
    Field("name", 42, 30),
    Field("gsnflag", 73, 3),
    Field("hcnflag", 77, 3),
    Field("wmoid", 81, 5, "int"),
)

# Elevation written when the height of a station is unknown.
UNKNOWN_ELEVATION = -999.9


def cut(line: Column, field: Field) -> Column:
    """The raw text of ``field``, space-padded as stored."""
    return F.substring(line, field.start, field.length)


def parse_field(line: Column, field: Field) -> Column:
    """Trimmed text with empty as NULL, or a number that is NULL when unparsable."""
    text = F.nullif(F.trim(cut(line, field)), F.lit(""))
    if field.kind == "string":
        return text
    return text.try_cast(field.kind)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A fixed-width text file as one ``line`` column (one row per line)."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_stations(spark: SparkSession, path: str, layout=STATION_LAYOUT) -> DataFrame:
    """The typed station catalogue from a fixed-width text file."""
    return parse_stations(read_lines(spark, path), layout)


def parse_stations(lines: DataFrame, layout=STATION_LAYOUT, line_col: str = "line") -> DataFrame:
    """Typed station catalogue: one row per distinct line, fields per ``layout``."""
    line = F.col(line_col)
    out = lines.select(line_col).distinct().select(
        *[parse_field(line, f).alias(f.name) for f in layout]
    )
    if "elevation" in out.columns:
        out = out.withColumn(
            "elevation",
            F.when(F.col("elevation") != F.lit(UNKNOWN_ELEVATION), F.col("elevation")),
        )
    return out


def coordinate(line: Column, field: Field, limit: float) -> Column:
    """A latitude or longitude parsed from its field, NULL when blank, unparsable or beyond +-limit."""
    value = F.trim(cut(line, field)).try_cast("double")
    return F.when(value.between(-limit, limit), value)


def station_positions(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct (station_id, lat, lon) of catalogue lines with usable coordinates.

    A station listed at several positions offers each of them.
    """
    line = F.col(line_col)
    lat_f, lon_f = STATION_LAYOUT[1], STATION_LAYOUT[2]
    return (
        lines.select(
            F.trim(cut(line, STATION_LAYOUT[0])).alias("station_id"),
            coordinate(line, lat_f, 90.0).alias("lat"),
            coordinate(line, lon_f, 180.0).alias("lon"),
        )
        .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .distinct()
    )
