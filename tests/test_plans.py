"""Plan checks and equivalences.

Plans are read from ``explain`` output: no Python evaluation nodes anywhere,
one scan of the readings in the panel, no Cartesian or nested-loop joins in
the spatial operators, and filters and column pruning pushed into the scans.
"""

from __future__ import annotations

import contextlib
import io
from functools import reduce

import pytest
from pyspark.sql import functions as F

from tundra.operators import spatial
from tundra.plans import panel, temperature, vehicles
from tundra.sources import fixed_width, tables

from table_compare import rows_of

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
CROSS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def test_panel_plan_scans_readings_once_with_pushdown(spark, sf):
    text = plan_text(panel.country_year_panel(*panel.source_tables(spark, sf)))
    assert text.count("readings.parquet") == 1
    assert "PushedFilters: [IsNull(qflag), In(observation, [TMAX,TMIN])]" in text
    assert "ReadSchema: struct<station:string,date:string,observation:string,value:int,qflag:string>" in text
    assert not any(node in text for node in PYTHON_NODES + CROSS_NODES)


def test_spatial_joins_are_equi_joins(spark, sf):
    g = tables.glaciers(spark, sf).select(F.col("CenLat").alias("lat"), F.col("CenLon").alias("lon"), "RGIId")
    positions = fixed_width.station_positions(tables.station_lines(spark, sf))
    radius = spatial.within(g, positions, 100.0, "RGIId", "station_id")
    targets = spatial._with_vector(positions.select(F.col("lat").alias("tlat"), F.col("lon").alias("tlon"), F.col("station_id").alias("tid")), "tlat", "tlon", "t")
    level = spatial._with_vector(g, "lat", "lon", "p").select("*", *spatial._cell("p", 0.05)).join(
        spatial._replicate(targets, 0.05), ["cx", "cy", "cz"]
    )
    links = spatial.radius_links(g.withColumnRenamed("RGIId", "id"), 1.0)
    for df in (radius, level, links):
        text = plan_text(df)
        assert not any(node in text for node in PYTHON_NODES + CROSS_NODES)


def test_pivot_equals_self_joins(spark, sf):
    r, c = tables.readings(spark, sf), tables.country_codes(spark, sf)
    pivot = temperature.country_year_temperature(r, c)
    long = temperature.country_year_element_mean(r, c)
    keys = long.select("country", "year").distinct()
    tmax = long.where("observation = 'TMAX'").select("country", "year", F.col("average").alias("tmax_avg"))
    tmin = long.where("observation = 'TMIN'").select("country", "year", F.col("average").alias("tmin_avg"))
    joined = keys.join(tmax, ["country", "year"], "left").join(tmin, ["country", "year"], "left")
    assert rows_of(pivot) == rows_of(joined.select(*pivot.columns))


def test_unpivot_equals_union_of_projections(spark, sf):
    v = tables.vehicles(spark, sf)
    projections = [
        v.select(F.col("COUNTRY").alias("country"), F.lit(y).alias("year"), F.col(f"Y{y}").alias("cars_in_use"))
        for y in range(2005, 2016)
    ]
    assert rows_of(vehicles.vehicles_long(v)) == rows_of(reduce(lambda a, b: a.unionByName(b), projections))
    text = plan_text(vehicles.vehicles_long(v))
    assert text.count("vehicles.parquet") == 1


def test_glacier_report_finds_countries_without_gathering_cubes(spark, monkeypatch):
    from tundra import schemas, workspace
    from tundra.plans import geo

    plans = {}
    written = workspace.materialize

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return written(df, name)

    monkeypatch.setattr(workspace, "materialize", noted)
    # Made-up glaciers: an exact repeat counts twice, one without a position is left out, one has no date.
    column = {f.name: f.dataType for f in schemas.GLACIERS}
    rows = [("a", 10.0, 20.0, "20010101", 2.0), ("a", 10.0, 20.0, "20010101", 2.0), ("b", 10.5, 20.5, "20019999", 5.0),
            ("c", None, 20.0, "20010101", 99.0), ("d", -40.0, 170.0, None, 7.0)]
    known = spark.createDataFrame(rows, "RGIId string, CenLat double, CenLon double, BgnDate string, Area double")
    glaciers = known.select(*[(F.col(c) if c in known.columns else F.lit(None)).cast(t).alias(c) for c, t in column.items()])
    # Places in two countries; so many in the first that its cubes are split.
    places = spark.createDataFrame(
        [(i, f"P{i}", 10 + i / 500, 20 + i / 500, "North") for i in range(300)] + [(999, "Q", -41.0, 171.0, "South")], schemas.PLACES
    )
    report = geo.country_year_report(glaciers, places).select("Country", "Year", "Area").collect()
    assert sorted(map(tuple, report), key=str) == [("North", "2001", 3.0), ("South", None, 7.0)]
    # The cubes around a glacier are compared one by one, not gathered in a list first.
    assert "collect_list" not in plans["nearest"]
