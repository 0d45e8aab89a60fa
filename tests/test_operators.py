"""Operators checked against brute force, and sinks checked by exact round trips.

Coordinates, ids and names below are made up for the tests.
"""

from __future__ import annotations

import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tundra import schemas
from tundra.functions.units import mean_text
from tundra.operators.components import connected_components
from tundra.operators.ordering import with_position
from tundra.operators.spatial import nearest, within
from tundra.sinks import files, wide_column
from tundra.sources.csv_folder import read_csv_folder


def hv(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dl, dn = p2 - p1, math.radians(lon2) - math.radians(lon1)
    h = math.sin(dl / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dn / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(h))


def random_points(rng, n, clustered=False):
    pts = []
    for _ in range(n):
        if clustered and rng.random() < 0.5:
            pts.append((rng.uniform(-89.9, -89.0), rng.uniform(-180, 180)))  # near a pole
        elif clustered and rng.random() < 0.5:
            pts.append((rng.uniform(-1, 1), rng.choice([179.9, -179.9]) + rng.uniform(-0.05, 0.05)))  # date line
        else:
            pts.append((rng.uniform(-90, 90), rng.uniform(-180, 180)))
    return pts


@pytest.mark.parametrize("seed,n_pts,n_tgt", [(1, 300, 50), (2, 200, 3), (3, 150, 400)])
def test_nearest_equals_brute_force(spark, seed, n_pts, n_tgt):
    rng = random.Random(seed)
    pts = random_points(rng, n_pts, clustered=True)
    tgts = [(f"T{i:04d}", lat, lon) for i, (lat, lon) in enumerate(random_points(rng, n_tgt, clustered=True))]
    tgts += [("T9999", tgts[0][1], tgts[0][2])]  # a second target at the same position: the lower id wins
    got = nearest(
        spark.createDataFrame(pts, "lat double, lon double"),
        spark.createDataFrame(tgts, "tid string, lat double, lon double"),
        "tid",
    ).collect()
    got = {(r.lat, r.lon): (r.tid, r.distance_km) for r in got}
    assert len(got) == len(set(pts))
    for lat, lon in set(pts):
        best = min((hv(lat, lon, a, b), t) for t, a, b in tgts)
        tid, d = got[(lat, lon)]
        assert d == pytest.approx(best[0], abs=1e-9)
        assert tid == best[1] or hv(lat, lon, *next((a, b) for t, a, b in tgts if t == tid)) == pytest.approx(best[0], abs=1e-9)


def test_nearest_breaks_ties_by_lowest_id(spark):
    tgts = [("B", 0.0, 1.0), ("A", 0.0, -1.0), ("C", 1.0, 0.0)]
    got = nearest(
        spark.createDataFrame([(0.0, 0.0)], "lat double, lon double"),
        spark.createDataFrame(tgts, "tid string, lat double, lon double"),
        "tid",
    ).first()
    assert got.tid == "A"


def test_within_equals_brute_force(spark):
    rng = random.Random(7)
    pts = [(f"P{i}", rng.uniform(40, 41), rng.uniform(10, 11.5)) for i in range(120)]
    tgts = [(f"S{i}", rng.uniform(40, 41), rng.uniform(10, 11.5)) for i in range(80)]
    got = within(
        spark.createDataFrame(pts, "pid string, lat double, lon double"),
        spark.createDataFrame(tgts, "sid string, lat double, lon double"),
        25.0,
        "pid",
        "sid",
    ).collect()
    expected = {(p, s) for p, a, b in pts for s, c, d in tgts if hv(a, b, c, d) <= 25.0}
    assert {(r.pid, r.sid) for r in got} == expected


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comp.values() for n in members}


def test_connected_components_long_chains_and_stars(spark):
    rng = random.Random(3)
    nodes = [f"n{i:04d}" for i in range(400)]
    chain = [(nodes[i], nodes[i + 1]) for i in range(0, 150)]  # one path of 151 nodes, shuffled
    star = [(nodes[200], nodes[i]) for i in range(201, 260)]
    noise = [(rng.choice(nodes[300:]), rng.choice(nodes[300:])) for _ in range(60)]
    edges = chain + star + noise
    rng.shuffle(edges)
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "id string"),
        spark.createDataFrame(edges, "src string, dst string"),
    ).collect()
    assert {r.id: r.component for r in got} == union_find(nodes, edges)


def test_positions_follow_the_order(spark):
    rng = random.Random(5)
    rows = [(f"name{i:05d}", rng.randint(1, 20)) for i in range(3000)]
    df = spark.createDataFrame(rows, "name string, n long").repartition(7)
    got = with_position(df, [F.col("n").desc(), F.col("name").asc()]).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted((r.position, r.name) for r in got) == [(i + 1, r[0]) for i, r in enumerate(expected)]


@settings(max_examples=40, deadline=None)
@given(st.integers(-(10**15), 10**15), st.integers(1, 10**12))
def test_mean_text_is_exact(spark, total, count):
    got = spark.range(1).select(mean_text(F.lit(total).cast("long"), F.lit(count).cast("long")).alias("t")).first().t
    exact = (Decimal(abs(total)) / Decimal(10 * count)).quantize(Decimal("1e-10"), rounding=ROUND_HALF_UP)
    sign = "-" if total < 0 and exact > 0 else ""
    assert got == f"{sign}{exact:.10f}"


def test_csv_round_trip_keeps_nulls_spaces_quotes_and_unicode(spark, tmp_path):
    rows = [("  padded ", 1, None), ("", 2, 1.5), (None, 3, 2.25), ('comma, "quote"', 4, 1e20), ("Ñandú Øst", 5, -0.0)]
    schema = "name string, k int, v double"
    df = spark.createDataFrame(rows, schema)
    target = str(tmp_path / "csv")
    files.write_delimited(df, target)
    files.write_delimited(df, target, mode="overwrite")
    back = files.read_delimited(spark, target, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_csv_folder_aligns_columns_by_header(spark, tmp_path):
    folder = tmp_path / "regions"
    folder.mkdir()
    (folder / "a.csv").write_text("RGIId,Area,Name\nR1,1.5,Alpha\n", encoding="utf-8")
    (folder / "b.csv").write_text("Name,RGIId,Area\nBeta,R2,2.5\n", encoding="utf-8")
    (folder / "c.csv").write_text("Area,RGIId\n3.5,R3\n", encoding="utf-8")
    (folder / "notes.txt").write_text("not an inventory\n", encoding="utf-8")
    df = read_csv_folder(spark, str(folder), schemas.GLACIERS)
    got = sorted((r.RGIId, r.Area, r.Name) for r in df.collect())
    assert got == [("R1", 1.5, "Alpha"), ("R2", 2.5, "Beta"), ("R3", 3.5, None)]
    assert df.columns == schemas.GLACIER_COLUMNS


def test_wide_column_round_trip(spark, tmp_path):
    rows = [("A B", 2005, None, 1.25), ("A", 2005, 3, None)]
    df = spark.createDataFrame(rows, "country string, year int, cars int, t double")
    catalog = wide_column.catalog_for("t", "row_key", {"country": "string", "year": "int", "cars": "int", "t": "double"})
    keyed = df.withColumn("row_key", wide_column.row_key(F.col("country"), F.col("year")))
    wide_column.write_wide(keyed, catalog, str(tmp_path / "wide"))
    back = wide_column.read_wide(spark, catalog, str(tmp_path / "wide"))
    assert sorted(tuple(r)[1:] for r in back.collect()) == sorted(rows)
    assert back.select("row_key").distinct().count() == 2


def test_outer_merge_on_shared_columns_and_rejects_none(spark):
    from tundra.operators.joins import outer_merge

    left = spark.createDataFrame([("a", 1), ("b", 2)], "k string, x int")
    right = spark.createDataFrame([("b", 20), ("c", 30)], "k string, y int")
    got = sorted(tuple(r) for r in outer_merge(left, right).collect())
    assert got == [("a", 1, None), ("b", 2, 20), ("c", None, 30)]
    with pytest.raises(ValueError):
        outer_merge(left.select("x"), right.select("y"))


def test_text_readers_and_sql_over_views(spark, tmp_path):
    from tundra.sources import fixed_width, tables

    parts = ["AB000000001", "12.5000".rjust(8), "-45.2500".rjust(9), "120.0".rjust(6), "ST", "STATION ONE".ljust(30), "GSN", "   ", "12345"]
    (tmp_path / "stations.txt").write_text(" ".join(parts) + "\n", encoding="utf-8")
    st = fixed_width.read_stations(spark, str(tmp_path / "stations.txt")).first()
    assert (st.id, st.latitude, st.state, st.name, st.gsnflag, st.wmoid) == ("AB000000001", 12.5, "ST", "STATION ONE", "GSN", 12345)
    (tmp_path / "t.csv").write_text("a,b\n1,x\n2,y\n", encoding="utf-8")
    inferred = tables.read_csv_inferred(spark, str(tmp_path / "t.csv"))
    assert dict(inferred.dtypes) == {"a": "int", "b": "string"}
    (tmp_path / "t.tsv").write_text("1\tx\n2\ty\n", encoding="utf-8")
    tsv = tables.read_headerless(spark, str(tmp_path / "t.tsv"), ["n", "s"])
    out = tables.sql_over_views(spark, "SELECT s, count(*) AS c FROM t JOIN u USING (s) GROUP BY s", t=tsv, u=inferred.withColumnRenamed("b", "s"))
    assert sorted(tuple(r) for r in out.collect()) == [("x", 1), ("y", 1)]


def test_operators_accept_empty_inputs(spark):
    from tundra.streaming.replay import arrival_bounds

    no_points = spark.createDataFrame([], "lat double, lon double")
    targets = spark.createDataFrame([("T1", 1.0, 2.0)], "tid string, lat double, lon double")
    assert nearest(no_points, targets, "tid").count() == 0
    assert nearest(spark.createDataFrame([(1.0, 2.0)], "lat double, lon double"), targets.limit(0), "tid").count() == 0
    nodes = spark.createDataFrame([("a",), ("b",)], "id string")
    got = connected_components(nodes, spark.createDataFrame([], "src string, dst string")).collect()
    assert sorted(tuple(r) for r in got) == [("a", "a"), ("b", "b")]
    assert with_position(spark.createDataFrame([], "n long"), [F.col("n")]).count() == 0
    assert arrival_bounds(spark.createDataFrame([], schemas.READINGS), 3) == []


def test_rows_of_repeated_names(spark):
    from tundra.plans.glims import rows_of_repeated_names

    # Made-up survey rows: a repeated name, a single name, an empty and a NULL name.
    rows = [(1, "A"), (2, "A"), (3, "B"), (4, ""), (5, ""), (6, None), (7, None)]
    df = spark.createDataFrame(rows, "anlys_id long, glac_name string")
    assert sorted(r.anlys_id for r in rows_of_repeated_names(df).collect()) == [1, 2]


def test_radius_links_give_the_components_of_all_pairs(spark):
    from tundra.operators.spatial import radius_links

    rng = random.Random(11)
    pts = []
    for c in range(6):  # tight clusters, chains and repeated positions
        lat0, lon0 = rng.uniform(-60, 60), rng.uniform(-179, 179)
        for k in range(25):
            pts.append((f"c{c}-{k:02d}", lat0 + rng.uniform(-0.02, 0.02), lon0 + rng.uniform(-0.02, 0.02)))
        pts += [(f"c{c}-dup{k}", lat0, lon0) for k in range(10)]
    pts += [(f"chain{k:02d}", 10.0, 20.0 + 0.015 * k) for k in range(40)]  # about 1.48 km apart
    pts += [("chain05", 45.0, 7.0), ("lone", -30.0, 100.0)]  # an id listed at two positions
    km = 2.0
    df = spark.createDataFrame(pts, "id string, lat double, lon double")
    nodes = sorted({p[0] for p in pts})
    got = connected_components(df.select("id"), radius_links(df, km)).collect()
    edges = [(a[0], b[0]) for i, a in enumerate(pts) for b in pts[i + 1 :] if a[0] != b[0] and hv(a[1], a[2], b[1], b[2]) <= km]
    assert {r.id: r.component for r in got} == union_find(nodes, edges)


def test_dense_regions_do_not_add_candidates(spark):
    from tundra.operators import spatial

    def largest_cube(n):
        rng = random.Random(5)
        rows = [(f"T{i:05d}", 47 + rng.gauss(0, 0.02), 11 + rng.gauss(0, 0.02)) for i in range(n)] + [("far", -40.0, 170.0)]
        targets = spark.createDataFrame(rows, "tid string, tlat double, tlon double")
        _, members = spatial.target_cubes(spatial._with_vector(targets, "tlat", "tlon", "t"))
        assert members.count() == members.select("tid").distinct().count() == n + 1
        return members.groupBy("cube").count().agg(F.max("count")).first()[0]

    assert largest_cube(500) <= spatial.CUBE_TARGETS
    assert largest_cube(5000) <= spatial.CUBE_TARGETS


def test_nearest_in_and_around_a_dense_cluster(spark):
    rng = random.Random(9)
    near = lambda spread: (47 + rng.gauss(0, spread), 11 + rng.gauss(0, spread))
    tgts = [(f"T{i:04d}", *near(0.02)) for i in range(1500)] + [("far", -40.0, 170.0)]
    pts = [near(0.02) for _ in range(40)] + [near(2.0) for _ in range(40)] + [(-47.0, -169.0), (90.0, 0.0)]
    pts_df = spark.createDataFrame(pts + [(float("nan"), 1.0)], "lat double, lon double")
    got = nearest(pts_df, spark.createDataFrame(tgts, "tid string, lat double, lon double"), "tid").collect()
    assert {(r.lat, r.lon): r.tid for r in got} == {p: min((hv(*p, a, b), t) for t, a, b in tgts)[1] for p in pts}


def test_nearest_rules_out_cubes_without_gathering_them(spark, monkeypatch):
    from tundra import workspace

    plans = {}
    written = workspace.materialize

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return written(df, name)

    monkeypatch.setattr(workspace, "materialize", noted)
    rng = random.Random(17)
    # Made-up places: enough for several levels of cubes, an id at two positions, and rows without a position.
    tgts = [(i, *p) for i, p in enumerate(random_points(rng, 3000))] + [(5, 12.0, 34.0), (6, None, 1.0), (7, 1.0, None)]
    pts = random_points(rng, 60, clustered=True)
    points = spark.createDataFrame([*pts, *pts[:20], (None, 3.0), (3.0, None)], "lat double, lon double")
    got = nearest(points, spark.createDataFrame(tgts, "tid long, lat double, lon double"), "tid").collect()
    assert sorted((r.lat, r.lon, r.tid) for r in got) == sorted((*p, min((hv(*p, a, b), t) for t, a, b in tgts if None not in (a, b))[1]) for p in pts)
    assert "collect_list" not in plans["nearest"]
