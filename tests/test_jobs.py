"""End-to-end jobs: text inputs, written outputs read back, and results without a SQL statement.

Regressions are checked against numpy least squares (held to the same rows),
sketch estimates against exact counts, and write-then-read jobs by exact
round trips.
"""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tundra import schemas
from tundra.plans import analysis, geo, panel, readings, temperature
from tundra.sources import tables

from table_compare import duckdb_rows, rows_of


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def _write_csv(df, path, header):
    df.write.option("header", header).option("nullValue", "").csv(path)


def test_panel_job_from_csv_writes_documents_and_keyed_table(spark, sf, tmp_path):
    src = tmp_path / "in"
    _write_csv(tables.readings(spark, sf), str(src / "readings.csv"), False)
    _write_csv(tables.country_codes(spark, sf), str(src / "countries.csv"), False)
    _write_csv(tables.emissions(spark, sf), str(src / "emissions.csv"), True)
    _write_csv(tables.vehicles(spark, sf), str(src / "vehicles.csv"), True)
    target = str(tmp_path / "out")
    table = panel.run_panel_job(
        spark, str(src / "readings.csv"), str(src / "countries.csv"), str(src / "emissions.csv"), str(src / "vehicles.csv"), target
    )
    expected = duckdb_rows(sf, panel.COUNTRY_YEAR_PANEL_SQL)
    assert rows_of(table.read()) == expected
    docs = spark.read.schema(panel.DOCUMENT_SCHEMA).json(f"{target}/documents")
    assert docs.count() == len(expected)
    assert docs.where(F.length(F.split("tmax_avg", r"\.")[1]) != 10).count() == 0


def test_malformed_csv_cell_becomes_null(spark, tmp_path):
    path = tmp_path / "vehicles.csv"
    header = ",".join(f.name for f in schemas.VEHICLES.fields)
    path.write_text(header + '\nLANDIA,1,"1,234",,4,5,6,7,8,9,10,11,N/A,12\n', encoding="utf-8")
    row = tables.read_table(spark, str(path), schemas.VEHICLES).first()
    assert row.COUNTRY == "LANDIA" and row.Y2005 == 1 and row.Y2006 is None and row.Y2007 is None and row.Y2015 == 11


def test_glacier_report_from_csv_folder_matches_parquet_input(spark, sf, tmp_path):
    pdf = tables.glaciers(spark, sf).toPandas()
    folder = tmp_path / "inventory"
    folder.mkdir()
    cols = schemas.GLACIER_COLUMNS
    pdf[pdf.O1Region % 2 == 1][cols].to_csv(folder / "odd_regions.csv", index=False)
    pdf[pdf.O1Region % 2 == 0][list(reversed(cols))].to_csv(folder / "even_regions.csv", index=False)
    (folder / "readme.txt").write_text("not an inventory file\n", encoding="utf-8")
    got = geo.run_country_year_report_from_csv(spark, str(folder), tables.table_path(sf, "places"), str(tmp_path / "report"))
    assert rows_of(got) == duckdb_rows(sf, geo.GLACIER_COUNTRY_YEAR_REPORT_SQL)
    report_files = [n for n in os.listdir(tmp_path / "report") if n.endswith(".csv")]
    assert len(report_files) == 1
    lines = (tmp_path / "report" / report_files[0]).read_text(encoding="utf-8").splitlines()
    assert lines[0].split("\t")[:2] == ["Country", "Year"]
    keys = [tuple(line.split("\t")[:2]) for line in lines[1:]]
    assert keys == sorted(keys)


def test_validation_split_is_complete(spark, sf, tmp_path):
    r = tables.readings(spark, sf)
    target = str(tmp_path / "split")
    quarantined = readings.run_readings_validation(spark, r, tables.country_codes(spark, sf), target)
    clean = readings.read_clean(spark, target)
    assert quarantined.count() + clean.count() == r.count()
    both = clean.unionByName(quarantined.select(*schemas.READINGS_COLUMNS))
    assert both.exceptAll(r).count() == 0 and r.exceptAll(both).count() == 0


def test_approx_station_count_within_five_percent(spark, sf):
    got = {(r.country, r.year): r.approx_stations for r in temperature.approx_station_count(tables.readings(spark, sf), tables.country_codes(spark, sf)).collect()}
    con = duckdb.connect()
    exact = dict(
        ((c, y), n)
        for c, y, n in con.execute(
            f"SELECT trim(c.country), substr(r.date, 1, 4), count(DISTINCT station) FROM read_parquet('{sf}/readings.parquet') r "
            f"JOIN read_parquet('{sf}/country_codes.parquet') c ON c.code = substr(r.station, 1, 2) GROUP BY 1, 2"
        ).fetchall()
    )
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_percentiles_within_rank_tolerance(spark, sf):
    got = temperature.approx_tmax_percentiles(tables.readings(spark, sf), tables.country_codes(spark, sf)).collect()
    con = duckdb.connect()
    values = {}
    for c, y, v in con.execute(
        f"SELECT trim(c.country), substr(r.date, 1, 4), r.value / 10.0 FROM read_parquet('{sf}/readings.parquet') r "
        f"JOIN read_parquet('{sf}/country_codes.parquet') c ON c.code = substr(r.station, 1, 2) "
        "WHERE r.qflag IS NULL AND r.observation = 'TMAX'"
    ).fetchall():
        values.setdefault((c, y), []).append(v)
    assert {(r.country, r.year) for r in got} == set(values)
    for r in got:
        vs = sorted(values[(r.country, r.year)])
        n = len(vs)
        assert r.n == n
        tol = max(1, 0.01 * n)
        for q, p in ((0.5, r.p50), (0.9, r.p90)):
            target = int(np.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(vs) if v == p]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def _panel_frame(spark, sf):
    return panel.country_year_panel(*panel.source_tables(spark, sf))


def test_pooled_regression_matches_least_squares(spark, sf):
    p = _panel_frame(spark, sf)
    model = {r.term: r.coefficient for r in analysis.fit_temperature_model(p).collect()}
    pdf = p.toPandas()
    pdf["label"] = (pdf.tmax_avg + pdf.tmin_avg) / 2
    train = pdf.dropna(subset=["label", *analysis.PREDICT_FEATURES])
    x = np.column_stack([np.ones(len(train))] + [train[f].astype(float) for f in analysis.PREDICT_FEATURES])
    beta, *_ = np.linalg.lstsq(x, train.label.to_numpy(), rcond=None)
    fitted = x @ beta
    ours = model["intercept"] + sum(model[f] * train[f].astype(float).to_numpy() for f in analysis.PREDICT_FEATURES)
    assert np.allclose(ours, fitted, rtol=1e-7, atol=1e-7)


def test_country_regressions_match_least_squares(spark, sf):
    p = _panel_frame(spark, sf)
    models = {r.country: r for r in analysis.fit_country_models(p).collect()}
    pdf = p.toPandas()
    pdf["label"] = (pdf.tmax_avg + pdf.tmin_avg) / 2
    x1, x2 = analysis.COUNTRY_FEATURES
    checked = 0
    for country, grp in pdf.dropna(subset=["label", x1, x2]).groupby("country"):
        x = np.column_stack([np.ones(len(grp)), grp[x1].astype(float), grp[x2].astype(float)])
        full_rank = len(grp) >= 4 and np.linalg.matrix_rank(x) == 3
        assert (country in models) == full_rank
        if full_rank:
            beta, *_ = np.linalg.lstsq(x, grp.label.to_numpy(), rcond=None)
            m = models[country]
            ours = m.intercept + m[f"coef_{x1}"] * x[:, 1] + m[f"coef_{x2}"] * x[:, 2]
            assert np.allclose(ours, x @ beta, rtol=1e-6, atol=1e-6)
            checked += 1
    assert checked > 0


def test_monthly_stream_quarantines_late_rows_and_emits_each_month_once(spark, data_root, tmp_path):
    from tundra.streaming import readings_stream, replay

    data_dir = f"{data_root}/sf0.001"
    r = tables.readings(spark, data_dir)
    countries = tables.country_codes(spark, data_dir)
    bounds = replay.arrival_bounds(r, 3)
    landing, base, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for upto in (1, 3):
        replay.land_batches(r, landing, bounds, upto - 1 if upto == 1 else 1, upto)
        readings_stream.monthly_country(spark, replay.landing_glob(landing), countries, base, ckpt)
    quarantined = readings_stream.read_quarantine(spark, base)
    expected = readings.late_readings(r)
    assert quarantined.exceptAll(expected).count() == 0 and expected.exceptAll(quarantined).count() == 0
    emitted = spark.read.parquet(f"{base}/emitted")
    assert emitted.groupBy("country", "month").count().where("count > 1").count() == 0
    final = {(x.country, x.month): x for x in readings_stream.read_monthly(spark, base).collect()}
    for row in emitted.collect():
        assert final[(row.country, row.month)].n_counted == row.n_counted


def test_yearly_layout_overwrites_only_the_years_written(spark, data_root, tmp_path):
    r = tables.readings(spark, f"{data_root}/sf0.001")
    target = str(tmp_path / "by_year")
    readings.write_by_year(r, target)
    before = {row.year: row["count"] for row in spark.read.parquet(target).groupBy("year").count().collect()}
    one_year = r.where(F.substring("date", 1, 4) == "2010").limit(5)
    readings.write_by_year(one_year, target, mode="overwrite")
    after = {row.year: row["count"] for row in spark.read.parquet(target).groupBy("year").count().collect()}
    assert after[2010] == 5
    assert {y: n for y, n in after.items() if y != 2010} == {y: n for y, n in before.items() if y != 2010}
    with pytest.raises(Exception):
        readings.write_by_year(one_year, target)


def test_documents_read_back_as_the_panel(spark, sf):
    from decimal import Decimal

    docs = {(r.country, r.year): r for r in panel.panel_documents_export_query(spark, sf).collect()}
    rows = panel.country_year_panel(*panel.source_tables(spark, sf)).collect()
    assert len(docs) == len(rows)
    for row in rows:
        doc = docs[(row.country, f"{row.year:04d}")]
        assert doc.cars_in_use == row.cars_in_use
        for m in schemas.PANEL_MEASURES:
            value = getattr(row, m)
            text = getattr(doc, m)
            assert (text is None) == (value is None)
            if value is not None:
                assert float(np.float32(text)) == value
        for t in ("tmax_avg", "tmin_avg"):
            text, value = getattr(doc, t), getattr(row, t)
            assert (text is None) == (value is None)
            if value is not None:
                assert len(text.split(".")[1]) == 10 and abs(Decimal(text) - Decimal(value)) <= Decimal("5e-11")


def test_wide_column_round_trip_equals_the_panel(spark, sf):
    back = panel.panel_wide_column_roundtrip_query(spark, sf)
    assert back.select("row_key").distinct().count() == back.count()
    assert rows_of(back.drop("row_key")) == duckdb_rows(sf, panel.COUNTRY_YEAR_PANEL_SQL)


def test_point_keys_read_back_as_the_same_floats(spark, sf):
    from tundra.plans import glaciers

    keys = glaciers.glacier_point_keys_query(spark, sf)
    parts = F.split("coord_key", ",")
    mismatched = keys.where(
        (parts[0].cast("float") != F.col("CenLat")) | (parts[1].cast("float") != F.col("CenLon"))
    )
    assert keys.count() > 0 and mismatched.count() == 0
    g = tables.glaciers(spark, sf).where("CenLat IS NOT NULL AND CenLon IS NOT NULL")
    assert keys.count() == g.select("CenLat", "CenLon").distinct().count()
    assert keys.agg(F.sum("n_glaciers")).first()[0] == g.groupBy("CenLat", "CenLon").agg(F.count_distinct("RGIId").alias("n")).agg(F.sum("n")).first()[0]


def test_stream_ingest_drops_repeats_across_batches_and_restarts(spark, tmp_path):
    import datetime as dt

    from tundra.streaming import readings_stream

    utc = dt.timezone.utc
    # Made-up readings: the second batch repeats one row of the first and adds a correction.
    first = [
        ("AA000000001", "20100101", "TMAX", 100, None, None, "S", None, dt.datetime(2010, 1, 2, 10, tzinfo=utc)),
        ("AA000000001", "20100102", "TMAX", 110, None, None, "S", None, dt.datetime(2010, 1, 3, 10, tzinfo=utc)),
    ]
    second = [
        first[1],
        ("AA000000001", "20100102", "TMAX", 115, None, None, "S", None, dt.datetime(2010, 1, 4, 10, tzinfo=utc)),
    ]
    landing, table, ckpt = tmp_path / "landing", str(tmp_path / "table"), str(tmp_path / "ckpt")
    for i, rows in enumerate((first, second)):
        spark.createDataFrame(rows, schemas.READINGS).coalesce(1).write.parquet(str(landing / f"batch-{i:05d}"))
        readings_stream.ingest(spark, str(landing / "batch-*"), table, ckpt)
    got = sorted((r.date, r.value) for r in readings_stream.read_ingested(spark, table).collect())
    assert got == [("20100101", 100), ("20100102", 110), ("20100102", 115)]


def test_latest_reading_state_never_goes_back(spark, tmp_path):
    import datetime as dt

    from tundra.streaming import readings_stream

    utc = dt.timezone.utc
    # Made-up readings: batch 2 brings an older date (ignored) and a correction of the newest date.
    first = [("BB000000001", "20100105", "TMIN", -50, None, None, "S", None, dt.datetime(2010, 1, 6, tzinfo=utc))]
    second = [
        ("BB000000001", "20100104", "TMIN", -70, None, None, "S", None, dt.datetime(2010, 1, 9, tzinfo=utc)),
        ("BB000000001", "20100105", "TMIN", -55, None, "X", "S", None, dt.datetime(2010, 1, 8, tzinfo=utc)),
    ]
    landing = tmp_path / "landing"
    for i, rows in enumerate((first, second)):
        spark.createDataFrame(rows, schemas.READINGS).coalesce(1).write.parquet(str(landing / f"batch-{i:05d}"))
        _, table = readings_stream.latest_reading(spark, str(landing / "batch-*"), str(tmp_path / "state"), str(tmp_path / "ckpt"))
        state = {(r.station, r.observation): (r.date, r.value, r.qflag) for r in table.read().collect()}
        expected = ("20100105", -50, None) if i == 0 else ("20100105", -55, "X")
        assert state == {("BB000000001", "TMIN"): expected}
