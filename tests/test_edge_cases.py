"""Hand-built rows for the corner cases of the panel, parsing, geometry and sinks.

Station ids, country names and values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tundra import schemas
from tundra.functions.geo import haversine_km
from tundra.functions.units import mean_text
from tundra.plans import analysis, emissions, glaciers, panel, readings, stations, temperature, vehicles
from tundra.sinks.keyed import DuplicateKeyError, KeyedTable
from tundra.sources import fixed_width

UTC = dt.timezone.utc
T0 = dt.datetime(2010, 1, 3, tzinfo=UTC)


def reading(station, date, obs, value, qflag=None, received=T0):
    return (station, date, obs, value, None, qflag, "S", None, received)


def readings_df(spark, rows):
    return spark.createDataFrame(rows, schemas.READINGS)


def codes_df(spark, rows):
    return spark.createDataFrame(rows, schemas.COUNTRY_CODES)


def emissions_df(spark, rows):
    full = [(c, y, *([float(i) for i in range(1, 21)] if v is None else v)) for c, y, v in rows]
    return spark.createDataFrame(full, schemas.EMISSIONS)


def vehicles_df(spark, rows):
    full = [(c, *counts, "10", "N/A") for c, counts in rows]
    return spark.createDataFrame(full, schemas.VEHICLES)


def test_mean_pools_stations_and_skips_flagged(spark):
    r = readings_df(
        spark,
        [
            reading("AA000000001", "20100101", "TMAX", 100),
            reading("AA000000001", "20100102", "TMAX", 200),
            reading("AA000000002", "20100101", "TMAX", 600),
            reading("AA000000002", "20100103", "TMAX", 999, qflag="X"),
        ],
    )
    c = codes_df(spark, [("AA", "Aland ")])
    rows = temperature.country_year_temperature(r, c).collect()
    assert [(x.country, x.year, x.tmax_avg, x.tmin_avg) for x in rows] == [("Aland", "2010", 30.0, None)]


def test_element_case_and_unknown_code(spark):
    r = readings_df(
        spark, [reading("AA000000001", "20100101", "tmax", 100), reading("ZZ000000001", "20100101", "TMAX", 100)]
    )
    c = codes_df(spark, [("AA", "Aland")])
    assert temperature.country_year_temperature(r, c).count() == 0


def _panel_inputs(spark, vehicle_name):
    r = readings_df(spark, [reading("CD000000001", "20100101", "TMAX", 305), reading("CD000000001", "20100101", "TMIN", 201)])
    c = codes_df(spark, [("CD", "Chad ")])
    e = emissions_df(spark, [(" Chad", "2010 ", None), (" Chad", "2010 ", None), (None, "Year", None)])
    v = vehicles_df(spark, [(vehicle_name, list(range(100, 111)))])
    return r, c, e, v


def test_panel_trims_and_upper_cases_names(spark):
    rows = panel.country_year_panel(*_panel_inputs(spark, "CHAD")).collect()
    assert len(rows) == 1
    row = rows[0]
    assert (row.country, row.year, row.tmax_avg, row.tmin_avg, row.cars_in_use) == ("CHAD", 2010, 30.5, 20.1, 105)
    assert [f.name for f in panel.country_year_panel(*_panel_inputs(spark, "CHAD")).schema.fields] == schemas.PANEL_COLUMNS


def test_panel_vehicle_names_must_be_upper_case(spark):
    assert panel.country_year_panel(*_panel_inputs(spark, "Chad")).count() == 0


def test_documents_carry_exact_ten_digit_means(spark):
    r, c, e, v = _panel_inputs(spark, "CHAD")
    docs = panel.panel_documents(panel.country_year_panel(r, c, e, v, keep_sums=True)).collect()[0]
    assert docs.tmax_avg == "30.5000000000" and docs.tmin_avg == "20.1000000000"
    assert docs.year == "2010" and float(docs.tot_ghg_ex_lucf) == 1.0


@pytest.mark.parametrize(
    "total,count,text",
    [(2345, 10, "23.4500000000"), (1, 3, "0.0333333333"), (2, 3, "0.0666666667"), (-2, 3, "-0.0666666667"), (0, 4, "0.0000000000"), (-5, 10000000000, "-0.0000000001"), (-4, 10000000000, "0.0000000000")],
)
def test_mean_text_rounds_half_up(spark, total, count, text):
    got = spark.range(1).select(mean_text(F.lit(total).cast("long"), F.lit(count).cast("long")).alias("t")).first().t
    assert got == text


def test_unpivot_keeps_nulls_and_repeats(spark):
    counts = [None] + list(range(1, 11))
    v = vehicles_df(spark, [("X", counts), ("X", counts), ("", [None] * 11)])
    long = vehicles.vehicles_long(v)
    assert long.count() == 33
    assert long.where("cars_in_use IS NULL").count() == 2 + 11
    assert vehicles.cars_table(v).count() == 11


def test_station_lines_short_and_blank_wmo(spark):
    def line(i, lat, lon, elev, state, name, gsn="", hcn="", wmo=""):
        return " ".join(
            [i.ljust(11), lat.rjust(8), lon.rjust(9), elev.rjust(6), state.ljust(2), name.ljust(30), gsn.ljust(3), hcn.ljust(3), wmo.ljust(5)]
        )

    full = line("AB000000001", "12.5000", "-45.2500", "120.0", "ST", "STATION ONE", "GSN", "HCN")
    short = line("AB000000002", "13.5000", "-46.2500", "-999.9", "", "STATION TWO")[:71].rstrip()
    bad = line("AB000000003", "??.??", "-46.2500", "10.0", "", "STATION THREE")
    lines = spark.createDataFrame([(full,), (short,), (bad,), (full,)], schemas.STATION_LINES)
    out = {r.id: r for r in fixed_width.parse_stations(lines).collect()}
    assert len(out) == 3
    assert out["AB000000001"].wmoid is None and out["AB000000001"].gsnflag == "GSN"
    assert out["AB000000002"].elevation is None and out["AB000000002"].name == "STATION TWO"
    assert out["AB000000003"].latitude is None
    faults = {r.id: r.reason for r in stations.lines_validation(lines).collect()}
    assert faults == {"AB000000003": "bad_coordinates"}


def test_glacier_dates_and_sentinels(spark):
    base = ["R1", "G1", "20010815", "-9999999", 1.0, 2.0, 1, "1-01", 0.5, -999, 100, 1001, -9.0, -9, -9, 0, 0, 0, 0, 9, 9, ""]
    rows = [tuple(base), tuple(["R2", "G1", "20019999"] + base[3:11] + [-999] + base[12:]), tuple(["R3", "G1", "-9999999"] + base[3:])]
    g = spark.createDataFrame(rows, schemas.GLACIERS)
    typed = {r.RGIId: r for r in glaciers.typed_inventory(g).collect()}
    assert typed["R1"].BgnDate == dt.date(2001, 8, 15) and typed["R2"].BgnDate is None and typed["R3"].BgnDate is None
    assert typed["R1"].Zmin is None and typed["R1"].Slope is None and typed["R1"].Name == ""
    summary = {(r.GLIMSId, r.Year): r for r in glaciers.id_year_summary(g).collect()}
    assert set(summary) == {("G1", "2001"), ("G1", "-999")}
    assert summary[("G1", "2001")].Zmed == (1001 - 999) / 2


def test_haversine_across_the_date_line(spark):
    row = spark.range(1).select(
        haversine_km(F.lit(0.0), F.lit(179.5), F.lit(0.0), F.lit(-179.5)).alias("a"),
        haversine_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(180.0)).alias("b"),
    ).first()
    assert round(row.a, 3) == 111.195 and round(row.b, 3) == 20015.087


def test_keyed_table_upsert_replace_reject_and_idempotence(spark, tmp_path):
    schema = "k string, y int, v double"
    table = KeyedTable(spark, str(tmp_path / "t"), spark.createDataFrame([], schema).schema, ["k", "y"])
    table.upsert(spark.createDataFrame([("a", 1, 1.0), ("b", 1, 2.0)], schema))
    table.upsert(spark.createDataFrame([("a", 1, 5.0)], schema))
    first = sorted(tuple(r) for r in table.read().collect())
    assert first == [("a", 1, 5.0), ("b", 1, 2.0)]
    with pytest.raises(DuplicateKeyError):
        table.upsert(spark.createDataFrame([("c", 1, 1.0), ("c", 1, 2.0)], schema))
    assert sorted(tuple(r) for r in table.read().collect()) == first
    table.upsert(spark.createDataFrame([("a", 1, 5.0)], schema))
    assert sorted(tuple(r) for r in table.read().collect()) == first
    assert table.versions() == [1, 2, 3]


def test_trend_and_association_are_null_without_spread(spark):
    rows = [("A", 2010, 10.0, 0.0, 100), ("B", 2010, 10.0, 0.0, 100), ("B", 2011, 12.0, 0.0, 100)]
    p = spark.createDataFrame(rows, "country string, year int, tmax_avg double, tmin_avg double, cars_in_use int")
    trend = {r.country: r for r in analysis.country_temperature_trend(p).collect()}
    assert trend["A"].n == 1 and trend["A"].slope is None
    assert trend["B"].slope == pytest.approx(1.0) and trend["B"].r2 == pytest.approx(1.0)
    assoc = {r.country: r for r in analysis.vehicles_temperature_association(p).collect()}
    assert assoc["B"].n == 2 and assoc["B"].slope is None and assoc["B"].correlation is None


def test_late_rows_and_days_late(spark):
    r = readings_df(
        spark,
        [
            reading("AA000000001", "20100131", "TMAX", 1, received=dt.datetime(2010, 3, 2, 23, 59, tzinfo=UTC)),
            reading("AA000000001", "20100131", "TMAX", 2, received=dt.datetime(2010, 3, 3, 0, 0, tzinfo=UTC)),
            reading("AA000000001", "20100215", "PRCP", 3, received=dt.datetime(2011, 3, 1, 12, 0, tzinfo=UTC)),
        ],
    )
    late = {x.value: x.days_late for x in readings.late_readings(r).collect()}
    assert late == {2: 30, 3: 365}


def test_validation_reasons_in_order(spark):
    r = readings_df(
        spark,
        [
            reading("AA000000001", "20090230", "TMAX", 100, qflag="X"),
            reading("ZZ000000001", "20090201", "TMAX", 100, qflag="X"),
            reading("AA000000001", "20090201", "TMAX", 9999, qflag="X"),
            reading("AA000000001", "20090201", "TMAX", 9999),
            reading("AA000000001", "20090201", "WT03", 9999),
        ],
    )
    c = codes_df(spark, [("AA", "Aland")])
    got = sorted(x.reason or "valid" for x in readings.classify_readings(r, c).collect())
    assert got == ["bad_date", "flagged", "out_of_range", "unknown_country", "valid"]


def test_emissions_validation_first_rule(spark):
    e = emissions_df(spark, [(None, "Year", None), ("Aland", "20x0", None), ("Aland", "2010", None), ("Aland", "2010", None), ("Nowhere", "2010", None)])
    c = codes_df(spark, [("AA", "Aland ")])
    got = sorted((r.country or "", r.reason, r.copies) for r in emissions.emissions_validation(e, c).collect())
    assert got == [("", "no_country", 1), ("Aland", "bad_year", 1), ("Aland", "repeated", 2), ("Nowhere", "unknown_country", 1)]


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet="0123456789-9 ", min_size=0, max_size=9))
def test_calendar_date_and_year_parsing_match_python(spark, text):
    from tundra.functions.dates import calendar_date
    from tundra.functions.keys import four_digit_year

    row = spark.createDataFrame([(text,)], "t string").select(
        calendar_date(F.col("t")).alias("d"), four_digit_year(F.col("t")).alias("y")
    ).first()
    try:
        expected = dt.datetime.strptime(text, "%Y%m%d").date() if len(text) == 8 and text.isdigit() else None
    except ValueError:
        expected = None
    assert row.d == expected
    stripped = text.strip(" ")
    assert row.y == (int(stripped) if len(stripped) == 4 and stripped.isdigit() else None)
