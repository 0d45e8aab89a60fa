"""Panel regressions against numpy least squares over all rows, with one column per country and year."""

import math

import numpy as np
import pytest

from tundra import schemas
from tundra.plans import models, panel

FEATURES = ["cars_in_use", "tot_ghg_ex_lucf"]


def plain_effects(rows, outcome):
    """n, and per feature (coefficient, standard error), None where the rows leave it open."""
    data = [(r["country"], r["year"], float(r[FEATURES[0]]), float(r[FEATURES[1]]), y) for r in rows for y in [outcome(r)]
            if y is not None and r[FEATURES[0]] is not None and r[FEATURES[1]] is not None]
    if not data:
        return 0, [(None, None)] * 2
    countries, years = sorted({d[0] for d in data}), sorted({d[1] for d in data})
    levels = np.array([[d[0] == c for c in countries] + [d[1] == y for y in years] for d in data], float)
    x = np.array([d[2:4] for d in data])
    spread = np.where(x.std(0) > 0, x.std(0), 1)
    x = (x - x.mean(0)) / spread
    y = np.array([d[4] for d in data])
    design = np.concatenate([x, levels], 1)
    rank = np.linalg.matrix_rank(design, tol=1e-7)
    beta = np.linalg.lstsq(design, y, rcond=1e-10)[0]
    freedom = len(y) - rank
    residual = ((y - design @ beta) ** 2).sum()
    cover = np.linalg.pinv(design.T @ design, rcond=1e-10)
    out = []
    for j in range(2):
        others = np.delete(design, j, 1)
        if np.linalg.matrix_rank(others, tol=1e-7) == rank:
            out.append((None, None))
        else:
            out.append((beta[j] / spread[j], math.sqrt(residual / freedom * cover[j, j]) / spread[j] if freedom > 0 else None))
    return len(y), out


def mean_t(r):
    return None if r["tmax_avg"] is None or r["tmin_avg"] is None else (r["tmax_avg"] + r["tmin_avg"]) / 2


def close(a, b):
    return (a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-12))


def check_effects(table):
    rows = table.collect()
    got = {(r["outcome"], r["feature"]): r for r in models.climate_effects(table).collect()}
    assert len(got) == 4
    for name, outcome in (("t", mean_t), ("prcp_avg", lambda r: r["prcp_avg"])):
        n, expected = plain_effects(rows, outcome)
        for feature, (coefficient, error) in zip(FEATURES, expected):
            r = got[name, feature]
            assert r["n"] == n and close(r["coefficient"], coefficient) and close(r["std_error"], error), (name, feature, r, coefficient, error)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_effects_match_least_squares_with_levels(spark, data_root, name):
    check_effects(panel.panel_with_precipitation(*panel.source_tables(spark, f"{data_root}/{name}")).cache())


# Made-up panels of (country, year, cars, gas, tmax, tmin, precipitation).
BUILT = {
    "one feature follows the country": [(c, y, 10 * i, y * i * i % 7 + 0.5, 9.0 + y % 3 + i, 1.0, 2.0) for i, c in enumerate("abcd") for y in range(2005, 2010)],
    "features move together": [(c, y, (y * i) % 5, 2.0 * ((y * i) % 5) + 1, 9.0 + (y * i) % 3, 1.0, None) for i, c in enumerate("abcd") for y in range(2005, 2010)],
    "no degrees of freedom": [("a", 2005, 1, 2.0, 1.0, 1.0, 1.0), ("a", 2006, 4, 3.0, 2.0, 1.0, 1.0)],
    "separate groups of countries": [(c, y, (i * y) % 11, (i * y * y) % 13 + 0.25, (i + y * y) % 5 + 1.0, 0.0, 1.0 * ((i * y) % 4)) for i, c in enumerate("abcdef") for y in (range(2005, 2009) if i < 3 else range(2010, 2015))],
    "nothing complete": [("a", 2005, None, 1.0, 1.0, None, None)],
}


@pytest.mark.parametrize("name", BUILT)
def test_effects_of_built_panels(spark, name):
    schema = "country string, year int, cars_in_use int, tot_ghg_ex_lucf float, tmax_avg double, tmin_avg double, prcp_avg double"
    check_effects(spark.createDataFrame(BUILT[name], schema))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_backtest_matches_a_fit_per_year(spark, data_root, name):
    table = panel.country_year_panel(*panel.source_tables(spark, f"{data_root}/{name}")).cache()
    features = ["tot_ghg_ex_lucf", "tot_ghg_in_lucf", "cars_in_use", "year"]
    rows = [(r["country"], r["year"], [float(r[f]) for f in features], mean_t(r)) for r in table.collect()
            if mean_t(r) is not None and all(r[f] is not None for f in features)]
    expected = {}
    for year in sorted({r[1] for r in rows}):
        past = [r for r in rows if r[1] < year]
        tested = [r for r in rows if r[1] == year and r[0] in {p[0] for p in past}]
        if not tested:
            continue
        x = np.array([p[2] for p in past])
        centre, spread = x.mean(0), np.where(x.std(0) > 0, x.std(0), 1)
        design = np.c_[np.ones(len(x)), (x - centre) / spread]
        beta = np.linalg.lstsq(design, np.array([p[3] for p in past]), rcond=None)[0]
        errors = [np.r_[1, (np.array(t[2]) - centre) / spread] @ beta - t[3] for t in tested]
        usual = [np.mean([p[3] for p in past if p[0] == t[0]]) - t[3] for t in tested]
        unique = np.linalg.matrix_rank(design, tol=1e-7) == design.shape[1]
        expected[year] = (len(tested), math.sqrt(np.mean(np.square(errors))) if unique else None, math.sqrt(np.mean(np.square(usual))))
    got = {r["year"]: tuple(r)[1:] for r in models.temperature_backtest(table).collect()}
    assert got.keys() == expected.keys() and len(got) > 5
    for year, (n, rmse, baseline) in expected.items():
        assert got[year][0] == n and close(got[year][1], rmse) and close(got[year][2], baseline), (year, got[year], expected[year])


def test_panel_without_rows_has_nothing_to_test(spark):
    assert models.temperature_backtest(spark.createDataFrame([], schemas.PANEL)).count() == 0
