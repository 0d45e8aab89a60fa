"""Regressions over the country-year panel: effects apart from country and year, and a test on unseen years.

The panel is reduced to moments per country and year, or per year; a model is
solved from these in one small task, whatever the size of the readings.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tundra import workspace
from tundra.operators import regression
from tundra.plans.analysis import PREDICT_FEATURES, mean_temperature
from tundra.plans.panel import country_year_panel, panel_with_precipitation, source_tables

EFFECT_FEATURES = ["cars_in_use", "tot_ghg_ex_lucf"]


def climate_effects(panel: DataFrame, features=EFFECT_FEATURES) -> DataFrame:
    """How temperature and precipitation move with each feature, countries and years having levels of their own.

    Ordinary least squares over the complete rows of each outcome. A coefficient
    that the rows don't determine is NULL, and so is its standard error, also when
    no degrees of freedom remain.
    """
    outcomes = F.array(*[F.struct(F.lit(o).alias("outcome"), v.alias("y")) for o, v in (("t", mean_temperature()), ("prcp_avg", F.col("prcp_avg")))])
    rows = panel.select(
        F.col("country").alias("row"), F.col("year").alias("column"), *[F.col(f).cast("double").alias(f) for f in features], F.inline(outcomes)
    ).dropna()
    cells = regression.moments(rows, ["outcome", "row", "column"], [*features, "y"])

    def fit(cells: pd.DataFrame) -> pd.DataFrame:
        n, coefficients, errors = regression.two_way_effects(cells, len(features))
        return pd.DataFrame(
            {"outcome": cells["outcome"].iloc[0], "feature": list(features), "n": n, "coefficient": coefficients, "std_error": errors}
        )

    # An outcome has one cell per country and year at most.
    fitted = cells.groupBy("outcome").applyInPandas(fit, "outcome string, feature string, n long, coefficient double, std_error double")
    wanted = panel.sparkSession.createDataFrame([(o, f) for o in ("t", "prcp_avg") for f in features], "outcome string, feature string")
    return wanted.join(fitted, ["outcome", "feature"], "left").select(
        "outcome", "feature", F.coalesce("n", F.lit(0)).cast("long").alias("n"), F.nanvl("coefficient", F.lit(None)).alias("coefficient"),
        F.nanvl("std_error", F.lit(None)).alias("std_error"),
    )


def temperature_backtest(panel: DataFrame, features=PREDICT_FEATURES) -> DataFrame:
    """Error of the temperature regression on each year when fitted on the years before it.

    ``baseline_rmse`` is the error of predicting every country's mean over its
    earlier years instead. Only complete rows count, and only countries with an
    earlier one are tested. ``rmse`` is NULL when the earlier rows leave a
    coefficient open.
    """
    complete = panel.select("country", "year", *[F.col(f).cast("double").alias(f"x{i}") for i, f in enumerate(features)], mean_temperature().alias("y")).dropna()
    complete = workspace.materialize(complete, "complete-panel")
    width = len(features)
    yearly = regression.moments(complete, ["year"], [*[f"x{i}" for i in range(width)], "y"])

    def fit(years: pd.DataFrame) -> pd.DataFrame:
        """Per year the model of all years before it: its coefficients and the means through which it passes."""
        years = years.sort_values("year")
        n = years["n"].to_numpy(float)
        means = np.array(years["means"].tolist(), float).reshape(-1, width + 1)
        products = np.array(years["products"].tolist(), float).reshape(-1, width + 1, width + 1)
        models = []
        for i in range(1, len(years)):
            centre, gram = regression.combine(n[:i], means[:i], products[:i])
            size = np.diag(gram) + regression.TOLERANCE * n[:i].sum() * centre**2
            slopes = regression.solve(gram[:-1, :-1], gram[:-1, -1], size[:-1])
            models.append((years["year"].iloc[i], slopes.tolist(), centre.tolist()))
        return pd.DataFrame(models, columns=["year", "slopes", "centre"])

    models = yearly.groupBy().applyInPandas(fit, "year int, slopes array<double>, centre array<double>")
    earlier = Window.partitionBy("country").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    past = (
        complete.groupBy("country", "year").agg(F.sum("y").alias("s"), F.count(F.lit(1)).alias("n"))
        .select("country", "year", (F.sum("s").over(earlier) / F.sum("n").over(earlier)).alias("usual"))
        .where(F.col("usual").isNotNull())
    )
    tested = complete.join(past, ["country", "year"]).join(models, "year")
    predicted = F.col("centre")[width]
    for i in range(width):
        predicted = predicted + F.col("slopes")[i] * (F.col(f"x{i}") - F.col("centre")[i])
    rmse = F.sqrt(F.avg(F.pow(predicted - F.col("y"), 2)))
    return tested.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"), F.nanvl(rmse, F.lit(None)).alias("rmse"), F.sqrt(F.avg(F.pow(F.col("usual") - F.col("y"), 2))).alias("baseline_rmse")
    )


def climate_effects_regression_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate_effects(panel_with_precipitation(*source_tables(spark, data_dir)))


def temperature_model_backtest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return temperature_backtest(country_year_panel(*source_tables(spark, data_dir)))
