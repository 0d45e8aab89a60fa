"""Analyses over the country-year panel: trends, changes, correlations, rankings and regressions.

The panel has one row per country and year, so these plans work on a small,
bounded table (countries times years) once the readings are aggregated. All
statistics are built-in aggregates (partial aggregation, no Python); window
partitions are one country or one year.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tundra import schemas, workspace
from tundra.operators import stats
from tundra.operators.reshape import measures_long
from tundra.plans.panel import COUNTRY_YEAR_PANEL_SQL, country_year_panel, source_tables
from tundra.sinks import files

GASES = schemas.GAS_TOTALS


def mean_temperature() -> Column:
    """t = (tmax_avg + tmin_avg) / 2, NULL if either is NULL."""
    return (F.col("tmax_avg") + F.col("tmin_avg")) / 2


def gases_long(panel: DataFrame, ids: list[str], gases=GASES) -> DataFrame:
    return measures_long(panel, ids, list(gases), "gas", "value")


# --------------------------------------------------------------- associations


def vehicles_temperature_association(panel: DataFrame) -> DataFrame:
    """Per country: slope of mean temperature on vehicles in use, and their correlation."""
    t, cars = mean_temperature(), F.col("cars_in_use")
    return panel.groupBy("country").agg(
        stats.pair_count(t, cars).alias("n"),
        stats.slope_strict(t, cars).alias("slope"),
        stats.correlation(t, cars).alias("correlation"),
    )


VEHICLES_TEMPERATURE_ASSOCIATION_SQL = f"""
WITH p AS ({COUNTRY_YEAR_PANEL_SQL}),
q AS (SELECT country, (tmax_avg + tmin_avg) / 2 AS t, CAST(cars_in_use AS DOUBLE) AS c FROM p),
r AS (SELECT country, CASE WHEN t IS NOT NULL AND c IS NOT NULL THEN t END AS y,
             CASE WHEN t IS NOT NULL AND c IS NOT NULL THEN c END AS x FROM q)
SELECT country, count(x) AS n,
       CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS correlation
FROM r GROUP BY 1
"""


def gas_temperature_correlation(panel: DataFrame) -> DataFrame:
    """Correlation of mean temperature with each gas total across all country-years."""
    long = gases_long(panel.withColumn("t", mean_temperature()), ["t"])
    return long.groupBy("gas").agg(
        stats.pair_count(F.col("t"), F.col("value")).alias("n"),
        stats.correlation(F.col("t"), F.col("value")).alias("correlation"),
    )


GAS_TEMPERATURE_CORRELATION_SQL = f"""
WITH p AS ({COUNTRY_YEAR_PANEL_SQL}),
l AS (SELECT (tmax_avg + tmin_avg) / 2 AS t, gas, CAST(value AS DOUBLE) AS v
      FROM p UNPIVOT INCLUDE NULLS (value FOR gas IN ({", ".join(GASES)}))),
r AS (SELECT gas, CASE WHEN t IS NOT NULL AND v IS NOT NULL THEN t END AS y,
             CASE WHEN t IS NOT NULL AND v IS NOT NULL THEN v END AS x FROM l)
SELECT gas, count(x) AS n,
       CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS correlation
FROM r GROUP BY 1
"""


# ------------------------------------------------------------------- trends


def country_temperature_trend(panel: DataFrame) -> DataFrame:
    """Per country: least-squares line of mean temperature on year, with its r2."""
    t, year = mean_temperature(), F.col("year")
    return panel.groupBy("country").agg(
        F.count(t).alias("n"),
        stats.slope(t, year).alias("slope"),
        stats.intercept(t, year).alias("intercept"),
        stats.r2(t, year).alias("r2"),
    )


COUNTRY_TEMPERATURE_TREND_SQL = f"""
WITH p AS ({COUNTRY_YEAR_PANEL_SQL}),
q AS (SELECT country, (tmax_avg + tmin_avg) / 2 AS y,
             CASE WHEN tmax_avg + tmin_avg IS NOT NULL THEN CAST(year AS DOUBLE) END AS x FROM p)
SELECT country, count(y) AS n,
       CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN regr_r2(y, x) END AS r2
FROM q GROUP BY 1
"""


def global_temperature_change(panel: DataFrame) -> DataFrame:
    """Cross-country yearly mean temperature, its change from the previous year, and the overall slope.

    The yearly table has one row per year, so its windows cover a few dozen rows.
    """
    per_country = panel.select("country", "year", mean_temperature().alias("t")).where(F.col("t").isNotNull()).distinct()
    yearly = per_country.groupBy("year").agg(
        F.count_distinct("country").alias("n_countries"), F.avg("t").alias("mean_t")
    )
    ordered = Window.orderBy("year")
    whole = Window.partitionBy()
    prev_year, prev_t = F.lag("year").over(ordered), F.lag("mean_t").over(ordered)
    return yearly.select(
        "year",
        "n_countries",
        "mean_t",
        F.when(prev_year == F.col("year") - 1, F.col("mean_t") - prev_t).alias("change"),
        F.when(
            F.count(F.lit(1)).over(whole) >= 2,
            F.regr_slope(F.col("mean_t"), F.col("year").cast("double")).over(whole),
        ).alias("slope"),
    )


GLOBAL_TEMPERATURE_CHANGE_SQL = f"""
WITH p AS ({COUNTRY_YEAR_PANEL_SQL}),
c AS (SELECT DISTINCT country, year, (tmax_avg + tmin_avg) / 2 AS t FROM p WHERE tmax_avg + tmin_avg IS NOT NULL),
y AS (SELECT year, count(DISTINCT country) AS n_countries, avg(t) AS mean_t FROM c GROUP BY 1)
SELECT y.year, y.n_countries, y.mean_t, y.mean_t - b.mean_t AS change,
       CASE WHEN (SELECT count(*) FROM y) >= 2
            THEN (SELECT regr_slope(mean_t, CAST(year AS DOUBLE)) FROM y) END AS slope
FROM y LEFT JOIN y b ON b.year = y.year - 1
"""


def emission_yearly_changes(panel: DataFrame, start: int = 2005, end: int = 2014, gases=GASES) -> DataFrame:
    """Per country, gas and year in [start, end]: the value and its change from year - 1.

    The previous year is found by an equi-join on (country, gas, year - 1), so
    a gap in the years gives NULL rather than a change over two years.
    """
    long = gases_long(panel.where(F.col("year").between(start, end)), ["country", "year"], gases)
    prev = long.select(
        "country", "gas", (F.col("year") + 1).alias("year"), F.col("value").alias("prev_value")
    )
    change = F.col("value").cast("double") - F.col("prev_value").cast("double")
    return long.join(prev, ["country", "gas", "year"], "left").select(
        "country", "gas", "year", "value", change.alias("change")
    )


EMISSION_YEARLY_CHANGES_SQL = f"""
WITH p AS ({COUNTRY_YEAR_PANEL_SQL}),
l AS (SELECT country, year, gas, value FROM (SELECT * FROM p WHERE year BETWEEN 2005 AND 2014)
      UNPIVOT INCLUDE NULLS (value FOR gas IN ({", ".join(GASES)})))
SELECT a.country, a.gas, a.year, a.value, CAST(a.value AS DOUBLE) - CAST(b.value AS DOUBLE) AS change
FROM l a LEFT JOIN l b ON b.country = a.country AND b.gas = a.gas AND b.year = a.year - 1
"""


def emission_trend_slopes(panel: DataFrame, start: int = 2005, end: int = 2014, gases=GASES) -> DataFrame:
    """Per country and gas: points in the period, slope of value on year, first and last values."""
    long = gases_long(panel, ["country", "year"], gases)
    inside = F.col("year").between(start, end) & F.col("value").isNotNull()
    v, year = F.when(inside, F.col("value")), F.when(inside, F.col("year"))
    return long.groupBy("country", "gas").agg(
        F.count(v).alias("n"),
        stats.slope(v, year).alias("slope"),
        F.min_by(v, F.when(inside, year)).alias("first_value"),
        F.max_by(v, F.when(inside, year)).alias("last_value"),
    )


EMISSION_TREND_SLOPES_SQL = f"""
WITH p AS ({COUNTRY_YEAR_PANEL_SQL}),
l AS (SELECT country, year, gas, value FROM p UNPIVOT INCLUDE NULLS (value FOR gas IN ({", ".join(GASES)}))),
q AS (SELECT country, gas,
             CASE WHEN year BETWEEN 2005 AND 2014 AND value IS NOT NULL THEN value END AS v,
             CASE WHEN year BETWEEN 2005 AND 2014 AND value IS NOT NULL THEN CAST(year AS DOUBLE) END AS x
      FROM l)
SELECT country, gas, count(v) AS n,
       CASE WHEN var_pop(x) > 0 THEN regr_slope(CAST(v AS DOUBLE), x) END AS slope,
       arg_min(v, x) AS first_value, arg_max(v, x) AS last_value
FROM q GROUP BY 1, 2
"""


def temperature_vs_gas_change(panel: DataFrame, gases=GASES) -> DataFrame:
    """Per country, gas and year with a previous-year row: temperature change beside the gas change."""
    values = F.struct(mean_temperature().alias("t"), *[F.col(g).cast("double").alias(g) for g in gases])
    # All rows of the year before; several rows can share a country and year.
    year_before = Window.partitionBy("country").orderBy("year").rangeBetween(-1, -1)
    current = panel.select("country", "year", values.alias("now")).withColumn("earlier", F.collect_list("now").over(year_before))
    pairs = current.withColumn("before", F.explode("earlier"))
    rows = [F.struct(F.lit(g).alias("gas"), (F.col(f"now.{g}") - F.col(f"before.{g}")).alias("gas_change")) for g in gases]
    return pairs.select(
        "country", "year", (F.col("now.t") - F.col("before.t")).alias("temp_change"), F.inline(F.array(*rows))
    ).select("country", "gas", "year", "temp_change", "gas_change")


TEMPERATURE_VS_GAS_CHANGE_SQL = f"""
WITH p AS ({COUNTRY_YEAR_PANEL_SQL}),
l AS (SELECT country, year, (tmax_avg + tmin_avg) / 2 AS t, gas, value
      FROM p UNPIVOT INCLUDE NULLS (value FOR gas IN ({", ".join(GASES)})))
SELECT a.country, a.gas, a.year, a.t - b.t AS temp_change,
       CAST(a.value AS DOUBLE) - CAST(b.value AS DOUBLE) AS gas_change
FROM l a JOIN l b ON b.country = a.country AND b.gas = a.gas AND b.year = a.year - 1
"""


def top_emitters(panel: DataFrame, gas: str = "tot_ghg_ex_lucf", k: int = 5) -> DataFrame:
    """Per year, countries ranked by the gas value (competition ranking), rank <= k with ties."""
    return (
        panel.where(F.col(gas).isNotNull())
        .select("year", "country", F.col(gas).alias("value"))
        .withColumn("rank", F.rank().over(Window.partitionBy("year").orderBy(F.col("value").desc())))
        .where(F.col("rank") <= k)
        .select("year", "rank", "country", "value")
    )


TOP_EMITTERS_BY_YEAR_SQL = f"""
WITH p AS ({COUNTRY_YEAR_PANEL_SQL})
SELECT year, rank, country, value FROM (
  SELECT year, country, tot_ghg_ex_lucf AS value,
         CAST(rank() OVER (PARTITION BY year ORDER BY tot_ghg_ex_lucf DESC) AS INT) AS rank
  FROM p WHERE tot_ghg_ex_lucf IS NOT NULL)
WHERE rank <= 5
"""


# -------------------------------------------------------------- regressions

PREDICT_FEATURES = ["tot_ghg_ex_lucf", "tot_ghg_in_lucf", "cars_in_use", "year"]
COUNTRY_FEATURES = ["tot_ghg_ex_lucf", "cars_in_use"]


def linear_prediction(intercept: Column, coefficients: list[tuple[Column, str]]) -> Column:
    """intercept + sum(coefficient * feature); NULL when any feature is NULL."""
    out = intercept
    for coef, feature in coefficients:
        out = out + coef * F.col(feature).cast("double")
    return out


def fit_temperature_model(panel: DataFrame, features=PREDICT_FEATURES) -> DataFrame:
    """Ordinary least squares with intercept over all complete panel rows (MLlib, normal equations).

    Returns the model as a table of (term, coefficient) rows, ``intercept`` first.
    Without a complete row all coefficients are NULL, and so are the predictions.
    """
    spark = panel.sparkSession
    train = panel.select(mean_temperature().alias("label"), *[F.col(f).cast("double").alias(f) for f in features]).dropna()
    if train.isEmpty():
        return spark.createDataFrame([(t, None) for t in ("intercept", *features)], "term string, coefficient double")
    assembled = VectorAssembler(inputCols=list(features), outputCol="features").transform(train)
    model = LinearRegression(
        featuresCol="features", labelCol="label", solver="normal", regParam=0.0, fitIntercept=True
    ).fit(assembled)
    rows = [("intercept", float(model.intercept))] + [
        (f, float(c)) for f, c in zip(features, model.coefficients.toArray())
    ]
    return spark.createDataFrame(rows, "term string, coefficient double")


def apply_temperature_model(panel: DataFrame, model: DataFrame, features=PREDICT_FEATURES) -> DataFrame:
    """Predict every panel row from a (term, coefficient) model table.

    The model has one row per term (the features plus the intercept), a fixed
    size, so its coefficients become literals of one column expression.
    """
    coef = {r["term"]: r["coefficient"] for r in model.collect()}
    terms = [(F.lit(coef[f]).cast("double"), f) for f in features]
    return panel.select(
        "country",
        "year",
        mean_temperature().alias("label"),
        linear_prediction(F.lit(coef["intercept"]).cast("double"), terms).alias("prediction"),
    )


def fit_country_models(panel: DataFrame, min_rows: int = 4, tolerance: float = 1e-9) -> DataFrame:
    """Per-country OLS of mean temperature on two features, solved in closed form from grouped moments.

    A country with fewer than ``min_rows`` complete rows, or with (nearly)
    collinear or constant features, gets no model.
    """
    x1n, x2n = COUNTRY_FEATURES
    y = mean_temperature()
    complete = y.isNotNull() & F.col(x1n).isNotNull() & F.col(x2n).isNotNull()
    ty, t1, t2 = [F.when(complete, c.cast("double")) for c in (y, F.col(x1n), F.col(x2n))]
    m = panel.groupBy("country").agg(
        F.count(ty).alias("n"),
        F.avg(ty).alias("my"), F.avg(t1).alias("m1"), F.avg(t2).alias("m2"),
        F.var_pop(t1).alias("c11"), F.var_pop(t2).alias("c22"),
        (stats.varies(t1) & stats.varies(t2)).alias("varied"),
        F.covar_pop(t1, t2).alias("c12"), F.covar_pop(t1, ty).alias("c1y"), F.covar_pop(t2, ty).alias("c2y"),
    )
    det = F.col("c11") * F.col("c22") - F.col("c12") * F.col("c12")
    ok = (F.col("n") >= min_rows) & F.col("varied") & (
        det > F.lit(tolerance) * F.col("c11") * F.col("c22")
    )
    b1 = (F.col("c22") * F.col("c1y") - F.col("c12") * F.col("c2y")) / det
    b2 = (F.col("c11") * F.col("c2y") - F.col("c12") * F.col("c1y")) / det
    return m.where(ok).select(
        "country",
        "n",
        (F.col("my") - b1 * F.col("m1") - b2 * F.col("m2")).alias("intercept"),
        b1.alias(f"coef_{x1n}"),
        b2.alias(f"coef_{x2n}"),
    )


def apply_country_models(panel: DataFrame, models: DataFrame) -> DataFrame:
    x1n, x2n = COUNTRY_FEATURES
    joined = panel.join(models.drop("n"), "country", "left")
    return joined.select(
        "country",
        "year",
        mean_temperature().alias("label"),
        linear_prediction(F.col("intercept"), [(F.col(f"coef_{x1n}"), x1n), (F.col(f"coef_{x2n}"), x2n)]).alias(
            "prediction"
        ),
    )


# ------------------------------------------------------- (spark, data_dir) entry points


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_year_panel(*source_tables(spark, data_dir))


def vehicles_temperature_association_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return vehicles_temperature_association(_panel(spark, data_dir))


def gas_temperature_correlation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return gas_temperature_correlation(_panel(spark, data_dir))


def country_temperature_trend_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_temperature_trend(_panel(spark, data_dir))


def global_temperature_change_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return global_temperature_change(_panel(spark, data_dir))


def emission_yearly_changes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return emission_yearly_changes(_panel(spark, data_dir))


def emission_trend_slopes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return emission_trend_slopes(_panel(spark, data_dir))


def temperature_vs_gas_change_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return temperature_vs_gas_change(_panel(spark, data_dir))


def top_emitters_by_year_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_emitters(_panel(spark, data_dir))


def predict_temperature_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the pooled model, save its coefficients with the feature names, predict every panel row."""
    target = workspace.fresh_dir(spark, "temperature-model")
    panel = _panel(spark, data_dir).checkpoint()
    files.write_parquet(fit_temperature_model(panel), target)
    model = spark.read.parquet(target)
    return apply_temperature_model(panel, model)


def predict_temperature_by_country_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per country, save the coefficients, predict every panel row."""
    target = workspace.fresh_dir(spark, "country-models")
    panel = _panel(spark, data_dir).checkpoint()
    files.write_parquet(fit_country_models(panel), target)
    return apply_country_models(panel, spark.read.parquet(target))
