"""Repeated, interrupted and one-sided runs, and statistics of constant groups spread over partitions."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tundra import schemas
from tundra.operators import stats
from tundra.operators.components import connected_components
from tundra.plans import analysis, panel, readings
from tundra.sinks.keyed import KeyedTable
from tundra.sources import tables
from tundra.streaming import readings_stream, replay


def test_long_chain_with_random_numbers_is_one_component(spark):
    ids = list(range(2000))
    random.Random(8).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    found = connected_components(spark.range(2001), edges).collect()
    assert {r["component"] for r in found if r["id"] < 2000} == {0} and len(found) == 2001


def test_constant_groups_have_no_statistics(spark):
    rows = spark.range(4000).select((F.col("id") % 400).alias("g"), F.lit(0.1).alias("x"), (F.col("id") * 0.7).alias("y")).repartition(4)
    x, y = F.col("x"), F.col("y")
    found = rows.groupBy("g").agg(stats.slope(y, x).alias("s"), stats.r2(y, x).alias("r"), stats.correlation(x, y).alias("c"))
    assert found.where("s is not null or r is not null or c is not null").count() == 0


def test_upsert_goes_on_after_a_killed_write(spark, tmp_path):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])
    table = KeyedTable(spark, str(tmp_path / "t"), schema, ["k"])
    table.upsert(spark.createDataFrame([(1, 1)], schema))
    (tmp_path / "t" / "v=2").mkdir()
    table.upsert(spark.createDataFrame([(1, 5)], schema))
    assert [tuple(r) for r in table.read().collect()] == [(1, 5)]


def test_validation_of_only_valid_or_only_invalid_readings(spark, data_root, tmp_path):
    source, countries = tables.readings(spark, f"{data_root}/sf0.001"), tables.country_codes(spark, f"{data_root}/sf0.001")
    split = readings.classify_readings(source, countries)
    for name, wanted in (("valid", F.col("reason").isNull()), ("invalid", F.col("reason").isNotNull())):
        part = split.where(wanted).select(*schemas.READINGS_COLUMNS)
        target = str(tmp_path / name)
        quarantined = readings.run_readings_validation(spark, part, countries, target).count()
        clean = readings.read_clean(spark, target).count()
        assert (quarantined, clean) == ((0, part.count()) if name == "valid" else (part.count(), 0))


def test_panel_job_runs_twice_on_one_target(spark, data_root, tmp_path):
    paths = [f"{data_root}/sf0.001/{t}.parquet" for t in ("readings", "country_codes", "emissions", "vehicles")]
    counts = []
    for _ in range(2):
        panel.run_panel_job(spark, *paths, str(tmp_path / "out"), mode="overwrite")
        counts.append(spark.read.json(str(tmp_path / "out" / "documents")).count())
    assert counts[0] == counts[1] > 0


def test_codes_with_one_name_are_refreshed_together(spark):
    countries = spark.createDataFrame([("AA", "Chad"), ("BB", "chad "), ("CC", "Peru")], "code string, country string")
    arrivals = spark.createDataFrame([("AA000000001", "20100101")], "station string, date string")
    codes, keys = panel.touched_keys(arrivals, countries)
    assert sorted(tuple(r) for r in codes.collect()) == [("AA", "2010"), ("BB", "2010")]
    assert [tuple(r) for r in keys.collect()] == [("CHAD", 2010)]


def test_prediction_without_a_complete_row_is_null(spark, data_root):
    rows = panel.country_year_panel_query(spark, f"{data_root}/sf0.001")
    bare = rows.withColumn(analysis.PREDICT_FEATURES[0], F.lit(None).cast("double"))
    predicted = analysis.apply_temperature_model(bare, analysis.fit_temperature_model(bare))
    assert predicted.where("prediction is not null").count() == 0 < predicted.count()


@pytest.mark.parametrize("files", [1, 3])
def test_stream_ingest_keeps_every_distinct_reading(spark, data_root, tmp_path, files):
    source = tables.readings(spark, f"{data_root}/sf0.001")
    bounds = replay.arrival_bounds(source, 2)
    for i in range(2):
        replay.land_batches(source, str(tmp_path / "landing"), bounds, i, i + 1, files_per_batch=files)
        readings_stream.ingest(
            spark, str(tmp_path / "landing" / "batch-*"), str(tmp_path / "table"), str(tmp_path / "checkpoint"), files_per_batch=1
        )
    stored = readings_stream.read_ingested(spark, str(tmp_path / "table"))
    assert stored.count() == source.distinct().count() == stored.distinct().count()
