"""Arrival intervals of one and of several files give the same monthly means, and each month is emitted once."""

import pytest

from tundra.sources import tables
from tundra.streaming import readings_stream, replay

from table_compare import duckdb_rows, rows_of


@pytest.mark.parametrize("files", [1, 3, 8])
def test_interval_of_several_files_counts_as_one(spark, data_root, tmp_path, files):
    data_dir = f"{data_root}/sf0.001"
    readings, countries = tables.readings(spark, data_dir), tables.country_codes(spark, data_dir)
    bounds = replay.arrival_bounds(readings, 3)
    base, landing = str(tmp_path / "out"), str(tmp_path / "landing")
    for i in range(len(bounds) - 1):
        replay.land_batches(readings, landing, bounds, i, i + 1, files)
        readings_stream.monthly_country(spark, replay.landing_glob(landing), countries, base, str(tmp_path / "checkpoint"))
    result = rows_of(readings_stream.read_monthly(spark, base))
    assert result == duckdb_rows(data_dir, readings_stream.READINGS_STREAM_MONTHLY_COUNTRY_SQL)
    emitted = spark.read.parquet(f"{base}/emitted")
    assert emitted.count() == emitted.select("country", "month").distinct().count() > 0
    final = {(r[0], r[1]): r[2:5] for r in result}
    assert all(final[r["country"], r["month"]] == tuple(r)[2:5] for r in emitted.collect())
