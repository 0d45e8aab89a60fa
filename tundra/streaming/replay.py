"""Replay a stored readings table into a landing folder in arrival order.

Streaming jobs read readings as files landing in a folder. To backfill
history through the same code path (or to exercise restarts), the stored
table is written out as successive batches ordered by ``received_at``: batch
``k`` holds the rows received in the k-th arrival interval, so each file
source micro-batch sees later arrivals than the one before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def arrival_bounds(readings: DataFrame, batches: int) -> list[dt.datetime]:
    """Up to ``batches + 1`` instants splitting the arrival times into intervals of similar row counts.

    Quantiles come from ``approxQuantile`` (a distributed sketch); the last
    bound lies past the latest arrival. An empty table gives no bounds.
    """
    micros = readings.select(F.unix_micros("received_at").cast("double").alias("t"))
    probs = [i / batches for i in range(1, batches)]
    inner = micros.approxQuantile("t", probs, 0.001) if probs else []
    lo, hi = micros.agg(F.min("t"), F.max("t")).first()
    if lo is None:
        return []
    points = sorted({int(lo), *[int(x) for x in inner], int(hi) + 1})
    return [dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=p) for p in points]


def landing_batch(landing: str, index: int) -> str:
    return f"{landing.rstrip('/')}/batch-{index:05d}"


def land_batches(
    readings: DataFrame, landing: str, bounds: list[dt.datetime], first: int, last: int, files_per_batch: int | None = None
) -> None:
    """Write arrival intervals ``first`` .. ``last - 1`` as landing batches.

    Each has as many files as tasks write it, or ``files_per_batch`` if given.
    Run the stream after each interval, so that one trigger takes all its files.
    """
    received = F.col("received_at")
    for i in range(first, last):
        part = readings.where((received >= F.lit(bounds[i])) & (received < F.lit(bounds[i + 1])))
        if files_per_batch:
            part = part.repartition(files_per_batch)
        part.write.mode("errorifexists").parquet(landing_batch(landing, i))


def landing_glob(landing: str) -> str:
    """Path pattern a file-source stream reads the landing batches through."""
    return f"{landing.rstrip('/')}/batch-*"
