"""Structured Streaming jobs over arriving readings.

All three jobs read landing files with a file source. A trigger takes all files
that have landed, so an arrival interval may consist of any number of files as
long as it lands before the next trigger. The jobs keep their progress in a checkpoint
folder and can be stopped and restarted at any point:

* ``ingest``: drops exact repeats within a batch and against the stored rows of
  the same arrival times, and appends the rest, however late, to a Parquet
  table partitioned by year;
* ``monthly_country``: per micro-batch, late rows go to a quarantine table and
  the rest are reduced to per-(country, month) sums folded into a state
  snapshot written under the batch id (so a replayed batch rebuilds, never
  doubles); a month is emitted once the arrival clock passes 30 days after its
  end;
* ``latest_reading``: a streaming ``max`` of a struct per (station, element) in
  update mode, upserted into a keyed table each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tundra import schemas, workspace
from tundra.functions.dates import day_start_micros, next_month_start
from tundra.functions.keys import country_code, month_text, year_text
from tundra.plans.readings import GRACE_DAYS, late_readings
from tundra.plans.temperature import TEMPERATURE_ELEMENTS, country_names
from tundra.sinks.keyed import KeyedTable
from tundra.sources import fs, tables
from tundra.streaming import replay

COLUMNS = schemas.READINGS_COLUMNS


def read_landing(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed readings as a stream; ``files_per_batch`` limits a micro-batch, for jobs that need no whole intervals."""
    stream = spark.readStream.schema(schemas.READINGS)
    return (stream.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else stream).parquet(path)


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


# ------------------------------------------------------------------ ingest


def ingest(spark: SparkSession, source: str, target: str, checkpoint: str, files_per_batch: int = 100, available_now: bool = True):
    """Append distinct readings to ``target`` (Parquet, one folder per micro-batch, partitioned by year of date).

    No row is dropped for arriving late: repeats are recognised against the
    rows already stored, of which only those of the batch's arrival times are
    read. A micro-batch that runs again after a failure replaces its own folder.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        own = f"batch={batch_id}"
        stored_schema = T.StructType([*schemas.READINGS.fields, T.StructField("batch", T.LongType())])
        rows = batch.select(COLUMNS).distinct()
        if any(name.startswith("batch=") and name != own for name in fs.list_names(spark, target)):
            first, last = batch.agg(F.min("received_at"), F.max("received_at")).first()
            stored = spark.read.schema(stored_schema).parquet(target).where(F.col("batch") != batch_id)
            at = F.col("received_at")
            stored = stored.where(at.isNull() | at.between(F.lit(first), F.lit(last))).select([F.col(c).alias(f"_{c}") for c in COLUMNS])
            same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in COLUMNS]
            rows = rows.join(stored, same, "left_anti")
        by_year = rows.withColumn("year", year_text().try_cast("int"))
        by_year.write.mode("overwrite").partitionBy("year").parquet(f"{target}/{own}")

    stream = read_landing(spark, source, files_per_batch)
    return _run(stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint), available_now)


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(schemas.READINGS).parquet(target).select(*COLUMNS)


# --------------------------------------------------------- monthly country

PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("deadline", T.LongType()),
        T.StructField("tmax_sum", T.LongType()),
        T.StructField("tmax_n", T.LongType()),
        T.StructField("tmin_sum", T.LongType()),
        T.StructField("tmin_n", T.LongType()),
        T.StructField("n_late", T.LongType()),
        T.StructField("clock", T.LongType()),
    ]
)


def month_deadline() -> F.Column:
    """Microseconds of 00:00 UTC on the 31st day after the last day of the reading's month."""
    return day_start_micros(F.date_add(next_month_start(F.col("date")), GRACE_DAYS))


def batch_partials(batch: DataFrame, countries: DataFrame) -> DataFrame:
    """Per (country, month) of one micro-batch: sums and counts of on-time rows, late-row counts,
    and the latest arrival (microseconds) among the group's rows, which advances the arrival clock.
    """
    clean = batch.where(F.col("qflag").isNull() & F.col("observation").isin(*TEMPERATURE_ELEMENTS))
    rows = clean.select(
        country_code().alias("code"),
        month_text().alias("month"),
        "observation",
        "value",
        month_deadline().alias("deadline"),
        (F.unix_micros("received_at") >= month_deadline()).alias("late"),
        F.unix_micros("received_at").alias("arrived"),
    )
    on_time = ~F.coalesce(F.col("late"), F.lit(False))
    aggs = []
    for e in TEMPERATURE_ELEMENTS:
        v = F.when(on_time & (F.col("observation") == e), F.col("value"))
        aggs += [F.sum(v).alias(f"{e.lower()}_sum"), F.count(v).alias(f"{e.lower()}_n")]
    by_code = rows.groupBy("code", "month", "deadline").agg(
        *aggs, F.count(F.when(F.col("late"), 1)).alias("n_late"), F.max("arrived").alias("clock")
    )
    return (
        by_code.join(country_names(countries), "code")
        .groupBy("country", "month", "deadline")
        .agg(*[F.sum(c).alias(c) for c in ("tmax_sum", "tmax_n", "tmin_sum", "tmin_n", "n_late")], F.max("clock").alias("clock"))
        .select(*[f.name for f in PARTIAL_SCHEMA.fields])
    )


def monthly_from_partials(partials: DataFrame) -> DataFrame:
    """Monthly means from partial sums: one row per (country, month) with a counted row."""
    total = partials.groupBy("country", "month").agg(
        *[F.sum(c).alias(c) for c in ("tmax_sum", "tmax_n", "tmin_sum", "tmin_n", "n_late")]
    )

    def mean(e: str) -> F.Column:
        return F.when(F.col(f"{e}_n") > 0, F.col(f"{e}_sum").cast("double") / (F.col(f"{e}_n") * 10.0))

    return total.where(F.col("tmax_n") + F.col("tmin_n") > 0).select(
        "country",
        "month",
        mean("tmax").alias("tmax_avg"),
        mean("tmin").alias("tmin_avg"),
        (F.col("tmax_n") + F.col("tmin_n")).alias("n_counted"),
        "n_late",
    )


STATE_PREFIX = "batch_id="


def _committed_states(spark: SparkSession, base: str) -> list[int]:
    """Batch ids whose state snapshot was fully written."""
    return [
        int(n[len(STATE_PREFIX):])
        for n in fs.list_names(spark, f"{base}/state")
        if n.startswith(STATE_PREFIX) and fs.exists(spark, f"{base}/state/{n}/_SUCCESS")
    ]


def _state_before(spark: SparkSession, base: str, batch_id: int | None) -> DataFrame | None:
    """The snapshot of the latest batch before ``batch_id`` (any batch when None), if there is one."""
    earlier = [b for b in _committed_states(spark, base) if batch_id is None or b < batch_id]
    if not earlier:
        return None
    return spark.read.parquet(f"{base}/state/{STATE_PREFIX}{max(earlier)}")


def monthly_country(
    spark: SparkSession, source: str, countries: DataFrame, base: str, checkpoint: str, available_now: bool = True
):
    """Stream monthly country means.

    Per micro-batch: late rows go to ``base/quarantine``; the batch's partial
    sums are added to the previous state snapshot (one row per country, month:
    bounded by country-months, not by the length of the stream) and the new
    snapshot is written under the batch id; months whose deadline the arrival
    clock has passed are marked with the batch that emits them and written to
    ``base/emitted`` once. A replayed batch id rebuilds the same snapshot from
    the same predecessor, so a restart never counts a batch twice.
    """
    keys = ["country", "month", "deadline"]
    sums = ["tmax_sum", "tmax_n", "tmin_sum", "tmin_n", "n_late"]

    def process(batch: DataFrame, batch_id: int) -> None:
        tag = f"{STATE_PREFIX}{batch_id}"
        late_readings(batch).write.mode("overwrite").parquet(f"{base}/quarantine/{tag}")
        parts = batch_partials(batch, countries).withColumn("emitted_in", F.lit(None).cast("long"))
        previous = _state_before(spark, base, batch_id)
        merged = (parts if previous is None else previous.select(*parts.columns).unionByName(parts)).groupBy(*keys).agg(
            *[F.sum(c).alias(c) for c in sums], F.max("clock").alias("clock"), F.min("emitted_in").alias("emitted_in")
        )
        merged.write.mode("overwrite").parquet(f"{base}/staged/{tag}")
        staged = spark.read.parquet(f"{base}/staged/{tag}")
        clock = staged.agg(F.max("clock")).first()[0] or 0
        final_now = F.col("emitted_in").isNull() & (F.col("deadline") <= F.lit(clock))
        state = staged.withColumn("emitted_in", F.when(final_now, F.lit(batch_id)).otherwise(F.col("emitted_in")))
        state.write.mode("overwrite").parquet(f"{base}/state/{tag}")
        snapshot = spark.read.parquet(f"{base}/state/{tag}")
        monthly_from_partials(snapshot.where(F.col("emitted_in") == batch_id)).write.mode("overwrite").parquet(
            f"{base}/emitted/{tag}"
        )

    writer = read_landing(spark, source).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def read_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Monthly means over everything processed so far (emitted and still open months)."""
    latest = _state_before(spark, base, None)
    if latest is None:
        return monthly_from_partials(spark.createDataFrame([], PARTIAL_SCHEMA))
    return monthly_from_partials(latest)


def read_quarantine(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/quarantine").drop("batch_id")


# ---------------------------------------------------------- latest reading

LATEST_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("observation", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("value", T.IntegerType()),
        T.StructField("qflag", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)


def latest_reading(spark: SparkSession, source: str, table_path: str, checkpoint: str, available_now: bool = True):
    """Keep the newest reading per (station, element): greatest date, then arrival, then value."""
    table = KeyedTable(spark, table_path, LATEST_SCHEMA, ["station", "observation"])
    newest = (
        read_landing(spark, source)
        .groupBy("station", "observation")
        .agg(F.max(F.struct("date", "received_at", "value", "qflag")).alias("m"))
        .select(
            "station",
            "observation",
            F.col("m.date").alias("date"),
            F.col("m.value").alias("value"),
            F.col("m.qflag").alias("qflag"),
            F.col("m.received_at").alias("received_at"),
        )
    )
    writer = (
        newest.writeStream.outputMode("update")
        .foreachBatch(lambda batch, _id: table.upsert(batch))
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now), table


# ------------------------------------------------ SQL statements of the results

READINGS_STREAM_INGEST_SQL = "SELECT DISTINCT * FROM readings"

READINGS_STREAM_MONTHLY_COUNTRY_SQL = """
WITH r AS (
  SELECT trim(c.country) AS country, substr(r.date, 1, 6) AS month, r.observation, r.value,
         coalesce(epoch_us(r.received_at) >= epoch_us(CAST(CAST(try_strptime(substr(r.date, 1, 6) || '01', '%Y%m%d')
                  + INTERVAL 1 MONTH AS DATE) + 30 AS TIMESTAMP)), false) AS late
  FROM readings r JOIN country_codes c ON c.code = substr(r.station, 1, 2)
  WHERE r.qflag IS NULL AND r.observation IN ('TMAX', 'TMIN'))
SELECT country, month,
       CAST(sum(value) FILTER (WHERE NOT late AND observation = 'TMAX') AS DOUBLE)
         / (10.0 * nullif(count(*) FILTER (WHERE NOT late AND observation = 'TMAX'), 0)) AS tmax_avg,
       CAST(sum(value) FILTER (WHERE NOT late AND observation = 'TMIN') AS DOUBLE)
         / (10.0 * nullif(count(*) FILTER (WHERE NOT late AND observation = 'TMIN'), 0)) AS tmin_avg,
       count(*) FILTER (WHERE NOT late) AS n_counted, count(*) FILTER (WHERE late) AS n_late
FROM r GROUP BY 1, 2 HAVING count(*) FILTER (WHERE NOT late) > 0
"""

STATION_LATEST_READING_SQL = """
SELECT station, observation, date, value, qflag, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY station, observation
                               ORDER BY date DESC, received_at DESC, value DESC, qflag DESC NULLS LAST) AS rn
  FROM readings)
WHERE rn = 1
"""


# ------------------------------------------------------- (spark, data_dir) entry points

# Arrival intervals a stored table is replayed in; the job restarts between them.
REPLAY_BATCHES = 2


def _replay_with_restart(spark: SparkSession, data_dir: str, name: str, run) -> str:
    """Replay readings in arrival order: land an interval, run the job until it stops, land the next, restart it."""
    base = workspace.fresh_dir(spark, name)
    readings = tables.readings(spark, data_dir)
    bounds = replay.arrival_bounds(readings, REPLAY_BATCHES)
    landing = f"{base}/landing"
    for i in range(len(bounds) - 1):
        replay.land_batches(readings, landing, bounds, i, i + 1)
        run(replay.landing_glob(landing), base)
    return base


def readings_stream_ingest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    base = _replay_with_restart(
        spark, data_dir, "stream-ingest", lambda src, b: ingest(spark, src, f"{b}/table", f"{b}/checkpoint")
    )
    return read_ingested(spark, f"{base}/table")


def readings_stream_monthly_country_query(spark: SparkSession, data_dir: str) -> DataFrame:
    countries = tables.country_codes(spark, data_dir)
    base = _replay_with_restart(
        spark,
        data_dir,
        "stream-monthly",
        lambda src, b: monthly_country(spark, src, countries, f"{b}/out", f"{b}/checkpoint"),
    )
    return read_monthly(spark, f"{base}/out")


def station_latest_reading_query(spark: SparkSession, data_dir: str) -> DataFrame:
    base = _replay_with_restart(
        spark, data_dir, "stream-latest", lambda src, b: latest_reading(spark, src, f"{b}/state", f"{b}/checkpoint")
    )
    return KeyedTable(spark, f"{base}/state", LATEST_SCHEMA, ["station", "observation"]).read()
