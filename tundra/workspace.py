"""Where jobs put intermediate tables, checkpoints and demonstration outputs.

The shared folder is the one the cluster names in ``spark.checkpoint.dir``
(or the SparkContext checkpoint directory). Only a local session without
either setting gets a fresh private folder, which is then also registered as
its checkpoint directory; a cluster session without one is an error, because
a machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tundra.sources import fs

#: The folder of each table that ``materialize`` has written and returned in this run.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="tundra-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str):
    """Write ``df`` as Parquet to a fresh folder under the shared folder and return the read-back table.

    One job computes and stores the rows; later use reads the files, so the
    lineage before this point is never recomputed, even after an executor is lost.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove the files of ``tables``, which ``materialize`` returned in this run and no later job reads."""
    for table in tables:
        fs.delete_own(table.sparkSession, _written.pop(table))
