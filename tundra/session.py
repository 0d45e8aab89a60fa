"""Session settings the jobs are written for.

On a cluster the launcher supplies the session and these settings; this
helper builds an equivalent local session for command-line runs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes: UTC for date arithmetic, adaptive execution for
# runtime re-planning (partition coalescing, skew splitting, broadcast
# conversion of small sides measured at runtime).
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "tundra") -> SparkSession:
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in JOB_SETTINGS.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark
