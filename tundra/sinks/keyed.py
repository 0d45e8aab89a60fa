"""A keyed table with atomic, versioned upserts.

Layout: ``<path>/v=<n>/`` holds the n-th complete snapshot as Parquet. A
version counts only once Spark's job commit has written its ``_SUCCESS``
marker, so a failed or interrupted write is never read, and readers always
see the latest committed version. An upsert never overwrites the files it is
reading: it writes the next version.

Upsert semantics: a batch holding one key twice is rejected before anything
is written; otherwise the stored rows whose key the batch holds are replaced
by the batch rows and the rest are kept. Applying the same batch again yields
the same contents.

One writer per table is assumed; concurrent writers need an external lock or
a transactional table format.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tundra.sources import fs

_VERSION = re.compile(r"^v=(\d+)$")


class DuplicateKeyError(ValueError):
    """A batch holds the same key more than once."""


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: list[str]):
        self.spark, self.path, self.schema, self.keys = spark, path.rstrip("/"), schema, list(keys)

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        found = []
        for name in fs.list_names(self.spark, self.path):
            m = _VERSION.match(name)
            if m and fs.exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                found.append(int(m.group(1)))
        return sorted(found)

    def last_number(self) -> int:
        """The highest version number in use, committed or left by a write that was killed; 0 if there is none."""
        names = map(_VERSION.match, fs.list_names(self.spark, self.path))
        return max((int(m.group(1)) for m in names if m), default=0)

    def read(self, version: int | None = None) -> DataFrame:
        """Contents at ``version`` (default: latest); an empty table before the first upsert."""
        versions = self.versions()
        if version is None and versions:
            version = versions[-1]
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/v={version}")

    def check_unique(self, batch: DataFrame) -> None:
        dup = batch.groupBy(*self.keys).count().where(F.col("count") > 1).limit(1).count()
        if dup:
            raise DuplicateKeyError(f"batch holds a key of {self.keys} more than once; nothing written")

    def upsert(self, batch: DataFrame, replace_keys: DataFrame | None = None) -> int:
        """Merge ``batch`` and commit it as a new version; returns the version number.

        ``replace_keys`` (default: the batch's keys) lists the keys whose stored
        rows are removed before the batch rows are added.
        """
        # The batch is staged once as files, so the key check and the merge read
        # it back instead of computing it twice; the staging folder is this
        # call's own and is removed afterwards.
        staging = f"{self.path}/staging-{uuid.uuid4().hex[:12]}"
        batch.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.parquet(staging)
        try:
            staged = self.spark.read.schema(self.schema).parquet(staging)
            self.check_unique(staged)
            versions = self.versions()
            current = self.read(versions[-1]) if versions else None
            keys = (replace_keys if replace_keys is not None else staged).select(*self.keys).distinct()
            merged = staged if current is None else current.join(keys, self.keys, "left_anti").unionByName(staged)
            version = self.last_number() + 1
            merged.write.mode("errorifexists").parquet(f"{self.path}/v={version}")
        finally:
            fs.delete_own(self.spark, staging)
        return version
