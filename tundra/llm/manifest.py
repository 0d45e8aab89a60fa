"""A Merkle tree over the records of a dataset, and the check of received records against it.

Every record becomes a leaf, the SHA-256 of its fields. The leaves of a source,
ordered by id, are joined in runs of sixteen, level by level, until one digest is
left; the digests of all sources are joined in the same way to the root.

The tree is stored as one row per run with its children's digests and a link to
the run above. A recursive query then climbs from the leaves to the root: at
every run it puts the digest from below in its place among the siblings and
hashes them. A received record is intact if this ends at the root. The leaves of
one run have the same runs above them, so they climb together in one row, which
holds each leaf's own digest but the siblings only once.
"""

from __future__ import annotations

from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tundra import workspace
from tundra.operators.ordering import with_position

RUN = 16

CLIMB_SQL = f"""
WITH RECURSIVE climb (pack, parent, slot, folded, above) AS (
  SELECT p.pack, r.parent, r.slot,
         transform(p.members, m -> coalesce(sha2(concat(
           array_join(slice(r.children, 1, m.slot), ''), m.received,
           array_join(slice(r.children, m.slot + 2, {RUN}), '')), 256), m.received)),
         ''
  FROM {{packs}} p LEFT JOIN {{runs}} r ON r.run = p.parent
  UNION ALL
  SELECT c.pack, r.parent, r.slot,
         transform(c.folded, f -> sha2(concat(
           array_join(slice(r.children, 1, c.slot), ''), f,
           array_join(slice(r.children, c.slot + 2, {RUN}), '')), 256)),
         concat(c.above, array_join(slice(r.children, 1, c.slot), ''), array_join(slice(r.children, c.slot + 2, {RUN}), ''))
  FROM climb c JOIN {{runs}} r ON r.run = c.parent
)
SELECT pack, folded, above FROM climb WHERE parent IS NULL
"""


def record_digest(*fields: Column) -> Column:
    """SHA-256 of the fields in order, each written as its byte count, a colon and its text, or as ``-`` if null."""
    text = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def _above(level: int, n_sources: int) -> list[Column]:
    """``parent``, the run that holds a digest of this ``level``, and ``slot``, its place there from 0; null for the root."""
    alone = F.col("total") <= RUN**level
    joins_sources = F.col("rank").isNotNull() & F.lit(n_sources > 1)
    run = F.when(~alone, F.concat_ws(".", "tree", F.lit(level + 1), F.expr(f"at div {RUN}"))).when(
        joins_sources, F.concat_ws(".", F.lit("sources"), F.lit(1), F.expr(f"rank div {RUN}"))
    )
    slot = F.when(~alone, F.col("at") % RUN).when(joins_sources, F.col("rank") % RUN)
    return [run.alias("parent"), slot.cast("int").alias("slot")]


def _grow(digests: DataFrame, largest: int, n_sources: int) -> tuple[list[DataFrame], DataFrame]:
    """The runs above ``digests`` (tree, rank, total, at, digest) by level, and the last digest of every tree."""
    levels, tops = [], [digests.where("total = 1")]
    while RUN ** len(levels) < largest:
        level = len(levels) + 1
        joined = (
            digests.where(F.col("total") > RUN ** (level - 1))
            .groupBy("tree", "rank", "total", F.expr(f"at div {RUN}").alias("at"))
            .agg(F.array_sort(F.collect_list(F.struct("at", "digest")))["digest"].alias("children"))
            .withColumn("digest", F.sha2(F.array_join("children", ""), 256))
            .select("*", F.concat_ws(".", "tree", F.lit(level), "at").alias("run"), *_above(level, n_sources))
        )
        digests = workspace.materialize(joined, "manifest-runs")
        levels.append(digests.select("run", "parent", "slot", "children"))
        tops.append(digests.where(F.col("total") <= RUN**level).select("tree", "rank", "total", "at", "digest"))
    return levels, reduce(DataFrame.unionByName, tops)


@contextmanager
def _unlimited_recursion(spark: SparkSession):
    """Lift the limit on the rows of a recursive query, which is meant for queries that never end."""
    name = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def verify(records: DataFrame, recorded: Column, received: Column, source: str = "source", key: str = "doc_id") -> DataFrame:
    """Build the tree over the ``recorded`` digests and check every row's ``received`` digest against it.

    Returns ``key``, leaf (the recorded digest), subroot (of the source), root,
    proof_sha256 (of all siblings on the way up, from left to right), folded_root
    (what the received digest leads to) and verified. Every row is a leaf, also
    repeated ones and those with a null key; a null source is a source of its
    own. No rows give no result.
    """
    spark = records.sparkSession
    leaves = workspace.materialize(
        records.select(F.col(key).alias("key"), F.col(source).alias("source"), recorded.alias("digest"), received.alias("received")),
        "manifest-leaves",
    )
    order = [F.asc_nulls_first("source"), F.asc_nulls_first("key"), F.col("digest")]
    placed = with_position(leaves, order, "position", "long")
    sources = placed.groupBy("source").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("total"))
    sources = workspace.materialize(with_position(sources, [F.asc_nulls_first("source")], "rank", "long"), "manifest-sources")
    extent = sources.agg(F.count(F.lit(1)).alias("n"), F.max("total").alias("largest")).first()
    n_sources, largest = extent["n"], extent["largest"] or 0
    of_source = sources.select(F.col("source").alias("_source"), "first", "total", (F.col("rank") - 1).alias("rank"))
    entries = placed.join(of_source, F.col("source").eqNullSafe(F.col("_source"))).select(
        "key", "digest", "received", "rank", "total", F.col("rank").cast("string").alias("tree"), (F.col("position") - F.col("first")).alias("at")
    )
    entries = workspace.materialize(entries.select("*", *_above(0, n_sources)), "manifest-entries")

    levels, subroots = _grow(entries.select("tree", "rank", "total", "at", "digest"), largest, n_sources)
    subroots = workspace.materialize(subroots.select("rank", F.col("digest").alias("subroot")), "manifest-subroots")
    tops = subroots.select(
        F.lit("sources").alias("tree"), F.lit(None).cast("long").alias("rank"), F.lit(n_sources).cast("long").alias("total"),
        F.col("rank").alias("at"), F.col("subroot").alias("digest"),
    )
    upper, root = _grow(tops, n_sources, n_sources)
    root = root.first()
    runs = reduce(DataFrame.unionByName, levels + upper, spark.createDataFrame([], "run string, parent string, slot int, children array<string>"))

    # The leaves that a source has in one run climb together.
    packs = entries.groupBy("parent", "rank").agg(
        F.collect_list(F.struct("slot", "key", "digest", "received")).alias("members")
    ).withColumn("pack", F.concat_ws(".", "rank", "parent"))
    packs = workspace.materialize(packs.join(subroots, "rank"), "manifest-packs")
    with _unlimited_recursion(spark):
        climbed = workspace.materialize(spark.sql(CLIMB_SQL, packs=packs, runs=runs), "manifest-climbs")

    own = runs.select(F.col("run").alias("parent"), "children")
    proven = packs.join(climbed, "pack").join(own, "parent", "left")
    each = proven.select("subroot", "above", "children", F.inline(F.arrays_zip("members", "folded")))
    siblings = F.concat(
        F.coalesce(F.array_join(F.expr("slice(children, 1, members.slot)"), ""), F.lit("")),
        F.coalesce(F.array_join(F.expr(f"slice(children, members.slot + 2, {RUN})"), ""), F.lit("")),
        "above",
    )
    root = F.lit(root["digest"] if root else None).cast("string")
    return each.select(
        F.col("members.key").alias(key),
        F.col("members.digest").alias("leaf"),
        "subroot",
        root.alias("root"),
        F.sha2(siblings, 256).alias("proof_sha256"),
        F.col("folded").alias("folded_root"),
        (F.col("folded") == root).alias("verified"),
    )
