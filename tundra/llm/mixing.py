"""Mixing sources to target weights by systematic sampling.

Every source has a target size in words. Its documents are put in order of
size, each expects ``target / source size`` copies, and the running sum of
these expectations, shifted by one random offset per source, is cut at the
integers: a document is emitted once for each integer its share crosses. So a
source's mix differs from its target by less than the size of its largest
document, and no document is taken more often than its expectation rounded up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tundra import workspace
from tundra.operators.ordering import with_position

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: list[float], share: float, cap: float) -> DataFrame:
    """(source, source_size, target, first) from (source, source_size, n), one row per source.

    The targets add up to ``share`` times all sizes, in proportion to
    ``weights``, which repeat over the sources in code-point order with null
    last. A target stops at ``cap`` times its source's size and the excess goes
    to the others by weight. Sources fill up in order of limit per unit of
    weight, so one pass in that order finds those that reach their limit.
    ``first`` is the position of the source's first document when all documents
    are sorted by source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    before = by_name.rowsBetween(Window.unboundedPreceding, -1)
    place = F.row_number().over(by_name) - 1
    weighted = sources.select(
        "*",
        F.get(F.array(*map(F.lit, map(float, weights))), place % len(weights)).alias("weight"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"),
        (F.col("source_size") * cap).alias("limit"),
    )
    rest = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    everything = Window.partitionBy(F.lit(1))
    level = (F.sum("source_size").over(everything) * share - (F.sum("limit").over(everything) - F.sum("limit").over(rest))) / F.sum(
        "weight"
    ).over(rest)
    # The level rises while sources reach their limit and falls after the first that does not, so its highest value is final.
    levelled = weighted.withColumn("level", level)
    target = F.least("limit", F.max("level").over(everything) * F.col("weight"))
    return levelled.select("source", "source_size", "first", target.alias("target"))


def document_copies(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, cap: float = 2.0, seed: int = 17
) -> DataFrame:
    """(doc_id, size, source_size, target, copies) for each row of ``docs`` (doc_id, text, source).

    The size is the number of words; a null text has none. A null source is a
    source of its own. Equal rows and seeds always give equal copies. The words
    are counted once and only ids, sources and sizes are sorted, so a source
    that holds most rows is spread over many tasks. The per-source table has
    one short row per source.
    """
    sized = workspace.materialize(
        docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "mix-sizes",
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    targets = source_targets(sources, list(weights), share, cap).select(F.col("source").alias("of"), "source_size", "first", "target")
    order = [F.col("source").asc_nulls_last(), F.col("size").asc(), F.col("doc_id").asc_nulls_last()]
    placed = with_position(sized, order, "position", "long")
    expected = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 30)) / F.lit(1 << 30)
    up_to = lambda place: F.floor(offset + place * expected)
    place = F.col("position") - F.col("first")
    return placed.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", (up_to(place) - up_to(place - 1)).alias("copies")
    )


def mix(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it (see ``document_copies`` for the options).

    Rows that share an id, or have none, are all taken as often as the most taken of them.
    """
    copies = document_copies(docs, **options).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies"))
    taken = docs.join(copies.where(F.col("_copies") > 0), F.col("doc_id").eqNullSafe(F.col("_id")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*[docs[c] for c in docs.columns])


def source_mix(docs: DataFrame) -> DataFrame:
    """(doc_id, size, source_size, target, taken) per document; ``taken`` counts the words of all its copies."""
    return document_copies(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def source_mix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
