"""Exact top-k search by inner product as a Voronoi join.

A fixed number of vectors serve as pivots and every vector belongs to the cell
of its nearest pivot. A cell is summarised by its size and radius, which bound
the best score that any of its vectors can reach with a query. A query is sent
only to cells whose bound reaches the k-th best score it already has among the
pivots, so no partner is missed. Cells are solved locally as matrix products.

Cells are cut into blocks by a hash, so a cell with most of the vectors is
solved by many tasks, and queries too are cut into blocks when there are many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tundra import workspace

PIVOTS = 64
BLOCK = 2048


def usable_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, v) with each component as ``floor(scale * x)``.

    Left out are vectors that are null, empty or hold null or non-finite
    components, rows without id, and vectors of another length than most. An id
    that repeats counts once.
    """
    good = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x))
    v = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    valid = rows.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & good).select("vec_id", v.alias("v"))
    usual = valid.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return valid.where(F.size("v") == (usual["n"] if usual else 0)).groupBy("vec_id").agg(F.min("v").alias("v"))


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(np.float64)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > 4 * k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best partners of each query among all other vectors.

    ``vectors`` has (vec_id, v), v being whole numbers of one length, and
    ``is_query`` picks the queries. Scores are exact. A query with fewer than
    ``k`` others gets all of them. The driver holds the pivots and one summary
    row per pivot.
    """
    pivots = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    empty = "query_id long, rank int, vec_id long, score long"
    if not pivots:
        return vectors.sparkSession.createDataFrame([], empty)
    centre, centre_ids = np.array([p["v"] for p in pivots], np.float64), np.array([p["vec_id"] for p in pivots])

    def to_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                x = matrix(b["v"])
                far = np.square(x).sum(1)[:, None] - 2 * x @ centre.T + np.square(centre).sum(1)
                yield b.assign(cell=far.argmin(1), distance=np.sqrt(np.maximum(far.min(1), 0)))

    placed = workspace.materialize(
        vectors.mapInPandas(to_cells, "vec_id long, v array<long>, cell int, distance double"), "vector-cells"
    )
    cells = placed.groupBy("cell").agg(F.max("distance").alias("radius"), F.count(F.lit(1)).alias("n")).collect()
    radius, blocks = np.full(len(centre), -np.inf), np.zeros(len(centre), int)
    for c in cells:
        radius[c["cell"]], blocks[c["cell"]] = c["radius"] + 1e-6, -(-c["n"] // BLOCK)
    query_blocks = max(1, -(-placed.where(is_query).count() // BLOCK))
    part = lambda key, salt, n: F.pmod(F.xxhash64(key, F.lit(salt)), n).cast("int")

    def reachable(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                x = matrix(b["v"])
                scores = x @ centre.T
                others = np.where(b["vec_id"].to_numpy()[:, None] == centre_ids, -np.inf, scores)
                enough = np.sort(others, 1)[:, -k] if len(centre) >= k else np.full(len(b), -np.inf)
                bound = scores + np.sqrt(np.square(x).sum(1))[:, None] * radius
                row, cell = np.nonzero((bound >= enough[:, None] - 1e-3) & (blocks > 0))
                yield pd.DataFrame({"query_id": b["vec_id"].to_numpy()[row], "q": b["v"].to_numpy()[row], "cell": cell})

    blocks_of = F.get(F.array(*[F.lit(int(n)) for n in blocks]), F.col("cell"))
    queries = (
        placed.where(is_query)
        .select("vec_id", "v")
        .mapInPandas(reachable, "query_id long, q array<long>, cell int")
        .select("*", part("query_id", "query", F.lit(query_blocks)).alias("query_block"), F.explode(F.sequence(F.lit(0), blocks_of - 1)).alias("block"))
    )
    data = placed.select(
        "vec_id", "v", "cell", part("vec_id", "data", blocks_of).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"),
    )

    def solve(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            ids = held["vec_id"].to_numpy()
            for q, scores in zip(asked["query_id"], matrix(asked["q"]) @ matrix(held["v"]).T):
                scores[ids == q] = -np.inf
                top = best(scores, ids, k)
                found += [(q, ids[i], int(scores[i])) for i in top if scores[i] > -np.inf]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ["cell", "block", "query_block"]
    local = queries.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInPandas(solve, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = local.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best partners of every fiftieth vector."""
    vectors = usable_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return top_k(vectors, F.col("vec_id") % 50 == 0)
