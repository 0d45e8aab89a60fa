"""A trie of conversations by their turns, so that shared beginnings are stored and counted once.

It is built like a burst trie. Equal conversations count as one sequence of turn
ids. All sequences start in one container. A container with more turns than a task
should hold is burst: the turns that all its sequences share become a head, and
every sequence moves to the container of its next turn id below that head, however
long the shared part is. The containers that remain are spread over the cluster;
each is sorted and swept once into nodes. The heads are then completed from the
containers below them, lowest first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tundra import workspace

NODES = (
    "container string, parent string, level int, top boolean, sequence string, conv_id long, depth long, "
    "parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
)


def gather_turns(rows: DataFrame) -> DataFrame:
    """(conv_id, turns) from rows of (conv_id, turn, role, text), ordered by turn, null first, then by role and text.

    A null role or text counts as empty.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy("conv_id").agg(turns.alias("turns"))


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """(conv_id, sequence, ids, sizes): the conversation's key, its turn ids and the code points of each text."""
    ids = F.transform("turns", lambda t: F.md5(F.concat(F.length(t["role"]), F.lit(":"), t["role"], t["text"])))
    sizes = F.transform("turns", lambda t: F.length(t["text"]).cast("long"))
    known = conversations.select("conv_id", ids.alias("ids"), sizes.alias("sizes"))
    return known.select("conv_id", F.md5(F.array_join("ids", "")).alias("sequence"), "ids", "sizes")


def sweep(container: list) -> list[list]:
    """The nodes of one container, whose sequences are sorted by their ids, as rows of ``NODES``."""
    first = container[0]
    start = first.depth
    nodes: list[list] = []
    above: list[int] = []
    sizes: list[int] = []
    path: list[int] = []
    previous = None
    for row in container:
        shared = start - 1
        if previous is not None:
            shared = start
            while shared < min(len(row.ids), len(previous)) and row.ids[shared] == previous[shared]:
                shared += 1
        del path[shared - start + 1 :]
        for depth in range(shared + 1, len(row.ids) + 1):
            above.append(path[-1] if path else -1)
            sizes.append(row.sizes[depth - 1] if depth else 0)
            path.append(len(nodes))
            nodes.append([first.container, first.parent, first.level, depth == start, None, None, depth, None, 0, 0, 0, 0])
        end = nodes[path[-1]]
        end[4], end[5], end[8] = row.sequence, row.low, row.n
        previous = row.ids
    # A node comes after the one above it, so the last ones are complete first.
    for i in range(len(nodes) - 1, -1, -1):
        node = nodes[i]
        node[10] = node[10] or 1
        node[11] += (node[8] - 1) * sizes[i]
        if above[i] >= 0:
            up = nodes[above[i]]
            up[5] = node[5] if up[5] is None else min(up[5], node[5])
            up[8] += node[8]
            up[9] += 1
            up[10] += node[10]
            up[11] += node[11]
    for node, i in zip(nodes, above):
        if i >= 0:
            node[7] = nodes[i][5]
    return nodes


def _sweep_containers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [part.split()[0] for part in NODES.split(", ")]
    rows = (row for batch in batches for row in batch.itertuples(index=False))
    done: list[list] = []
    for _, container in groupby(rows, key=itemgetter(0)):
        done += sweep(list(container))
        if len(done) > 20_000:
            yield pd.DataFrame(done, columns=columns).astype({"conv_id": "Int64", "parent_conv_id": "Int64"})
            done = []
    if done:
        yield pd.DataFrame(done, columns=columns).astype({"conv_id": "Int64", "parent_conv_id": "Int64"})


def _burst(sequences: DataFrame, most_turns: int) -> tuple[DataFrame, list[DataFrame]]:
    """The containers with at most ``most_turns`` turns, and per level the burst ones with their sequences."""
    open_ = sequences.select(F.lit("").alias("container"), F.lit(None).cast("string").alias("parent"), F.lit(0).alias("depth"), "*")
    small, burst = [], []
    while True:
        extent = open_.groupBy("container").agg(
            F.sum(F.size("ids") - F.col("depth")).alias("turns"), F.min("ids").alias("low_ids"), F.max("ids").alias("high_ids")
        )
        # All sequences of a container share what its lowest and its highest share.
        apart = F.array_position(F.zip_with("low_ids", "high_ids", lambda a, b: a.eqNullSafe(b)), False)
        large = extent.where(F.col("turns") > most_turns).select(
            "container", F.when(apart > 0, apart - 1).otherwise(F.size("low_ids")).cast("int").alias("branch")
        )
        level = workspace.materialize(open_.join(large, "container", "left").withColumn("level", F.lit(len(burst))), "turn-containers")
        small.append(level.where(F.col("branch").isNull()))
        split = level.where(F.col("branch").isNotNull())
        if split.isEmpty():
            return reduce(DataFrame.unionByName, small), burst
        burst.append(split)
        open_ = split.where(F.size("ids") > F.col("branch")).select(
            F.md5(F.concat("container", F.lit("/"), F.array_join(F.slice("ids", 1, F.col("branch") + 1), ""))).alias("container"),
            F.col("container").alias("parent"),
            (F.col("branch") + 1).alias("depth"),
            *sequences.columns,
        )


def _heads(split: DataFrame, below: DataFrame) -> DataFrame:
    """Per burst container the members and sums of its branching node, from the tops ``below`` it and the sequence that ends there."""
    ends = F.size("ids") == F.col("branch")
    shape = split.groupBy("container", "parent", "level", "depth", "branch").agg(
        F.first(F.slice("sizes", 1, F.col("branch"))).alias("sizes"),
        F.max(F.when(ends, F.col("sequence"))).alias("sequence"),
        F.sum("n").alias("n_convs"),
        F.min("low").alias("conv_id"),
    )
    sums = below.groupBy(F.col("parent").alias("container")).agg(
        F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")
    )
    return shape.join(sums, "container", "left").fillna({"n_children": 0, "n_leaves": 1, "saved_tokens": 0})


def _chain(heads: DataFrame) -> DataFrame:
    """The nodes of each head, from its top down to the branching node, as rows of ``NODES``."""
    each = heads.withColumn("at", F.explode(F.sequence("depth", "branch")))
    at_branch = F.col("at") == F.col("branch")
    # Turns from this node down to the branching one; the root has no text.
    texts = F.slice("sizes", F.greatest("at", F.lit(1)), F.col("branch") - F.greatest("at", F.lit(1)) + 1)
    length = F.when(F.col("branch") > 0, F.aggregate(texts, F.lit(0).cast("long"), lambda a, b: a + b)).otherwise(0)
    return each.select(
        "container", "parent", "level", (F.col("at") == F.col("depth")).alias("top"),
        F.when(at_branch, F.col("sequence")).alias("sequence"), "conv_id", F.col("at").cast("long").alias("depth"),
        F.when(F.col("at") > F.col("depth"), F.col("conv_id")).alias("parent_conv_id"), "n_convs",
        F.when(at_branch, F.col("n_children")).otherwise(1).alias("n_children"), "n_leaves",
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * length).alias("saved_tokens"),
    )


def turn_trie(sequences: DataFrame, most_turns: int = 20_000) -> DataFrame:
    """All nodes of the trie over ``sequences``, the result of ``turn_sequences``.

    A node is named by the smallest conversation that passes it and its depth.
    Beside those of the node above come n_convs (conversations that pass or end
    here), n_children, n_leaves (childless nodes below, itself included),
    saved_tokens (code points below that need not be stored again) and
    ``sequence``, the key of the conversations that end here, null if none does.
    Conversations without turns end at the root. No conversations give no nodes.
    """
    distinct = sequences.groupBy("sequence").agg(
        F.first("ids").alias("ids"), F.first("sizes").alias("sizes"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("low")
    )
    small, burst = _burst(distinct, most_turns)
    by_container = small.select("container", "parent", "level", "depth", "ids", "sizes", "sequence", "n", "low")
    swept = by_container.repartition("container").sortWithinPartitions("container", "ids").mapInPandas(_sweep_containers, NODES)
    parts = [workspace.materialize(swept, "turn-nodes")]
    below = parts[0]
    for i, split in reversed(list(enumerate(burst))):
        tops = below.where(F.col("top") & (F.col("level") == i + 1))
        level = workspace.materialize(_heads(split, tops), "turn-heads")
        parts.append(_chain(level))
        below = parts[0].unionByName(parts[-1])
    nodes = reduce(DataFrame.unionByName, parts)
    if burst:
        heads = reduce(DataFrame.unionByName, parts[1:]).where("top").select(F.col("container").alias("parent"), F.col("conv_id").alias("of_parent"))
        nodes = nodes.join(heads, "parent", "left").withColumn(
            "parent_conv_id", F.when(F.col("top"), F.col("of_parent")).otherwise(F.col("parent_conv_id"))
        )
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "sequence")


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Comma-joined ids of each run of rows with one sequence, at most one batch long."""
    for batch in batches:
        ids = batch["conv_id"].astype("string")
        yield pd.DataFrame({"first": batch["conv_id"], "ids": ids}).groupby(batch["sequence"], sort=False).agg(
            {"first": "first", "ids": ",".join}
        ).reset_index()


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = (row for batch in batches for row in batch.itertuples(index=False))
    done = []
    for sequence, pieces in groupby(rows, key=itemgetter(0)):
        digest = hashlib.sha256(next(pieces).ids.encode())
        for piece in pieces:
            digest.update(b"," + piece.ids.encode())
        done.append((sequence, digest.hexdigest()))
        if len(done) >= 10_000:
            yield pd.DataFrame(done, columns=["sequence", "ends_sha256"])
            done = []
    yield pd.DataFrame(done, columns=["sequence", "ends_sha256"])


def end_digests(sequences: DataFrame) -> DataFrame:
    """Per sequence the SHA-256 of its conversation ids, ascending and joined by commas.

    The ids are sorted and joined all over the cluster, also those of one
    sequence; only the digest of the joined pieces runs in one place.
    """
    ids = sequences.select("sequence", "conv_id").repartitionByRange("sequence", "conv_id").sortWithinPartitions("sequence", "conv_id")
    pieces = ids.mapInPandas(_pieces, "sequence string, first long, ids string")
    return pieces.repartition("sequence").sortWithinPartitions("sequence", "first").mapInPandas(_digests, "sequence string, ends_sha256 string")


def trie_digests(conversations: DataFrame) -> DataFrame:
    """The nodes of the trie of ``conversations`` (conv_id, turns), each with a digest of the conversations that end there."""
    sequences = workspace.materialize(turn_sequences(conversations), "turn-sequences")
    nodes = turn_trie(sequences).join(end_digests(sequences), "sequence", "left")
    return nodes.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
