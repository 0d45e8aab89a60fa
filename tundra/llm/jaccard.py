"""Near-duplicate texts by an exact Jaccard join on word shingles.

A text's set of shingles is hashed into groups. The groups serve twice.

As an index: sets that are similar enough differ in at most D shingles, so when
they are cut into more than D groups by hash, some group holds the same
shingles in both. The content of each group is a key, and only texts that share
a key are compared. (A common passage alone does not make groups equal.) D
depends on the sizes, so sets are indexed by size class, each in its own class
and, if a set of the next can be similar to it, in that one too.

As a bound: the numbers of shingles in a fixed set of groups make a point, and
the sum of the smaller coordinates of two points is the largest overlap that the
sets can have. Pairs that reach the threshold by this bound are verified on the
sets themselves.

Equal sets are one node throughout, and components are what counts. So members
of a key are first compared with one of them only, and the remaining pairs are
limited to those that are still in different components. Versions of one text that
all differ a little too much are many such pairs; most are ruled out by a finer
bound, the parities of many small groups: every group with an odd count in one set
and an even one in the other holds a shingle that only one of them has. Parities are
compared as products of matrices, block by block, so large keys are shared by many tasks.

Texts are never shuffled as a whole. Those that are needed again are picked by a
filter on their digests that every task holds.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tundra import workspace
from tundra.operators.components import connected_components

GROUPS = 64
# Groups whose counts are kept as parities only, packed into 64-bit integers.
PARITIES = 1024
# Members of one key that are compared in one go, and rows of members in one task's group.
BLOCK = 2_000
SHARD = 20_000
# Most bits of the filter that picks texts by their digests.
FILTER_BITS = 1 << 27


@lru_cache(100_000)
def word_hash(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word)


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's ``width``-word shingles, A-Z lower-cased.

    Words are cut at ASCII white space. Fewer words than ``width`` make one
    shingle; none make an empty set.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    codes = np.fromiter(map(word_hash, words), np.uint64, len(words))
    size = max(1, len(words) - width + 1) if words else 0
    mixed = np.zeros(size, np.uint64)
    for i in range(min(width, len(words))):
        mixed = (mixed ^ codes[i : i + size]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


class SizeClasses:
    """Set sizes in classes that grow by ``1 / threshold``; linked sets lie in the same or in neighbouring classes."""

    def __init__(self, threshold: float):
        self.threshold = threshold
        self.starts = [1]
        while self.starts[-1] < 1 << 40:
            self.starts.append(max(self.starts[-1] + 1, math.ceil(self.starts[-1] / threshold)))

    def of(self, size: int) -> int:
        return int(np.searchsorted(self.starts, size, side="right")) - 1

    def joined_by(self, size: int) -> range:
        """The classes of the larger set in all pairs that a set of this size can be linked in."""
        return range(self.of(size), self.of(math.floor(size / self.threshold + 1e-9)) + 1)

    def differences(self, k: int) -> int:
        """The most shingles that two linked sets of class ``k`` or below can differ in."""
        largest = self.starts[k + 1] - 1
        return math.floor(2 * largest * (1 - self.threshold) / (1 + self.threshold) + 1e-9)


def index_keys(found: np.ndarray, classes: SizeClasses) -> np.ndarray:
    """Keys of a set such that linked, unequal sets share at least one.

    If no group with shingles is equal in two linked sets, then both sets fill
    at most D groups. Such sets, which are few and small, also get their lowest
    hashes as keys, of which linked sets share one.
    """
    keys = []
    for k in classes.joined_by(len(found)):
        most = classes.differences(k)
        if most == 0:
            continue
        groups = most + 2 + most // 16
        group = (found >> np.uint64(24)) % np.uint64(groups)
        order = np.argsort(group, kind="stable")
        starts = np.flatnonzero(np.diff(group[order], prepend=np.uint64(groups)))
        content = np.add.reduceat(found[order] * np.uint64(0xD6E8FEB86659FD93), starts)
        salt = np.uint64(k * 1_000_003)
        keys.append((content ^ (group[order][starts] + salt)) * np.uint64(0x9E3779B97F4A7C15))
        if len(starts) <= most:
            prefix = len(found) - math.ceil(classes.threshold * len(found) - 1e-9) + 1
            keys.append(found[:prefix] ^ (salt + np.uint64(7)))
    return np.unique(np.concatenate(keys)) if keys else np.zeros(0, np.uint64)


def parities(found: np.ndarray, groups: int = PARITIES) -> np.ndarray:
    """Whether the number of shingles in each of ``groups`` groups is odd, as packed bits."""
    group = ((found >> np.uint64(40)) % np.uint64(groups)).astype(np.int64)
    return np.packbits((np.bincount(group, minlength=groups) & 1).astype(np.uint8))


def fine_parities(found: np.ndarray) -> np.ndarray:
    """Parities of at least twice as many groups as the set has shingles; their number is a power of two."""
    return parities(found, max(64, 1 << (2 * len(found) - 1).bit_length()))


def fine_difference(a: bytes, b: bytes) -> int:
    """The least number of shingles that two sets with these fine parities differ in.

    The longer parities are folded to the length of the shorter ones.
    """
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    size = min(len(x), len(y))
    x, y = (np.bitwise_xor.reduce(odd.reshape(-1, size)) for odd in (x, y))
    return int(np.bitwise_count(x ^ y).sum())


def describe(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """(doc_id, text_key, n, head, counts, odd, keys) per row of ``docs`` (doc_id, text).

    These are the digests of the text and of its set, the set's size, group counts, parities and index keys.
    The set's digest is not negative.
    """

    # Arrow batches are read a few rows at a time: as Python strings, all texts of one would take several times its memory.
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = SizeClasses(threshold)
        for b in batches:
            for at in range(0, len(b), 500):
                part = b.slice(at, 500)
                sets = [shingles(t, width) for t in part["text"].to_pylist()]
                columns = {
                    "doc_id": part["doc_id"],
                    "text_key": part["text_key"],
                    "n": pa.array([len(s) for s in sets], pa.int64()),
                    "head": pa.array([xxhash.xxh3_64_intdigest(s.tobytes()) >> 1 for s in sets], pa.int64()),
                    "counts": pa.array(
                        [np.bincount((s % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS).astype(np.int32) for s in sets],
                        pa.list_(pa.int32()),
                    ),
                    "odd": pa.array([parities(s).tobytes() for s in sets], pa.binary()),
                    "keys": pa.array([index_keys(s, classes).view(np.int64) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select(F.col("doc_id").cast("long"), "text", text_key().alias("text_key")).mapInArrow(
        run, "doc_id long, text_key binary, n long, head long, counts array<int>, odd binary, keys array<long>"
    )


def text_key() -> Column:
    """Digest by which a text is found again in the documents."""
    return F.unhex(F.md5("text"))


def marked(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` plus ``_listed``, false only for texts whose digest is not among ``keys`` (text_key).

    The digests make a filter of about 16 bits each that is sent to all tasks; a few other texts pass it too.
    """
    bits = min(1 << (16 * keys.count() + 64).bit_length(), FILTER_BITS)
    place = lambda key: F.pmod(F.xxhash64(key), F.lit(bits))
    word, bit = (lambda x: F.floor(x / 64)), (lambda x: (x % 64).cast("int"))
    places = keys.select(place("text_key").alias("place"))
    ones = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit(F.col("place"))))
    words = places.groupBy(word(F.col("place")).alias("_word")).agg(ones.alias("_ones"))
    placed = docs.withColumn("_place", place(text_key())).withColumn("_word", word(F.col("_place")))
    listed = F.coalesce(F.getbit("_ones", bit(F.col("_place"))) == 1, F.lit(False))
    return placed.join(F.broadcast(words), "_word", "left").select(*docs.columns, listed.alias("_listed"))


def reaches(overlap, a, b, threshold: float):
    """Whether an overlap gives sets of sizes ``a`` and ``b`` the threshold similarity, in whole numbers.

    Takes columns or arrays.
    """
    percent = round(threshold * 100)
    return overlap * 100 >= (a + b - overlap) * percent


def verified(pairs: DataFrame, texts: Callable[[DataFrame], DataFrame], width: int, threshold: float) -> DataFrame:
    """Those of ``pairs`` (src, dst) that are linked, compared on the whole sets of their texts.

    ``texts`` gives (row, text) for a table of rows. Sets are sent to each of their pairs, so fine parities,
    which take a thirtieth to a fifteenth of a set's bytes, rule out most others first.
    """
    pairs = workspace.materialize(pairs.distinct(), "jaccard-pairs")
    rows = pairs.select(F.col("src").alias("row")).union(pairs.select("dst")).distinct()

    @F.pandas_udf("struct<s: binary, n: long, odd: binary>")
    def as_set(texts: pd.Series) -> pd.DataFrame:
        sets = [shingles(t, width) for t in texts]
        return pd.DataFrame({"s": [s.tobytes() for s in sets], "n": [len(s) for s in sets], "odd": [fine_parities(s).tobytes() for s in sets]})

    @F.pandas_udf("long")
    def differ(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([fine_difference(x, y) for x, y in zip(a, b)], dtype="int64")

    @F.pandas_udf("boolean")
    def linked(a: pd.Series, b: pd.Series) -> pd.Series:
        percent, out = round(threshold * 100), []
        for x, y in zip(a, b):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pd.Series(out, dtype=bool)

    sets = workspace.materialize(texts(rows).select("row", as_set("text").alias("set")).select("row", "set.*"), "jaccard-sets")

    def joined(pairs: DataFrame, *columns: str) -> DataFrame:
        side = lambda name: sets.select(F.col("row").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in columns])
        return pairs.join(side("src"), "src").join(side("dst"), "dst")

    a, b = F.col("src_n"), F.col("dst_n")
    overlap = F.floor((a + b - differ("src_odd", "dst_odd")) / 2)
    near = joined(pairs, "n", "odd").where(reaches(overlap, a, b, threshold)).select("src", "dst")
    near = workspace.materialize(near, "jaccard-near")
    links = workspace.materialize(joined(near, "s").where(linked("src_s", "dst_s")).select("src", "dst"), "jaccard-links")
    workspace.discard(pairs, sets, near)
    return links


def near_in_shard(members: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Pairs (src, dst) of different components whose parities allow the threshold, within each key's pair of blocks."""
    members = members.sort_values(["key", "low", "high"], ignore_index=True)
    group = members[["key", "low", "high"]].to_numpy()
    starts = np.flatnonzero(np.r_[True, (group[1:] != group[:-1]).any(1)])
    row, component, n, block = (members[c].to_numpy() for c in ("row", "component", "n", "block"))
    packed = np.frombuffer(b"".join(members["odd"]), np.uint8).reshape(len(members), -1)
    src, dst = [], []
    for start, end in zip(starts, [*starts[1:], len(members)]):
        at = np.arange(start, end)
        a, b = (at[block[start:end] == members[side][start]] for side in ("low", "high"))
        x, y = (np.unpackbits(packed[side], axis=1).astype(np.float32) for side in (a, b))
        differ = (x.sum(1)[:, None] + y.sum(1) - 2 * (x @ y.T)).astype(np.int64)
        size_a, size_b = n[a][:, None], n[b][None, :]
        # What two sets have in common is half of what their sizes leave after all that differs.
        overlap = np.minimum((size_a + size_b - differ) // 2, np.minimum(size_a, size_b))
        i, j = np.nonzero(reaches(overlap, size_a, size_b, threshold) & (component[a][:, None] != component[b]))
        src.append(np.minimum(row[a[i]], row[b[j]]))
        dst.append(np.maximum(row[a[i]], row[b[j]]))
    return pd.DataFrame({"src": np.concatenate(src), "dst": np.concatenate(dst)}).drop_duplicates()


def near_across(members: DataFrame, threshold: float) -> DataFrame:
    """Pairs (src, dst) of ``members`` (key, row, component, n, odd, size) that share a key, not a component, and may be linked.

    ``size`` is the number of members of the key. Large keys are cut into blocks, and each pair of blocks is compared by itself.
    """
    blocks = F.ceil(F.col("size") / BLOCK)
    cut = members.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("row"), "blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    dealt = cut.select("key", "row", "component", "n", "odd", "block", other).select(
        "*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    ).drop("other")
    copies = members.agg(F.sum(blocks)).first()[0] or 0
    shard = F.pmod(F.xxhash64("key", "low", "high"), F.lit(copies // SHARD + 1))
    return dealt.groupBy(shard.alias("shard")).applyInPandas(lambda shard: near_in_shard(shard, threshold), "src long, dst long")


def similar_rows(docs: DataFrame, width: int, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Rows (row, doc_id, text_key, n, head) of ``docs`` (doc_id, text) and links (src, dst) between their heads.

    Rows are numbered, so ids may repeat or be null. The head is the digest of
    the row's set, so all that have the same set share it; a row without words has
    one of its own. The links lead from each head to all that are similar to it,
    directly or over others.
    """
    described = workspace.materialize(describe(docs, width, threshold).withColumn("row", F.monotonically_increasing_id()), "jaccard-index")
    own = F.when(F.col("n") > 0, F.col("head")).otherwise(-1 - F.col("row"))
    rows = workspace.materialize(described.select("row", "doc_id", "text_key", "n", own.alias("head")), "jaccard-rows")
    known = described.where("n > 0").drop("row").withColumnRenamed("head", "row")
    # The holders of a key are counted and looked up where the key's entries are, so these are shuffled once.
    entries = known.select("row", F.explode("keys").alias("key")).repartition("key")
    shared = entries.groupBy("key").agg(F.min("row").alias("first"), F.max("row").alias("last")).where("first < last")
    members = entries.join(shared.select("key", "first").hint("shuffle_hash"), "key").distinct()
    members = workspace.materialize(members, "jaccard-members")
    star = members.where("row != first").select(F.col("first").alias("src"), F.col("row").alias("dst"))
    star = workspace.materialize(star.distinct(), "jaccard-star")
    nodes = star.select(F.col("src").alias("id")).union(star.select("dst")).distinct()

    points = known.select("row", "n", "counts", "odd").join(nodes.withColumnRenamed("id", "row"), "row")
    points = workspace.materialize(points.dropDuplicates(["row"]), "jaccard-points")
    workspace.discard(described)
    overlap = F.expr("aggregate(zip_with(a_counts, b_counts, (x, y) -> least(x, y)), 0, (s, x) -> s + x)")

    @F.pandas_udf("long")
    def differ(a: pd.Series, b: pd.Series) -> pd.Series:
        x, y = (np.frombuffer(b"".join(odd), np.uint64).reshape(len(odd), -1) for odd in (a, b))
        return pd.Series(np.bitwise_count(x ^ y).sum(1, dtype=np.int64))

    def possible(pairs: DataFrame) -> DataFrame:
        """Distinct ``pairs`` whose points allow the threshold."""
        side = lambda key, name: points.select(F.col("row").alias(key), *[F.col(c).alias(f"{name}_{c}") for c in ("n", "counts", "odd")])
        joined = pairs.distinct().join(side("src", "a"), "src").join(side("dst", "b"), "dst")
        a, b = F.col("a_n"), F.col("b_n")
        near = joined.where(reaches(overlap, a, b, threshold))
        return near.where(reaches(F.floor((a + b - differ("a_odd", "b_odd")) / 2), a, b, threshold)).select("src", "dst")

    def texts(wanted: DataFrame) -> DataFrame:
        """(row, text) of the heads ``wanted`` (row), by one text of each. Other texts are left out before any is shuffled."""
        keys = rows.select(F.col("head").alias("row"), "text_key").join(wanted, "row").groupBy("row").agg(F.min("text_key").alias("text_key"))
        keys = workspace.materialize(keys, "jaccard-wanted")
        found = marked(docs.select("text"), keys).where("_listed").select(text_key().alias("text_key"), "text")
        found = found.join(keys.select("text_key"), "text_key", "left_semi")
        return keys.join(found.dropDuplicates(["text_key"]), "text_key").select("row", "text")

    links = verified(possible(star), texts, width, threshold)
    parts = workspace.materialize(connected_components(nodes, links), "jaccard-parts")

    # Each key's first member has met the others by now, and keys with the same members need to be seen once.
    placed = members.where("row != first").join(parts.withColumnRenamed("id", "row"), "row").select("key", "row", "component")
    split = placed.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("row")).alias("list")
    )
    split = split.where("low < high").groupBy("size", "list").agg(F.min("key").alias("key"))
    open_members = placed.join(split.select("key", "size"), "key").join(points.select("row", "n", "odd"), "row")
    open_members = workspace.materialize(open_members, "jaccard-open")
    more = verified(possible(near_across(open_members, threshold)), texts, width, threshold)
    workspace.discard(members, star, points, parts, open_members)
    return rows, links.union(more)


def similar_groups(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """(doc_id, n_shingles, component_id) per row of ``docs`` (doc_id, text).

    Texts are linked if the Jaccard similarity of their shingle sets reaches
    ``threshold`` (in whole percent); the component is the smallest id that
    links lead to. Texts without words link to nothing. Rows that repeat an id
    are compared each, and the id is in one component. Rows without id link like
    others; the component is null where links lead to no id.
    """
    rows, links = similar_rows(docs, width, threshold)
    ids = rows.where("doc_id is not null").groupBy("doc_id").agg(F.min("head").alias("src"), F.max("head").alias("last"))
    same_id = rows.join(ids.where("src < last"), "doc_id").select("src", F.col("head").alias("dst"))
    heads = rows.groupBy(F.col("head").alias("id")).agg(F.min("doc_id").alias("low"))
    parts = workspace.materialize(connected_components(heads, links.union(same_id)).join(heads, "id"), "jaccard-parts")
    lowest = parts.groupBy("component").agg(F.min("low").alias("component_id"))
    named = parts.join(lowest, "component").select(F.col("id").alias("head"), "component_id")
    return rows.join(named, "head").select("doc_id", F.col("n").alias("n_shingles"), "component_id")


def drop_similar(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` with exactly one row per group of similar texts, one with the smallest id; see ``similar_groups``.

    Only the texts make a group here: rows that share an id but not their text
    are judged each. A row without id stays only if no row of its group has one.
    Texts without words all stay.
    """
    rows, links = similar_rows(docs, width, threshold)
    rows = rows.where("n > 0")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    heads = rows.groupBy(F.col("head").alias("id")).agg(F.min(order).alias("best"), F.count(F.lit(1)).alias("size"))
    parts = workspace.materialize(connected_components(heads, links).join(heads, "id"), "jaccard-parts")
    groups = parts.groupBy("component").agg(F.min("best").alias("best"), F.sum("size").alias("size")).where("size > 1")
    chosen = parts.join(groups.select("component", F.col("best.row").alias("chosen")), "component").select(F.col("id").alias("head"), "chosen")
    # Rows are found again by id and text; where both repeat, one of the equal rows is taken.
    places = rows.join(chosen, "head").groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    places = places.agg(F.max(F.col("row") == F.col("chosen")).alias("stays"), F.count(F.lit(1)).alias("times"))
    places = workspace.materialize(places.where("not stays or times > 1"), "jaccard-dropped")
    here = F.col("doc_id").eqNullSafe(F.col("_id")) & (text_key() == F.col("_key"))
    split = marked(docs, places.select(F.col("_key").alias("text_key")))
    others, listed = split.where("not _listed").drop("_listed"), split.where("_listed").drop("_listed")
    repeated = listed.join(places.where("stays"), here, "left_semi").withColumn("_key", text_key())
    repeated = repeated.dropDuplicates(["doc_id", "_key"]).drop("_key")
    return others.union(listed.join(places, here, "left_anti")).union(repeated)


def similar_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of texts that share 90 percent of their three-word shingles."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), width=3, threshold=0.9)
