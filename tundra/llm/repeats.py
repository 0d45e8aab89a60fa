"""Removal of long byte strings that occur more than once, in one text or across texts.

A byte goes if it lies in a ``SPAN``-byte string that also starts anywhere
else. Suffix arrays find such strings, and two steps keep them small.

Anchors bring equal strings together: each string of ``SPAN`` bytes belongs to
the ``GRAM``-byte string in it with the lowest hash, so equal strings have equal
anchors. Neighbouring strings with the same anchor form a stretch, about fifty
bytes long. Stretches whose anchor occurs once are done.

Equal stretches count once: if a whole stretch repeats, so do all its strings.
Only anchors with different stretches around them, which lie at the ends of
repeated passages, need a closer look. One copy of each such stretch goes to a
shard by its anchor. The shard's suffix array is sorted by induction, and the
common prefixes of neighbours tell which strings repeat. Anchors with more
stretches than fit a shard are settled by grouping the hashes of their strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tundra import workspace
from tundra.llm.suffixes import common_prefixes, string_hashes, suffix_array

SPAN = 200
GRAM = 100
SHARD_BYTES = 1_000_000

#: Anchors with more different stretches than this are not sorted in one shard.
CROWD = 2_000

STRETCH = "doc long, start int, size int, anchor long, content long"
FOUND = "doc long, start int, n int"


def mixed(x: np.ndarray) -> np.ndarray:
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while 2 * done <= width:
        x = np.minimum(x[:-done], x[done:])
        done *= 2
    rest = width - done
    return np.minimum(x[:-rest], x[rest:]) if rest else x


def stretches(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of strings, anchor hash and content hash of each stretch of a text of ``SPAN`` bytes or more."""
    data = np.frombuffer(raw, np.uint8)
    grams, width = mixed(string_hashes(data, GRAM)), SPAN - GRAM + 1
    anchors = sliding_minimum(grams, width)
    fresh = np.append(True, anchors[1:] != anchors[:-1])
    # In a text that repeats itself within a stretch the anchor comes again; a new stretch begins there.
    edge = np.full(width - 1, ~np.uint64(0))
    places = np.flatnonzero(grams == ~sliding_minimum(np.concatenate([edge, ~anchors, edge]), width))
    again = places[:-1][(np.diff(places) <= width) & (grams[places[1:]] == grams[places[:-1]])] + 1
    fresh[again[again < len(fresh)]] = True
    starts = np.flatnonzero(fresh)
    sizes = np.diff(starts, append=len(anchors))
    # The first and the last string of a stretch cover it.
    strings = mixed(string_hashes(data, SPAN))
    content = mixed(strings[starts] * np.uint64(3) + strings[starts + sizes - 1] + sizes.astype(np.uint64))
    return starts, sizes, anchors[starts].view(np.int64), content.view(np.int64)


def find_stretches(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in STRETCH.split(", ")]
        for b in batches:
            held: list[tuple] = []
            rows = 0
            for doc, text in zip(b["doc"], b["text"]):
                raw = (text or "").encode()
                if len(raw) >= SPAN:
                    found = stretches(raw)
                    held.append((np.full(len(found[0]), doc), *found))
                    rows += len(found[0])
                if rows > 200_000:
                    yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*held)))))
                    held, rows = [], 0
            if held:
                yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*held)))))

    return docs.select("doc", "text").mapInPandas(run, STRETCH)


def runs(places: np.ndarray) -> list[tuple[int, int]]:
    """(first, number) of each run of consecutive numbers in sorted ``places``."""
    if not len(places):
        return []
    cuts = np.flatnonzero(np.diff(places) != 1) + 1
    return [(int(p[0]), len(p)) for p in np.split(places, cuts)]


def repeated_in_shard(shard: pd.DataFrame) -> pd.DataFrame:
    """(doc, start, n): the runs of strings of each stretch that also start elsewhere in the shard.

    The stretches are joined with a zero between them, so no shared string crosses from one to the next.
    """
    shard = shard.drop_duplicates(["anchor", "content"])
    raw = shard["raw"].to_list()
    data = np.frombuffer(b"\0".join(raw), np.uint8).astype(np.int64) + 2
    begins = np.cumsum([0] + [len(r) + 1 for r in raw])
    data[begins[1:-1] - 1] = 1
    order = suffix_array(data, SPAN)
    long = common_prefixes(data, order, SPAN, least=SPAN) >= SPAN
    inside = np.concatenate([np.arange(a, a + len(r) - SPAN + 1) for a, r in zip(begins, raw)])
    whole = np.zeros(len(data), bool)
    whole[inside] = True
    repeated = long.copy()
    repeated[order[:-1][long[order[1:]]]] = True
    out = []
    for doc, start, a, r in zip(shard["doc"], shard["start"], begins, raw):
        places = np.flatnonzero((repeated & whole)[a : a + len(r)])
        out += [(doc, start + at, n) for at, n in runs(places)]
    return pd.DataFrame(out, columns=["doc", "start", "n"])


def repeated_strings(docs: DataFrame) -> DataFrame:
    """(doc, start, n): runs of ``n`` neighbouring string starts in ``docs`` (doc, text) whose strings start elsewhere too."""
    every = workspace.materialize(find_stretches(docs), "stretches")
    shared = every.groupBy("anchor").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("anchor")
    near = workspace.materialize(every.join(shared, "anchor"), "shared-stretches")
    workspace.discard(every)
    kinds = near.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("doc", "start", "size")).alias("first")
    )
    kinds = workspace.materialize(kinds, "stretch-kinds")
    differing = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    single = kinds.join(differing, "anchor").select("anchor", "content", "kinds", "first.*")

    @F.pandas_udf("array<binary>")
    def cut(texts: pd.Series, parts: pd.Series) -> pd.Series:
        raws = (t.encode() for t in texts)
        return pd.Series([[raw[p["start"] : p["start"] + p["size"] + SPAN - 1] for p in ps] for raw, ps in zip(raws, parts)])

    wanted = single.groupBy("doc").agg(F.collect_list(F.struct("doc", "start", "size", "anchor", "content", "kinds")).alias("parts"))
    texts = docs.select("doc", "text").join(wanted, "doc")
    pieces = texts.select("parts", cut("text", "parts").alias("raws")).select(F.inline(F.arrays_zip("parts", "raws")))
    pieces = pieces.select(*[f"parts.{c}" for c in ("doc", "start", "anchor", "content", "kinds")], F.col("raws").alias("raw"))
    pieces = workspace.materialize(pieces, "stretch-bytes")

    total = pieces.agg(F.sum(F.length("raw"))).first()[0] or 0
    shards = F.pmod(F.xxhash64("anchor"), F.lit(total // SHARD_BYTES + 1))
    sorted_apart = pieces.where(F.col("kinds") <= CROWD).groupBy(shards.alias("shard")).applyInPandas(repeated_in_shard, FOUND)
    ends = sorted_apart.union(crowded(pieces.where(F.col("kinds") > CROWD).dropDuplicates(["anchor", "content"])))

    # All stretches but those of a kind of their own are copies. Places tell them apart, so a passage with many copies is spread out.
    alone = kinds.where("times = 1").select("first.*", F.lit(True).alias("alone"))
    places = near.select("doc", "start", "size", F.lit(False).alias("alone")).union(alone).groupBy("doc", "start", "size")
    copied = places.agg(F.max("alone").alias("alone")).where("not alone").select("doc", "start", F.col("size").alias("n"))
    found = workspace.materialize(copied.union(ends), "repeated-strings")
    workspace.discard(near, kinds, pieces)
    return found


def crowded(pieces: DataFrame) -> DataFrame:
    """The same as ``repeated_in_shard`` for anchors with any number of stretches, from grouped string hashes."""

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for doc, start, raw in zip(b["doc"], b["start"], b["raw"]):
                hashes = mixed(string_hashes(np.frombuffer(raw, np.uint8), SPAN)).view(np.int64)
                yield pd.DataFrame({"doc": doc, "start": start + np.arange(len(hashes)), "string": hashes})

    each = pieces.select("doc", "start", "raw").mapInPandas(strings, "doc long, start int, string long")
    often = each.groupBy("string").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("string")
    return each.join(often, "string").select("doc", "start", F.lit(1).alias("n"))


def without_repeats(docs: DataFrame, as_text: bool = False) -> DataFrame:
    """``docs`` plus ``kept`` (the bytes of ``text`` that stay), ``n_removed`` and ``n_spans`` (removed runs).

    Texts are judged on the input as UTF-8 bytes, and every copy of a repeated
    string goes, the first too. Null counts as empty. Rows are told apart by id
    and text; equal rows are copies of each other and lose the same bytes.
    With ``as_text``, ``kept`` is a string; characters cut in two by a removal go
    as a whole.
    """
    key = F.xxhash64("doc_id", "text")
    found = repeated_strings(docs.select(key.alias("doc"), "text"))
    by_doc = found.distinct().groupBy(F.col("doc").alias("_doc")).agg(F.collect_list(F.struct("start", "n")).alias("_runs"))

    # A function of its own for the conversion would take a second Python worker per task, which stays for later stages.
    kind, finish = ("string", lambda kept: kept.decode("utf-8", "ignore")) if as_text else ("binary", bytes)

    @F.pandas_udf(f"struct<kept: {kind}, n_removed: long, n_spans: long>")
    def cut(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        out = []
        for text, spans in zip(texts, places):
            raw = (text or "").encode()
            if spans is None or not len(spans):
                out.append((finish(raw), 0, 0))
                continue
            edges = np.zeros(len(raw) + 1, np.int64)
            np.add.at(edges, [r["start"] for r in spans], 1)
            np.add.at(edges, [r["start"] + r["n"] - 1 + SPAN for r in spans], -1)
            gone = np.cumsum(edges[:-1]) > 0
            begins = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[0])
            out.append((finish(np.frombuffer(raw, np.uint8)[~gone].tobytes()), int(gone.sum()), begins))
        return pd.DataFrame(out, columns=["kept", "n_removed", "n_spans"])

    marked = docs.withColumn("_doc", key).join(by_doc, "_doc", "left")
    return marked.withColumn("_cut", cut("text", "_runs")).select(*[docs[c] for c in docs.columns], "_cut.*")


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated strings removed from ``text``; characters cut in two by a removal go as a whole."""
    left = without_repeats(docs.select(F.struct("*").dropFields("text").alias("row"), "doc_id", "text"), as_text=True)
    return left.select(*[F.col("kept").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def repeat_removal(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) per document."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return without_repeats(docs.select("doc_id", "text")).select(
        "doc_id", size.alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def repeat_removal_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_removal(spark.read.parquet(f"{data_dir}/documents.parquet"))
