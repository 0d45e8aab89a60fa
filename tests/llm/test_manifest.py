"""The Merkle manifest against a tree built and climbed in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tundra.llm import manifest

FIELDS = ["doc_id", "source", "text"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def record(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(digests):
    """The root, and per digest the (left, right) siblings of every level."""
    paths = [[] for _ in digests]
    level = [(d, [i]) for i, d in enumerate(digests)]
    while len(level) > 1:
        above = []
        for start in range(0, len(level), 16):
            run = level[start : start + 16]
            for place, (_, members) in enumerate(run):
                sides = "".join(d for d, _ in run[:place]), "".join(d for d, _ in run[place + 1 :])
                for i in members:
                    paths[i].append(sides)
            above.append((sha("".join(d for d, _ in run)), [i for _, m in run for i in m]))
        level = above
    return level[0][0], paths


def expected(rows):
    """Rows (doc_id, leaf, subroot, root, proof, folded root, intact) for (doc_id, source, text, received text)."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, record(*r[:3]))) for s in sources]
    trees = [tree([record(*r[:3]) for r in group]) for group in groups]
    root, upper = tree([t[0] for t in trees])
    out = []
    for group, (subroot, paths), more in zip(groups, trees, upper):
        for r, path in zip(group, paths):
            folded = record(r[0], r[1], r[3])
            for left, right in path + more:
                folded = sha(left + folded + right)
            proof = sha("".join(left + right for left, right in path + more))
            out.append((r[0], record(*r[:3]), subroot, root, proof, folded, folded == root))
    return sorted(out, key=str)


CASES = {
    "one record": [(7, "a", "only", "only")],
    "one source of several levels": [(i, "a", f"text {i}", f"text {i}" if i % 7 else "changed") for i in range(300)],
    "many sources, most with one record": [(i, f"s{i % 40:02d}" if i < 60 else None, "é" * i, "é" * i) for i in range(80)],
    "nulls and repeats": [(None, None, None, None), (None, None, None, None), (3, "b", "", None), (3, "b", "x", "x"), (4, "ä", "y" * 9000, "y" * 9000)],
}


@pytest.mark.parametrize("name", CASES)
def test_manifest_equals_a_plain_tree(spark, name):
    rows = CASES[name]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, received string")
    recorded = manifest.record_digest(*[F.col(c) for c in FIELDS])
    received = manifest.record_digest(F.col("doc_id"), F.col("source"), F.col("received"))
    got = manifest.verify(table, recorded, received).collect()
    assert sorted((tuple(r) for r in got), key=str) == expected(rows)


def test_no_records_give_no_rows(spark):
    table = spark.createDataFrame([], "doc_id long, source string, text string")
    digest = manifest.record_digest(F.col("text"))
    assert manifest.verify(table, digest, digest).count() == 0
