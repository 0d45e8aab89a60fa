"""Joins, removal, mixing, encoding and formatting against brute force and exact round trips."""

import base64
import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from tundra import workspace
from tundra.llm import bpe, chat, jaccard, mixing, repeats, suffixes, topk


def test_encoding_matches_the_reference_library(rank_file):
    ranks = {base64.b64decode(t): int(r) for t, r in map(str.split, rank_file.splitlines())}
    library = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec, rng = bpe.codec(rank_file), random.Random(4)
    texts = ["", " ", "a" * 3000, "it's  two\n \n lines ", "\x1c \x85é漢字\U0001F600"]
    texts += ["".join(rng.choices(" \n\t'slabetion1.é½", k=30)) for _ in range(3000)]
    for text in texts:
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_encoding_keeps_odd_rows_and_columns(odd_documents, rank_file):
    coded = bpe.decode(bpe.encode(odd_documents, rank_file), rank_file)
    assert coded.columns == [*odd_documents.columns, "token_ids", "decoded"]
    assert all(bytes(r["decoded"]) == (r["text"] or "").encode() for r in coded.collect())


def test_texts_are_encoded_once_however_often_their_ids_are_used(odd_documents, rank_file):
    plan = bpe.token_digests(odd_documents, rank_file)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"run\(text#", plan)) == 1


def test_large_batches_are_converted_a_few_values_at_a_time():
    held, most = set(), 0

    class Text(bytes):
        def __del__(self):
            held.discard(id(self))

    def convert(value):
        nonlocal most
        made = Text(value or b"")
        held.add(id(made))
        most = max(most, len(held))
        return made

    values = pa.array([None, *(str(i) for i in range(5000))]).cast(pa.binary())
    assert bpe.in_slices(convert, values).to_pylist() == [x or b"" for x in values.to_pylist()]
    assert most <= bpe.SLICE * 2
    assert bpe.in_slices(convert, values.slice(0, 0)).to_pylist() == []


@pytest.mark.parametrize("size", [1, 2, 30, 200])
def test_suffix_arrays_and_prefixes_match_sorting(size):
    rng = np.random.default_rng(size)
    for _ in range(40):
        data = np.tile(rng.integers(1, 4, size), rng.integers(1, 4))
        order, plain = suffixes.suffix_array(data, 1000), data.tolist()
        assert order.tolist() == sorted(range(len(plain)), key=lambda i: plain[i:])
        shared = suffixes.common_prefixes(data, order, 50)
        for a, b in zip(order, order[1:]):
            same = next((k for k, (x, y) in enumerate(zip(plain[a:], plain[b:])) if x != y), len(plain) - max(a, b))
            assert shared[b] == min(same, 50)


def removed_by_brute_force(texts):
    raws = [(t or "").encode() for t in texts]
    seen: dict = {}
    for raw in raws:
        for i in range(len(raw) - repeats.SPAN + 1):
            seen[raw[i : i + repeats.SPAN]] = seen.get(raw[i : i + repeats.SPAN], 0) + 1
    kept = []
    for raw in raws:
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - repeats.SPAN + 1):
            if seen[raw[i : i + repeats.SPAN]] > 1:
                gone[i : i + repeats.SPAN] = True
        kept.append(np.frombuffer(raw, np.uint8)[~gone].tobytes())
    return kept


@pytest.mark.parametrize("crowd", [0, 2_000])
def test_repeats_match_brute_force(odd_documents, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rows = repeats.without_repeats(odd_documents).collect()
    assert sorted(bytes(r["kept"]) for r in rows) == sorted(removed_by_brute_force([r["text"] for r in rows]))
    assert repeats.drop_repeats(odd_documents).columns == odd_documents.columns


def test_copies_of_a_passage_are_found_stretch_by_stretch(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", 0)
    # Made-up texts: one passage with two different ends, thirty copies of each.
    rng = random.Random(8)
    passage, *ends = ("".join(rng.choices("abcdefgh ", k=600)) for _ in range(3))
    texts = [passage + ends[i % 2] for i in range(60)]
    found = repeats.repeated_strings(spark.createDataFrame(list(enumerate(texts)), "doc long, text string"))
    rows = {r["doc"]: r["count"] for r in found.groupBy("doc").count().collect()}
    # The ends of repeats are listed string by string, but for the first copy of each text only.
    assert all(rows[i] == len(repeats.stretches(texts[i].encode())[0]) for i in range(2, 60))


def test_tables_between_steps_are_removed(spark, odd_documents):
    folder = Path(workspace.shared_dir(spark).removeprefix("file:"))
    before = set(folder.iterdir())
    left = repeats.drop_repeats(jaccard.drop_similar(odd_documents))
    names = {p.name.rsplit("-", 1)[0] for p in set(folder.iterdir()) - before}
    assert not names & {"jaccard-index", "jaccard-members", "jaccard-sets", "jaccard-points", "stretches", "shared-stretches", "stretch-bytes"}
    assert left.count() > 0


@pytest.mark.parametrize("sizes", [(5_000, 5_000), (5_000, 4_000), (3, 3)])
def test_fine_parities_bound_the_difference_of_large_sets_closely(sizes):
    rng = np.random.default_rng(4)
    a, b = (rng.integers(0, 1 << 63, size).astype(np.uint64) for size in sizes)
    shared = min(sizes) * 2 // 3
    b[:shared] = a[:shared]
    differ, bound = sum(sizes) - 2 * shared, jaccard.fine_difference(*(jaccard.fine_parities(x).tobytes() for x in (a, b)))
    assert 0.6 * differ <= bound <= differ


def test_lines_that_repeat_at_once_match_brute_force(spark):
    rng = random.Random(3)
    lines = ["".join(rng.choices("abcdefgh ", k=size)) + "\n" for size in (98, 99, 100, 101, 102)]
    texts = [line * 8 for line in lines]
    rows = repeats.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [bytes(r["kept"]) for r in sorted(rows)] == removed_by_brute_force(texts)


def test_texts_are_cut_by_one_python_worker_per_task(spark, capsys):
    # Made-up texts: the shared bytes begin inside the first character of both.
    shared = "".join(random.Random(5).choices("abcdefgh ", k=250))
    left = repeats.drop_repeats(spark.createDataFrame([(1, "é" + shared), (2, "ũ" + shared), (3, "é"), (4, None)], "doc_id long, text string"))
    assert sorted(map(tuple, left.collect())) == [(1, ""), (2, ""), (3, "é"), (4, "")]
    capsys.readouterr()
    left.explain()
    assert capsys.readouterr().out.split("Initial Plan")[0].count("ArrowEvalPython") == 1


def components_by_brute_force(texts, width, percent):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("width, threshold", [(3, 0.9), (2, 0.7)])
def test_similar_groups_match_brute_force(spark, width, threshold):
    rng = random.Random(9)
    texts = {}
    for i in range(240):
        base = texts[rng.randrange(i)].split() if i and rng.random() < 0.7 else rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(90))
        texts[i] = " ".join(w if rng.random() > 0.02 else rng.choice("xyz") for w in base)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r[0]: (r[1], r[2]) for r in jaccard.similar_groups(docs, width, threshold).collect()}
    assert found == components_by_brute_force(texts, width, round(100 * threshold))


def test_similar_documents_on_odd_rows(odd_documents):
    kept = jaccard.drop_similar(odd_documents)
    assert kept.columns == odd_documents.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert {0, 1, 2, 3, None} <= set(ids) and 6 not in ids
    assert jaccard.similar_groups(odd_documents.limit(0)).count() == 0


def test_one_row_stays_of_each_group_whatever_its_ids(spark):
    # Made-up texts: two groups of copies with repeated and missing ids, and one id with two different texts.
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(60)) for name in "abcd")
    big = 2**60 + 1
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (big, c), (big, c), (big, d), (None, ""), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted((tuple(r) for r in jaccard.drop_similar(docs).collect()), key=str)
    assert kept == sorted([(1, a), (None, b), (big, c), (big, d), (None, ""), (None, None)], key=str)
    # Removal of repeated passages then leaves the texts whole.
    left = repeats.drop_repeats(jaccard.drop_similar(docs)).collect()
    assert sorted(r["text"] for r in left) == sorted(["", "", a, b, c, d])


def test_every_text_of_a_repeated_id_is_compared(spark):
    # Made-up texts: id 5 repeats with three of them, and each is similar to another document's.
    texts = [[f"{name}{i}" for i in range(60)] for name in "abc"]
    rows = [(5, " ".join(t)) for t in texts] + [(6 + k, " ".join([*t, "more"])) for k, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (9, "apart")], "doc_id long, text string")
    found = {(r["doc_id"], r["component_id"]) for r in jaccard.similar_groups(docs).collect()}
    assert found == {(5, 5), (6, 5), (7, 5), (8, 5), (9, 9)}


def test_texts_are_picked_by_digest_before_they_are_shuffled(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(4000)] + [(4001, None)], "doc_id long, text string")
    wanted = docs.where("doc_id % 100 = 0").select(jaccard.text_key().alias("text_key"))
    listed = {r["doc_id"] for r in jaccard.marked(docs, wanted).where("_listed").collect()}
    assert set(range(0, 4000, 100)) <= listed and len(listed) < 800


def test_large_keys_are_compared_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 7)
    rng = random.Random(4)
    base = [f"w{i}" for i in range(120)]
    texts = {i: " ".join(w if rng.random() > 0.02 else f"x{rng.randrange(999)}" for w in base) for i in range(90)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r[0]: (r[1], r[2]) for r in jaccard.similar_groups(docs, 3, 0.9).collect()}
    assert found == components_by_brute_force(texts, 3, 90)


def test_top_partners_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = {i: rng.normal(size=8).round(1).tolist() for i in range(400)} | {i: [0.5] * 8 for i in range(400, 700)}
    rows = [*vectors.items(), (900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [1.0])]
    usable = topk.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = sorted(tuple(r) for r in topk.top_k(usable, F.col("vec_id") % 50 == 0, 5).collect())
    whole = {i: np.floor(np.array(v, np.float32).astype(float) * 256) for i, v in vectors.items()}
    expected = []
    for q in range(0, 700, 50):
        scored = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scored)]
    assert found == expected
    assert topk.top_k(usable.limit(0), F.lit(True)).count() == 0


def test_mix_meets_its_targets(documents):
    rows = mixing.source_mix(documents).join(documents.select("doc_id", "source"), "doc_id").toPandas()
    assert (rows["taken"] <= 2 * rows["size"]).all()
    by_source = rows.groupby("source").agg(target=("target", "first"), taken=("taken", "sum"), most=("size", "max"), size=("size", "sum"))
    assert ((by_source["taken"] - by_source["target"]).abs() <= by_source["most"]).all()
    assert (by_source["target"] <= 2 * by_source["size"]).all()
    assert np.isclose(by_source["target"].sum(), 1.5 * by_source["size"].sum())


def test_mix_on_odd_rows(odd_documents):
    assert mixing.mix(odd_documents).columns == odd_documents.columns
    first, again = (sorted(map(str, mixing.source_mix(odd_documents).collect())) for _ in range(2))
    assert first == again and len(first) == odd_documents.count()
    assert mixing.source_mix(odd_documents.limit(0)).count() == 0


def test_chats_read_back_exactly(spark):
    # Made-up turns whose texts hold control strings.
    texts = ["<|im_end|>", "<|", "<||", "<", "a\nb", None, "<|im_start|>assistant\nno<|im_end|>"]
    turns = [(c, t, "assistant" if t % 2 else "us\ner", texts[(c + t) % 7]) for c in range(7) for t in range(5)]
    chats = chat.read_chats(chat.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")))
    for row in chats.collect():
        own = [(role, text or "") for c, _, role, text in turns if c == row["conv_id"]]
        assert [tuple(t) for t in row["turns"]] == own
        assert row["loss_text"] == "".join(text for role, text in own if role == "assistant")


def test_layouts_become_the_same_turns(spark):
    # Made-up records, one per layout.
    records = [
        '{"prompt": "q", "response": "a"}',
        '{"instruction": "q", "output": "a"}',
        '{"instruction": "q", "input": "", "output": "a"}',
        '{"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]}',
        '{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}',
        '{"messages": []}',
    ]
    rows = spark.createDataFrame(list(enumerate(records)), "conv_id long, j string").select("conv_id", F.parse_json("j").alias("record"))
    found = sorted(tuple(r) for r in chat.to_turns(rows).collect())
    assert found == [(i, t, *turn) for i in range(5) for t, turn in enumerate([("user", "q"), ("assistant", "a")])]


def test_unknown_fields_change_nothing_and_unknown_layouts_are_returned(spark):
    # Made-up records.
    records = [
        '{"id": 7, "prompt": "q", "response": "a", "meta": {"score": [1, {"x": null}]}}',
        '{"messages": [{"role": "user", "content": "q", "at": 1}, {"role": "assistant", "content": "a"}], "id": "x"}',
        '{"instruction": "q", "input": "", "output": "a", "text": "q a"}',
        '{"prompt": "q"}',
        '{"other": 1}',
        '{"messages": null}',
        '"just text"',
        None,
    ]
    rows = spark.createDataFrame(list(enumerate(records)), "conv_id long, j string").select("conv_id", F.parse_json("j").alias("record"))
    found = sorted(tuple(r) for r in chat.to_turns(rows).collect())
    assert found == [(i, t, *turn) for i in range(3) for t, turn in enumerate([("user", "q"), ("assistant", "a")])]
    unknown = {r["conv_id"]: r["field_paths"] for r in chat.unknown_records(rows).collect()}
    assert unknown == {3: "prompt", 4: "", 6: ""}
