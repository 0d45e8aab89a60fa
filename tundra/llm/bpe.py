"""Byte-level BPE encoding and decoding, exact and linear in the length of the text.

A text is split into pieces by the vocabulary's pattern. The tokens of a piece
are found without running its merges: an Aho-Corasick automaton over the whole
vocabulary (bytes seen as Latin-1 characters) gives the longest token at each
position that the search reaches. The search takes the longest one that is compatible with the token
before it, falling back to shorter ones and, when none is left, one token
back. Two adjacent tokens are compatible if merging their joined bytes would
give the same two tokens; a sequence whose neighbours are all compatible is
the one that the merges produce. Compatibility is remembered per pair, and the
ids of words are remembered too, both within fixed bounds.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A space that starts a piece.
SPACE = re.compile(r" (?=\S)")

NEVER = 1 << 60

#: Values of a column that are Python objects at one time.
SLICE = 100


class Codec:
    """Encoder and decoder of one vocabulary, given as the text of a rank file (base-64 token, rank)."""

    def __init__(self, rank_file: str, units: int = 100_000, pairs: int = 250_000):
        self.ranks = {base64.b64decode(t).decode("latin-1"): int(r) for t, r in map(str.split, rank_file.splitlines())}
        self.tokens = {r: t for t, r in self.ranks.items()}
        # All tokens' bytes in a row, and where each begins and how long it is.
        self.sizes = np.zeros(max(self.tokens) + 1, np.int64)
        self.sizes[list(self.tokens)] = [len(t) for t in self.tokens.values()]
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.joined = np.frombuffer("".join(self.tokens[r] for r in sorted(self.tokens)).encode("latin-1"), np.uint8)
        self.split = regex.compile(PATTERN).findall
        self.halves = lru_cache(None)(self._halves)
        self.growth = lru_cache(None)(self._growth)
        self.pairs: dict[int, bool] = {}
        self.most_pairs = pairs
        self.shorter = lru_cache(None)(self._shorter)
        self.unit = lru_cache(units)(self._unit)

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Made when the first text is encoded; decoding needs none."""
        automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            automaton.add_word(token, (len(token), rank))
        automaton.make_automaton()
        return automaton

    def encode(self, text: str) -> bytes:
        """Token ids of ``text`` as little-endian unsigned 32-bit integers.

        A space before a visible character always starts a piece, so the text
        is first cut there, and each unit's ids are looked up as a whole.
        """
        first, *rest = SPACE.split(text)
        return b"".join([self.unit(first), *map(self.unit, [" " + x for x in rest])])

    def decode(self, ids: bytes) -> bytes:
        tokens = np.frombuffer(ids, "<u4")
        sizes = self.sizes[tokens]
        before = np.cumsum(sizes) - sizes
        return self.joined[np.repeat(self.starts[tokens] - before, sizes) + np.arange(sizes.sum())].tobytes()

    def _unit(self, text: str) -> bytes:
        """Ids of a unit; one of several pieces takes them from its pieces, each of which is a unit by itself."""
        if text[1:].isalpha() and (text[0] == " " or text[0].isalpha()):
            return self._piece(text)
        pieces = self.split(text)
        return self._piece(text) if len(pieces) == 1 else b"".join(map(self.unit, pieces))

    def _piece(self, text: str) -> bytes:
        raw = text if text.isascii() else text.encode("utf-8").decode("latin-1")
        rank = self.ranks.get(raw)
        return array("I", self._search(raw) if rank is None else [rank]).tobytes()

    def _search(self, raw: str) -> list[int]:
        """The compatible token sequence that covers ``raw``; a position found to lead nowhere is not entered again."""
        pairs, remember, shorter = self.pairs, self._remember, self.shorter
        path: list[int] = []
        at, last = 0, -1
        # The longest token at every step, as far as each is compatible with the one before it.
        for _, (size, token) in self.automaton.iter_long(raw):
            if last >= 0:
                fits = pairs.get(last << 32 | token)
                if not (remember(last, token) if fits is None else fits):
                    break
            path.append(token)
            last = token
            at += size
        else:
            return path
        dead: set[int] = set()
        size, token = shorter(token)
        while True:
            if size:
                fits = at + size not in dead
                if fits and last >= 0:
                    fits = pairs.get(last << 32 | token)
                    if fits is None:
                        fits = remember(last, token)
                if not fits:
                    size, token = shorter(token)
                    continue
                path.append(token)
                last = token
                at += size
                if at == len(raw):
                    return path
                size, token = self._longest(raw, at)
            else:
                dead.add(at)
                token = path.pop()
                last = path[-1] if path else -1
                at -= len(self.tokens[token])
                size, token = shorter(token)

    def _longest(self, raw: str, at: int) -> tuple[int, int]:
        """(size, rank) of the longest token at a position: the automaton says how far any token's beginning reaches."""
        ranks = self.ranks
        rest = raw[at : at + 64]
        size = self.automaton.longest_prefix(rest)
        if size == 64:
            rest = raw[at:]
            size = self.automaton.longest_prefix(rest)
        while (rank := ranks.get(rest[:size])) is None:
            size -= 1
        return size, rank

    def _remember(self, left: int, right: int) -> bool:
        if len(self.pairs) >= self.most_pairs:
            self.pairs.clear()
        fits = self.pairs[left << 32 | right] = self._compatible(left, right)
        return fits

    def _shorter(self, token: int) -> tuple[int, int]:
        """(size, rank) of the longest token that begins ``token``; size 0 if there is none."""
        text = self.tokens[token]
        return next(((n, self.ranks[text[:n]]) for n in range(len(text) - 1, 0, -1) if text[:n] in self.ranks), (0, 0))

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None for a single byte."""
        parts = list(self.tokens[token])
        if len(parts) == 1:
            return None
        while len(parts) > 2:
            merged = [self.ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            k = merged.index(min(merged))
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return self.ranks[parts[0]], self.ranks[parts[1]]

    def _growth(self, token: int, side: int) -> list[int]:
        """The ever larger tokens at one edge (0 left, 1 right) while the merges build ``token`` from bytes."""
        steps = [token]
        while halves := self.halves(steps[-1]):
            steps.append(halves[side])
        return steps[::-1]

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens leaves the border between them.

        Both tokens grow at the border as their own merges come up in rank
        order; the border falls if a merge across it comes up first.
        """
        a, b = self.growth(left, 1), self.growth(right, 0)
        i = j = 0
        while True:
            next_a = a[i + 1] if i + 1 < len(a) else NEVER
            next_b = b[j + 1] if j + 1 < len(b) else NEVER
            across = self.ranks.get(self.tokens[a[i]] + self.tokens[b[j]], NEVER)
            if across < next_a and across <= next_b:
                return False
            if next_a == next_b == NEVER:
                return True
            if next_a <= next_b:
                i += 1
            else:
                j += 1


def codec(rank_file: str) -> Codec:
    """A new codec; each task makes its own, so that no Python worker keeps the memory of one for later stages."""
    return Codec(rank_file)


def in_slices(convert: Callable[[str | bytes | None], bytes], values: pa.Array) -> pa.Array:
    """``convert`` applied to each value, a few at a time, so that a large batch is never held as Python objects."""
    parts = [values.slice(at, SLICE) for at in range(0, len(values), SLICE)]
    return pa.concat_arrays([pa.array([], pa.binary()), *(pa.array(map(convert, x.to_pylist()), pa.binary()) for x in parts)])


def encode(docs: DataFrame, rank_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` plus the token ids of ``text`` as packed little-endian unsigned 32-bit integers; null counts as empty.

    ``rank_file`` is the content of the vocabulary's rank file; it is sent to
    the workers, which need no copy of their own. No special tokens are used.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    @F.arrow_udf("binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        to_ids = codec(shared.value).encode
        for texts in batches:
            yield in_slices(lambda t: to_ids(t or ""), texts)

    # Spark repeats a deterministic function in every column made from its result, so each text would be encoded again.
    return docs.withColumn(ids, run.asNondeterministic()(text))


def decode(docs: DataFrame, rank_file: str, ids: str = "token_ids", raw: str = "decoded") -> DataFrame:
    """``docs`` plus the bytes that the packed ``ids`` stand for; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    @F.arrow_udf("binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        to_bytes = codec(shared.value).decode
        for packed in batches:
            yield in_slices(lambda x: to_bytes(x or b""), packed)

    return docs.withColumn(raw, run(ids))


def token_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): each text encoded, and its ids decoded again."""
    coded = decode(encode(docs.select("doc_id", "text"), rank_file), rank_file)
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def read_rank_file(folder: str, name: str = "byte_bpe_50k.tiktoken") -> str:
    with open(os.path.join(folder, name), encoding="ascii") as f:
        return f.read()


def token_digests_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests for the vocabulary in the folder that TOKENIZER_DIR names."""
    return token_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), read_rank_file(os.environ["TOKENIZER_DIR"]))
