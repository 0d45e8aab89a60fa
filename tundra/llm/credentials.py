"""Secrets in texts: fixed patterns, and formats inferred from the credentials these find.

Three patterns report what is certainly worth a look: values assigned to a name
such as ``password``, access keys, and long hexadecimal strings. Their values are
the labelled examples of credentials; other long tokens are examples of plain
text. For each kind, and for plain words and plain tokens with digits or signs,
``llm.automata`` infers the format as a probabilistic automaton. Every long token
of a text outside the patterns' matches is then rated by how much likelier it is as
a credential than as plain text, so that a key without a telling name beside it is
found too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tundra import workspace
from tundra.llm import automata, labelled

NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGNED = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = re.compile("AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile("[0-9a-f]{24,}")
# A token that may be a credential; a full stop at its end belongs to the sentence.
TOKEN = re.compile("[A-Za-z0-9+/_.=-]{11,}[A-Za-z0-9+/_=-]")

# Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "learned")

SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"


def known_secrets(text: str) -> Iterator[tuple[str, int, int, str]]:
    """(kind, start, end, value) of the patterns' matches, leftmost and without overlap per kind; too short ones are left out."""
    lowered = text.lower()
    if any(name in lowered for name in NAMES):
        for match in ASSIGNED.finditer(text):
            if len(match[1]) >= 6:
                yield "assign", match.start(), match.end(), match[1]
    for match in ACCESS_KEY.finditer(text):
        if len(match[0]) >= 20:
            yield "access", match.start(), match.end(), match[0]
    for match in HEXADECIMAL.finditer(text):
        yield "hex", match.start(), match.end(), match[0]


def other_tokens(text: str, known: list[tuple[str, int, int, str]]) -> Iterator[re.Match]:
    """Long tokens that share no character with a known secret."""
    spans = sorted((start, end) for _, start, end, _ in known)
    at, reach = 0, 0
    for match in TOKEN.finditer(text):
        while at < len(spans) and spans[at][0] < match.end():
            reach = max(reach, spans[at][1])
            at += 1
        if reach <= match.start():
            yield match


@dataclass
class SecretFinder:
    """Automata of credential formats and of plain tokens, each by kind."""

    formats: dict[str, automata.Automaton] = field(default_factory=dict)
    plain: dict[str, automata.Automaton] = field(default_factory=dict)
    threshold: float = 0.5

    def rate(self, token: str) -> float:
        """How much likelier ``token`` is as a credential than as plain text: the logarithm of the ratio, per character."""
        if not self.formats or not self.plain:
            return float("-inf")
        secret, plain = (
            max(a.log_likelihood(token) for a in kinds.values()) for kinds in (self.formats, self.plain)
        )
        return (secret - plain) / len(token)

    def find(self, text: str) -> list[dict]:
        """All spans in ``text``, ordered by start, then kind. The patterns' spans have a score as well but need none."""
        known = list(known_secrets(text))
        spans = [(start, KINDS.index(kind), end, self.rate(value)) for kind, start, end, value in known]
        for match in other_tokens(text, known):
            score = self.rate(match[0])
            if score > self.threshold:
                spans.append((match.start(), KINDS.index("learned"), match.end(), score))
        return [{"kind": KINDS[k], "start": start, "end": end, "score": score} for start, k, end, score in sorted(spans)]

    def spans(self, text: Column) -> Column:
        """The spans of every text as ``SPANS``, counted in code points; null and empty texts have none."""

        @F.pandas_udf(SPANS)
        def run(texts: pd.Series) -> pd.Series:
            return pd.Series([self.find(t or "") for t in texts], dtype=object)

        return run(text)


def learn(secrets: dict[str, list[str]], plain: dict[str, list[str]], threshold: float = 0.5) -> SecretFinder:
    """Infer one automaton per kind of credential and per kind of plain token from their examples."""
    formats, others = ({kind: automata.infer(v) for kind, v in sorted(kinds.items()) if v} for kinds in (secrets, plain))
    return SecretFinder(formats, others, threshold)


def fit(docs: DataFrame, max_docs: int = 50_000, max_examples: int = 1_000) -> SecretFinder:
    """Learn formats from the texts of about ``max_docs`` documents, picked by a hash of the text.

    At most ``max_examples`` different values per kind of credential or plain
    token reach the driver. Without credentials only the patterns are left.
    """
    texts = docs.where(F.length("text") > 0).select("text")
    picked = texts.where(labelled.in_share(F.xxhash64("text", F.lit("secrets")), max_docs / max(1, texts.count())))

    @F.pandas_udf("array<struct<kind: string, value: string>>")
    def examples(column: pd.Series) -> pd.Series:
        rows = []
        for text in column:
            known = list(known_secrets(text))
            found = {(kind, value) for kind, _, _, value in known}
            found |= {("word" if m[0].isalpha() else "mixed", m[0]) for m in other_tokens(text, known)}
            rows.append([{"kind": kind, "value": value} for kind, value in sorted(found)])
        return pd.Series(rows, dtype=object)

    values = workspace.materialize(picked.select(F.inline(examples("text"))).distinct(), "secret-examples")
    by_kind = {}
    for kind in ("assign", "access", "hex", "word", "mixed"):
        chosen = values.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(max_examples)
        by_kind[kind] = [row["value"] for row in chosen.collect()]
    plain = {kind: by_kind.pop(kind) for kind in ("word", "mixed")}
    return learn(by_kind, plain)


def secret_spans(docs: DataFrame) -> DataFrame:
    """Per document: how many secrets each pattern finds, a digest of their spans, and all spans with the learned ones.

    A span reads ``kind:start:end``, its end exclusive. Each row of ``docs``
    gives one row; rows with a null or empty text have no spans.
    """
    found = docs.select("doc_id", fit(docs).spans(F.col("text")).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter("found", lambda s: s["kind"] != "learned")
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def secret_spans_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return secret_spans(spark.read.parquet(f"{data_dir}/documents.parquet"))
