"""Quality rules as weak supervision.

Each rule looks at one measure of a text and votes good, bad or abstains. No
rule decides alone: expectation-maximisation over the votes of all documents
estimates how often each rule is right, and a document is kept if it is more
probably good than bad given the votes on it.

Texts are read once. Their counts go to the shared folder as a narrow table,
and the estimation works on the number of documents per vote pattern, of which
there are at most three to the power of the number of rules. Everything runs
as built-in functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tundra import workspace

WORD = r"[^\x20\x09-\x0D]+"

#: Rule name, measure, and its limits: a vote for good up to the first (if any), for bad from the second, none otherwise.
RULES = {
    "odd_characters": ("100 * n_odd / n_words", 10, 30),
    "repeated_words": ("100 * n_repeat_words / n_words", 20, 40),
    "symbols": ("100 * n_symbols / n_words", None, 20),
    "exclamations": ("100 * n_exclamations / n_words", None, 15),
    "capitals": ("100 * n_capitals / word_chars", None, 30),
    "repeated_lines": ("100 * n_dup_lines / (n_lines + 4)", None, 40),
    "word_length": ("abs(ln(word_chars / n_words / 5.5))", None, 1.0),
}


def text_counts(docs: DataFrame) -> DataFrame:
    """(doc_id, counts...) of every whole text of ``docs`` (doc_id, text); a null text counts as empty.

    ``n_repeat_words`` counts the words in windows of three words that occur
    twice or more in the text. Each window becomes a pair of its hash and its
    position; after sorting these, equal windows are neighbours, and
    neighbours with equal hashes are compared word by word. The words covered
    follow from the distances between the repeated windows' positions.
    """
    text = F.coalesce("text", F.lit(""))
    base = docs.select(
        "doc_id",
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("w"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count(text, F.lit(r"[^\p{L}\s.,]")).alias("n_odd"),
        F.regexp_count(text, F.lit("!")).alias("n_exclamations"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"),
    )
    windows = F.expr(
        "sort_array(transform(slice(w, 1, greatest(size(w) - 2, 0)), (x, i) ->"
        " named_struct('hash', xxhash64(x, get(w, i + 1), get(w, i + 2)), 'place', i)))"
    )
    same = lambda k: (
        f"(get(h, {k}) is not null and get(h, {k}).hash = x.hash"
        f" and slice(w, get(h, {k}).place + 1, 3) = slice(w, x.place + 1, 3))"
    )
    repeated = F.expr(f"sort_array(transform(filter(h, (x, i) -> {same('i - 1')} or {same('i + 1')}), x -> x.place))")
    covered = F.expr("aggregate(transform(at, (x, i) -> least(coalesce(get(at, i + 1) - x, 3), 3)), 0L, (a, x) -> a + x)")
    return (
        base.withColumn("h", windows)
        .withColumn("at", repeated)
        .select(
            "doc_id",
            F.size("w").cast("long").alias("n_words"),
            F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
            F.col("n_symbols").cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            covered.alias("n_repeat_words"),
            F.size("lines").alias("n_lines"),
            "n_odd",
            "n_exclamations",
            "n_capitals",
        )
    )


def votes(counts: DataFrame) -> DataFrame:
    """``counts`` plus one column per rule: 1 for good, -1 for bad, 0 where the rule abstains, as it does on no words."""
    for name, (measure, good, bad) in RULES.items():
        value = F.when(F.col("n_words") > 0, F.expr(measure.replace("/ n_words", "/ nullif(n_words, 0)")))
        vote = F.when(value >= bad, -1)
        counts = counts.withColumn(name, (vote if good is None else vote.when(value <= good, 1)).otherwise(0))
    return counts


def good_probability(accuracy: dict[str, float]) -> Column:
    """Posterior probability of a good document: each vote counts by the log-odds of its rule being right."""
    return 1 / (1 + F.exp(-sum(F.col(r) * math.log(a / (1 - a)) for r, a in accuracy.items())))


def estimate(voted: DataFrame, rounds: int = 100) -> dict[str, float]:
    """How often each rule's votes are right, by expectation-maximisation without labels.

    Good and bad documents are equally likely before any vote, and rules start
    as right four times in five, with ten votes' weight. No rule is taken as
    right less than 70 or more than 95 percent of the time, so neither one rule
    nor the agreement of a few can overrule all others. Only the vote patterns
    and their numbers of documents come to the driver: at most 3 ** 7 short
    rows, however many documents there are.
    """
    patterns = [tuple(row) for row in voted.groupBy(*RULES).agg(F.count(F.lit(1))).collect()]
    accuracy = dict.fromkeys(RULES, 0.8)
    for _ in range(rounds):
        right, cast = dict.fromkeys(RULES, 8.0), dict.fromkeys(RULES, 10.0)
        for *given, n in patterns:
            good = 1 / (1 + math.exp(-sum(v * math.log(a / (1 - a)) for v, a in zip(given, accuracy.values()))))
            for r, v in zip(RULES, given):
                if v:
                    cast[r] += n
                    right[r] += n * (good if v > 0 else 1 - good)
        before, accuracy = accuracy, {r: min(max(right[r] / cast[r], 0.7), 0.95) for r in RULES}
        if max(abs(accuracy[r] - before[r]) for r in RULES) < 1e-6:
            break
    return accuracy


def rule_verdicts(docs: DataFrame) -> DataFrame:
    """(doc_id, counts, base_failed, kept, good_probability) per document.

    ``base_failed`` marks texts under 50 words or with more than half of their
    words in repeated windows; they are never kept. An empty table gives an empty result.
    """
    voted = votes(workspace.materialize(text_counts(docs), "text-counts"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    probability = good_probability(estimate(voted))
    return voted.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (probability >= 0.5)).alias("kept"),
        probability.alias("good_probability"),
    )


def rule_verdicts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_verdicts(spark.read.parquet(f"{data_dir}/documents.parquet"))
