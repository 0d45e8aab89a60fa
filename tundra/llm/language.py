"""Language of each word in mixed text, by a linear-chain conditional random field.

A word's features are its character n-grams, with marks at both ends so that
the outer ones are its affixes, and its place in a lexicon of common words.
Transition weights between neighbouring words are learned on word windows in
which two documents are spliced together. The forward-backward algorithm gives
each word a probability per language, and a text's language is the one with
the largest sum over its words.

Every word of a text is labelled. The chain starts anew after ``CHAIN`` words,
so chains of equal length run side by side as arrays and memory stays bounded
however long a text is.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tundra.llm import labelled

WORD = re.compile(r"[^\W\d_]+")
CHAIN = 128
BUCKETS = 1 << 17
CACHED_WORDS = 200_000
# Texts and chains that are labelled in one go; these bound the memory of a task.
TEXTS = 500
CHAINS = 512


def ngram_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-gram ids (one to four characters, ends marked) of all words, and the word each belongs to."""
    codes = np.frombuffer("".join(f"^{w}$\n" for w in words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    ends = codes == 10
    owner = np.cumsum(ends) - ends
    ids, owners = [], []
    value = np.zeros(len(codes), np.uint64)
    broken = np.zeros(len(codes), bool)
    for n in range(1, 5):
        size = len(codes) - n + 1
        if size <= 0:
            break
        value = value[:size] * np.uint64(1_000_003) + codes[n - 1 :] + np.uint64(n)
        broken = broken[:size] | ends[n - 1 :]
        mixed = value[~broken] * np.uint64(0x9E3779B97F4A7C15)
        ids.append((mixed >> np.uint64(47)).astype(np.int64))
        owners.append(owner[:size][~broken])
    return np.concatenate(ids), np.concatenate(owners)


def forward_backward(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word marginals (chain, place, label) and expected transition counts of chains sorted by falling length.

    ``scores`` holds exponentiated word scores, ``transitions`` exponentiated
    weights. Messages are scaled to sum to one at every word.
    """
    n, steps, k = scores.shape
    alive = [int(np.searchsorted(-lengths, -t, side="left")) for t in range(steps + 1)]
    ahead = np.zeros_like(scores)
    ahead[:, 0] = scores[:, 0] / scores[:, 0].sum(-1, keepdims=True)
    for t in range(1, steps):
        m = alive[t]
        x = (ahead[:m, t - 1] @ transitions) * scores[:m, t]
        ahead[:m, t] = x / x.sum(-1, keepdims=True)
    back = np.ones_like(scores)
    pairs = np.zeros((k, k))
    for t in range(steps - 2, -1, -1):
        m = alive[t + 1]
        after = scores[:m, t + 1] * back[:m, t + 1]
        x = after @ transitions.T
        pairs += (ahead[:m, t] / (ahead[:m, t] * x).sum(-1, keepdims=True)).T @ after * transitions
        back[:m, t] = x / x.sum(-1, keepdims=True)
    both = ahead * back
    return both / np.maximum(both.sum(-1, keepdims=True), 1e-300), pairs


@dataclass
class LanguageField:
    """Learned weights: ``emissions`` per n-gram bucket, ``common`` per lexicon word, ``transitions`` between words."""

    languages: list[str]
    emissions: np.ndarray
    common: dict[str, np.ndarray]
    transitions: np.ndarray
    cache: dict[str, int] = field(default_factory=dict)
    known: list[np.ndarray] = field(default_factory=list)

    def __getstate__(self):
        return {**self.__dict__, "cache": {}, "known": []}

    def word_scores(self, words: list[str]) -> np.ndarray:
        ids, owners = ngram_features(words)
        k = len(self.languages)
        total = np.stack([np.bincount(owners, self.emissions[ids, j], len(words)) for j in range(k)], 1)
        total /= np.sqrt(np.bincount(owners, minlength=len(words)))[:, None]
        none = np.zeros(k)
        return total + np.array([self.common.get(w, none) for w in words])

    def label(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Per text the sum over its words of each language's probability, and the number of words."""
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
            self.known.clear()
        new: dict[str, int] = {}
        start = len(self.cache)
        rows, counts = [], []
        for text in texts:
            words = WORD.findall(text.lower())
            counts.append(len(words))
            for w in set(words).difference(self.cache):
                self.cache[w] = new[w] = len(self.cache)
            rows.append(np.fromiter(map(self.cache.__getitem__, words), np.int64, len(words)))
        if new:
            scores = self.word_scores(list(new))
            self.known.append(np.exp(np.clip(scores - scores.max(1, keepdims=True), -30, 0)))
        assert start + len(new) == len(self.cache)
        sums = np.zeros((len(texts), len(self.languages)))
        if sum(counts):
            table = np.concatenate(self.known)
            self.known[:] = [table]
            chains = [(i, r[a : a + CHAIN]) for i, r in enumerate(rows) for a in range(0, len(r), CHAIN)]
            chains.sort(key=lambda c: -len(c[1]))
            for at in range(0, len(chains), CHAINS):
                part = chains[at : at + CHAINS]
                lengths = np.array([len(c) for _, c in part])
                grid = np.zeros((len(part), lengths[0]), np.int64)
                mask = np.arange(lengths[0]) < lengths[:, None]
                grid[mask] = np.concatenate([c for _, c in part])
                marginals, _ = forward_backward(table[grid], lengths, np.exp(self.transitions))
                np.add.at(sums, [i for i, _ in part], (marginals * mask[..., None]).sum(1))
        return sums, np.array(counts)


def train(windows: list[tuple[list[str], str]], passes: int = 40, common_words: int = 400, seed: int = 5) -> LanguageField:
    """Fit on (words, language) windows by gradient ascent on the likelihood of the true labels.

    Windows are spliced in random pairs: the first half of one, then the second half of the other.
    """
    languages = sorted({lang for _, lang in windows})
    k = len(languages)
    rng = np.random.default_rng(seed)
    other = rng.permutation(len(windows))
    lines = []
    for (a, la), j in zip(windows, other):
        b, lb = windows[j]
        cut_a, cut_b = (len(a) + 1) // 2, len(b) // 2
        lines.append((a[:cut_a] + b[cut_b:], [languages.index(la)] * cut_a + [languages.index(lb)] * (len(b) - cut_b)))
    lines = sorted((x for x in lines if x[0]), key=lambda x: -len(x[0]))
    model = LanguageField(languages, np.zeros((BUCKETS, k)), {}, np.zeros((k, k)))
    if k < 2 or not lines:
        return model
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for words, _ in lines for w in words))}
    lengths = np.array([len(words) for words, _ in lines])
    mask = np.arange(lengths[0]) < lengths[:, None]
    grid, truth = np.zeros(mask.shape, np.int64), np.zeros(mask.shape, np.int64)
    grid[mask] = [vocabulary[w] for words, _ in lines for w in words]
    truth[mask] = [y for _, labels in lines for y in labels]
    ids, owners = ngram_features(list(vocabulary))
    scale = 1 / np.sqrt(np.bincount(owners, minlength=len(vocabulary)))
    frequent = np.argsort(-np.bincount(grid[mask], minlength=len(vocabulary)), kind="stable")[:common_words]
    lexicon = np.zeros((len(vocabulary), k))
    onehot = np.eye(k)[truth] * mask[..., None]
    both = (mask[:, 1:]).nonzero()
    seen = np.zeros((k, k))
    np.add.at(seen, (truth[:, :-1][both], truth[:, 1:][both]), 1)
    steps = [np.full_like(x, 1e-8) for x in (model.emissions, model.transitions, lexicon)]
    for _ in range(passes):
        words = np.stack([np.bincount(owners, model.emissions[ids, j], len(vocabulary)) for j in range(k)], 1) * scale[:, None] + lexicon
        scores = np.exp(np.clip(words - words.max(1, keepdims=True), -30, 0))
        marginals, pairs = forward_backward(scores[grid], lengths, np.exp(model.transitions))
        error = (onehot - marginals * mask[..., None])[mask]
        by_word = np.stack([np.bincount(grid[mask], error[:, j], len(vocabulary)) for j in range(k)], 1)
        spread = by_word * scale[:, None]
        by_gram = np.stack([np.bincount(ids, spread[owners, j], BUCKETS) for j in range(k)], 1)
        by_common = np.zeros_like(lexicon)
        by_common[frequent] = by_word[frequent]
        for weights, gradient, total in zip((model.emissions, model.transitions, lexicon), (by_gram, seen - pairs, by_common), steps):
            total += gradient**2
            weights += 0.5 * gradient / np.sqrt(total) - 1e-3 * weights
    names = list(vocabulary)
    model.common = {names[i]: lexicon[i] for i in frequent}
    return model


def fit(docs: DataFrame, max_docs: int = 4_000, window: int = 40) -> LanguageField:
    """Fit on windows of ``window`` words from about ``max_docs`` documents (doc_id, text, lang) at most.

    The documents are picked by a hash of their id, and each window lies at a
    hashed place of its text, so only short word lists reach the driver.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    picked = known.where(labelled.in_share(F.xxhash64("doc_id", F.lit("language")), max_docs / max(1, known.count())))
    rows = picked.select("lang", words.alias("w"), F.xxhash64("doc_id", F.lit("window")).alias("h")).select(
        "lang", F.slice("w", (F.pmod("h", F.greatest(F.size("w") - window, F.lit(1))) + 1).cast("int"), F.lit(window)).alias("w")
    )
    return train([(r["w"], r["lang"]) for r in rows.orderBy("lang", "w").collect()])


def labelled_texts(texts: pd.Series, model: LanguageField) -> pd.DataFrame:
    """(lang_pred, score) of each text; see ``predict``."""
    if not model.languages or not len(texts):
        return pd.DataFrame({"lang_pred": ["und"] * len(texts), "score": [0.0] * len(texts)})
    parts = [model.label([t or "" for t in texts.iloc[at : at + TEXTS]]) for at in range(0, len(texts), TEXTS)]
    sums, counts = (np.concatenate(x) for x in zip(*parts))
    names = np.where(counts > 0, np.array(model.languages, object)[sums.argmax(1)], "und")
    return pd.DataFrame({"lang_pred": names, "score": np.minimum(sums.max(1) / np.maximum(counts, 1), 1.0)})


def predict(docs: DataFrame, model: LanguageField, text: str = "text") -> DataFrame:
    """``docs`` plus ``lang_pred`` and ``score``, the mean probability of that language over the text's words.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text of a model that has learned no language.
    """
    kind = "struct<lang_pred: string, score: double>"

    @F.pandas_udf(kind)
    def run(texts: pd.Series) -> pd.DataFrame:
        return labelled_texts(texts, model)

    return docs.withColumn("_language", run(text)).select(*docs.columns, "_language.*")


def document_language(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) per document; the held-out quarter of the ids teaches nothing."""
    held_out = labelled.fold(F.col("doc_id"), 4) == 2
    model = fit(docs.where(~held_out))
    return predict(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def document_language_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_language(spark.read.parquet(f"{data_dir}/documents.parquet"))
