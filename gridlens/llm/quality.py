"""A text quality classifier learned without hand-made labels.

Simple rules of thumb each vote good, bad or nothing on a document.  Expectation
maximisation over how often their votes coincide estimates how far each can be trusted, and
from that the probability that a document is good.  These probabilities then train a linear
scorer over hashed character trigrams, which also judges texts that no rule fits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from gridlens.llm.text_arrays import CHAR_BASE, WordArrays, chunks

BAD, GOOD = 0, 1
HASH_BITS = 15
FEW_WORDS = 8  # in shorter texts only the number of words tells anything
FALSE_ALARMS, PRIOR_WEIGHT = 0.005, 5  # expected share of good documents a rule calls bad; votes it weighs, per document

# (measure, bad below, good from, good to, bad above); between the bounds a rule abstains.
RULES = [
    ("words", 1, 20, np.inf, np.inf),
    ("word_length", 2.5, 3.5, 9, 14),
    ("symbol_share", -1, 0, 0.05, 0.08),
    ("capital_share", -1, 0, 0.15, 0.4),
    ("distinct_share", 0.15, 0.3, 1, 2),
    ("repeat_share", -1, 0, 0.05, 0.3),
    ("sentence_words", 1.5, 3, 60, 200),
]

# Letters and capitals among the first code points; all later ones count as small letters.
_LETTER = np.array([c.isalpha() for c in map(chr, range(0x250))] + [True])
_CAPITAL = np.array([c.isupper() for c in map(chr, range(0x250))] + [False])


def _texts(values: pd.Series) -> list[str]:
    return [v if isinstance(v, str) else "" for v in values]


def measures(texts: Sequence[str]) -> dict[str, np.ndarray]:
    """The figures that the rules of thumb look at, for each text."""
    n = len(texts)
    words = WordArrays(texts)
    codes = words.codes
    low = np.minimum(codes, len(_LETTER) - 1)
    count = lambda mask: np.add.reduceat(mask.view(np.int8), words.offsets, dtype=np.int64)
    letters, digits = count(_LETTER[low]), count((codes >= 48) & (codes <= 57))
    solid = np.bincount(words.docs, words.ends - words.starts, n)
    total = np.bincount(words.docs, minlength=n)
    hashes = words.hashes()
    order = np.lexsort((hashes, words.docs))
    new = (np.diff(words.docs[order], prepend=-1) != 0) | (np.diff(hashes[order], prepend=np.uint64(0)) != 0)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (words.docs[1:] == words.docs[:-1])
    stops = np.isin(codes[np.maximum(words.ends - 1, 0)], [ord(c) for c in ".!?"])
    per_word = np.maximum(total, 1)
    return {
        "words": total.astype(float),
        "word_length": solid / per_word,
        "symbol_share": (solid - letters - digits) / np.maximum(solid, 1),
        "capital_share": count(_CAPITAL[low]) / np.maximum(letters, 1),
        "distinct_share": np.bincount(words.docs[order], new, n) / np.sqrt(per_word * np.minimum(per_word, 200)),
        "repeat_share": np.bincount(words.docs, again, n) / per_word,
        "sentence_words": total / np.maximum(np.bincount(words.docs, stops, n), 1),
    }


def votes(texts: Sequence[str]) -> np.ndarray:
    """Text x rule: GOOD, BAD or -1 where a rule abstains.  On texts of under
    ``FEW_WORDS`` words only the first rule votes."""
    found = measures(texts)
    out = np.full((len(texts), len(RULES)), -1, np.int8)
    for i, (name, low, good, upto, high) in enumerate(RULES):
        value = found[name]
        out[(value >= good) & (value <= upto), i] = GOOD
        out[(value < low) | (value > high), i] = BAD
    out[found["words"] < FEW_WORDS, 1:] = -1
    return out


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[float, np.ndarray]:
    """The share of good documents and, per class and rule, the probability of a GOOD vote
    given that it votes, by expectation maximisation over the counts of vote patterns.

    Documents are bad in different ways, and each way may trip a single rule.  So that a lone
    vote can tell, the accuracy on good documents is estimated with a strong prior: rules of
    thumb rarely call them bad."""
    good = np.full(len(patterns), 0.5)
    voted = patterns >= 0
    trust = np.array([[0.5], [1 - FALSE_ALARMS]]) * np.ones((2, patterns.shape[1]))
    share = 0.7
    for _ in range(rounds):
        good = posterior(patterns, share, trust)
        weight = np.stack([(1 - good) * counts, good * counts])
        share = float(np.clip(weight[1].sum() / max(counts.sum(), 1), 0.01, 0.99))
        prior = PRIOR_WEIGHT * counts.sum() + 4
        trust = (weight @ (patterns == GOOD) + [[1.2], [prior * (1 - FALSE_ALARMS)]]) / (weight @ voted + [[4], [prior]])
    return share, trust


def posterior(patterns: np.ndarray, share: float, trust: np.ndarray) -> np.ndarray:
    """Probability that a document with these votes is good."""
    yes, no = patterns == GOOD, patterns == BAD
    log = [yes @ np.log(t) + no @ np.log(1 - t) for t in trust]
    return 1 / (1 + np.exp(np.clip(log[0] - log[1] + np.log((1 - share) / share), -500, 500)))


def _trigrams(words: WordArrays) -> np.ndarray:
    """The hash bucket of each character with the two after it."""
    codes = np.append(words.codes, [10, 10]).astype(np.uint64)
    gram = (codes[:-2] << np.uint64(42)) | (codes[1:-1] << np.uint64(21)) | codes[2:]
    return ((gram * np.uint64(CHAR_BASE)) >> np.uint64(64 - HASH_BITS)).astype(np.int64)


@dataclass
class QualityModel:
    share: float
    trust: np.ndarray
    weights: np.ndarray  # per hash bucket, the last one is the constant

    def score(self, texts: Sequence[str]) -> np.ndarray:
        words = WordArrays(texts)
        total = np.add.reduceat(self.weights[_trigrams(words)], words.offsets)
        return _logistic(total / np.diff(np.append(words.offsets, len(words.codes))) + self.weights[-1])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _fit_scorer(rows: Sequence, rounds: int = 120, rate: float = 5.0) -> np.ndarray:
    """Logistic regression on (buckets, values, probability of good), by full gradient."""
    weights = np.zeros((1 << HASH_BITS) + 1)
    if not rows:
        return weights
    doc = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
    bucket, value = np.concatenate([r[0] for r in rows]), np.concatenate([r[1] for r in rows])
    truth = np.array([r[2] for r in rows])
    # Both classes weigh the same, however rare bad documents are.
    balance = truth / max(truth.sum(), 1e-9) + (1 - truth) / max((1 - truth).sum(), 1e-9)
    square = np.full_like(weights, 1e-10)
    for _ in range(rounds):
        gap = (truth - _logistic(np.bincount(doc, weights[bucket] * value, len(rows)) + weights[-1])) * balance
        step = np.append(np.bincount(bucket, gap[doc] * value, len(weights) - 1), gap.sum()) - 1e-7 * weights
        square += step**2
        weights += rate * step / np.sqrt(square)
    return weights


def fit_quality(docs: DataFrame, max_texts: int = 4000) -> QualityModel:
    """Learns from ``docs`` (doc_id, text): the trust in each rule from the votes on all of
    them, the linear scorer from about ``max_texts`` chosen by a hash of doc_id."""

    @F.pandas_udf("array<tinyint>")
    def vote(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = _texts(batch)
            yield pd.Series([v for part in chunks(texts) for v in votes(texts[part])])

    table = docs.select(vote("text").alias("votes")).groupBy("votes").count().collect()
    patterns = np.array([r["votes"] for r in table], np.int8).reshape(-1, len(RULES))
    counts = np.array([r["count"] for r in table], float)
    share, trust = estimate_accuracies(patterns, counts)

    part = max_texts / max(counts.sum(), 1)
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < part * (1 << 20)).select("text")

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = _texts(batch["text"])
            for some in chunks(texts):
                own = texts[some]
                words = WordArrays(own)
                counted = [np.unique(t, return_counts=True) for t in np.split(_trigrams(words), words.offsets[1:])]
                yield pd.DataFrame({
                    "bucket": [b.astype(np.int32) for b, _ in counted],
                    "value": [(c / c.sum()).astype(np.float32) for _, c in counted],
                    "good": posterior(votes(own), share, trust),
                })

    rows = chosen.mapInPandas(vectors, "bucket array<int>, value array<float>, good double").toPandas()
    return QualityModel(share, trust, _fit_scorer(list(rows.itertuples(index=False))))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Adds ``rule_quality`` (probability of good by the votes alone) and ``quality`` (score
    of the trained scorer, 0 to 1) to ``docs`` (text).

    Null counts as an empty text; one without words has quality 0.  Columns of these names
    are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("rule_quality double, quality double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = _texts(batch)
            rows = [pd.DataFrame({"rule_quality": [], "quality": []}, dtype=float)]
            for part in chunks(texts):
                own, known = texts[part], shared.value
                blank = np.array([not t.strip() for t in own])
                rows.append(pd.DataFrame({
                    "rule_quality": posterior(votes(own), known.share, known.trust),
                    "quality": np.where(blank, 0.0, known.score(own)),
                }))
            yield pd.concat(rows, ignore_index=True)

    kept = docs.drop("rule_quality", "quality")
    return kept.withColumn("_score", score.asNondeterministic()("text")).select(*[F.col(f"`{c}`") for c in kept.columns], "_score.*")


def run_score_quality(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """The quality of every document, and whether both the rules and the scorer keep it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = score_quality(docs, fit_quality(docs)).drop("text")
    return scored.withColumn("keep", F.least("quality", "rule_quality") >= threshold)
