"""Language identification of whole and mixed-language texts.

Each word is scored against every learned language by its letter trigrams; the script of
the word (Latin, Cyrillic, ...) first rules out languages that aren't written in it.  A
Viterbi pass over the words of a text, which charges for each change of language, then
cuts the text into spans of one language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from gridlens.llm.text_arrays import CHAR_BASE, WordArrays, chunks

UNDETERMINED = "und"

# First code points of the Unicode ranges told apart, and the script each range belongs to.
SCRIPT_RANGES = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"),
    (0x0590, "hebrew"), (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"),
    (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"),
    (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"),
    (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"),
    (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"), (0x323B0, "other"),
]
SCRIPTS = sorted({name for _, name in SCRIPT_RANGES})
_RANGE_STARTS = np.array([start for start, _ in SCRIPT_RANGES])
_RANGE_SCRIPTS = np.array([SCRIPTS.index(name) for _, name in SCRIPT_RANGES])
_LETTERS = np.array([chr(c).isalpha() for c in range(0x32400)])

TRIGRAM_BITS = 16
OUT_OF_SCRIPT = -1e4  # score of a word in a language not written in the word's script


@dataclass
class LanguageModel:
    """Trigram log likelihoods (hash bucket x language) and the scripts of each language."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray  # script x language, True where the language is written in it


def _letters(words: WordArrays) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of all letters, the trigram bucket around each, and its script."""
    codes = words.codes
    letter = _LETTERS[np.minimum(codes, len(_LETTERS) - 1)]
    at = np.flatnonzero(letter)
    plain = np.where(letter, codes, 0).astype(np.uint64)
    before = np.append(np.zeros(1, np.uint64), plain[:-1])
    gram = ((before << np.uint64(42)) | (plain << np.uint64(21)) | np.append(plain[1:], before[:1]))[at]
    bucket = ((gram * np.uint64(CHAR_BASE)) >> np.uint64(64 - TRIGRAM_BITS)).astype(np.int64)
    script = _RANGE_SCRIPTS[np.searchsorted(_RANGE_STARTS, codes[at], side="right") - 1]
    return at, bucket, script


def _texts(values: pd.Series) -> list[str]:
    return [v.lower() if isinstance(v, str) else "" for v in values]


def fit_languages(labelled: DataFrame, max_texts: int = 2000) -> LanguageModel:
    """Learns the languages of ``labelled`` (text, lang, doc_id) from at most ``max_texts``
    texts of each, chosen by a hash of ``doc_id``.

    Rows without text or lang are ignored.  Without any usable row the model knows no
    language and every text is undetermined.  A language counts as written in a script
    that makes up at least a hundredth of its letters.
    """
    usable = labelled.where("text is not null and lang is not null")
    order = F.xxhash64("doc_id")
    share = (
        usable.groupBy("lang").count()
        .select("lang", (F.lit(float(max_texts)) / F.col("count")).alias("_share"))
    )
    # Keep the hash range that holds about max_texts texts, so no sort of the texts is needed.
    sample = (
        usable.select("text", "lang", (F.pmod(order, F.lit(1 << 20)) / F.lit(float(1 << 20))).alias("_at"))
        .join(F.broadcast(share), "lang").where("_at < _share").select("lang", "text")
    )

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                texts = _texts(texts)
                for part in chunks(texts):
                    _, bucket, script = _letters(WordArrays(texts[part]))
                    for kind, values in (("trigram", bucket), ("script", script)):
                        key, n = np.unique(values, return_counts=True)
                        yield pd.DataFrame({"lang": lang, "kind": kind, "key": key, "n": n})

    counts = (
        sample.mapInPandas(count, "lang string, kind string, key long, n long")
        .groupBy("lang", "kind", "key").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(counts["lang"].unique())
    table = np.zeros((1 << TRIGRAM_BITS, len(languages)))
    scripts = np.zeros((len(SCRIPTS), len(languages)))
    for i, lang in enumerate(languages):
        own = counts[counts["lang"] == lang]
        for kind, into in (("trigram", table), ("script", scripts)):
            rows = own[own["kind"] == kind]
            into[rows["key"].to_numpy(), i] = rows["n"].to_numpy()
    scores = np.log((table + 0.05) / (table + 0.05).sum(axis=0, keepdims=True))
    common = scripts >= 0.01 * scripts.sum(axis=0, keepdims=True)
    return LanguageModel(languages, scores.astype(np.float32), common & (scripts > 0))


def _word_scores(words: WordArrays, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Score of each word in each language relative to its best one, its letters, and those
    of them in a script that some language is written in."""
    at, bucket, script = _letters(words)
    upto = np.searchsorted(at, words.ends)
    since = np.searchsorted(at, words.starts)
    letters = upto - since
    scores = np.zeros((len(letters), len(model.languages)))
    if len(at):
        spelled = letters > 0
        for i, column in enumerate(np.ascontiguousarray(model.scores.T)):
            scores[spelled, i] = np.add.reduceat(column[bucket], since[spelled])
        allowed = model.scripts[script[np.minimum(since, len(at) - 1)]]
        known = allowed.any(axis=1) & (letters > 0)
        scores = np.where(allowed | ~known[:, None], scores, OUT_OF_SCRIPT)
        scores[~known] = 0.0
    readable = np.append(0, np.cumsum(model.scripts.any(axis=1)[script]))
    return scores - scores.max(axis=1, keepdims=True, initial=-np.inf), letters, readable[upto] - readable[since]


def best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """Language index of each word that maximises the summed scores less ``penalty`` for
    each change between neighbouring words.  Ties go to staying, then the first language."""
    n, k = scores.shape
    back = np.zeros((n, k), np.int64)
    total = scores[0].copy()
    stay = np.arange(k)
    for i in range(1, n):
        best = int(total.argmax())
        switch = total[best] - penalty > total
        back[i] = np.where(switch, best, stay)
        total = np.where(switch, total[best] - penalty, total) + scores[i]
    path = np.empty(n, np.int64)
    path[-1] = total.argmax()
    for i in range(n - 1, 0, -1):
        path[i - 1] = back[i, path[i]]
    return path


def _unmixed(gain: np.ndarray, docs: np.ndarray, n: int, penalty: float) -> np.ndarray:
    """True for texts whose best path surely keeps to one language.  ``gain`` is what each
    word wins in another language over the text's best one: where no run of words gains
    more than half the penalty in any language, leaving the best one never pays."""
    mixed = np.zeros(n, bool)
    shift = -docs * (4.0 * np.abs(gain).sum() + 1.0) if len(gain) else docs
    for column in gain.T:
        sums = np.cumsum(column)
        low = np.minimum.accumulate(sums - column + shift)
        mixed[docs[sums + shift - low > penalty / 2]] = True
    return ~mixed


def label_texts(texts: list[str], model: LanguageModel, penalty: float) -> list[tuple[str, float, str]]:
    """(language, share of the letters that are in its spans and in a learned script, spans)
    of each lower-cased text."""
    out = [(UNDETERMINED, 0.0, "")] * len(texts)
    if not model.languages:
        return out
    words = WordArrays(texts)
    scores, letters, readable = _word_scores(words, model)
    k, n = len(model.languages), len(texts)
    totals = np.stack([np.bincount(words.docs, scores[:, i], n) for i in range(k)], axis=1)
    best = totals.argmax(axis=1)
    gain = scores - scores[np.arange(len(scores)), best[words.docs]][:, None]
    simple = _unmixed(gain, words.docs, n, penalty)
    all_letters = np.bincount(words.docs, letters, n)
    bounds = np.searchsorted(words.docs, np.arange(n + 1))
    for d in np.flatnonzero(all_letters):
        lo, hi = bounds[d], bounds[d + 1]
        path = np.full(hi - lo, best[d]) if simple[d] else best_path(scores[lo:hi], penalty)
        cut = np.flatnonzero(np.diff(path, prepend=-1))
        held = np.bincount(path, readable[lo:hi], k)
        winner = int(held.argmax())
        start = words.starts[lo + cut] - words.offsets[d]
        end = words.ends[np.append(lo + cut[1:], hi) - 1] - words.offsets[d]
        spans = ",".join(f"{model.languages[path[c]]}:{s}:{e}" for c, s, e in zip(cut, start, end))
        out[d] = (model.languages[winner], float(held[winner] / all_letters[d]), spans)
    return out


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = 30.0) -> DataFrame:
    """Adds ``lang_pred``, ``lang_score`` (share of the letters in spans of that language)
    and ``lang_spans`` (``lang:start:end``, comma-joined, offsets in code points of the
    lower-cased text) to ``docs``.

    Letters of a script that no learned language is written in don't add to the score, so a
    text made only of them has score 0.  A text in an unknown language of a learned script
    counts as the learned language closest to it.

    A null text or one without letters is ``und`` with score 0 and no spans.  Columns of
    these names are replaced; all others, and repeated rows, stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, lang_score double, lang_spans string")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = _texts(batch)
            found = [row for part in chunks(texts) for row in label_texts(texts[part], shared.value, penalty)]
            yield pd.DataFrame(found, columns=["lang_pred", "lang_score", "lang_spans"])

    kept = docs.drop("lang_pred", "lang_score", "lang_spans")
    labelled = kept.withColumn("_label", label.asNondeterministic()("text"))
    return labelled.select(*[F.col(f"`{c}`") for c in kept.columns], "_label.*")


def held_out(doc_id: str = "doc_id"):
    """True for the quarter of the documents kept apart to measure accuracy, by crc32."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def run_identify_languages(spark, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(~held_out()))
    return identify_languages(docs.drop("lang"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred",
        F.col("lang_score").alias("score"), F.col("lang_spans").alias("spans"),
    )
