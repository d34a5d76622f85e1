"""Mixing the sources of a corpus to target numbers of words.

Entropy balancing finds for each source the document rates, between 0 and 2, that stay
closest to taking every document once and whose words add up to the source's target.  The
rates tilt exponentially with document size; the tilt of each source solves a convex dual
by Newton steps, each one aggregate over the documents.  Rates then become whole copies,
largest documents first, and the tilt of the smaller ones is solved again to make up for
what rounding has added or left out.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from gridlens.session import materialize

MAX_COPIES = 2
WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
ROUNDING_LEVELS = 7
TILT_LIMIT = 700.0
TOLERANCE = 1e-3  # of the last level; what earlier ones miss, later ones make up for
PLAN = "_source string, source_size long, target double, _unit double, _lower double, _upper double, _tilt double"


def word_count(text: str = "text"):
    """Number of runs without white space in a text; 0 for null."""
    spaced = F.trim(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return F.when(spaced == "", 0).otherwise(F.length(spaced) - F.length(F.translate(spaced, " ", "")) + 1).cast("long")


def share_targets(sizes: np.ndarray, weights: np.ndarray, total: float, most: float = MAX_COPIES) -> np.ndarray:
    """Splits ``total`` by weight; no part exceeds ``most`` times its size, and what is cut
    off goes to the others by weight until none is above."""
    sizes = np.asarray(sizes, float)
    target, full = np.zeros(len(sizes)), np.zeros(len(sizes), bool)
    while not full.all():
        left = total - (most * sizes[full]).sum()
        target = np.where(full, most * sizes, left * weights / weights[~full].sum())
        above = ~full & (target > most * sizes)
        if not above.any():
            break
        full |= above
    return np.minimum(target, most * sizes)


def _rate(tilt, size):
    return F.lit(float(MAX_COPIES)) / (F.lit(1.0) + F.exp(-F.least(F.greatest(tilt * size, F.lit(-TILT_LIMIT)), F.lit(TILT_LIMIT))))


def _solve_tilts(sizes: DataFrame, sources: pd.DataFrame, target: np.ndarray, room: np.ndarray,
                 start: np.ndarray, tolerance: float) -> np.ndarray:
    """Newton iterations on the dual: the tilt of each source at which the rates of its
    documents in ``sizes`` (counts by source and size, ``room`` words in all) add up to
    ``target`` words.  Bisection takes over where a step leaves the bracketed root."""
    spark = sizes.sparkSession
    all_in, none = target >= 0.9999 * MAX_COPIES * room, target <= 0
    tilt = np.where(none, -TILT_LIMIT, np.where(all_in, TILT_LIMIT, np.clip(start, -50, 50)))
    done = none | all_in
    low, high = np.full(len(tilt), -np.inf), np.full(len(tilt), np.inf)
    while not done.all():
        tilts = spark.createDataFrame(pd.DataFrame({"_s": sources["_s"], "tilt": tilt, "unit": sources["unit"]})[~done])
        x = F.col("size") / F.col("unit")
        rate = _rate(F.col("tilt"), x)
        sums = pd.DataFrame(
            sizes.join(F.broadcast(tilts), "_s").groupBy("_s")
            .agg(
                F.sum(F.col("n") * F.col("size") * rate),
                F.sum(F.col("n") * F.col("size") * x * rate * (1 - rate / MAX_COPIES)),
            ).collect(), columns=["_s", "words", "slope"],
        ).set_index("_s").reindex(sources["_s"]).fillna(0.0)
        gap = sums["words"].to_numpy() - target
        low, high = np.where(gap < 0, tilt, low), np.where(gap > 0, tilt, high)
        with np.errstate(all="ignore"):
            step = tilt - gap / sums["slope"].to_numpy()
            middle = np.where(np.isfinite(low + high), (low + high) / 2, np.where(gap < 0, 2 * np.abs(tilt) + 1, -2 * np.abs(tilt) - 1))
        done |= (np.abs(gap) <= tolerance * target) | (np.abs(tilt) >= TILT_LIMIT) | (high - low < 1e-9)
        tilt = np.where(done, tilt, np.where((step > low) & (step < high) & (np.abs(step - tilt) < 50), step, middle))
    return tilt


def _source_key(column: str = "source"):
    return F.col(column).cast("string")


def fit_mix(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE
) -> DataFrame:
    """The plan of a mix of ``docs`` (doc_id, text, source): for each source its size and
    target in words and, for each range of document sizes, the tilt of its rates.

    Sources in code point order, null last, weigh ``weights`` in turn and together give
    ``total_share`` times all words; none gives more than twice what it has.  The plan has
    a few rows per source, and the number of sources must fit the driver.
    """
    spark = docs.sparkSession
    sized = materialize(docs.select("doc_id", _source_key().alias("source"), word_count().alias("size")), "sizes")
    counted = sized.groupBy("source", "size").agg(F.count("*").alias("n"))
    sources = pd.DataFrame(counted.groupBy("source").agg(
        F.sum(F.col("size") * F.col("n")), F.sum("n"), F.max("size")
    ).collect(), columns=["source", "source_size", "docs", "largest"])
    sources = sources.sort_values("source", na_position="last", ignore_index=True)
    sources["_s"] = np.arange(len(sources))
    sources["unit"] = np.maximum(sources["source_size"] / sources["docs"], 1e-9).astype(float)
    sources["target"] = share_targets(
        sources["source_size"], np.resize(np.asarray(weights, float), len(sources)), total_share * sources["source_size"].sum()
    )
    names = [name if isinstance(name, str) else None for name in sources["source"]]
    numbers = F.broadcast(spark.createDataFrame(list(enumerate(names)), "_s long, _source string"))
    same = F.col("source").eqNullSafe(F.col("_source"))
    counted = materialize(counted.join(numbers, same).select("_s", "size", "n"), "size-counts")

    target, upper = sources["target"].to_numpy(), sources["largest"].to_numpy().astype(float)
    tilt, taken = np.zeros(len(sources)), np.zeros(len(sources))
    room = sources["source_size"].to_numpy().astype(float)
    plan = []
    for level in range(ROUNDING_LEVELS if len(sources) else 0):
        bounds = spark.createDataFrame(pd.DataFrame({"_s": sources["_s"], "_upper": upper}))
        below = counted.join(F.broadcast(bounds), "_s").where("size <= _upper").drop("_upper")
        last = level == ROUNDING_LEVELS - 1
        tilt = _solve_tilts(below, sources, target - taken, room, tilt, TOLERANCE if last else 10 * TOLERANCE)
        lower = np.full(len(upper), -1.0) if last else np.floor(upper / 3)
        rows = list(zip(
            names, sources["source_size"].tolist(), target.tolist(), sources["unit"].tolist(),
            lower.tolist(), upper.tolist(), tilt.tolist(),
        ))
        plan += rows
        got = apply_mix(sized, spark.createDataFrame(rows, PLAN), F.col("size")).where("target is not null").groupBy("source").agg(
            F.sum(F.col("copies") * F.col("size")), F.sum("size")).collect()
        at = {name: i for i, name in enumerate(names)}
        for name, words, size in got:
            taken[at[name]] += words
            room[at[name]] -= size
        upper = lower
    return spark.createDataFrame(plan, PLAN)


def apply_mix(docs: DataFrame, plan: DataFrame, words: Column | None = None) -> DataFrame:
    """``docs`` (doc_id, source, text) with the columns size, source_size, target and copies
    (0, 1 or 2) by a plan of ``fit_mix``; other columns of these names are replaced.

    ``words`` gives the size of a document, by default the number of words in text.  Documents
    without words get no copy, nor do those of a source the plan doesn't know.  The copies
    depend only on doc_id, size and source, so runs agree and repeated rows fare alike; so do
    all rows without doc_id that have the same size and source."""
    docs = docs.withColumn("_size", word_count() if words is None else words).drop("size", "source_size", "target", "copies")
    own = F.broadcast(plan.select(F.struct("*").alias("_plan")))
    chance = F.pmod(F.xxhash64(F.col("doc_id").cast("long"), F.lit(11)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rate = _rate(F.col("_plan._tilt"), F.col("_size") / F.col("_plan._unit"))
    fits = _source_key().eqNullSafe(F.col("_plan._source")) & (F.col("_size") > F.col("_plan._lower")) & (F.col("_size") <= F.col("_plan._upper"))
    none = (F.col("_size") == 0) | F.col("_plan").isNull()
    return (
        docs.join(own, fits, "left")
        .withColumn("copies", F.when(none, 0).otherwise(F.floor(rate + chance)).cast("int"))
        .withColumns({"size": F.col("_size"), "source_size": F.col("_plan.source_size"), "target": F.col("_plan.target")})
        .drop("_size", "_plan")
    )


def run_mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sized = docs.select("doc_id", "source", word_count().alias("size"))
    return apply_mix(sized, fit_mix(docs), F.col("size")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )
