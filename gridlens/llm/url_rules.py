"""Allowing and blocking URLs by rules on host and path, with an exact Bloom filter cascade.

A rule list can hold millions of rules, too many to look up by a join for every URL.  Each
URL has a few keys a rule could have (its host and parent domains, each with the starts of
its path).  A first Bloom filter holds the listed keys, a second one the keys of the corpus
that the first lets through by mistake, a third the listed keys that the second lets
through, and so on until none is left.  As the cascade is built over every key that occurs
in the corpus, its answers for these URLs are exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from gridlens.llm.text_arrays import mix

# Rules of the packaged job: (host, start of the path, verdict).
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
DEFAULT_VERDICT = "allow"


def url_host(url: str = "url") -> Column:
    """The part between ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), upper, upper.lower())


def url_path(url: str = "url") -> Column:
    """The part after the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _positions(keys: np.ndarray, bits: int, hashes: int, level: int) -> np.ndarray:
    """The bits that stand for each key (two hashes each) in the filter of a level."""
    first, second = mix(keys[:, 0] + np.uint64(level)), mix(keys[:, 1] + np.uint64(level)) | np.uint64(1)
    return (first[:, None] + np.arange(hashes, dtype=np.uint64) * second[:, None]) % np.uint64(bits)


@dataclass
class BloomFilter:
    bits: np.ndarray
    hashes: int
    level: int

    @classmethod
    def of(cls, keys: np.ndarray, rate: float, level: int) -> BloomFilter:
        hashes = max(1, round(-np.log2(rate)))
        size = max(64, int(np.ceil(len(keys) * hashes / np.log(2) / 8)) * 8)
        bits = np.zeros(size, bool)
        bits[_positions(keys, size, hashes, level).ravel().astype(np.int64)] = True
        return cls(np.packbits(bits), hashes, level)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        at = _positions(keys, len(self.bits) * 8, self.hashes, self.level).astype(np.int64)
        return ((self.bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).astype(bool).all(axis=1)


def key_hashes(keys: Column) -> Column:
    """Two independent 64-bit hashes of a key."""
    return F.array(F.xxhash64(keys), F.xxhash64(keys, F.lit(1)))


def _pairs(values) -> np.ndarray:
    return np.array([list(v) for v in values], np.int64).reshape(-1, 2).view(np.uint64)


def _without(keys: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The rows of ``keys`` that aren't in ``others``."""
    own = pd.DataFrame(others).drop_duplicates().assign(known=True)
    return keys[pd.DataFrame(keys).merge(own, "left", [0, 1])["known"].isna().to_numpy()]


class FilterCascade:
    """Exact membership in a set of listed keys, for all keys of a known universe."""

    def __init__(self, listed: np.ndarray, universe: DataFrame):
        """``listed`` holds two hashes a key, ``universe`` has them in a column ``key``.

        The first filter is made so strict that it lets through about as many keys of the
        universe as are listed, so all levels are in proportion to the rules, which the caller
        holds in memory anyway, whatever the size of the corpus."""
        spark = universe.sparkSession
        self.levels: list[BloomFilter] = []
        if not len(listed):
            return
        total = max(universe.agg(F.approx_count_distinct(F.col("key")[0])).first()[0], 1)
        rate = min(0.5, max(len(listed) / total, 1e-9))
        first = BloomFilter.of(listed, rate, 0)
        self.levels.append(first)
        shared = spark.sparkContext.broadcast(first)

        def passing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    keys = _pairs(batch["key"])
                    found = np.unique(keys[shared.value.holds(keys)], axis=0).view(np.int64)
                    yield pd.DataFrame({"a": found[:, 0], "b": found[:, 1]})

        through = universe.select("key").mapInPandas(passing, "a long, b long").distinct()
        found = through.toPandas().to_numpy(np.int64).reshape(-1, 2).view(np.uint64)
        inside, outside = listed, _without(found, listed)
        while len(outside):
            level = BloomFilter.of(outside, 0.5, len(self.levels))
            self.levels.append(level)
            inside, outside = outside, inside[level.holds(inside)]

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """True for keys of the universe that are listed: a key is listed if the number of
        levels it passes before the first that refuses it is odd."""
        out = np.zeros(len(keys), bool)
        open_ = np.arange(len(keys))
        for level in self.levels:
            open_ = open_[level.holds(keys[open_])]
            out[open_] = ~out[open_]
        return out


def _candidates(rules: Sequence[tuple[str, str, str]]) -> Column:
    """All keys (host and start of path) that a rule fitting the URL can have, the longest
    first, then the one with the longer host."""
    depths = max((host.count(".") + 1 for host, _, _ in rules), default=0)
    lengths = sorted({len(path) for _, path, _ in rules})
    names = F.split("host", r"\.")
    hosts = F.transform(
        F.sequence(F.lit(1), F.least(F.size(names), F.lit(max(depths, 1)))),
        lambda n: F.array_join(F.slice(names, F.size(names) - n + 1, n), "."),
    )
    starts = F.transform(
        F.filter(F.array(*[F.lit(n) for n in lengths] or [F.lit(0)]), lambda n: n <= F.length("path")),
        lambda n: F.substring("path", F.lit(1), n),
    )
    made = F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda p: F.struct(
        (-F.length(h) - F.length(p)).alias("order"), (-F.length(h)).alias("host"), F.concat(h, p).alias("key")))))
    return F.transform(F.array_sort(made), lambda x: x["key"])


def judge_urls(urls: DataFrame, rules: Sequence[tuple[str, str, str]], default: str = DEFAULT_VERDICT) -> DataFrame:
    """Adds host, path, rule (host and path of the rule applied, else null) and verdict to
    ``urls`` (url); columns of these names are replaced.

    A rule fits its host and all subdomains, when the path starts with the rule's.  The
    longest rule wins, then the one with the longer host; of two equal rules ``block`` does.
    A null URL or one without ``://`` has an empty host and path, which no rule fits.
    URLs that no rule fits get the ``default`` verdict.
    """
    spark = urls.sparkSession
    split = urls.withColumn("host", url_host()).withColumn("path", url_path())
    candidates = F.when(F.col("host") != "", _candidates(rules)).otherwise(F.array().cast("array<string>"))
    split = split.withColumn("_keys", candidates)
    universe = split.select(F.explode(F.array_distinct("_keys")).alias("k")).select(key_hashes(F.col("k")).alias("key"))
    verdicts = {host + path: "allow" for host, path, verdict in rules if verdict == "allow"}
    verdicts |= {host + path: "block" for host, path, verdict in rules if verdict == "block"}
    listed = pd.DataFrame({"k": list(verdicts), "verdict": list(verdicts.values())})
    hashed = spark.createDataFrame(listed, "k string, verdict string").select("verdict", key_hashes(F.col("k")).alias("key")).collect()
    cascades = spark.sparkContext.broadcast([
        (verdict, FilterCascade(_pairs([r["key"] for r in hashed if r["verdict"] == verdict]), universe))
        for verdict in ("block", "allow")
    ])

    @F.pandas_udf("at int, verdict string")
    def first_rule(hashes: pd.Series) -> pd.DataFrame:
        sizes = hashes.map(len).to_numpy() // 2
        flat = np.concatenate([*hashes, np.zeros(0, np.int64)]).astype(np.int64).reshape(-1, 2).view(np.uint64)
        row = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        at = np.full(len(sizes), len(flat) + 1)
        verdict = np.full(len(sizes), None, object)
        for name, cascade in cascades.value:
            hit = np.flatnonzero(cascade.holds(flat))[::-1]
            own = np.full(len(sizes), len(flat) + 1)
            own[row[hit]] = place[hit]
            verdict[own < at] = name
            at = np.minimum(at, own)
        return pd.DataFrame({"at": np.where(at > len(flat), -1, at), "verdict": verdict})

    # Declared nondeterministic, so that Spark doesn't copy the call into later filters.
    flat_hashes = F.flatten(F.transform("_keys", key_hashes))
    judged = split.withColumn("_first", first_rule.asNondeterministic()(flat_hashes))
    kept = [F.col(f"`{c}`") for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    return judged.select(
        *kept, "host", "path",
        F.when(F.col("_first.at") >= 0, F.get("_keys", F.col("_first.at"))).alias("rule"),
        F.coalesce("_first.verdict", F.lit(default)).alias("verdict"),
    )


def run_judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on the URL of every crawled page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, RULES).drop("url")
