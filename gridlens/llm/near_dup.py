"""Near-duplicate documents by consistent weighted sampling over five-word shingles.

Every document becomes a set of weighted shingles (term frequency times inverse document
frequency).  Improved consistent weighted sampling draws from each set samples that two
documents share with a probability equal to their weighted Jaccard similarity; samples are
banded into bucket keys, documents that share a bucket are compared in full, and verified
links are joined into classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from gridlens.llm.components import connected_components
from gridlens.llm.text_arrays import CHAR_BASE, WordArrays, chunks, mix
from gridlens.session import materialize, shuffle_partitions

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, ROWS = 10, 3  # a pair at the threshold shares a bucket with probability 0.999
FREQUENCY_BITS = 18
TABLE_BITS = 12
SMALL_BUCKET = 50  # texts of a bucket whose pairs are listed one by one; those of larger ones are compared in blocks
BLOCK_TEXTS, BLOCK_SHINGLES = 512, 1 << 19  # about as many in a block
BLOCK_COLUMNS = 2048  # shingles of a block held as a matrix at a time


def _lower(values: pd.Series) -> list[str]:
    return [v.lower() if isinstance(v, str) else "" for v in values]


def text_key(text: str = "text") -> Column:
    """Digest naming a text; null, empty and blank texts have the same one."""
    return F.unhex(F.md5(F.when(F.col(text).rlike(r"\S"), F.col(text)).otherwise("")))


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequencies of all shingles of ``docs``, by hash bucket, between
    0.46 (in every document) and 1 (in hardly any).

    The range is narrow on purpose: the shingles of a large group of near copies are
    frequent, and with an unbounded weight the few words that differ would outweigh them.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, total = np.zeros(1 << FREQUENCY_BITS, np.int64), 0
        for batch in batches:
            texts = _lower(batch["text"])
            total += len(texts)
            for part in chunks(texts):
                shingles, text = WordArrays(texts[part]).shingles(SHINGLE_WORDS)
                once = np.unique(text * (1 << FREQUENCY_BITS) + _bucket(shingles))
                seen += np.bincount(once % (1 << FREQUENCY_BITS), minlength=len(seen))
        at = np.flatnonzero(seen)
        yield pd.DataFrame({"bucket": np.append(at, -1), "n": np.append(seen[at], total)})

    counts = (
        docs.select("text").mapInPandas(count, "bucket int, n long")
        .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas().set_index("bucket")["n"]
    )
    total = max(int(counts.pop(-1)) if -1 in counts.index else 0, 1)
    share = np.zeros(1 << FREQUENCY_BITS)
    share[counts.index.to_numpy()] = counts.to_numpy() / total
    return (np.log1p(1 / (share + 0.5)) / np.log(3)).astype(np.float32)


def _weighted_sets(texts: list[str], weights: np.ndarray):
    """(text, shingle, weight) of the distinct shingles of each text, ordered by text."""
    shingles, text = WordArrays(texts).shingles(SHINGLE_WORDS)
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    first = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(shingles, prepend=np.uint64(0)) != 0))
    times = np.diff(np.append(first, len(text)))
    shingles, text = shingles[first], text[first]
    return text, shingles, times * weights[_bucket(shingles)]


def _sampling_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Gamma, uniform and log-gamma draws of the sampling scheme, and a multiplier that
    picks a shingle's row in them for each sample."""
    rng = np.random.default_rng(20)
    size = 1 << TABLE_BITS
    scale = rng.gamma(2, 1, size).astype(np.float32)
    shift = rng.random(size).astype(np.float32)
    height = np.log(rng.gamma(2, 1, size)).astype(np.float32)
    odd = rng.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return scale, shift, height, odd


def signatures(texts: list[str], weights: np.ndarray) -> list[tuple[list[int], int, float]]:
    """The bucket keys of each lower-cased text, its number of distinct shingles and their
    total weight; a text without words has no keys."""
    out: list[tuple[list[int], int, float]] = [([], 0, 0.0) for _ in texts]
    text, shingles, weight = _weighted_sets(texts, weights)
    if not len(text):
        return out
    scale, shift, height, odd = _sampling_tables()
    starts = np.flatnonzero(np.diff(text, prepend=-1))
    sizes = np.diff(np.append(starts, len(text)))
    owner = np.repeat(np.arange(len(starts)), sizes)
    log_weight = np.log(weight).astype(np.float32)
    samples = np.empty((BANDS * ROWS, len(starts)), np.uint64)
    for k, factor in enumerate(odd):
        own = shingles * factor
        row = own >> np.uint64(64 - TABLE_BITS)
        r, b = scale[row], shift[row]
        level = height[row] - r * (np.floor(log_weight / r + b) - b + 1)
        low = np.minimum.reduceat(level, starts)
        # Among shingles at the lowest level the smallest hash wins, alike in every text.
        tied = np.flatnonzero(level == low[owner])
        samples[k] = np.minimum.reduceat(own[tied], np.searchsorted(tied, starts)) ^ low.view(np.uint32)
    bands = mix(samples.reshape(BANDS, ROWS, -1))
    keys = np.zeros((BANDS, len(starts)), np.uint64)
    for row in range(ROWS):
        keys = mix(keys + bands[:, row] + np.arange(1, BANDS + 1, dtype=np.uint64)[:, None])
    totals = np.add.reduceat(weight, starts, dtype=np.float64)
    for at, own, size, total in zip(text[starts], keys.view(np.int64).T.tolist(), sizes.tolist(), totals.tolist()):
        out[at] = (own, size, total)
    return out


def similarities(left: list[str], right: list[str], weights: np.ndarray) -> np.ndarray:
    """Similarity of each pair of lower-cased texts: the larger of the weighted Jaccard
    similarity and the plain one of the sets of shingles."""
    texts = [t for pair in zip(left, right) for t in pair]
    text, shingles, weight = _weighted_sets(texts, weights)
    pair, side = text // 2, text % 2
    order = np.lexsort((shingles, pair))
    pair, side, shingles, weight = pair[order], side[order], shingles[order], weight[order]
    both = np.zeros(len(pair), bool)
    both[1:] = (pair[1:] == pair[:-1]) & (shingles[1:] == shingles[:-1])
    shared = np.zeros(len(pair))
    shared[1:] = np.where(both[1:], np.minimum(weight[1:], weight[:-1]), 0)
    n = len(left)
    least, every = np.bincount(pair, shared, n), np.bincount(pair, weight, n)
    common, distinct = np.bincount(pair, both, n), np.bincount(pair, minlength=n)
    return np.maximum(least / np.maximum(every - least, 1e-9), common / np.maximum(distinct - common, 1))


def _compared(pairs: DataFrame, texts: DataFrame, weights) -> DataFrame:
    """The pairs (u, v) of text keys with the similarity of their texts."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            left, right = _lower(batch.pop("left")), _lower(batch.pop("right"))
            batch["similarity"] = 0.0
            for part in chunks([a + b for a, b in zip(left, right)]):
                batch.iloc[part, 2] = similarities(left[part], right[part], weights.value)
            yield batch

    return materialize(
        pairs.select("u", "v").distinct()
        .join(texts.select(F.col("key").alias("v"), F.col("text").alias("right")), "v")
        .join(texts.select(F.col("key").alias("u"), F.col("text").alias("left")), "u")
        .select("u", "v", "left", "right").mapInPandas(compare, "u binary, v binary, similarity double"),
        "compared",
    )


def block_links(
    texts: list[str], classes: np.ndarray, left: np.ndarray, right: np.ndarray, weights: np.ndarray, threshold: float
) -> list[tuple[int, int]]:
    """Links between similar texts of different classes, one of ``left`` and one of ``right``
    (positions in ``texts``, lower-cased).  All such pairs are compared, with the measure of
    ``similarities``; of those similar enough, as many are returned as join the same classes.
    """
    n = len(texts)
    sets = [(part.start, *_weighted_sets(texts[part], weights)) for part in chunks(texts)]
    text = np.concatenate([start + own for start, own, _, _ in sets])
    shingles, weight = (np.concatenate([s[k] for s in sets]) for k in (2, 3))
    size, total = np.bincount(text, minlength=n), np.bincount(text, weight, n)

    # A shingle found k times in a text counts as k columns, the first for one and more, the
    # second for two and more, so that sums of the lesser weights are matrix products.
    each = weights[_bucket(shingles)]
    times = np.rint(weight / each).astype(np.int64)
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    text, shingles, each = (np.repeat(values, times) for values in (text, shingles, each))
    column = np.unique(mix(shingles + nth.astype(np.uint64) * np.uint64(CHAR_BASE)), return_inverse=True)[1]
    shared = np.bincount(column) > 1
    order = np.flatnonzero(shared[column])
    order = order[np.argsort(column[order], kind="stable")]
    text, nth, each, column = text[order], nth[order], each[order], (np.cumsum(shared) - 1)[column[order]]

    least, common = np.zeros((2, len(left), len(right)))
    for start in range(0, int(shared.sum()), BLOCK_COLUMNS):
        own = slice(*np.searchsorted(column, (start, start + BLOCK_COLUMNS)))
        held, worth, once = np.zeros((n, BLOCK_COLUMNS)), np.zeros(BLOCK_COLUMNS), np.zeros(BLOCK_COLUMNS)
        at = column[own] - start
        held[text[own], at], worth[at], once[at] = 1, each[own], nth[own] == 0
        rows, columns = held[left], held[right].T
        least += (rows * worth) @ columns
        common += (rows * once) @ columns
    similar = np.maximum(
        least / np.maximum(total[left][:, None] + total[right] - least, 1e-9),
        common / np.maximum(size[left][:, None] + size[right] - common, 1),
    ) >= threshold
    a, b = np.nonzero(similar & (classes[left][:, None] != classes[right]))
    a, b = left[a], right[b]
    _, first = np.unique(np.stack([classes[a], classes[b]]), axis=1, return_index=True)

    parent = np.arange(classes.max() + 1).tolist()

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    links = []
    for u, v in zip(a[first].tolist(), b[first].tolist()):
        one, other = root(classes[u]), root(classes[v])
        if one != other:
            parent[one] = other
            links.append((u, v))
    return links


def _links_in_blocks(placed: DataFrame, texts: DataFrame, weights, threshold: float) -> DataFrame:
    """Links (u, v) that join all classes with similar texts in a bucket of ``placed``.

    The texts outside the largest class of a bucket are compared with all others in it.
    They and those of the largest class are dealt to blocks, and each pair of blocks is
    compared on its own, so the pairs of a large bucket spread over many tasks.
    """
    sizes = placed.groupBy("band", "component").agg(F.count("*").alias("n"), F.sum("x.shingles").alias("s"))
    blocks = lambda n, s: F.ceil(F.greatest(F.expr(n) / BLOCK_TEXTS, F.expr(s) / BLOCK_SHINGLES))
    mixed = (
        sizes.groupBy("band")
        .agg(F.max(F.struct("n", "s", "component")).alias("main"), F.sum("n").alias("n"), F.sum("s").alias("s"))
        .where("n > main.n")
        .select("band", "main.component", blocks("n - main.n", "s - main.s").alias("apart"), blocks("main.n", "main.s").alias("together"))
        .withColumnRenamed("component", "main")
    )
    block = "if(component = main, apart + pmod(xxhash64(x.key), together), pmod(xxhash64(x.key), apart))"
    pairs = "transform(sequence(0L, apart + together - 1), k -> struct(least(k, block) as i, greatest(k, block) as j))"
    dealt = (
        placed.join(mixed, "band").withColumn("block", F.expr(block))
        .select("band", "block", "component", F.col("x.key").alias("key"), F.expr(f"filter({pairs}, p -> p.i < apart)").alias("pairs"))
        .join(texts.select("key", "text"), "key")
        .select("band", "block", "component", "key", "text", F.explode("pairs").alias("p"))
        .select("band", "p.i", "p.j", "block", "component", "key", "text")
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        left, right = (np.flatnonzero(rows["block"] == rows[side]) for side in ("i", "j"))
        links = []
        if len(left) and len(right):
            classes = pd.factorize(rows["component"])[0]
            links = block_links(_lower(rows["text"]), classes, left, right, weights.value, threshold)
        keys = rows["key"].tolist()
        return pd.DataFrame([(keys[u], keys[v]) for u, v in links], columns=["u", "v"])

    # A fixed number of partitions: the blocks are small for the work they take.
    spread = dealt.repartition(shuffle_partitions(placed.sparkSession), "band", "i", "j")
    return materialize(spread.groupBy("band", "i", "j").applyInPandas(compare, "u binary, v binary"), "block-links")


def _sizes_fit(threshold: float, a: str, b: str) -> Column:
    """False where two texts differ so much in size that they can't be similar enough."""
    near = lambda c: F.least(f"{a}.{c}", f"{b}.{c}") >= threshold * 0.9999 * F.greatest(f"{a}.{c}", f"{b}.{c}")
    return near("shingles") | near("weight")


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, class_id, class_size, kept, and
    text_key, which names the text (see ``text_key``).

    Documents of a class are linked by pairs whose shingles are at least ``threshold``
    similar; ``class_id`` is the smallest doc_id in it, whose row is
    the one kept (repeated rows alike).  Equal texts are always in one
    class, as are null and blank texts.  Upper and lower case and the kind of white space
    make no difference.  A text of fewer than five words is compared as a whole.

    Equal texts count once.  Each text is compared with one text of every bucket it falls
    into and, where that one isn't similar enough, with the one that has turned out most
    similar to others: of a large group of near copies, the one closest to their origin.
    Texts of a bucket that are in different classes after that are all compared with each
    other, whatever its size, so no link between texts that share a bucket is lost.  Where a
    large bucket holds many texts that aren't near copies, the comparisons grow with their
    number times the size of the bucket; they are done in blocks (see ``block_links``).
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    weights = spark.sparkContext.broadcast(shingle_weights(docs))

    @F.pandas_udf("bands array<long>, shingles long, weight double")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = _lower(batch)
            signed = [row for part in chunks(texts) for row in signatures(texts[part], weights.value)]
            yield pd.DataFrame(signed, columns=["bands", "shingles", "weight"])

    # Declared nondeterministic, so that Spark doesn't repeat the call for each field.
    signed = materialize(
        docs.select("doc_id", text_key().alias("key"), sign.asNondeterministic()("text").alias("s")).select("doc_id", "key", "s.*"),
        "signatures",
    )
    nodes = signed.groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("bands", "shingles", "weight")]
    )
    buckets = nodes.select(F.explode("bands").alias("band"), F.struct("key", "doc_id", "shingles", "weight").alias("x"))
    shared = buckets.groupBy("band").agg(F.min("x").alias("head"), F.count("*").alias("n")).where("n > 1")
    buckets = materialize(buckets.join(shared, "band"), "buckets")

    wanted = buckets.select("x.key", "x.doc_id").distinct()
    texts = materialize(
        docs.select("doc_id", text_key().alias("key"), "text").alias("d")
        .join(wanted.alias("w"), F.expr("d.key = w.key and d.doc_id <=> w.doc_id"), "left_semi")
        .dropDuplicates(["key"]),
        "texts",
    )
    pair = lambda u, v: (F.col(f"{u}.key").alias("u"), F.col(f"{v}.key").alias("v"))
    others = buckets.where(F.col("x.key") != F.col("head.key"))
    stars = _compared(others.where(_sizes_fit(threshold, "head", "x")).select(*pair("head", "x")), texts, weights)
    links = stars.where(F.col("similarity") >= threshold).select("u", "v")

    # The text of each bucket that was most similar to those it has been compared with.
    ends = stars.select(F.col("u").alias("key"), "similarity").unionByName(stars.select(F.col("v").alias("key"), "similarity"))
    central = ends.groupBy("key").agg(F.avg("similarity").alias("_near"))
    best = (
        buckets.where("n > 2").withColumn("key", F.col("x.key")).join(central, "key")
        .groupBy("band").agg(F.max_by("x", F.struct("_near", "key")).alias("best"))
    )
    failed = others.where("n > 2").select("band", "x", *pair("head", "x")).join(links, ["u", "v"], "left_anti")
    second = failed.join(best, "band").where((F.col("x.key") != F.col("best.key")) & _sizes_fit(threshold, "best", "x"))
    links = links.unionByName(
        _compared(second.select(*pair("best", "x")), texts, weights).where(F.col("similarity") >= threshold).select("u", "v")
    )
    classes = connected_components(links)

    placed = materialize(
        buckets.where("n > 2").withColumn("key", F.col("x.key"))
        .join(classes.withColumnRenamed("node", "key"), "key", "left")
        .select("band", "n", "x", F.coalesce("component", "key").alias("component")),
        "placed",
    )
    small = placed.where(F.col("n") <= SMALL_BUCKET).drop("n")
    rest = small.alias("a").join(small.alias("b"), "band").where(
        (F.col("a.x.key") < F.col("b.x.key")) & (F.col("a.component") != F.col("b.component"))
        & _sizes_fit(threshold, "a.x", "b.x")
    ).select(*pair("a.x", "b.x")).distinct().join(stars, ["u", "v"], "left_anti")
    more = _compared(rest, texts, weights).where(F.col("similarity") >= threshold).select("u", "v").unionByName(
        _links_in_blocks(placed.where(F.col("n") > SMALL_BUCKET).drop("n"), texts, weights, threshold)
    )
    if not more.isEmpty():
        classes = connected_components(links.unionByName(more))

    members = signed.select("doc_id", "key").join(
        nodes.select("key", F.col("doc_id").alias("_first"))
        .join(classes.withColumnRenamed("node", "key"), "key", "left")
        .select("key", "_first", F.coalesce("component", "key").alias("component")),
        "key",
    )
    first = F.min(F.struct(F.col("_first").isNull(), "_first", "key"))
    named = members.groupBy("component").agg(first.alias("_lead"), F.count("*").alias("class_size"))
    lead = F.col("doc_id").eqNullSafe(F.col("_lead._first")) & (F.col("key") == F.col("_lead.key"))
    return members.join(named, "component").select(
        "doc_id", F.col("_lead._first").alias("class_id"), "class_size", lead.alias("kept"), F.col("key").alias("text_key")
    )


def run_near_duplicates(spark, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("text_key")
