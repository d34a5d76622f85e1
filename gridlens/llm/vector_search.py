"""Nearest neighbours by a permutation index.

A vector is represented by the order in which it sees a set of pivots: close vectors see
them in nearly the same order.  The index is cut into blocks, and each block keeps an
inverted file per pivot that holds the pivot's place in the order of every vector of the
block.  A query adds up, over the files, how far its own places are off (the footrule
distance); the vectors with the smallest sums are compared with the query exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from gridlens.session import materialize

PIVOTS = 256
BLOCK = 4096  # vectors in a block of the index; queries are taken in blocks of as many
LEAST_RERANKED = 20  # vectors of a block compared exactly per neighbour wanted, at least
RERANKED = 0.03  # share of a block compared exactly, after ranking by footrule
MOST_TASKS = 10_000  # beyond as many blocks, tasks take several one after another


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding array<double>) of the vectors that can take part.

    Null, zero and non-finite vectors and those without vec_id don't, nor do vectors whose
    length isn't the most common one.  Of rows with the same vec_id the smallest vector counts."""
    values = F.col("embedding").cast("array<double>")
    plain = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    common = plain.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return plain.where(F.size("embedding") == (common["n"] if common else 0)).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Pivots x vectors: the place of each pivot in the order a vector sees them in."""
    far = (pivots**2).sum(1)[:, None] - 2 * pivots @ vectors.T
    places = np.empty(far.shape, np.int16)
    np.put_along_axis(places, far.argsort(0, kind="stable"), np.arange(len(pivots), dtype=np.int16)[:, None], 0)
    return places


def _nearest(ids, vectors, files, query_id, query, places, k: int, share: float):
    """The k nearest of a block to a query: (vec_id, distance), nearest first."""
    footrule = np.zeros(len(ids), np.int32)
    for file, place in zip(files, places):
        footrule += np.abs(file - place)
    footrule[ids == query_id] = np.iinfo(np.int32).max
    wanted = min(len(ids), max(LEAST_RERANKED * k, int(share * len(ids))))
    # Equal sums go to the smaller id, so of many equal vectors the right ones are compared.
    close = np.argpartition(footrule.astype(np.int64) * len(ids) + np.arange(len(ids)), wanted - 1)[:wanted]
    close = close[ids[close] != query_id]
    distance = np.sqrt(((vectors[close] - query) ** 2).sum(1))
    best = np.lexsort((ids[close], distance))[:k]
    return ids[close[best]], distance[best]


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, pivots: int = PIVOTS, reranked: float = RERANKED
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``queries`` the ``k`` nearest found
    in ``vectors`` by Euclidean distance, itself excluded, ties to the smaller vec_id.

    Both have columns vec_id and embedding, see ``usable_vectors`` for the rows left out.
    The pivots are a sample of ``pivots`` vectors.  Every vector is indexed.  Within each
    block the ``reranked`` share with the smallest footrule distance is compared exactly.
    """
    spark = vectors.sparkSession
    index = materialize(usable_vectors(vectors), "vectors")
    # Ordered by a hash of the vector, so that a vector many rows share is one pivot at most.
    chosen = index.select("embedding").distinct().orderBy(F.xxhash64("embedding")).limit(pivots).collect()
    schema = "query_id long, rank int, vec_id long, score double"
    if not chosen:
        return spark.createDataFrame([], schema)
    points = spark.sparkContext.broadcast(np.array([r["embedding"] for r in chosen]))

    def blocks(rows: DataFrame, name: str) -> tuple[DataFrame, int]:
        """Rows packed by a hash of the id: (name, ids, values), and the number of blocks."""
        count = max(1, -(-rows.count() // BLOCK))

        def pack(batch: pd.DataFrame) -> pd.DataFrame:
            batch = batch.sort_values("vec_id")
            return pd.DataFrame({
                name: [batch[name].iloc[0]], f"{name}_ids": [batch["vec_id"].to_numpy(np.int64).tobytes()],
                f"{name}_values": [np.stack(batch["embedding"]).astype(np.float64).tobytes()],
            })

        packed = rows.withColumn(name, F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(count)).cast("int"))
        return packed.groupBy(name).applyInPandas(pack, f"{name} int, {name}_ids binary, {name}_values binary"), count

    stored, count = blocks(index, "block")
    asked, _ = blocks(usable_vectors(queries), "part")
    # Every block meets every part of the queries, which are few: they are copied to each
    # block, and a set number of tasks keeps small indexes from ending up in a single one.
    tasks = min(count, MOST_TASKS)
    copies = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(count - 1)))).repartition(tasks, "block")
    pairs = copies.join(stored.repartition(tasks, "block").hint("shuffle_hash"), "block")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids, query_ids = np.frombuffer(row.block_ids, np.int64), np.frombuffer(row.part_ids, np.int64)
                values = np.frombuffer(row.block_values).reshape(len(ids), -1)
                asked = np.frombuffer(row.part_values).reshape(len(query_ids), -1)
                files, places = _places(values, points.value), _places(asked, points.value)
                for i, query_id in enumerate(query_ids):
                    found, distance = _nearest(ids, values, files, query_id, asked[i], places[:, i], k, reranked)
                    yield pd.DataFrame({"query_id": query_id, "vec_id": found, "score": distance})

    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        pairs.mapInPandas(search, "query_id long, vec_id long, score double")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def run_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
