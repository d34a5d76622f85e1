"""Hard negatives for training embeddings: rows of another label that an anchor scores nearly
as high as its own positives.

Anchors meet all rows in blocks.  From each block only those pairs go on that can be among
the first ones of the whole table.  They are keyed by anchor and falling score and sorted by
the shuffle itself, so that a single pass over each partition opens a window at every
positive and emits the negatives that follow, without holding an anchor's rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.rdd import portable_hash
from pyspark.sql import DataFrame, Window, functions as F

from gridlens.llm.vector_rows import matrix, products, whole_numbers
from gridlens.session import materialize, shuffle_partitions

SCALE = 256
POSITIVES = NEGATIVES = 5
LEAST_PERCENT = 80  # of the positive's score
BLOCK_ROWS, BLOCK_ANCHORS = 16384, 2048  # at most about as many meet in a task at a time
POSITIVE, NEGATIVE = 0, 1  # in this order where scores are equal

PAIR = pa.schema([("anchor_id", pa.int64()), ("score", pa.int64()), ("vec_id", pa.int64())])
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _scored(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each anchor: its place in ``anchors``, and the ids, scores and label matches of the
    other rows, highest score first, then smallest id."""
    rows = rows.sort_by("vec_id")
    ids, own = (t.column("vec_id").to_numpy() for t in (rows, anchors))
    labels = np.unique(np.array(rows.column("label").to_pylist() + anchors.column("label").to_pylist(), object).astype(str), return_inverse=True)[1]
    scores = products(matrix(anchors.column("values"), len(own)), matrix(rows.column("values"), len(ids)).T)
    for i, anchor in enumerate(own):
        order = np.argsort(-scores[i], kind="stable")
        order = order[ids[order] != anchor]
        yield i, ids[order], scores[i][order], labels[order] == labels[len(ids) + i]


def _pairs(found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.Table:
    if not found:
        return PAIR.empty_table()
    anchors = np.repeat([f[0] for f in found], [len(f[1]) for f in found])
    return pa.table([anchors.astype(np.int64), *(np.concatenate([f[k] for f in found]).astype(np.int64) for k in (1, 2))], schema=PAIR)


def _block_positives(count: int):
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        own = anchors.column("vec_id").to_pylist()
        return _pairs([(own[i], scores[same][:count], ids[same][:count]) for i, ids, scores, same in _scored(anchors, rows)])

    return search


def _block_negatives(count: int, percent: int):
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        own, limits = anchors.column("vec_id").to_pylist(), anchors.column("limits").to_pylist()
        found = []
        for i, ids, scores, same in _scored(anchors, rows):
            ids, scores = ids[~same], scores[~same]
            wanted = np.zeros(len(ids), bool)
            for limit in set(limits[i]):
                first = np.searchsorted(-scores, -limit)
                wanted[first : first + count] |= 100 * scores[first : first + count] >= percent * limit
            found.append((own[i], scores[wanted], ids[wanted]))
        return _pairs(found)

    return search


def _open_windows(count: int, percent: int):
    """Walks over sorted keys (anchor, -score, kind, id) and yields the result rows."""

    def walk(keys: Iterator[tuple[tuple[int, int, int, int], None]]) -> Iterator[tuple]:
        current, windows = None, []  # a window: positive, its score, negatives so far
        for (anchor, score, kind, row), _ in keys:
            score = -score
            if anchor != current:
                current, windows = anchor, []
            if kind == POSITIVE:
                windows.append([row, score, 0])
                continue
            windows = [w for w in windows if w[2] < count and percent * w[1] <= 100 * score]
            for window in windows:
                window[2] += 1
                yield anchor, window[0], window[2], row, window[1], score

    return walk


def mine_hard_negatives(
    vectors: DataFrame, anchors: str, positives: int = POSITIVES, negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT, scale: int = SCALE,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score): for each
    anchor and each of its first ``positives`` rows of the same label, the first ``negatives``
    rows of other labels that score at most as high as the positive and at least
    ``least_percent`` of it.

    ``vectors`` has the columns vec_id, embedding and label; ``anchors`` is a condition on
    vec_id.  The score of a row is the inner product with the anchor, both as whole numbers
    floor(scale * component).  Higher scores come first, then smaller ids.  Rows without id,
    label or finite vector take no part.  Of rows with the same id the one with the smallest
    vector, then label counts.  Shorter vectors count as filled up with zeros.  Anchors without
    positives, and positives with a negative score, have no negatives.
    """
    spark = vectors.sparkSession
    labelled = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.col("label").cast("string").alias("label"))
    one = F.min(F.struct("values", "label"))
    rows = materialize(
        whole_numbers(labelled.dropna(subset=["vec_id", "label"]), scale)
        .groupBy("vec_id").agg(one.alias("x")).select("vec_id", "x.label", "x.values"),
        "labelled-vectors",
    )
    asked = rows.where(anchors)
    tasks = shuffle_partitions(spark)
    blocks = max(-(-rows.count() // BLOCK_ROWS), tasks)
    parts = max(-(-asked.count() // BLOCK_ANCHORS), 1)

    def meet(asked: DataFrame, search) -> DataFrame:
        """Every part of the anchors meets every block of the rows in a task."""
        place = lambda n: F.pmod(F.xxhash64("vec_id", F.lit(5)), F.lit(n)).cast("int")
        every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        left = asked.toDF(*asked.columns).withColumn("part", place(parts)).withColumn("block", every(blocks))
        right = rows.withColumn("block", place(blocks)).withColumn("part", every(parts))
        return left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(
            search, "anchor_id long, score long, vec_id long"
        )

    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    best = materialize(
        meet(asked, _block_positives(positives)).withColumn("_n", F.row_number().over(first))
        .where(F.col("_n") <= positives).drop("_n"),
        "positives",
    )
    limits = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("score").alias("limits"))
    close = meet(asked.join(limits, "vec_id"), _block_negatives(negatives, least_percent))
    keyed = best.withColumn("kind", F.lit(POSITIVE)).unionByName(close.withColumn("kind", F.lit(NEGATIVE)))
    found = (
        keyed.rdd.map(lambda r: ((r.anchor_id, -r.score, r.kind, r.vec_id), None))
        .repartitionAndSortWithinPartitions(tasks, lambda key: portable_hash((key[0],)))
        .mapPartitions(_open_windows(negatives, least_percent))
    )
    return spark.createDataFrame(found, RESULT)
