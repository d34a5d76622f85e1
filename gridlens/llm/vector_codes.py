"""Short codes for embeddings: each part of a vector is named by the nearest entry of a
codebook, which Lloyd's algorithm fits to all vectors.

A part remembers its entry and the exact distance to it.  While that entry stays where it is,
only entries that have moved can come closer, so only they are compared; when it has moved,
all are.  All numbers are whole, so this gives the codes of a full comparison.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from gridlens.llm.vector_rows import matrix, products, whole_numbers
from gridlens.session import materialize

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024


class VectorCodes(NamedTuple):
    """``rows``: (vec_id, label, code, error) of each vector; ``codebooks``: the entries as
    an array of parts x entries x components."""

    rows: DataFrame
    codebooks: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components in order, as decimal numbers with commas between."""
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, the lowest of equally near ones, and its squared distance."""
    far = (entries**2).sum(1) - 2 * products(points, entries.T)
    index = far.argmin(1)
    return index, far[np.arange(len(points)), index] + (points**2).sum(1)


def reassign(
    points: np.ndarray, entries: np.ndarray, moved: np.ndarray, index: np.ndarray, distance: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """``nearest_entries`` for points whose nearest entries were ``index`` at ``distance``
    before the entries marked in ``moved`` changed."""
    index, distance = index.copy(), distance.copy()
    lost = np.flatnonzero(moved[index])
    kept = np.flatnonzero(~moved[index])
    active = np.flatnonzero(moved)
    if len(kept) and len(active):
        other, far = nearest_entries(points[kept], entries[active])
        other = active[other]
        closer = (far < distance[kept]) | ((far == distance[kept]) & (other < index[kept]))
        index[kept[closer]], distance[kept[closer]] = other[closer], far[closer]
    if len(lost):
        index[lost], distance[lost] = nearest_entries(points[lost], entries)
    return index, distance


def _split(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    """The values of a batch by part: parts x rows x components."""
    return matrix(batch.column("values"), batch.num_rows).reshape(batch.num_rows, parts, -1).transpose(1, 0, 2)


def _assigner(books: np.ndarray, moved: np.ndarray | None) -> Callable:
    """Renews the columns ``codes`` (a byte a part) and ``distances``; without ``moved`` all
    entries are compared."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = _split(batch, len(books))
            if moved is None:
                found = [nearest_entries(p, book) for p, book in zip(points, books)]
            else:
                codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).reshape(-1, len(books)).T
                before = zip(codes.astype(np.int64), matrix(batch.column("distances"), batch.num_rows).T)
                found = [reassign(p, book, m, *old) for p, book, m, old in zip(points, books, moved, before)]
            codes = np.stack([f[0] for f in found], 1).astype(np.uint8)
            distances = np.stack([f[1] for f in found], 1)
            offsets = np.arange(0, distances.size + 1, len(books), dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("vec_id", "label", "values")), pa.array([row.tobytes() for row in codes], pa.binary()),
                 pa.ListArray.from_arrays(offsets, distances.ravel())],
                names=["vec_id", "label", "values", "codes", "distances"],
            )

    return assign


def _summer(shape: tuple[int, int, int]) -> Callable:
    """Adds up the points of each entry over all batches of a task: (part, entry, n, total)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = shape
        counts, totals = np.zeros((parts, entries), np.int64), np.zeros(shape, np.int64)
        for batch in batches:
            codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).reshape(-1, parts)
            for part, points in enumerate(_split(batch, parts) if batch.num_rows else ()):
                counts[part] += np.bincount(codes[:, part], minlength=entries)
                for k in range(width):
                    totals[part, :, k] += np.bincount(codes[:, part], points[:, k], entries).astype(np.int64)
        part, entry = np.nonzero(counts)
        sums = totals[part, entry]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]),
             pa.ListArray.from_arrays(np.arange(0, sums.size + 1, width, dtype=np.int32), sums.ravel())],
            names=["part", "entry", "n", "total"],
        )

    return add


def encode_vectors(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE
) -> VectorCodes:
    """Fits codebooks to ``vectors`` (vec_id, embedding, label) and codes every vector.

    Components count as whole numbers floor(scale * component); vectors are cut into ``parts``
    equal parts.  The ``entries`` (up to 256) vectors with the smallest ids are the first
    entries.  Each of the ``rounds`` gives every part its nearest entry, the lower one of
    equals, and moves each entry to the mean of its parts, rounded down; an entry without
    parts stays.  ``code`` holds two hex digits a part, ``error`` the sum of the final squared
    distances.

    Vectors that are null or hold nulls or non-finite numbers are left out.  Shorter ones
    count as filled up with zeros.  Rows that share an id are coded each; rows without id come
    last in the order of ids.
    """
    spark = vectors.sparkSession
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    state = materialize(
        whole_numbers(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label"), scale, parts)
        .select("vec_id", "label", "values"),
        "whole-vectors",
    )
    first = state.orderBy(F.asc_nulls_last("vec_id"), "values").limit(entries).select("values").collect()
    if not first:
        nothing = state.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
        return VectorCodes(nothing, np.zeros((parts, 0, 0), np.int64))
    books = np.array([r["values"] for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    label = state.schema["label"].dataType.simpleString()
    schema = f"vec_id long, label {label}, values array<int>, codes binary, distances array<long>"
    moved = None
    for step in range(rounds + 1):
        state = materialize(state.mapInArrow(_assigner(books, moved), schema), f"codes-{step}")
        if step == rounds:
            break
        sums = (
            state.select("values", "codes").mapInArrow(_summer(books.shape), "part int, entry int, n long, total array<long>")
            .groupBy("part", "entry")
            .agg(F.sum("n").alias("n"), F.array(*[F.sum(F.get("total", F.lit(k))) for k in range(books.shape[2])]).alias("total"))
        )
        new = books.copy()
        for row in sums.collect():  # at most parts x entries
            new[row["part"], row["entry"]] = np.array(row["total"], np.int64) // row["n"]
        moved, books = (new != books).any(2), new
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda total, x: total + x)
    return VectorCodes(state.select("vec_id", "label", F.lower(F.hex("codes")).alias("code"), error.alias("error")), books)


def code_report(vectors: DataFrame) -> DataFrame:
    """The code and error of every vector, beside the total error of its label (null is a
    label too) and the digest of the codebooks."""
    codes = encode_vectors(vectors)
    totals = codes.rows.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.rows.join(totals, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codes.digest()).alias("codebooks_sha256")
    )


def run_code_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes for all embeddings."""
    return code_report(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
