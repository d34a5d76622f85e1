"""Hard negatives and vector codes against plain versions, on vectors made up here."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlens.llm.hard_negatives import mine_hard_negatives
from gridlens.llm.vector_codes import code_report, encode_vectors, nearest_entries, reassign

SCHEMA = "vec_id long, embedding array<float>, label int, values string"
ODD = [
    (9001, None, 1, "a"), (9002, [0.1, None, 0.3, 0.4], 1, "a"), (9003, [float("nan"), 0.0, 0.0, 0.0], 1, "a"),
    (9004, [float("inf"), 0.0, 0.0, 0.0], 1, "a"), (9006, [0.5, 0.5], 2, None), (9100, [0.0] * 8, 2, None),
]


@pytest.fixture(scope="module")
def vectors():
    """Vectors around a few centres, with many equal ones so that scores and distances tie."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8)) / 3
    rows = []
    for i in range(900):
        x = centres[i % 6] + rng.integers(-2, 3, 8) / 16 if i % 3 else centres[0]
        rows.append((i, [float(v) for v in x], None if i % 50 == 7 else int(rng.integers(0, 4)), "x"))
    return [*rows, (9005, [0.2] * 8, None, "a"), *ODD]


def _whole(rows, scale):
    """(vec_id, label, components) of the rows with a finite vector."""
    kept = []
    for vec_id, x, label, _ in rows:
        if x is not None and all(v is not None and math.isfinite(v) for v in x):
            kept.append((vec_id, label, [math.floor(float(np.float32(v)) * scale) for v in x] + [0] * (8 - len(x))))
    return kept


def test_hard_negatives_equal_a_plain_search(spark, vectors):
    rows = [r for r in _whole(vectors, 256) if r[1] is not None]
    expected = []
    for anchor, label, own in (r for r in rows if r[0] % 20 == 0):
        scored = sorted((-sum(a * b for a, b in zip(own, x)), i, other) for i, other, x in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [s for s in scored if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score]
            expected += [(anchor, positive, n + 1, i, -score, -s) for n, (s, i, _) in enumerate(fitting[:5])]
    found = mine_hard_negatives(spark.createDataFrame(vectors, SCHEMA), "vec_id % 20 = 0").collect()
    assert len(expected) > 500
    assert sorted(map(tuple, found)) == sorted(expected)


def test_hard_negatives_of_odd_tables(spark, vectors):
    nothing = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(nothing, "true").count() == 0
    twice = spark.createDataFrame(vectors[:60] * 2 + [(None, [1.0] * 8, 1, "x")], SCHEMA)
    once = spark.createDataFrame(vectors[:60], SCHEMA)
    assert sorted(mine_hard_negatives(twice, "vec_id < 9").collect()) == sorted(mine_hard_negatives(once, "vec_id < 9").collect())
    huge = spark.createDataFrame([(i, [1e30, -1e30], i % 2, "x") for i in range(4)], SCHEMA)
    assert mine_hard_negatives(huge, "true").count() == 8


def _plain_codes(rows, parts, entries, rounds):
    """Lloyd's algorithm that always compares every entry."""
    points = np.array([x for _, _, x in rows]).reshape(len(rows), parts, -1)
    order = sorted(range(len(rows)), key=lambda i: rows[i][0])[:entries]
    books = np.stack([points[order, p] for p in range(parts)])

    def assign():
        far = ((points[:, :, None, :] - books[None]) ** 2).sum(3)
        return far.argmin(2), far.min(2)

    for _ in range(rounds):
        codes, _ = assign()
        for p in range(parts):
            for e in set(codes[:, p].tolist()):
                own = points[codes[:, p] == e, p]
                books[p, e] = own.sum(0) // len(own)
    codes, far = assign()
    return codes, far.sum(1), books


def test_codes_equal_a_full_comparison(spark, vectors):
    rows = _whole(vectors, 1024)
    codes, errors, books = _plain_codes(rows, 4, 256, 4)
    by_label = Counter()
    for (_, label, _), error in zip(rows, errors):
        by_label[label] += int(error)
    digest = hashlib.sha256(",".join(str(v) for v in books.ravel()).encode()).hexdigest()
    expected = [(i, bytes(c.tolist()).hex(), int(e), by_label[label], digest) for (i, label, _), c, e in zip(rows, codes, errors)]
    found = code_report(spark.createDataFrame(vectors, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_codes_with_small_codebooks_and_tables(spark, vectors):
    frame = spark.createDataFrame(vectors, SCHEMA)
    rows = _whole(vectors, 1024)
    codes, errors, _ = _plain_codes(rows, 3, 5, 6) if len(rows[0][2]) % 3 == 0 else _plain_codes(
        [(i, label, [*x, 0]) for i, label, x in rows], 3, 5, 6)
    found = {r.vec_id: (r.code, r.error) for r in encode_vectors(frame, parts=3, entries=5, rounds=6).rows.collect()}
    assert found == {i: (bytes(c.tolist()).hex(), int(e)) for (i, _, _), c, e in zip(rows, codes, errors)}
    assert code_report(frame.where("vec_id < 0")).count() == 0
    assert code_report(frame.where(F.col("vec_id") == 3)).first().error == 0


def test_reassigning_equals_a_full_comparison():
    rng = np.random.default_rng(5)
    for _ in range(50):
        points, before = rng.integers(0, 5, (80, 2)), rng.integers(0, 5, (12, 2))
        after = np.where(rng.random((12, 1)) < 0.4, rng.integers(0, 5, (12, 2)), before)
        found = reassign(points, after, (before != after).any(1), *nearest_entries(points, before))
        assert all((a == b).all() for a, b in zip(found, nearest_entries(points, after)))
