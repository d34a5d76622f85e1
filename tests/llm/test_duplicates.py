"""Exact and near copies, against a brute-force version on rows made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest

from gridlens.llm.exact_dedup import DigestIndex, deduplicate
from gridlens.llm import near_dup
from gridlens.llm.near_dup import near_duplicates
from gridlens.session import work_path

SCHEMA = "doc_id long, text string, keep_id string"  # keep_id: a column whose name clashes


def _texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    origin = [rng.choice(words) for _ in range(120)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 90))) for _ in range(40)]
    for edits in (0, 0, 1, 1, 2, 2, 3, 8):
        copy = list(origin)
        for _ in range(edits):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    return texts + [None, "", " \n", "one two", "One  two", "x" * 50_000, "long " * 30_000]


def test_exact_copies_match_brute_force(spark):
    rows = [(i, t, None) for i, t in enumerate(_texts())] + [(None, "one two", "a"), (3, "a\tb", None), (3, "a b ", None)]
    index = DigestIndex(spark, work_path(spark, "test-index"), buckets=4)
    docs = spark.createDataFrame(rows, SCHEMA)
    got = deduplicate(docs, index).collect()
    groups = {}
    for doc_id, text, _ in rows:
        text = text or ""
        key = re.sub(r"[\x20\x09-\x0D]", "", text)
        groups.setdefault(hashlib.sha256(key.encode()).hexdigest(), []).append((-len(text), doc_id is None, doc_id or 0, doc_id))
    want = sorted((str(d[3]), str(min(g)[3]), len(g), k) for k, g in groups.items() for d in g)
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in got) == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_index_remembers_earlier_documents(spark):
    path = work_path(spark, "test-index")
    index = DigestIndex(spark, path, buckets=4)
    deduplicate(spark.createDataFrame([(7, "same text")], "doc_id long, text string"), index)
    again = spark.createDataFrame([(1, "same  text"), (2, "new")], "doc_id long, text string")
    first = {r.doc_id: r.keep_id for r in deduplicate(again, DigestIndex(spark, path, buckets=4)).collect()}
    assert first == {1: 7, 2: 2}
    deduplicate(again, index).collect()
    assert index.read().count() == 2


def _near(texts):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else {()})
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return [root(i) for i in range(len(texts))]


def test_near_copies_match_brute_force(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    want = _near(texts)
    assert [got[i].class_id for i in range(len(texts))] == want
    assert all(r.class_size == want.count(r.class_id) and r.kept == (r.doc_id == r.class_id) for r in got.values())


@pytest.mark.parametrize("block", [near_dup.BLOCK_TEXTS, 40])
def test_pairs_within_a_large_bucket_are_found(spark, monkeypatch, block):
    """Texts that share a long passage fall into large buckets without being near copies;
    every other one has a partner that is similar enough to it, but to no other text."""
    monkeypatch.setattr(near_dup, "BLOCK_TEXTS", block)
    rng = random.Random(3)
    own = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    passage, texts = own(100), []
    for _ in range(100):
        start = own(5)
        texts += [" ".join(passage + start + own(9)) for _ in range(2)] + [" ".join(passage + own(14))]
    texts += [" ".join(own(6)) for _ in range(600)]
    want = _near(texts)
    assert len(texts) - len(set(want)) == 100
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}
    assert [got[i] for i in range(len(texts))] == want


def test_blocks_use_the_similarity_of_pairs():
    rng = random.Random(4)
    texts = [" ".join(rng.choice("ab") for _ in range(rng.randint(1, 60))) for _ in range(80)]
    weights = np.random.default_rng(1).uniform(0.46, 1, 1 << near_dup.FREQUENCY_BITS).astype(np.float32)
    for i in range(0, 80, 2):
        alike = near_dup.similarities([texts[i]], [texts[i + 1]], weights)[0]
        for threshold, found in ((alike - 1e-6, [(0, 1)]), (alike + 1e-6, [])):
            pair = texts[i : i + 2]
            assert near_dup.block_links(pair, np.arange(2), np.array([0]), np.array([1]), weights, threshold) == found


@pytest.mark.parametrize("kind", ["exact", "near"])
def test_empty_table(spark, kind):
    docs = spark.createDataFrame([], "doc_id long, text string")
    index = DigestIndex(spark, work_path(spark, "test-index"), buckets=4)
    assert (deduplicate(docs, index) if kind == "exact" else near_duplicates(docs)).count() == 0
