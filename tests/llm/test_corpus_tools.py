"""Archives, URL rules, mixing, vector search and piece encoding, on rows made up here."""

import gzip
import io
import os
import random

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo

from gridlens.llm.mixing import apply_mix, fit_mix, share_targets
from gridlens.llm.pieces import PieceModel, decode_documents, encode_documents
from gridlens.llm.url_rules import judge_urls
from gridlens.llm.vector_search import nearest_neighbours
from gridlens.llm.warc import archive_pages, compressed_record, format_record, payload_digest, read_archive, read_archived_pages
from gridlens.session import work_path


def test_archive_round_trip(spark):
    big = "WARC/1.1\r\n\r\n" * 20_000
    rows = [(3, "http://a.example/", "same"), (1, "http://b.example/\r\nX: y", "same"), (2, None, None), (None, "u", ""),
            (5, "http://c.example/é", big), (5, "http://c.example/é", big), (6, "", "é")]
    path = work_path(spark, "test-archive")
    archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = read_archived_pages(spark, path, with_payload=True).collect()
    found = sorted((str(r.page_id), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got)
    first = {"same": 1, "": 2, big: 5, "é": 6}
    want = []
    for page, _, html in rows:
        payload, lead = (html or "").encode(), first[html or ""]
        want.append((str(page), len(payload), payload_digest(payload), "response" if page == lead else "revisit", None if page == lead else lead))
    assert found == sorted(want, key=lambda r: r[:4])
    assert {bytes(r.payload).decode() for r in got if r.record_type == "response"} == set(first)
    revisits = read_archived_pages(spark, path).where("record_type = 'revisit'")
    assert revisits.count() == 2
    archive_pages(spark.createDataFrame([], "page_id long, url string, html string"), path + "-empty")
    assert read_archived_pages(spark, path + "-empty").count() == 0


class CountingFile(io.BytesIO):
    seen = 0

    def read(self, size=-1):
        found = super().read(size)
        self.seen += len(found)
        return found


def test_skipped_payloads_are_not_read():
    row = {"record_type": "response", "url": "http://a.example/", "refers_to": None}
    pages = [random.Random(i).randbytes(300_000) for i in range(5)]
    records = [format_record(row | {"record_id": f"urn:{i}", "payload": page}, "2024-01-01T00:00:00Z") for i, page in enumerate(pages)]
    archive = b"".join(map(compressed_record, records))
    assert gzip.decompress(archive) == b"".join(records)
    file = CountingFile(archive)
    assert [(r[0], r[5], r[6]) for r in read_archive(file, [], False)] == [(f"urn:{i}", 300_000, None) for i in range(5)]
    assert file.seen < 0.05 * len(archive)
    file = CountingFile(archive)
    assert [r[6] for r in read_archive(file, [EqualTo(("record_id",), "urn:3")], True)] == [pages[3]]
    assert file.seen < 0.25 * len(archive)
    # Archives of other writers: without lengths, or with all records in one member.
    for other in (b"".join(map(gzip.compress, records)), gzip.compress(b"".join(records))):
        assert [r[6] for r in read_archive(io.BytesIO(other), [], True)] == pages


def test_url_rules_match_plain_loop(spark):
    rng = random.Random(2)
    hosts = ["a.com", "b.a.com", "xa.com", "A.COM", "org", "c.org", "com", ""]
    paths = ["", "/", "/x", "/x/1", "/x/12", "/y?x", "#/x", "/é"]
    rules = [(h, p, rng.choice(["allow", "block"])) for h in ("a.com", "com", "org", "b.a.com") for p in ("/", "/x", "/x/1")]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "a.com/x", "x://y://com/x"]
    frame = spark.createDataFrame([(u, "old") for u in urls], "url string, rule string")
    for row in judge_urls(frame, rules).collect():
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules
                if (row.host == h or row.host.endswith("." + h)) and row.path.startswith(p)]
        best = max(fits, default=(0, 0, None, "allow"))
        assert (row.rule, row.verdict) == best[2:], row
    assert judge_urls(frame, []).where("verdict = 'allow' and rule is null").count() == len(urls)
    assert judge_urls(frame.where("false"), rules).count() == 0


def test_mix_comes_near_targets(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "source")
    docs = docs.unionByName(spark.createDataFrame([(None, None, None), (1, "", "src0")], docs.schema))
    rows = apply_mix(docs, fit_mix(docs)).groupBy("source").agg(
        F.first("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("most")).collect()
    assert all(abs(r.taken - r.target) <= 0.03 * r.target and r.most <= 2 for r in rows)
    assert apply_mix(docs.where("false"), fit_mix(docs.where("false"))).count() == 0
    assert share_targets(np.array([10, 100, 100]), np.array([3.0, 1, 2]), 315).round(6).tolist() == [20, 98.333333, 196.666667]


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(1500, 16))
    points[100:400] = points[7]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0]), (None, [1.0] * 16), (2004, [None] * 16)]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + odd
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(frame, frame.where("vec_id % 50 = 0")).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    hits = 0
    assert len(found) == 30
    for query, near in found.items():
        away = np.sqrt(((points - points[query]) ** 2).sum(1))
        away[query] = np.inf
        want = np.lexsort((np.arange(len(points)), away))[:10]
        near = [v for _, v, s in sorted(near) if abs(s - away[v]) < 1e-12]
        assert len(near) == 10
        hits += len(set(near) & set(want))
        if 100 <= query < 400:
            assert near == want.tolist()
    assert hits >= 0.9 * 300
    assert nearest_neighbours(frame.where("vec_id > 1999"), frame.where("false")).count() == 0


def test_pieces_match_the_tokenizer_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, model = sentencepiece.SentencePieceProcessor(model_file=path), PieceModel(path)
    rng = random.Random(3)
    bits = [" ", "  ", "a", "the", "ing", "\n", "é", "漢", "😀", "▁", "1", "...", "\t", "th", "er", " of"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(0, 14))) for _ in range(5000)] + ["ab" * 30_000]
    for text in texts:
        assert model.encode(text) == library.encode(text)
    plain = [t for t in texts if "▁" not in t][:200] + [None]
    rows = encode_documents(spark.createDataFrame([(t, 1) for t in plain], "text string, ids int"))
    assert rows.where("not restored").count() == 0
    assert [r.text for r in decode_documents(rows).collect()] == [t or "" for t in plain]
