"""The corpus pipeline and its operators on documents with odd ids and clashing columns."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridlens.llm.exact_dedup import DigestIndex, deduplicate
from gridlens.llm.language import fit_languages, identify_languages
from gridlens.llm.mixing import apply_mix, fit_mix
from gridlens.llm.near_dup import near_duplicates
from gridlens.llm.pieces import encode_documents
from gridlens.llm.pii import find_personal_data, learn_shapes
from gridlens.llm.quality import fit_quality, score_quality
from gridlens.session import work_path

LARGE = 2**60 + 1
OWN = {"size": 7, "target": "t", "copies": 1, "source_size": 0.5, "lang_pred": "x", "ids": 3, "kept": False, "n": None}
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, size long, target string, copies int, "
          "source_size double, lang_pred string, ids int, kept boolean, n long")


@pytest.fixture(scope="module")
def docs(spark):
    """Invented prose in two languages: distinct texts, exact copies and near copies, with
    ids beyond 2**53 next to a null one."""
    rng = random.Random(7)
    words = {"en": "the a of and to in is was that with for house river slowly walked",
             "de": "der die und das ist nicht mit ein auf haus fluss langsam ging sie"}
    rows = []
    for i in range(120):
        lang = "en" if i % 2 else "de"
        text = " ".join(rng.choice(words[lang].split()) for _ in range(60))
        rows += [(text, lang), (text + " ", lang)] if i % 10 == 0 else [(text, lang)]
        rows += [(text + " end", lang)] if i % 15 == 0 else []
    rows = [(None if i == 3 else LARGE + i, text, lang, f"s{i % 3}", len(text), *OWN.values()) for i, (text, lang) in enumerate(rows)]
    return spark.createDataFrame(rows, SCHEMA).coalesce(1)


def _ids(rows):
    return sorted(r.doc_id or 0 for r in rows.select("doc_id").collect())


def test_operators_keep_every_row_and_id(spark, docs):
    every = _ids(docs)
    assert _ids(near_duplicates(docs)) == every
    assert {r.class_id or 0 for r in near_duplicates(docs).collect()} <= set(every)
    assert _ids(encode_documents(docs)) == every
    assert _ids(deduplicate(docs, DigestIndex(spark, work_path(spark, "test-index"), 4))) == every
    assert _ids(identify_languages(docs, fit_languages(docs))) == every
    assert _ids(find_personal_data(docs, learn_shapes())) == every
    assert _ids(score_quality(docs, fit_quality(docs))) == every
    mixed = apply_mix(docs, fit_mix(docs))
    assert _ids(mixed) == every
    assert mixed.where("size < 60 or target is null").count() == 0
    strange = docs.withColumn("source", F.lit("unknown"))
    assert apply_mix(strange, fit_mix(docs)).where("copies = 0 and size >= 60").count() == len(every)


def test_stages_return_the_documents_they_keep(spark, docs):
    before = {(r.doc_id, r.text): r for r in docs.collect()}
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "")
        rows = kept.collect()
        assert kept.columns == docs.columns, name
        assert rows and all(before[r.doc_id, r.text] == r for r in rows), name
    exact = corpus_pipeline.drop_copies(spark, docs, "").collect()
    assert len({r.text.strip() for r in exact}) == len(exact) == len({r.text.strip() for r in before.values()})
    near = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert len(near) == 120


def test_whole_pipeline(spark, docs):
    path = work_path(spark, "test-corpus")
    docs.write.parquet(f"{path}/documents.parquet")
    rows = corpus_pipeline.run(spark, path)
    assert rows.where("restored and size(ids) > 50").count() == rows.count() > 100
    assert {r.doc_id for r in rows.collect()} <= {r.doc_id for r in docs.collect()}
    docs.where("false").write.parquet(f"{path}-empty/documents.parquet")
    assert corpus_pipeline.run(spark, f"{path}-empty").count() == 0
