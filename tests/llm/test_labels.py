"""Language, personal data and quality of texts.  All addresses, numbers and texts are made
up for the tests."""

import itertools
import random
import re

import numpy as np
import pytest

from corpus_pipeline import keep_identified
from gridlens.llm.language import fit_languages, held_out, identify_languages
from gridlens.llm.pii import LABELS, ShapeField, _features, find_personal_data, learn_shapes, passes_luhn, pattern_spans
from gridlens.llm.quality import estimate_accuracies, fit_quality, run_score_quality, score_quality

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
ODD = [None, "", " ", "12 34", "!!!", "\u0416" * 9, "a" * 100_000, "1" * 100_000, "@" * 50_000]


@pytest.fixture(scope="module")
def documents(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")


def test_held_out_languages(spark, documents):
    model = fit_languages(documents.where(~held_out()))
    found = identify_languages(documents.where(held_out() & documents.lang.isNotNull()), model).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found)
    odd = spark.createDataFrame([(t, "x") for t in ODD], "text string, lang_pred string")
    rows = identify_languages(odd, model).collect()
    assert [r.lang_pred == "und" for r in rows] == [not re.search(r"[^\W\d_]", t or "") for t in ODD]
    assert all(0 <= r.lang_score <= 1 for r in rows)
    mixed = " ".join(next(r.text for r in found if r.lang == lang and len(r.text) > 500)[:400] for lang in ("de", "es"))
    spans = identify_languages(spark.createDataFrame([(mixed,)], "text string"), model).first().lang_spans
    assert [s.split(":")[0] for s in spans.split(",")] == ["de", "es"]
    nothing = fit_languages(documents.where("false").select("doc_id", "text", "lang"))
    assert identify_languages(odd, nothing).where("lang_pred = 'und'").count() == len(ODD)


def test_texts_in_an_unlearned_script_are_dropped(spark, documents):
    known = documents.where("lang = 'en' and n_chars > 200").first().text[:200]
    foreign = "это письмо написано на другом языке " * 10
    texts = [known, foreign, "这是另一种语言的文字", "a这是另一种语言的文字", known + " " + foreign, known + " это письмо"]
    added = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    docs = documents.select("doc_id", "text", "lang").unionByName(added, allowMissingColumns=True)
    kept = keep_identified(spark, docs, "").where("doc_id < 0").collect()
    assert sorted(r.doc_id for r in kept) == [-6, -1]
    scores = identify_languages(added, fit_languages(documents)).orderBy(-added.doc_id).collect()
    assert [r.lang_score for r in scores][:3] == [1, 0, 0]


def _plain_spans(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                kind == "email"
                or kind == "ip" and all(int(p) <= 255 for p in match[0].split("."))
                or kind == "card" and 16 <= len(digits) <= 19 and passes_luhn(digits)
                or kind == "phone" and 8 <= len(digits) <= 15
            ):
                found.append((kind, match.start(), match.end()))
    return found


def test_patterns_match_plain_search():
    rng = random.Random(1)
    bits = ["1", "2", "0", "25", "+", "@", ".", "a", "-", " ", "%", "(", "b.c", "4111111111111111", "\n", "é"]
    for _ in range(20_000):
        text = "".join(rng.choice(bits) for _ in range(rng.randint(1, 25)))
        assert pattern_spans(text) == _plain_spans(text)


def test_learned_shapes(spark):
    field = learn_shapes()
    marked = [field.decode([_features([w])])[0][0] for w in ("jo.doe@mail.example.com", "555-010-4477", "4111.1111.1111.1111", "2.0")]
    assert [m > 0 for m in marked] == [True, True, True, False]
    odd = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id int, text string, spans string")
    rows = find_personal_data(odd, field).collect()
    assert all(r.base == "" and r.n_card == 0 for r in rows)
    assert find_personal_data(odd, learn_shapes([])).count() == len(ODD)


def test_field_adds_forms_the_patterns_miss(spark):
    """Each text with what is to be found in it."""
    texts = [
        ("please call (212) 555-0199 after noon", "phone", "212) 555-0199"), ("tel 0171 5550199", "phone", "0171 5550199"),
        ("mail jane (at) example.org today", "email", "jane (at) example.org"), ("bob @ example.com wrote", "email", "bob @ example.com"),
        ("card 4111.1111.1111.1111 was used", "card", "4111.1111.1111.1111"), ("from fe80::1ff:fe23:4567:890a came", "ip", "fe80::1ff:fe23:4567:890a"),
        ("jo@example.com and 555-010-4477", "phone", "555-010-4477"),
        ("on 2024-01-05 at 10:30 we paid 12.50 for 3 of 200", None, None), ("10.20.30.400 and 4111.1111.1111.1112", None, None),
        ("they met (at) noon in 1999 with 12 000 people", None, None),
    ]
    frame = spark.createDataFrame([(t,) for t, _, _ in texts], "text string").coalesce(1)
    for (text, kind, data), row in zip(texts, find_personal_data(frame, learn_shapes()).collect()):
        added = [s.split(":") for s in set(row.spans.split(",")) - set(row.base.split(",")) if s]
        assert [(k, text[int(a) : int(b)]) for k, a, b in added] == ([(kind, data)] if kind else []), text


def test_decoding_finds_the_best_of_all_labellings():
    rng = np.random.default_rng(8)
    field = ShapeField({f"f{i}": i for i in range(6)}, rng.normal(size=(6, len(LABELS))), rng.normal(size=(len(LABELS),) * 2))
    runs = [[tuple(rng.choice(list(field.features), 2)) for _ in range(size)] for size in (1, 2, 3, 3, 4)]
    for run, found in zip(runs, field.decode(runs)):
        scores = field.potentials(run)
        value = lambda path: sum(s[l] for s, l in zip(scores, path)) + sum(field.move[a, b] for a, b in zip(path, path[1:]))
        assert tuple(found) == max(itertools.product(range(len(LABELS)), repeat=len(run)), key=value)


def test_accuracies_are_estimated_for_both_classes():
    """Votes drawn with known accuracies: rules differ on good documents as well as on bad."""
    rng = np.random.default_rng(2)
    good = rng.random(20_000) < 0.8
    right = np.array([[0.1, 0.2, 0.05], [0.999, 0.97, 0.995]])  # chance of a good vote on bad and good ones
    drawn = (rng.random((20_000, 3)) < right[good.astype(int)]).astype(np.int8)
    patterns, counts = np.unique(drawn, axis=0, return_counts=True)
    share, trust = estimate_accuracies(patterns, counts.astype(float))
    assert abs(share - 0.8) < 0.05 and np.abs(trust[0] - right[0]).max() < 0.15
    assert trust[1].argmin() == 1 and trust[1].argmax() == 0


def test_kept_texts_are_good_for_the_rules_and_the_scorer(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").selectExpr("doc_id", "quality as label").where("label is not null")
    rows = run_score_quality(spark, f"{data_root}/sf0.1").join(labels, "doc_id").collect()
    good, bad = ([r for r in rows if r.label == label] for label in (1, 0))
    assert sum(r.keep for r in bad) <= min(sum(r.rule_quality >= 0.5 for r in bad), 0.03 * len(bad))
    assert sum(r.keep for r in good) >= 0.95 * len(good)


def test_quality_agrees_with_labels(spark, documents, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").where("quality is not null").withColumnRenamed("quality", "label")
    model = fit_quality(documents.select("doc_id", "text"))
    rows = score_quality(documents, model).join(labels, "doc_id").collect()
    good, bad = ([r.quality >= 0.5 for r in rows if r.label == label] for label in (1, 0))
    assert sum(good) >= 0.95 * len(good) and sum(bad) <= 0.4 * len(bad)
    odd = spark.createDataFrame([(i, t, 2) for i, t in enumerate(ODD)], "doc_id int, text string, quality int")
    assert [r.quality == 0 for r in score_quality(odd, model).collect()] == [not (t or "").strip() for t in ODD]
    assert score_quality(odd, fit_quality(odd.where("false").select("doc_id", "text"))).count() == len(ODD)
