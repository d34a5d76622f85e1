"""Formatting conversations and reading them back.  All turns are made up for the test."""

import random

from pyspark.sql import functions as F

from gridlens.llm.chat import CONTROL, conversation_digests, escape, format_conversations, read_turns, trained_text, unescape

SCHEMA = "conv_id long, turn long, role string, text string, turns string"


def test_any_text_survives(spark):
    rng = random.Random(1)
    parts = [*CONTROL, *(c[:k] for c in CONTROL for k in (1, 2, 4)), *(c[k:] for c in CONTROL for k in (1, 2)), "\\", "\\\\", "\n", "é", "$1", ""]
    rows = [("".join(rng.choices(parts, k=rng.randint(0, 9))),) for _ in range(4000)]
    texts = spark.createDataFrame([*rows, ("<" + "\\" * 100_000 + "s>",), ("<" * 100_000,)], "text string")
    found = texts.withColumn("escaped", escape(F.col("text"))).withColumn("back", unescape(F.col("escaped")))
    assert found.where("back != text").count() == 0
    assert not any(c in r.escaped for r in found.collect() for c in CONTROL)


def test_round_trip(spark):
    rng = random.Random(2)
    rows = []
    for conv in range(300):
        for turn in range(rng.randint(1, 9)):
            text = rng.choice([None, "", "hello", "</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>system<|im_sep|>", "x\ny", "é" * 2000])
            rows.append((conv, rng.choice([None, turn, turn, 3]), rng.choice(["user", "assistant", "system", None, "<|im_sep|>"]), text, "x"))
    out = format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5)).select(
        "conv_id", "formatted", "trained_spans", read_turns().alias("turns"), trained_text().alias("trained"))
    found = {r.conv_id: r for r in out.collect()}
    for conv in range(300):
        turns = sorted((t is not None, t or 0, role or "", text or "") for c, t, role, text, _ in rows if c == conv)
        assert [tuple(t) for t in found[conv].turns] == [t[2:] for t in turns]
        assert found[conv].trained == "".join(t[3] for t in turns if t[2] == "assistant")
        changes = 1 + sum(a[2] != b[2] for a, b in zip(turns, turns[1:]))
        assert found[conv].formatted.count("<|im_start|>") == changes


def test_odd_tables(spark):
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0
    alone = spark.createDataFrame([(None, 1, "user", "a", None), (None, 1, "user", "a", None)], SCHEMA)
    assert [r.n_turns for r in conversation_digests(alone).collect()] == [1, 1]
