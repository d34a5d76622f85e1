"""Conversations as training text, with the spans a model is trained on, and back.

Turns are collected and sorted by conversation, neighbouring turns of the same role are
merged, and everything is put together by Spark expressions.  A conversation reads

    <|im_start|>user<|im_sep|>first text<|im_sep|>second text<|im_end|>

for each change of role.  Control strings inside roles and texts get a backslash after their
first character (one more, if they have some), so no text can end its turn, and reading back
takes it out again.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, functions as F

START, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Control strings of common chat models; none may reach the model from within a text.
CONTROL = (START, NEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")
TRAINED_ROLE = "assistant"


def _after_first(marks: str) -> str:
    """A pattern for ``marks`` where they follow the first character of a control string
    whose rest comes next, with any number of backslashes before it."""
    rests = {first: "|".join(re.escape(c[1:]) for c in CONTROL if c[0] == first) for first in sorted({c[0] for c in CONTROL})}
    return "|".join(rf"(?<={re.escape(first)}){marks}(?=\\*(?:{rest}))" for first, rest in rests.items())


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _after_first(""), r"\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _after_first(r"\\"), "")


def _merged(turns: str = "turns") -> Column:
    """Runs (role, texts) of neighbouring turns of the same role."""

    def add(runs: Column, turn: Column) -> Column:
        last = F.element_at(runs, -1)
        longer = F.struct(last["role"].alias("role"), F.concat(last["texts"], F.array(turn["text"])).alias("texts"))
        new = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
        same = (F.size(runs) > 0) & (F.try_element_at(runs, F.lit(-1))["role"] == turn["role"])
        return F.when(same, F.concat(F.slice(runs, 1, F.size(runs) - 1), F.array(longer))).otherwise(F.concat(runs, F.array(new)))

    return F.aggregate(turns, F.array().cast("array<struct<role:string,texts:array<string>>>"), add)


def _segments(runs: str = "runs") -> Column:
    """The pieces (text, trained) of the formatted conversation in order."""
    piece = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    plain = lambda text: piece(text, F.lit(False))
    return F.flatten(F.transform(runs, lambda run: F.concat(
        F.array(plain(F.concat(F.lit(START), run["role"]))),
        F.flatten(F.transform(run["texts"], lambda t: F.array(plain(F.lit(NEXT)), piece(t, run["role"] == TRAINED_ROLE)))),
        F.array(plain(F.lit(END + "\n"))),
    )))


def _trained_spans(segments: str = "segments") -> Column:
    """(start, end) of the trained pieces in code points, end exclusive."""

    def step(state: Column, piece: Column) -> Column:
        end = state["at"] + F.length(piece["text"])
        span = F.array(F.struct(state["at"].alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(piece["trained"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return F.aggregate(segments, start, step)["spans"]


def format_conversations(messages: DataFrame) -> DataFrame:
    """(conv_id, formatted, trained_spans) per conversation of ``messages`` (conv_id, turn,
    role, text); the spans cover the texts of the assistant.

    Turns are ordered by turn (null first), then role and text; repeated rows are repeated
    turns.  A null role or text counts as empty.  A message without conv_id is a conversation
    of its own.  A conversation is one row and must fit in one.
    """
    # Texts are escaped after sorting, so that it can't change the order.
    turn = F.struct("turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    together = messages.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    alone = messages.where("conv_id is null").select("conv_id", F.array(turn).alias("turns"))
    escaped = F.transform("turns", lambda t: F.struct(escape(t["role"]).alias("role"), escape(t["text"]).alias("text")))
    return (
        together.unionByName(alone)
        .withColumn("turns", escaped).withColumn("runs", _merged()).withColumn("segments", _segments())
        .select("conv_id", F.array_join("segments.text", "").alias("formatted"), _trained_spans().alias("trained_spans"))
    )


def read_turns(formatted: str = "formatted") -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    cut = lambda text, mark: F.split(text, re.escape(mark), -1)

    def turns(run: Column) -> Column:
        parts = cut(F.get(cut(run, END), F.lit(0)), NEXT)
        return F.transform(F.slice(parts, 2, F.size(parts)), lambda text: F.struct(
            unescape(F.get(parts, F.lit(0))).alias("role"), unescape(text).alias("text")))

    runs = cut(F.col(formatted), START)
    return F.flatten(F.transform(F.slice(runs, 2, F.size(runs)), turns))


def trained_text(formatted: str = "formatted", spans: str = "trained_spans") -> Column:
    """All text under the spans, as it was before formatting."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(F.col(formatted), s["start"] + 1, s["end"] - s["start"]))), "")


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Formats ``messages`` and reads the result back: per conversation the number and digest
    of its turns, length and digest of the trained text, and the formatted length."""
    read = format_conversations(messages).select(
        "conv_id", F.length("formatted").alias("n"), read_turns().alias("turns"), trained_text().alias("trained"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.col("n").cast("long").alias("formatted_chars"),
    )
