"""A training corpus from raw documents, in stages that each write their result.

Each stage takes the documents kept by the one before and returns those it keeps, with the
same columns; the last returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridlens.llm.exact_dedup import DigestIndex, deduplicate, text_digest
from gridlens.llm.language import fit_languages, identify_languages
from gridlens.llm.mixing import apply_mix, fit_mix
from gridlens.llm.near_dup import near_duplicates, text_key
from gridlens.llm.pieces import encode_documents
from gridlens.session import materialize, work_path


def _carried(docs: DataFrame, *needed: str) -> DataFrame:
    """The columns an operator needs beside the whole row, so that what it adds can't take the
    place of a column of the documents."""
    return docs.select(F.struct("*").alias("_row"), *needed)


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose letters are at least half in one known language."""
    found = identify_languages(_carried(docs, "text"), fit_languages(docs))
    return found.where("lang_pred != 'und' and lang_score >= 0.5").select("_row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each distinct text; white space makes no difference."""
    index = DigestIndex(spark, work_path(spark, "digest-index"))
    kept = deduplicate(docs, index).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_digest"))
    return (
        docs.withColumn("_digest", text_digest())
        .join(kept.distinct().withColumnRenamed("_digest", "_kept"), F.expr("doc_id <=> _id and _digest = _kept"), "left_semi")
        .dropDuplicates(["doc_id", "_digest"]).select(*docs.columns)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_kept"))
    return docs.withColumn("_key", text_key()).join(
        kept, F.expr("doc_id <=> _id and _key = _kept"), "left_semi"
    ).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    mixed = apply_mix(_carried(docs, "doc_id", "source", "text"), fit_mix(docs)).where("copies > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_row.*")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    return encode_documents(docs).drop("text")


STAGES = [
    ("language", keep_identified),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; each result is written and read back."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
