"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  New documents are grouped by digest,
matched against it by a sort-merge anti-join that never moves the index, and the digests
it doesn't hold are appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from gridlens.session import materialize, work_path

# Characters that make no difference between texts: space and the controls from tab to
# carriage return.
IGNORED = " \t\n\x0b\x0c\r"

# Digests with more than one in this many of all rows are joined by broadcast; there can
# be no more such digests than this.
HOT_SHARE = 1000


def text_digest(text: str = "text") -> Column:
    """Lower-case hex SHA-256 of a text without white space; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(F.col(text), F.lit("")), IGNORED, ""), 256)


class DigestIndex:
    """The digests of all documents seen so far, each with the document that stays.

    ``path`` is a folder all executors share; a later session opens the same index by
    giving the same path.  ``buckets`` is fixed when the index is created.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        self.table = f"digest_index_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
        spark.sql(
            f"""create table if not exists {self.table}
            (digest string, keep_id bigint, group_size bigint) using parquet
            clustered by (digest) sorted by (digest) into {int(buckets)} buckets
            location '{path.replace("'", "''")}'"""
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def append_new(self, groups: DataFrame) -> DataFrame:
        """Appends the groups (digest, keep_id, group_size) whose digest the index lacks.
        Running it again with the same groups changes nothing."""
        known = self.read().select("digest").hint("merge")
        groups.join(known, "digest", "left_anti").select("digest", "keep_id", "group_size").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)
        return self.read()


def digest_groups(digests: DataFrame) -> DataFrame:
    """(digest, keep_id, group_size) per distinct text of (doc_id, digest, points): the row
    with the most code points stays, then the one with the smallest doc_id (null last)."""
    order = F.struct((-F.col("points")).alias("p"), F.col("doc_id").isNull().alias("n"), "doc_id")
    return digests.groupBy("digest").agg(F.min(order)["doc_id"].alias("keep_id"), F.count("*").alias("group_size"))


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Adds the texts of ``docs`` (doc_id, text) to ``index`` and returns one row per row of
    ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical without white space; null counts as empty.  A text that
    the index already holds keeps the document it has there, so all its new copies go.
    Rows that repeat the doc_id which stays are all marked as kept.
    """
    digests = materialize(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            text_digest().alias("digest"),
            F.length(F.coalesce("text", F.lit(""))).alias("points"),
        ),
        "digests",
    )
    kept = index.append_new(digest_groups(digests))
    rows = digests.select("doc_id", "digest")
    # A digest with a large share of all rows would fill one task of the merge join.
    often = digests.groupBy("digest").agg(F.count("*").alias("n"))
    often = often.where(F.col("n") > max(digests.count() // HOT_SHARE, 1000)).select("digest")
    hot = F.broadcast(materialize(kept.join(F.broadcast(often), "digest", "left_semi"), "hot"))
    found = rows.join(hot, "digest").unionByName(rows.join(hot, "digest", "left_anti").join(kept, "digest"))
    return found.select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def run_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents, by way of a new index."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return deduplicate(docs, DigestIndex(spark, work_path(spark, "digest-index")))
