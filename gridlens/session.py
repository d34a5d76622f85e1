"""Session settings the jobs rely on, and the shared folder for checkpoints and tables.

Jobs cut long lineages with ``DataFrame.checkpoint()`` and keep streaming state and
maintained tables under the cluster's shared checkpoint folder, named by the
``spark.checkpoint.dir`` setting.  The folder is read from the session; gridlens never
invents a machine-local one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a cluster session should carry for these jobs: adaptive execution (runtime
# broadcast of small per-meter tables, skew-join splitting, partition coalescing) and
# a fixed session time zone so timestamps print the same everywhere.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Sets ``RECOMMENDED_CONF`` on the session (runtime SQL settings only)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``).

    Registers it with the SparkContext when only the setting is present.  Raises when
    the session names no folder: the caller must configure one that all executors share.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared checkpoint folder for one run's tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/gridlens-{name}-{uuid.uuid4().hex[:12]}"


def shared_path(spark: SparkSession, name: str) -> str:
    """The path of a table that later sessions use too, under the folder that
    ``spark.checkpoint.dir`` names (the session's own checkpoint folder without it)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/gridlens-{name}"


def folder_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """Where the table ``name`` kept for the input folder ``data_dir`` lies, for all sessions."""
    return shared_path(spark, f"{name}-{uuid.uuid5(uuid.NAMESPACE_URL, data_dir.rstrip('/')).hex[:12]}")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet to a fresh folder under the shared checkpoint folder and
    returns the table read back.  Later passes then scan only the columns they need, and
    the lineage is cut, so a lost executor never recomputes the plan behind it."""
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
