"""Inputs shared by the jobs: current and prepared readings of a folder of tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators.backfill import backfill_from_uploads, with_backfill
from gridlens.operators.prepare import meter_profile, prepare_readings
from gridlens.session import folder_path, materialize, shared_path, shuffle_partitions
from gridlens.sources import tables
from gridlens.sources.current_table import CurrentTable
from gridlens.sources.day_files import disk_path, write_day_files
from gridlens.sources.uploads import ingest_csv_uploads

# Part of the key under which derived tables are kept; raise it when they change.
DERIVED_VERSION = 2
ROWS_A_FILE = 2_000_000


def _landed_state(spark: SparkSession, *paths: str) -> str:
    """Names the present files of some tables: any new, changed or removed file changes it.
    Only the folder listings are read, not the files."""
    mark = F.xxhash64("path", "length", "modificationTime")
    parts = [DERIVED_VERSION]
    for path in paths:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        parts += files.agg(F.count(F.lit(1)), F.bit_xor(mark), F.sum(mark.cast("decimal(38,0)"))).first()
    return "/".join(str(v) for v in parts)


def _kept(
    spark: SparkSession, name: str, state: str, write: Callable[[str], None], read: Callable[[str], DataFrame]
) -> DataFrame:
    """A table that is written once for each state of the landed files and read from there
    ever after.  A finished table is listed in ``<name>-states``; a stop before that leaves
    nothing to be read, so the next job writes it again."""
    listing = shared_path(spark, f"{name}-states")
    try:
        done = spark.read.parquet(listing).where(F.col("state") == state).agg(F.max("path")).first()[0]
        if done:
            return read(done)
    except AnalysisException:
        pass  # nothing written yet, or the table has been cleaned up
    path = shared_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")
    write(path)
    spark.createDataFrame([(state, path)], "state string, path string").coalesce(1).write.mode("append").parquet(listing)
    return read(path)


def _current(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    """The shared table of current readings, after merging the files that have landed since
    the last job, and the name of its version."""
    table = CurrentTable(spark, folder_path(spark, "current", data_dir))
    return table.refresh(tables.table_path(data_dir, "interval_readings")), table.version


def load_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current readings merged from all landed batches of ``data_dir``."""
    return _current(spark, data_dir)[0]


def load_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of days that a meter never delivered, taken from its uploaded exports."""
    files = tables.csv_uploads(spark, data_dir)
    return backfill_from_uploads(load_current(spark, data_dir), ingest_csv_uploads(files), files)


def load_prepared(spark: SparkSession, data_dir: str, fill_from_uploads: bool = False) -> DataFrame:
    """Prepared readings (derived columns) over the current readings of ``data_dir``, with
    ``fill_from_uploads`` together with those that were only uploaded."""
    current, version = _current(spark, data_dir)
    if fill_from_uploads:
        return prepare_readings(with_backfill(current, materialize(load_filled(spark, data_dir), "filled")))
    # A few figures a meter that every job needs, from all its readings.
    profile = _kept(
        spark, "profile", f"{DERIVED_VERSION}/{version}", lambda path: meter_profile(current).write.parquet(path), spark.read.parquet
    )
    return prepare_readings(current, profile=profile)


def _folder_value(column: str) -> Column:
    """A text as the name of a partition, for which an empty one would be null: texts of
    nothing but tildes get one more."""
    return F.when(F.col(column).rlike("^~*$"), F.concat(column, F.lit("~"))).otherwise(F.col(column))


def _own_value(column: str) -> Column:
    return F.when(F.col(column).rlike("^~+$"), F.substring(column, 2, 1 << 30)).otherwise(F.col(column)).alias(column)


def write_partitioned(df: DataFrame, path: str, by: str) -> None:
    """Writes readings to ``path``, partitioned by the text column ``by`` and ``ds``, with
    rows in order of meter and time.  A day of a partition is one file, as each file takes
    long to make however small it is.  Only one of more than ``ROWS_A_FILE`` rows is spread
    over several, by meter, so no task takes a whole fleet's day."""
    tasks = shuffle_partitions(df.sparkSession)  # given, as small partitions take long to write one by one
    if by == "meter_id":
        spread = df.repartition(tasks, by, "ds")
    else:
        large = df.groupBy(F.col(by).alias("_by"), F.col("ds").alias("_ds")).agg(F.ceil(F.count("*") / ROWS_A_FILE).alias("_files"))
        same_day = F.col(by).eqNullSafe(F.col("_by")) & (F.col("ds") == F.col("_ds"))
        split = F.pmod(F.xxhash64("meter_id"), F.coalesce("_files", F.lit(1)))
        spread = df.join(large.where("_files > 1"), same_day, "left").repartition(tasks, by, "ds", split).select(*df.columns)
    ordered = spread.sortWithinPartitions(by, "ds", "meter_id", "ts").withColumn(by, _folder_value(by))
    folder = disk_path(df.sparkSession, path)
    if folder:
        write_day_files(ordered, folder, by)
    else:
        ordered.write.partitionBy(by, "ds").parquet(path)


def kept_readings(spark: SparkSession, data_dir: str, name: str, rows: DataFrame, by: str, *inputs: str) -> DataFrame:
    """``rows``, derived from the tables ``inputs`` of ``data_dir``, kept as a table that is
    partitioned by the text column ``by`` and by date."""
    state = _landed_state(spark, *[tables.table_path(data_dir, t) for t in inputs])
    own = [_own_value(c) if c == by else F.col(c) for c in rows.columns]
    return _kept(
        spark, name, state, lambda path: write_partitioned(rows, path, by),
        lambda path: spark.read.schema(rows.schema).parquet(path).select(*own),
    )


def _differs(column: str) -> Column:
    """True where two doubles differ by more than the order of summation explains."""
    new, old = F.col(f"n.{column}"), F.col(f"o.{column}")
    near = F.abs(new - old) <= 1e-12 * F.greatest(F.abs(new), F.abs(old))
    return ~F.coalesce(near, new.isNull() & old.isNull())


def update_daily(daily: DataFrame, path: str) -> DataFrame:
    """Brings the daily table at ``path``, partitioned by date, up to date with ``daily``
    (meter_id, ds and figures), replacing only the days that differ; returns the table.

    A stop while days are written leaves some of them as they were, which the next run
    finds and replaces.
    """
    spark = daily.sparkSession
    daily = materialize(daily, "daily")
    mode, rows = "dynamic", daily
    try:
        old = spark.read.schema(daily.schema).parquet(path)
    except AnalysisException:
        old = None  # the first run
    if old is not None:
        figures = [c for c in daily.columns if c not in ("meter_id", "ds")]
        same_row = F.expr("n.meter_id <=> o.meter_id and n.ds = o.ds")
        changed = (
            daily.alias("n").join(old.alias("o"), same_row, "full")
            .where(F.col("n.ds").isNull() | F.col("o.ds").isNull() | reduce(or_, map(_differs, figures)))
            .select(F.coalesce("n.ds", "o.ds").alias("ds")).distinct()
        )
        changed = materialize(changed, "changed-days")
        if changed.isEmpty():
            return old.select(*daily.columns)
        if changed.join(daily, "ds", "left_anti").isEmpty():
            rows = daily.join(changed, "ds", "left_semi")
        else:
            mode = "static"  # days without any readings left: write the table anew
    (
        rows.repartition(shuffle_partitions(spark), "ds").sortWithinPartitions("ds", "meter_id")
        .write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("ds").parquet(path)
    )
    return spark.read.schema(daily.schema).parquet(path).select(*daily.columns)
