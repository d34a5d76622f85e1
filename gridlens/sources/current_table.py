"""The merged readings that all jobs share, brought up to date with each delivery.

A delivery is merged with the periods (months, cut into buckets of meters) it touches, and
these are written to new folders.  A version of the table lists the folder of each period and
the landed files it holds.  It is one small file, so it appears in one step: readers see the
version before or the one after, never a half-written one, and a stop at any point leaves the
last version as it is.  Folders of earlier versions stay for the jobs that still read them;
``superseded`` names those that can be deleted.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.session import materialize
from gridlens.sources.readings import merge_current, parse_readings

MERGE_VERSION = "2"  # raise it when the merge changes: tables of other versions are built anew
LANDED_A_BUCKET = 50 << 30  # for as many bytes landed at first, each month gets a folder more
LISTING = "kind string, key string, value string"


@dataclass
class Version:
    """What a version lists, but for the landed files it holds."""

    name: str
    settings: dict[str, str] = field(default_factory=dict)
    rows: dict[str, str] = field(default_factory=dict)  # folder of each period
    quarantine: dict[str, str] = field(default_factory=dict)  # folder of each delivery


class CurrentTable:
    """The current readings of one landing table, kept under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.version: str | None = None  # the one that ``refresh`` has returned

    def _versions(self) -> DataFrame | None:
        """(at, version, kind, key, value) of all versions ever written."""
        try:
            return self.spark.read.parquet(f"{self.path}/versions")
        except AnalysisException:
            return None  # the first run

    def latest(self) -> Version | None:
        """The version that readers see; none before the first run or after one of another
        ``MERGE_VERSION``."""
        versions = self._versions()
        if versions is None:
            return None
        name = versions.agg(F.max(F.struct("at", "version")).alias("v")).first()["v"]["version"]
        found = Version(name)
        for row in versions.where((F.col("version") == name) & (F.col("kind") != "landed")).collect():
            getattr(found, row["kind"])[row["key"]] = row["value"]
        return found if found.settings["merge"] == MERGE_VERSION else None

    def _read(self, folders: dict[str, str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.path}/{f}" for f in sorted(folders.values())])

    def rows(self) -> DataFrame:
        """The current readings of the latest version."""
        return self._read(self.latest().rows)

    def quarantine(self) -> DataFrame:
        """Landed rows whose time doesn't parse, with their batch."""
        return self._read(self.latest().quarantine)

    def refresh(self, landed: str) -> DataFrame:
        """Merges the files of the table ``landed`` that the latest version lacks, and returns
        the current readings.  Where a file has gone or changed, all are merged anew."""
        mark = F.concat_ws("|", "path", "length", F.unix_micros("modificationTime"))
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landed)
        files = files.select("path", "length", mark.alias("value"))
        state = files.agg(F.concat_ws("/", F.count("*"), F.bit_xor(F.xxhash64("value")), F.bit_xor(F.xxhash64("value", F.lit(1))))).first()[0]
        last = self.latest()
        if last is not None and last.settings["landed"] == state:
            self.version = last.name
            return self._read(last.rows)
        new = None
        if last is not None:
            known = self._versions().where((F.col("version") == last.name) & (F.col("kind") == "landed")).select("value")
            if known.join(files, "value", "left_anti").isEmpty():
                new = [r["path"] for r in files.join(known, "value", "left_anti").select("path").collect()]
        if new is None:
            self._merge(self.spark.read.parquet(landed), files, state, None)
        else:
            self._merge(self.spark.read.parquet(*new), files, state, last)
        last = self.latest()
        self.version = last.name
        return self._read(last.rows)

    def _merge(self, raw: DataFrame, files: DataFrame, state: str, last: Version | None) -> None:
        """Merges ``raw`` into the version ``last``: writes the periods it touches, then the new
        version."""
        name = uuid.uuid4().hex[:12]
        rows = parse_readings(raw) if last is None else materialize(parse_readings(raw), "delivery")
        period = F.date_format("ts", "'m'yyyy-MM")
        if last is None:
            landed = files.agg(F.sum("length")).first()[0] or 0
            last = Version(name, {"merge": MERGE_VERSION, "buckets": str(1 + landed // LANDED_A_BUCKET)})
        place = {"period": period, "bucket": F.pmod(F.xxhash64("meter_id"), F.lit(int(last.settings["buckets"])))}
        folder = F.format_string("period=%s/bucket=%s", *[c.cast("string") for c in place.values()])
        rows.where("ts is null").drop("ts").write.parquet(f"{self.path}/{name}/quarantine")

        if last.rows:
            touched = {r[0] for r in rows.where("ts is not null").select(folder).distinct().collect()}
            old = {key: value for key, value in last.rows.items() if key in touched}
            rows = rows.unionByName(self._read(old), allowMissingColumns=True) if old else rows
        # Large partitions are split and small ones joined once their sizes are known.
        merged = merge_current(rows).withColumns(place).hint("rebalance", *place)
        merged.sortWithinPartitions(*place, "meter_id", "ts").write.partitionBy(*place).parquet(f"{self.path}/{name}/rows")
        written = self.spark.read.schema(merged.schema).parquet(f"{self.path}/{name}/rows").select(*place).distinct().collect()
        keys = [f"period={r['period']}/bucket={r['bucket']}" for r in written]

        listed = [("settings", k, v) for k, v in (last.settings | {"landed": state}).items()]
        listed += [("rows", k, v) for k, v in (last.rows | {k: f"{name}/rows/{k}" for k in keys}).items()]
        listed += [("quarantine", k, v) for k, v in (last.quarantine | {name: f"{name}/quarantine"}).items()]
        if not keys and not last.rows:  # no reading at all: an empty table
            merge_current(parse_readings(raw)).limit(0).write.parquet(f"{self.path}/{name}/none")
            listed.append(("rows", "", f"{name}/none"))
        (
            self.spark.createDataFrame(listed, LISTING)
            .unionByName(files.select(F.lit("landed").alias("kind"), F.lit("").alias("key"), "value"))
            .select(F.current_timestamp().alias("at"), F.lit(name).alias("version"), "kind", "key", "value")
            .coalesce(1).write.mode("append").parquet(f"{self.path}/versions")
        )

    def superseded(self, hours: float = 24) -> DataFrame:
        """(path) of the folders that neither the latest version nor one that was the latest
        within the last ``hours`` lists; no job reads them any more."""
        folders = self._versions().where("kind in ('rows', 'quarantine')")
        limit = F.current_timestamp() - F.make_dt_interval(secs=F.lit(float(hours) * 3600))
        # A version was read until the next one came.
        ends = self._versions().select("version", "at").distinct().select(
            "version", F.lead("at").over(Window.orderBy("at", "version")).alias("until"))
        used = ends.where(F.col("until").isNull() | (F.col("until") >= limit)).select("version")
        paths = folders.select(F.concat(F.lit(f"{self.path}/"), "value").alias("path"), "version")
        return paths.join(paths.join(used, "version", "left_semi"), "path", "left_anti").select("path").distinct()
