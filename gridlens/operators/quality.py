"""Data-quality and registry checks over landed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.columns import is_finite, ntz_epoch_seconds
from gridlens.sources.readings import parsed_ts

# A reading is late when it lands more than this long after its time (seconds).
LATE_AFTER_S = 2 * 86400


def reading_quality(raw: DataFrame, meters: DataFrame) -> DataFrame:
    """Per meter: landed rows, bad times, superseded copies, missing/negative energy,
    late arrivals and registry membership.

    Superseded copies are rows with a parsed time minus distinct (meter, ts); the
    distinct count is planned as a two-level aggregate, first on (meter_id, ts).
    """
    ts = parsed_ts("raw_ts")
    r = raw.select(
        "meter_id",
        ts.alias("ts"),
        F.col("kwh").cast("double").alias("kwh"),
        F.unix_seconds(F.col("received_at").cast("timestamp")).alias("_recv_s"),
    )
    good = F.col("ts").isNotNull()
    late = good & ((F.col("_recv_s") - ntz_epoch_seconds("ts")) > LATE_AFTER_S)
    per_key = r.groupBy("meter_id", "ts").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("ts").isNull()).alias("_bad"),
        F.count_if(good & ~is_finite("kwh")).alias("_miss"),
        F.count_if(good & is_finite("kwh") & (F.col("kwh") < 0)).alias("_neg"),
        F.count_if(late).alias("_late"),
    )
    per_meter = per_key.groupBy("meter_id").agg(
        F.sum("_n").alias("n_rows"),
        F.sum("_bad").alias("n_bad_ts"),
        (F.sum(F.when(F.col("ts").isNotNull(), F.col("_n"))) - F.count("ts")).alias("_sup"),
        F.sum("_miss").alias("n_missing_kwh"),
        F.sum("_neg").alias("n_negative_kwh"),
        F.sum("_late").alias("n_late"),
    )
    reg = meters.select("meter_id", F.lit(True).alias("_reg"))
    return per_meter.join(reg, "meter_id", "left").select(
        "meter_id",
        F.col("n_rows").cast("long"),
        F.col("n_bad_ts").cast("long"),
        F.coalesce(F.col("_sup"), F.lit(0)).cast("long").alias("n_superseded"),
        F.col("n_missing_kwh").cast("long"),
        F.col("n_negative_kwh").cast("long"),
        F.col("n_late").cast("long"),
        F.coalesce(F.col("_reg"), F.lit(False)).alias("in_registry"),
    )


def registry_audit(cur: DataFrame, meters: DataFrame) -> DataFrame:
    """Per meter in the registry or the readings: presence, span and readings taken on or
    after the day after decommissioning."""
    reg = meters.select("meter_id", "decommissioned_on", F.lit(True).alias("_reg"))
    span = (
        cur.join(reg.select("meter_id", "decommissioned_on"), "meter_id", "left")
        .groupBy("meter_id")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count_if(
                F.col("decommissioned_on").isNotNull() & (F.to_date("ts") > F.col("decommissioned_on"))
            ).alias("n_after_decommission"),
            F.lit(True).alias("_has"),
        )
    )
    out = span.join(reg.select("meter_id", "_reg"), "meter_id", "full")
    return out.select(
        "meter_id",
        F.coalesce(F.col("_reg"), F.lit(False)).alias("in_registry"),
        F.coalesce(F.col("_has"), F.lit(False)).alias("has_readings"),
        "first_ts",
        "last_ts",
        F.coalesce(F.col("n_after_decommission"), F.lit(0)).cast("long").alias("n_after_decommission"),
    )
