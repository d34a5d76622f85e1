"""What daily totals were reported as, before late readings and corrections arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.columns import sum0
from gridlens.session import materialize
from gridlens.sources.readings import PRECEDENCE, parse_readings

DAY = ["meter_id", "ds"]


def reading_states(raw: DataFrame) -> DataFrame:
    """Every state that each reading (meter_id, ts) has had: kwh and co2_t from ``received_at``
    up to ``_until``, whether it was ``_new`` then, and whether its values ``_changed``.

    A delivery replaces all earlier copies of a reading, so its best copy is the state."""
    copies = Window.partitionBy("meter_id", "ts", "received_at").orderBy(*[F.col(c).desc_nulls_last() for c in PRECEDENCE])
    states = Window.partitionBy("meter_id", "ts").orderBy("received_at")
    same = lambda c: F.lag(c).over(states).eqNullSafe(F.col(c))
    # Spread by reading once, which serves both windows.
    parsed = parse_readings(raw).where("ts is not null").repartition("meter_id", "ts")
    return (
        parsed.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1")
        .select("meter_id", F.to_date("ts").alias("ds"), "ts", "received_at", "kwh", "co2_t",
                F.lead("received_at").over(states).alias("_until"), (F.row_number().over(states) == 1).alias("_new"),
                (~(same("kwh") & same("co2_t"))).alias("_changed"))
    )


def daily_revisions(raw: DataFrame) -> DataFrame:
    """Per meter, day and delivery with readings of that day: the day's readings, energy and CO2
    as known from then (``received_at``) until the next such delivery (``valid_until``), and how
    many readings were new or changed.

    Totals are added up from the states valid at the time, not from differences, so a spike that
    was corrected later leaves no rounding error behind."""
    states = materialize(reading_states(raw), "reading-states")
    revisions = states.groupBy(*DAY, "received_at").agg(
        F.count_if("_new").alias("n_new"), F.count_if(F.col("_changed") & ~F.col("_new")).alias("n_changed"))
    following = F.lead("received_at").over(Window.partitionBy(*DAY).orderBy("received_at"))
    revisions = revisions.withColumn("valid_until", following)
    # A day has few deliveries, so each state meets only a handful of them.
    held = (F.col("s.received_at") <= F.col("r.received_at")) & (F.col("s._until").isNull() | (F.col("r.received_at") < F.col("s._until")))
    same_day = (F.col("s.meter_id") == F.col("r.meter_id")) & (F.col("s.ds") == F.col("r.ds"))
    return (
        revisions.alias("r").join(states.alias("s"), same_day & held)
        .groupBy("r.meter_id", "r.ds", "r.received_at", "r.valid_until", "r.n_new", "r.n_changed")
        .agg(F.count(F.lit(1)).alias("n_readings"), sum0("s.kwh").alias("kwh"), sum0("s.co2_t").alias("co2_t"))
        .select(*DAY, "received_at", "valid_until", "n_readings", "n_new", "n_changed", "kwh", "co2_t")
    )
