"""Small landed-reading tables built by the tests.  All values are made up."""

import datetime as dt

from pyspark.sql import types as T

RAW_SCHEMA = T.StructType(
    [
        T.StructField("meter_id", T.StringType()),
        T.StructField("raw_ts", T.StringType()),
        T.StructField("kwh", T.DoubleType()),
        T.StructField("co2_t", T.DoubleType()),
        T.StructField("kvarh_lag", T.DoubleType()),
        T.StructField("kvarh_lead", T.DoubleType()),
        T.StructField("pf_lag", T.DoubleType()),
        T.StructField("pf_lead", T.DoubleType()),
        T.StructField("week_status", T.StringType()),
        T.StructField("load_type", T.StringType()),
        T.StructField("nsm", T.IntegerType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

ARRIVAL = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)

# One meter over midnight; 2024-01-05 is a Friday.  The last row has no usable time.
TINY = [
    ("2024-01-05 23:30:00", 40.0, 0.004, 30.0, 0.0, 80.0, 70.0, "Light_Load"),
    ("2024-01-05 23:45:00", 30.0, 0.006, 40.0, None, 60.0, None, "Light_Load"),
    ("2024-01-06 00:00:00", 0.0, 0.0, 0.0, 0.0, None, None, "Medium_Load"),
    ("2024-01-06 00:15:00", 80.0, 0.024, 50.0, 10.0, 80.0, 100.0, "Maximum_Load"),
    ("2024-01-06 00:30:00", 120.0, 0.060, 90.0, 0.0, 80.0, 75.0, "Maximum_Load"),
    ("not a date", 999.0, 9.0, 9.0, 9.0, 90.0, 90.0, "Light_Load"),
]


def raw_rows(rows, meter_id="M1", batch_id=1, received_at=ARRIVAL, week_status=None):
    return [
        (meter_id, ts, kwh, co2, lag, lead, pfl, pfd, week_status, lt, None, batch_id, received_at)
        for ts, kwh, co2, lag, lead, pfl, pfd, lt in rows
    ]


def tiny_raw(spark, **kw):
    return spark.createDataFrame(raw_rows(TINY, **kw), RAW_SCHEMA)
