"""The maintained store and the streams: restarts, replays and late corrections end in
the same tables as the batch jobs over all landed rows."""

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from gridlens.operators.rollups import daily_rollup, kpi_summary
from gridlens.operators.prepare import prepare_readings
from gridlens.sources import tables
from gridlens.sources.readings import current_readings
from gridlens.sources.store import ReadingStore, apply_batches
from gridlens.streaming.readings import start_reading_stream

from .frames import assert_frames_match


def _landing(spark, data_dir, n_files=6):
    """Writes the landed rows to a fresh folder as several files in arrival order."""
    root = tempfile.mkdtemp(prefix="run-landing-", dir="/tmp")
    raw = tables.interval_readings(spark, data_dir)
    ranked = raw.withColumn("_f", F.ntile(n_files).over(Window.orderBy("received_at", "batch_id")))
    for i in range(1, n_files + 1):
        ranked.filter(F.col("_f") == i).drop("_f").coalesce(1).write.parquet(f"{root}/part-{i:03d}")
    return root, raw


def test_stream_restart_and_replay(spark, odd_dir):
    landing, raw = _landing(spark, odd_dir)
    work = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    store = ReadingStore(f"{work}/store", n_buckets=4)
    ck = f"{work}/checkpoint"
    # First run sees only half of the landing folders; the second run resumes.
    q = start_reading_stream(spark, f"{landing}/part-00[1-3]", store, ck, file_glob="*.parquet")
    q.awaitTermination()
    q = start_reading_stream(spark, f"{landing}/part-00*", store, ck, file_glob="*.parquet")
    q.awaitTermination()
    # Replaying already applied rows changes nothing.
    apply_batches(spark, store, raw.limit(500), load_key="replay", skip_applied=False)
    cur = current_readings(raw)
    assert_frames_match(store.current(spark).toPandas(), cur.toPandas())
    prepared = prepare_readings(cur)
    assert_frames_match(store.daily(spark).toPandas(), daily_rollup(prepared).toPandas(), rtol=1e-9)
    assert_frames_match(store.kpis(spark).toPandas(), kpi_summary(prepared).toPandas(), rtol=1e-9)


def test_refresh_skips_applied_batches(spark, small_dir):
    work = tempfile.mkdtemp(prefix="run-store-", dir="/tmp")
    store = ReadingStore(f"{work}/store", n_buckets=4, period="day")
    raw = tables.interval_readings(spark, small_dir)
    first = apply_batches(spark, store, raw)
    again = apply_batches(spark, store, raw)
    assert first["batches"] > 0 and again["batches"] == 0
    assert_frames_match(store.current(spark).toPandas(), current_readings(raw).toPandas())


def test_upload_stream_restart(spark, odd_dir):
    from gridlens.sources.uploads import ingest_csv_uploads
    from gridlens.streaming.uploads import start_upload_stream

    landing = tempfile.mkdtemp(prefix="run-uploads-", dir="/tmp")
    up = tables.csv_uploads(spark, odd_dir)
    ids = sorted(r["upload_id"] for r in up.select("upload_id").collect())
    half = ids[len(ids) // 2]
    up.filter(F.col("upload_id") < half).coalesce(1).write.parquet(f"{landing}/a")
    work = tempfile.mkdtemp(prefix="run-upload-stream-", dir="/tmp")
    start_upload_stream(spark, f"{landing}/*", f"{work}/out", f"{work}/ck").awaitTermination()
    up.filter(F.col("upload_id") >= half).coalesce(1).write.parquet(f"{landing}/b")
    start_upload_stream(spark, f"{landing}/*", f"{work}/out", f"{work}/ck").awaitTermination()
    got = spark.read.parquet(f"{work}/out/rows").select(*ingest_csv_uploads(up).columns)
    exp = ingest_csv_uploads(up)
    assert got.count() == exp.count()
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0
    assert spark.read.parquet(f"{work}/out/validation").count() == len(ids)
