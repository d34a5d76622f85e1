WITH p AS (
  SELECT meter_id, CAST(try_strptime(trim(raw_ts), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS ts, kwh, received_at
  FROM interval_readings
)
SELECT p.meter_id, count(*) AS n_rows,
       count(*) FILTER (WHERE ts IS NULL) AS n_bad_ts,
       count(*) FILTER (WHERE ts IS NOT NULL) - count(DISTINCT ts) AS n_superseded,
       count(*) FILTER (WHERE ts IS NOT NULL AND NOT coalesce(isfinite(kwh), false)) AS n_missing_kwh,
       count(*) FILTER (WHERE ts IS NOT NULL AND isfinite(kwh) AND kwh < 0) AS n_negative_kwh,
       count(*) FILTER (WHERE ts IS NOT NULL AND epoch(received_at) - epoch(ts) > 172800) AS n_late,
       bool_or(m.meter_id IS NOT NULL) AS in_registry
FROM p LEFT JOIN meters m ON p.meter_id = m.meter_id
GROUP BY p.meter_id
