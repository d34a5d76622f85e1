WITH firsts AS (SELECT meter_id, min(ts) AS first_ts FROM current_readings GROUP BY meter_id),
seconds AS (
  SELECT c.meter_id, min(c.ts) AS second_ts FROM current_readings c
  JOIN firsts f ON c.meter_id = f.meter_id AND c.ts > f.first_ts GROUP BY c.meter_id
),
t AS (
  SELECT f.meter_id, f.first_ts, s.second_ts,
         CASE WHEN s.second_ts IS NULL THEN 0.25 ELSE epoch(s.second_ts - f.first_ts) / 3600.0 END AS interval_h
  FROM firsts f LEFT JOIN seconds s ON f.meter_id = s.meter_id
)
SELECT t.meter_id, t.first_ts, t.second_ts, t.interval_h, CAST(m.interval_min AS INTEGER) AS registry_min,
       m.meter_id IS NOT NULL AS in_registry,
       CASE WHEN m.interval_min IS NULL THEN NULL ELSE t.interval_h * 60 = m.interval_min END AS agrees
FROM t LEFT JOIN meters m ON t.meter_id = m.meter_id
