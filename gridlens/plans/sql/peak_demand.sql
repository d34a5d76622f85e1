WITH m AS (
  SELECT meter_id, CAST(date_trunc('month', ds) AS DATE) AS month_start, ts, kw
  FROM prepare_readings WHERE kw IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY meter_id, month_start ORDER BY kw DESC, ts) AS r FROM m
)
SELECT g.meter_id, g.month_start, g.peak_kw, p.ts AS peak_ts, g.avg_kw,
       CASE WHEN g.peak_kw > 0 THEN g.avg_kw / g.peak_kw END AS load_factor
FROM (SELECT meter_id, month_start, max(kw) AS peak_kw, avg(kw) AS avg_kw FROM m GROUP BY meter_id, month_start) g
JOIN ranked p ON p.meter_id = g.meter_id AND p.month_start = g.month_start AND p.r = 1
