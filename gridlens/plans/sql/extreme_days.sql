WITH daily AS (
  SELECT meter_id, ds, coalesce(sum(kwh), 0) AS kwh, avg(ci) AS avg_ci
  FROM prepare_readings GROUP BY meter_id, ds
),
n AS (SELECT meter_id, count(*) AS n_days FROM daily GROUP BY meter_id HAVING count(*) > 5),
peak AS (
  SELECT meter_id, ds AS peak_kwh_day, kwh AS peak_kwh FROM (
    SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY kwh DESC, ds) AS r FROM daily) WHERE r = 1
),
clean AS (
  SELECT meter_id, ds AS cleanest_day, avg_ci AS cleanest_ci FROM (
    SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY avg_ci, ds) AS r
    FROM daily WHERE avg_ci IS NOT NULL) WHERE r = 1
)
SELECT n.meter_id, n.n_days, peak.peak_kwh_day, peak.peak_kwh, clean.cleanest_day, clean.cleanest_ci
FROM n JOIN peak ON n.meter_id = peak.meter_id LEFT JOIN clean ON n.meter_id = clean.meter_id
