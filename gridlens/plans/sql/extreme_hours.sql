WITH hourly AS (
  SELECT meter_id, hour, avg(kwh) AS avg_kwh, avg(ci) AS avg_ci FROM prepare_readings GROUP BY meter_id, hour
),
m AS (SELECT DISTINCT meter_id FROM hourly),
peak AS (
  SELECT meter_id, hour AS peak_hour FROM (
    SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY avg_kwh DESC, hour) AS r
    FROM hourly WHERE avg_kwh IS NOT NULL) WHERE r = 1
),
clean AS (
  SELECT meter_id, hour AS clean_hour FROM (
    SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY avg_ci, hour) AS r
    FROM hourly WHERE avg_ci IS NOT NULL) WHERE r = 1
)
SELECT m.meter_id, CAST(peak.peak_hour AS INTEGER) AS peak_hour, CAST(clean.clean_hour AS INTEGER) AS clean_hour
FROM m LEFT JOIN peak ON m.meter_id = peak.meter_id LEFT JOIN clean ON m.meter_id = clean.meter_id
