WITH t AS (
  SELECT meter_id, quantile_cont(ci, 0.99) AS thr FROM prepare_readings WHERE ci IS NOT NULL GROUP BY meter_id
)
SELECT * FROM (
  SELECT p.meter_id, CAST(row_number() OVER (PARTITION BY p.meter_id ORDER BY p.ci DESC, p.ts) AS INTEGER) AS rank,
         p.ts, p.kwh, p.co2_t, p.ci, p.pf, p.load_type, p.week_status
  FROM prepare_readings p JOIN t ON p.meter_id = t.meter_id WHERE p.ci >= t.thr
) WHERE rank <= 200
