WITH t AS (SELECT quantile_cont(ci, 0.99) AS thr FROM prepare_readings WHERE ci IS NOT NULL)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY p.ci DESC, p.ts, p.meter_id) AS INTEGER) AS rank,
         p.meter_id, p.ts, p.kwh, p.co2_t, p.ci, p.pf, p.load_type
  FROM prepare_readings p, t WHERE p.ci >= t.thr
) WHERE rank <= 200
