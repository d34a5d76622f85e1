WITH long AS (
  SELECT meter_id, ts, col, val FROM (
    SELECT meter_id, ts, kwh, co2_t, kvarh, pf, kva, ci, CAST(hour AS DOUBLE) AS hour,
           CAST(month AS DOUBLE) AS month, CAST(weekday AS DOUBLE) AS weekday
    FROM prepare_readings
  ) UNPIVOT INCLUDE NULLS (val FOR col IN (kwh, co2_t, kvarh, pf, kva, ci, hour, month, weekday))
)
SELECT a.meter_id, a.col AS col_a, b.col AS col_b,
       CASE WHEN regr_sxx(b.val, a.val) > 0 AND regr_syy(b.val, a.val) > 0
            THEN regr_sxy(b.val, a.val) / sqrt(regr_sxx(b.val, a.val) * regr_syy(b.val, a.val)) END AS r
FROM long a JOIN long b ON a.meter_id = b.meter_id AND a.ts = b.ts
GROUP BY a.meter_id, a.col, b.col
