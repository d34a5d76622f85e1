WITH long AS (
  SELECT meter_id, column_name, val FROM (
    SELECT meter_id, CAST(hour AS DOUBLE) AS hour, CAST(month AS DOUBLE) AS month,
           CAST(weekday AS DOUBLE) AS weekday, kwh, co2_t, kvarh_lag, kvarh_lead, pf_lag, pf_lead,
           CAST(nsm AS DOUBLE) AS nsm, interval_h, pf_rep, kvarh, kw, ci, pf, kva
    FROM prepare_readings
  ) UNPIVOT INCLUDE NULLS (val FOR column_name IN (hour, month, weekday, kwh, co2_t, kvarh_lag, kvarh_lead,
                                                   pf_lag, pf_lead, nsm, interval_h, pf_rep, kvarh, kw, ci, pf, kva))
)
SELECT meter_id, column_name, count(val) AS n, avg(val) AS mean,
       CASE WHEN count(val) >= 2 THEN stddev_samp(val) END AS std, min(val) AS min,
       quantile_cont(val, 0.05) AS p05, quantile_cont(val, 0.25) AS p25, quantile_cont(val, 0.5) AS p50,
       quantile_cont(val, 0.75) AS p75, quantile_cont(val, 0.95) AS p95, max(val) AS max
FROM long GROUP BY meter_id, column_name
