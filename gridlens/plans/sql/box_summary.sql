SELECT meter_id, min(kwh) AS min, quantile_cont(kwh, 0.25) AS q1, quantile_cont(kwh, 0.5) AS median,
       quantile_cont(kwh, 0.75) AS q3, max(kwh) AS max,
       quantile_cont(kwh, 0.75) - quantile_cont(kwh, 0.25) AS iqr
FROM prepare_readings WHERE kwh IS NOT NULL GROUP BY meter_id
