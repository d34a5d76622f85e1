SELECT meter_id, count(*) AS n_rows, max(interval_h) AS interval_h, min(ts) AS period_start,
       max(ts) AS period_end, coalesce(sum(kwh), 0) AS total_kwh, coalesce(sum(co2_t), 0) AS total_co2_t,
       avg(pf) AS avg_pf, avg(ci) AS avg_ci
FROM prepare_readings GROUP BY meter_id
