SELECT meter_id, ds, coalesce(sum(kwh), 0) AS kwh, coalesce(sum(co2_t), 0) AS co2_t,
       avg(pf) AS avg_pf, avg(ci) AS avg_ci
FROM prepare_readings GROUP BY meter_id, ds
