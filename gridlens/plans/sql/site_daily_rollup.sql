SELECT m.site_code, p.ds, count(DISTINCT p.meter_id) AS n_meters, coalesce(sum(p.kwh), 0) AS kwh,
       coalesce(sum(p.co2_t), 0) AS co2_t, avg(p.pf) AS avg_pf, avg(p.ci) AS avg_ci
FROM prepare_readings p JOIN meters m ON p.meter_id = m.meter_id
GROUP BY m.site_code, p.ds
