SELECT m.site_code, max(s.grid_zone) AS grid_zone, count(DISTINCT p.meter_id) AS n_meters, count(*) AS n_rows,
       coalesce(sum(p.kwh), 0) AS total_kwh, coalesce(sum(p.co2_t), 0) AS total_co2_t,
       avg(p.pf) AS avg_pf, avg(p.ci) AS avg_ci,
       coalesce(sum(p.kwh), 0) * max(s.tariff_inr_per_kwh) AS energy_cost_inr
FROM prepare_readings p JOIN meters m ON p.meter_id = m.meter_id
LEFT JOIN sites s ON m.site_code = s.site_code
GROUP BY m.site_code
