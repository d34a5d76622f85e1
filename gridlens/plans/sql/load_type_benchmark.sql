SELECT g.*, r.kvarh_per_kwh
FROM (
  SELECT meter_id, week_status, load_type, avg(kwh) AS avg_kwh, avg(co2_t) AS avg_co2_t,
         avg(ci) AS avg_ci, avg(pf) AS avg_pf
  FROM prepare_readings WHERE week_status IS NOT NULL AND load_type IS NOT NULL
  GROUP BY meter_id, week_status, load_type
) g JOIN (
  SELECT meter_id, coalesce(sum(kvarh), 0) / greatest(coalesce(sum(kwh), 0), 1e-9) AS kvarh_per_kwh
  FROM prepare_readings GROUP BY meter_id
) r ON g.meter_id = r.meter_id
