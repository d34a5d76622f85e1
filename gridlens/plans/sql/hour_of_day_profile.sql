SELECT meter_id, hour, avg(kwh) AS avg_kwh, avg(co2_t) AS avg_co2_t, avg(ci) AS avg_ci, avg(pf) AS avg_pf
FROM prepare_readings GROUP BY meter_id, hour
