SELECT meter_id, hour, avg(ci) AS avg_ci FROM prepare_readings GROUP BY meter_id, hour
