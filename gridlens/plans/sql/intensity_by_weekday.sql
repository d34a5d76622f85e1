SELECT meter_id, weekday, avg(ci) AS avg_ci FROM prepare_readings GROUP BY meter_id, weekday
