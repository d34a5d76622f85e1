SELECT meter_id, ds, coalesce(sum(kwh), 0) AS y FROM prepare_readings GROUP BY meter_id, ds
