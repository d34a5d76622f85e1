SELECT meter_id, coalesce(sum(kvarh), 0) / greatest(coalesce(sum(kwh), 0), 1e-9) AS ratio
FROM prepare_readings GROUP BY meter_id
