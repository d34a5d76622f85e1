WITH c AS (
  SELECT meter_id, CAST(kw AS DOUBLE) AS kw, kvarh, kva, ci, CAST(hour AS DOUBLE) AS hour,
         CAST(month AS DOUBLE) AS month, CAST(weekday AS DOUBLE) AS weekday
  FROM prepare_readings
  WHERE kw IS NOT NULL AND kvarh IS NOT NULL AND kva IS NOT NULL AND ci IS NOT NULL
)
SELECT meter_id, column_name, min(val) = max(val) AS is_constant
FROM c UNPIVOT (val FOR column_name IN (kw, kvarh, kva, ci, hour, month, weekday))
GROUP BY meter_id, column_name
