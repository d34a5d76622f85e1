WITH s AS (SELECT meter_id, ds, coalesce(sum(kwh), 0) AS y FROM prepare_readings GROUP BY meter_id, ds),
r AS (
  SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY ds DESC) AS from_end,
         count(*) OVER (PARTITION BY meter_id) AS n
  FROM s
)
SELECT meter_id, ds, y, CASE WHEN from_end <= 14 THEN 'test' ELSE 'train' END AS split
FROM r WHERE n > 44
