WITH r AS (
  SELECT c.meter_id, min(c.ts) AS first_ts, max(c.ts) AS last_ts,
         count(*) FILTER (WHERE m.decommissioned_on IS NOT NULL AND CAST(c.ts AS DATE) > m.decommissioned_on) AS n_after
  FROM current_readings c LEFT JOIN meters m ON c.meter_id = m.meter_id GROUP BY c.meter_id
)
SELECT coalesce(r.meter_id, m.meter_id) AS meter_id, m.meter_id IS NOT NULL AS in_registry,
       r.meter_id IS NOT NULL AS has_readings, r.first_ts, r.last_ts,
       coalesce(r.n_after, 0) AS n_after_decommission
FROM r FULL JOIN meters m ON r.meter_id = m.meter_id
