WITH base AS (
  SELECT meter_id, greatest(pf_lag, pf_lead) AS pf_raw,
         coalesce(kvarh_lag, 0) + coalesce(kvarh_lead, 0) AS kvarh
  FROM current_readings
),
s AS (SELECT meter_id, max(pf_raw) AS max_pf_raw, coalesce(max(pf_raw) > 1.5, false) AS percent_scale,
             sum(kvarh) AS total_kvarh FROM base GROUP BY meter_id),
m AS (
  SELECT b.meter_id,
         avg(CASE WHEN x < 0 THEN 0.0 WHEN x > 1 THEN 1.0 ELSE x END) AS mean_pf_rep
  FROM (SELECT b.meter_id, b.pf_raw / CASE WHEN s.percent_scale THEN 100.0 ELSE 1.0 END AS x
        FROM base b JOIN s ON b.meter_id = s.meter_id) b
  GROUP BY b.meter_id
)
SELECT s.meter_id, s.max_pf_raw, s.percent_scale, m.mean_pf_rep, s.total_kvarh,
       coalesce(m.mean_pf_rep > 0.98 AND s.total_kvarh > 0, false) AS uses_derived
FROM s JOIN m ON s.meter_id = m.meter_id
