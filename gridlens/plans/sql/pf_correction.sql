WITH r AS (
  SELECT *, 0.95 AS t, (pf IS NOT NULL AND pf < 0.95 AND kw IS NOT NULL) AS q FROM prepare_readings
),
g AS (
  SELECT meter_id, avg(pf) AS avg_pf, max(t) AS target_pf, coalesce(sum(kvarh), 0) AS total_kvarh,
         coalesce(sum(CASE WHEN q THEN kw * (tan(acos(pf)) - tan(acos(t))) * interval_h END), 0) AS kvarh_reduction,
         count(*) FILTER (WHERE q) AS nq,
         sum(CASE WHEN q THEN (kw / pf) * (kw / pf) - (kw / t) * (kw / t) END) AS num,
         sum(CASE WHEN q THEN (kw / pf) * (kw / pf) END) AS den
  FROM r GROUP BY meter_id
)
SELECT meter_id, avg_pf, target_pf, total_kvarh, kvarh_reduction,
       CASE WHEN nq = 0 OR den IS NULL OR den <= 0 THEN 0.0 ELSE 100.0 * greatest(num / den, 0.0) END AS loss_reduction_pct
FROM g
