WITH targets AS (
  SELECT meter_id, least(greatest(coalesce(avg(pf), 0.93) + 0.02, 0.95), 0.99) AS target_pf
  FROM prepare_readings GROUP BY meter_id
), needs AS (
  SELECT *, CASE WHEN kw IS NULL OR pf IS NULL THEN NULL
    WHEN kw > 0 AND pf < target_pf THEN kw * (tan(acos(pf)) - tan(acos(target_pf))) ELSE 0 END AS need
  FROM prepare_readings JOIN targets USING (meter_id) LEFT JOIN (SELECT meter_id, rated_kva FROM meters) USING (meter_id)
)
SELECT meter_id, target_pf, quantile_cont(need, 0.99) AS bank_kvar, max(need) AS max_kvar, rated_kva,
  CASE WHEN rated_kva IS NOT NULL THEN count(*) FILTER (kva > rated_kva) END AS n_over_rated,
  CASE WHEN rated_kva IS NOT NULL
    THEN count(*) FILTER (CASE WHEN pf < target_pf THEN kw / target_pf ELSE kva END > rated_kva) END AS n_over_corrected
FROM needs GROUP BY meter_id, target_pf, rated_kva
