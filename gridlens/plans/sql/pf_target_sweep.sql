WITH targets AS (SELECT CAST(k AS DOUBLE) / 100.0 AS t FROM range(80, 100) r(k)),
m AS (SELECT meter_id, coalesce(sum(kwh), 0) AS total_kwh, avg(ci) AS avg_ci FROM prepare_readings GROUP BY meter_id),
r AS (
  SELECT p.meter_id, p.kw, p.pf, p.interval_h, targets.t,
         (p.pf IS NOT NULL AND p.pf < targets.t AND p.kw IS NOT NULL) AS q
  FROM prepare_readings p CROSS JOIN targets
),
c AS (
  SELECT meter_id, t, count(*) FILTER (WHERE q) AS nq,
         coalesce(sum(CASE WHEN q THEN kw * (tan(acos(pf)) - tan(acos(t))) * interval_h END), 0) AS red,
         sum(CASE WHEN q THEN (kw / pf) * (kw / pf) - (kw / t) * (kw / t) END) AS num,
         sum(CASE WHEN q THEN (kw / pf) * (kw / pf) END) AS den
  FROM r GROUP BY meter_id, t
),
l AS (
  SELECT c.meter_id, c.t, c.red,
         CASE WHEN c.nq = 0 OR c.den IS NULL OR c.den <= 0 THEN 0.0 ELSE 100.0 * greatest(c.num / c.den, 0.0) END AS loss,
         m.total_kwh, m.avg_ci
  FROM c JOIN m ON c.meter_id = m.meter_id
)
SELECT meter_id, t AS target_pf, red AS kvarh_reduction, loss AS loss_reduction_pct,
       total_kwh * 2.0 / 100.0 * loss / 100.0 AS kwh_saved,
       total_kwh * 2.0 / 100.0 * loss / 100.0 * coalesce(avg_ci, 0.0) AS co2_saved_t
FROM l
