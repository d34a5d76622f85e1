WITH m AS (
  SELECT meter_id, coalesce(sum(kwh), 0) AS total_kwh, avg(ci) AS avg_ci,
         CASE WHEN coalesce(avg(pf), 0.93) + 0.02 < 0.80 THEN 0.80
              WHEN coalesce(avg(pf), 0.93) + 0.02 > 0.99 THEN 0.99
              ELSE coalesce(avg(pf), 0.93) + 0.02 END AS t
  FROM prepare_readings GROUP BY meter_id
),
r AS (
  SELECT p.*, m.t, (p.pf IS NOT NULL AND p.pf < m.t AND p.kw IS NOT NULL) AS q
  FROM prepare_readings p JOIN m ON p.meter_id = m.meter_id
),
c AS (
  SELECT meter_id, count(*) FILTER (WHERE q) AS nq,
         sum(CASE WHEN q THEN (kw / pf) * (kw / pf) - (kw / t) * (kw / t) END) AS num,
         sum(CASE WHEN q THEN (kw / pf) * (kw / pf) END) AS den
  FROM r GROUP BY meter_id
),
l AS (
  SELECT m.meter_id, m.t AS target_pf, m.total_kwh, m.avg_ci,
         CASE WHEN c.nq = 0 OR c.den IS NULL OR c.den <= 0 THEN 0.0 ELSE 100.0 * greatest(c.num / c.den, 0.0) END AS loss
  FROM m JOIN c ON m.meter_id = c.meter_id
)
SELECT meter_id, target_pf, loss AS loss_reduction_pct,
       total_kwh * 2.0 / 100.0 * loss / 100.0 AS kwh_saved,
       total_kwh * 2.0 / 100.0 * loss / 100.0 * coalesce(avg_ci, 0.0) AS co2_saved_t
FROM l
