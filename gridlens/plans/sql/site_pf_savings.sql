WITH r AS (
  SELECT p.*, m.site_code, (p.pf IS NOT NULL AND p.pf < 0.95 AND p.kw IS NOT NULL) AS q
  FROM prepare_readings p JOIN meters m ON p.meter_id = m.meter_id
),
g AS (
  SELECT site_code, count(DISTINCT meter_id) AS n_meters, coalesce(sum(kwh), 0) AS total_kwh, avg(ci) AS avg_ci,
         count(*) FILTER (WHERE q) AS nq,
         sum(CASE WHEN q THEN (kw / pf) * (kw / pf) - (kw / 0.95) * (kw / 0.95) END) AS num,
         sum(CASE WHEN q THEN (kw / pf) * (kw / pf) END) AS den
  FROM r GROUP BY site_code
),
l AS (
  SELECT g.*, s.line_loss_pct, s.tariff_inr_per_kwh,
         CASE WHEN nq = 0 OR den IS NULL OR den <= 0 THEN 0.0 ELSE 100.0 * greatest(num / den, 0.0) END AS loss
  FROM g LEFT JOIN sites s ON g.site_code = s.site_code
)
SELECT site_code, n_meters, total_kwh, loss AS loss_reduction_pct,
       total_kwh * line_loss_pct / 100.0 * loss / 100.0 AS kwh_saved,
       total_kwh * line_loss_pct / 100.0 * loss / 100.0 * coalesce(avg_ci, 0.0) AS co2_saved_t,
       total_kwh * line_loss_pct / 100.0 * loss / 100.0 * tariff_inr_per_kwh AS money_saved_inr
FROM l
