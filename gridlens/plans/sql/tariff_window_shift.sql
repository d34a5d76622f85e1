WITH hours AS (SELECT unnest(range(24)) AS h),
prices AS (
  SELECT site_code, h, max(inr_per_kwh) AS price, bool_or(flexible) AS flexible FROM tariff_bands, hours
  WHERE CASE WHEN hour_from < hour_to THEN h >= hour_from AND h < hour_to ELSE h >= hour_from OR h < hour_to END
  GROUP BY ALL
),
rows_ AS (
  SELECT p.*, m.site_code, prices.price, coalesce(prices.flexible, false) AS flexible
  FROM prepare_readings p JOIN meters m USING (meter_id)
  LEFT JOIN prices ON prices.site_code = m.site_code AND prices.h = p.hour
),
base AS (SELECT site_code, coalesce(sum(co2_t), 0) AS baseline_co2_t FROM rows_ GROUP BY site_code),
u AS (SELECT site_code, meter_id, ts, ci, kwh, price FROM rows_ WHERE ci IS NOT NULL AND flexible),
q AS (SELECT site_code, quantile_cont(ci, 0.8) AS dthr FROM u GROUP BY site_code),
d AS (
  SELECT u.site_code, count(*) AS n_dirty, 0.1 * sum(u.kwh) AS budget, sum(u.ci * u.kwh) / sum(u.kwh) AS dirty_ci,
         sum(u.price * u.kwh) / sum(u.kwh) AS dirty_price
  FROM u JOIN q ON u.site_code = q.site_code AND u.ci >= q.dthr GROUP BY u.site_code
),
o AS (
  SELECT u.*, row_number() OVER (PARTITION BY site_code ORDER BY ci, meter_id, ts) AS pos,
         sum(kwh) OVER (PARTITION BY site_code ORDER BY ci, meter_id, ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM u
),
used AS (
  SELECT o.*, CASE WHEN run <= budget THEN kwh ELSE budget END AS part
  FROM o JOIN d USING (site_code) WHERE run <= budget OR pos = 1
),
a AS (
  SELECT site_code, count(*) AS n_clean_used, sum(part) AS used_kwh, sum(ci * part) / greatest(sum(part), 1e-9) AS clean_ci,
         sum(price * part) / greatest(sum(part), 1e-9) AS clean_price
  FROM used GROUP BY site_code
)
SELECT base.site_code, baseline_co2_t, coalesce(budget, 0.0) AS shifted_kwh, dirty_ci, clean_ci,
       coalesce(budget * (dirty_ci - clean_ci), 0.0) AS co2_saved_t,
       CASE WHEN baseline_co2_t > 0 THEN 100.0 * budget * (dirty_ci - clean_ci) / baseline_co2_t END AS co2_saved_pct,
       dirty_price, clean_price, coalesce(round(budget * (dirty_price - clean_price), 2), 0.0) AS money_saved,
       coalesce(n_dirty, 0) AS n_dirty, coalesce(n_clean_used, 0) AS n_clean_used, coalesce(used_kwh, 0.0) AS used_kwh
FROM base LEFT JOIN d USING (site_code) LEFT JOIN a USING (site_code)
