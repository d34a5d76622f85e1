WITH base AS (SELECT coalesce(sum(co2_t), 0) AS baseline_co2_t FROM prepare_readings),
u AS (SELECT meter_id, ts, ci, kwh FROM prepare_readings WHERE ci IS NOT NULL),
q AS (SELECT quantile_cont(ci, 0.8) AS dthr FROM u),
d AS (
  SELECT count(*) FILTER (WHERE u.ci >= q.dthr) AS n_dirty,
         0.1 * sum(u.kwh) FILTER (WHERE u.ci >= q.dthr) AS budget,
         sum(u.ci * u.kwh) FILTER (WHERE u.ci >= q.dthr) / sum(u.kwh) FILTER (WHERE u.ci >= q.dthr) AS dirty_ci
  FROM u, q
),
o AS (
  SELECT u.*, row_number() OVER (ORDER BY ci, meter_id, ts) AS pos,
         sum(kwh) OVER (ORDER BY ci, meter_id, ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM u
),
a AS (
  SELECT count(*) FILTER (WHERE o.run <= d.budget) AS n_fit,
         sum(o.kwh) FILTER (WHERE o.run <= d.budget) AS fit_kwh,
         sum(o.ci * o.kwh) FILTER (WHERE o.run <= d.budget) AS fit_cikwh,
         max(o.ci) FILTER (WHERE o.pos = 1) AS first_ci
  FROM o, d
),
s AS (
  SELECT d.*, a.n_fit,
         CASE WHEN a.n_fit = 0 THEN d.budget ELSE a.fit_kwh END AS used_kwh,
         CASE WHEN a.n_fit = 0 THEN a.first_ci * d.budget ELSE a.fit_cikwh END
           / greatest(CASE WHEN a.n_fit = 0 THEN d.budget ELSE a.fit_kwh END, 1e-9) AS clean_ci
  FROM d, a WHERE d.budget IS NOT NULL
)
SELECT base.baseline_co2_t, coalesce(s.budget, 0.0) AS shifted_kwh, s.dirty_ci, s.clean_ci,
       coalesce(s.budget * (s.dirty_ci - s.clean_ci), 0.0) AS co2_saved_t,
       CASE WHEN base.baseline_co2_t > 0 THEN 100.0 * s.budget * (s.dirty_ci - s.clean_ci) / base.baseline_co2_t END AS co2_saved_pct,
       coalesce(s.budget * 8.0, 0.0) AS money_saved, coalesce(s.n_dirty, 0) AS n_dirty,
       coalesce(CASE WHEN s.n_fit = 0 THEN 1 ELSE s.n_fit END, 0) AS n_clean_used,
       coalesce(s.used_kwh, 0.0) AS used_kwh
FROM base LEFT JOIN s ON true
