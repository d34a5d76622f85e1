WITH u AS (SELECT meter_id, ts, ci, kwh FROM prepare_readings WHERE ci IS NOT NULL),
q AS (SELECT meter_id, quantile_cont(ci, 0.8) AS dthr FROM u GROUP BY meter_id),
b AS (SELECT u.meter_id, 0.1 * sum(u.kwh) FILTER (WHERE u.ci >= q.dthr) AS budget
      FROM u JOIN q ON u.meter_id = q.meter_id GROUP BY u.meter_id),
o AS (
  SELECT u.*, row_number() OVER (PARTITION BY meter_id ORDER BY ci, ts) AS pos,
         sum(kwh) OVER (PARTITION BY meter_id ORDER BY ci, ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM u
),
f AS (SELECT o.*, b.budget, o.run <= b.budget AS fits FROM o JOIN b ON o.meter_id = b.meter_id),
a AS (SELECT meter_id, bool_or(fits) AS any_fit FROM f GROUP BY meter_id)
SELECT f.meter_id, f.pos, f.ts, f.ci, f.kwh, CASE WHEN f.fits THEN f.kwh ELSE f.budget END AS used_kwh
FROM f JOIN a ON f.meter_id = a.meter_id
WHERE f.fits OR (NOT a.any_fit AND f.pos = 1)
