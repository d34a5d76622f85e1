WITH v AS (SELECT meter_id, kwh AS x FROM prepare_readings WHERE kwh IS NOT NULL),
s AS (SELECT meter_id, count(*) AS n, min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 50.0 AS w FROM v GROUP BY meter_id),
b AS (
  SELECT v.meter_id,
         CASE WHEN s.w > 0 THEN least(CAST(floor((v.x - s.lo) / s.w) AS INTEGER) + 1, 50) ELSE 1 END AS bin
  FROM v JOIN s ON v.meter_id = s.meter_id
),
c AS (SELECT meter_id, bin, count(*) AS cnt FROM b GROUP BY meter_id, bin),
g AS (SELECT s.*, CAST(unnest(range(1, CASE WHEN s.w > 0 THEN 51 ELSE 2 END)) AS INTEGER) AS bin FROM s)
SELECT g.meter_id, g.bin,
       CASE WHEN g.w > 0 THEN g.lo + (g.bin - 1) * g.w ELSE g.lo END AS bin_lo,
       CASE WHEN g.w > 0 THEN g.lo + g.bin * g.w ELSE g.lo END AS bin_hi,
       coalesce(c.cnt, 0) AS count,
       CASE WHEN g.w > 0 THEN coalesce(c.cnt, 0) / (g.n * g.w) END AS density
FROM g LEFT JOIN c ON g.meter_id = c.meter_id AND g.bin = c.bin
