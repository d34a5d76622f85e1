WITH u AS (SELECT meter_id, ts, ci, kwh FROM prepare_readings WHERE ci IS NOT NULL),
q AS (SELECT meter_id, count(*) AS n_usable, quantile_cont(ci, 0.8) AS dthr, quantile_cont(ci, 0.2) AS cthr
      FROM u GROUP BY meter_id)
SELECT q.meter_id, max(q.n_usable) AS n_usable, max(q.dthr) AS dirty_threshold, max(q.cthr) AS clean_threshold,
       count(*) FILTER (WHERE u.ci >= q.dthr) AS n_dirty,
       sum(u.kwh) FILTER (WHERE u.ci >= q.dthr) AS dirty_kwh,
       sum(u.kwh) FILTER (WHERE u.ci <= q.cthr) AS clean_kwh,
       sum(u.ci * u.kwh) FILTER (WHERE u.ci >= q.dthr) / sum(u.kwh) FILTER (WHERE u.ci >= q.dthr) AS dirty_ci
FROM u JOIN q ON u.meter_id = q.meter_id GROUP BY q.meter_id
