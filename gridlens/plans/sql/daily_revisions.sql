-- The day as current readings would show it at each delivery, merged anew every time.
WITH p AS (
  SELECT *, CAST(ts AS DATE) AS ds FROM (
    SELECT meter_id, CAST(try_strptime(trim(raw_ts), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS ts,
           CASE WHEN isfinite(kwh) THEN kwh END AS kwh, CASE WHEN isfinite(co2_t) THEN co2_t END AS co2_t,
           CASE WHEN isfinite(kvarh_lag) THEN kvarh_lag END AS kvarh_lag, CASE WHEN isfinite(kvarh_lead) THEN kvarh_lead END AS kvarh_lead,
           CASE WHEN isfinite(pf_lag) THEN pf_lag END AS pf_lag, CASE WHEN isfinite(pf_lead) THEN pf_lead END AS pf_lead,
           batch_id, received_at
    FROM interval_readings
  ) WHERE ts IS NOT NULL
),
r AS (
  SELECT meter_id, ds, received_at AS at, lag(received_at) OVER w AS before, lead(received_at) OVER w AS valid_until
  FROM (SELECT DISTINCT meter_id, ds, received_at FROM p) WINDOW w AS (PARTITION BY meter_id, ds ORDER BY received_at)
),
seen AS (
  SELECT r.meter_id, r.ds, r.at, r.before, r.valid_until, p.ts, p.kwh, p.co2_t FROM r JOIN p ON p.meter_id = r.meter_id AND p.ds = r.ds AND p.received_at <= r.at
  QUALIFY row_number() OVER (
    PARTITION BY r.meter_id, r.ds, r.at, p.ts
    ORDER BY p.received_at DESC, batch_id DESC, kwh DESC NULLS LAST, co2_t DESC NULLS LAST, kvarh_lag DESC NULLS LAST,
             kvarh_lead DESC NULLS LAST, pf_lag DESC NULLS LAST, pf_lead DESC NULLS LAST) = 1
)
SELECT n.meter_id, n.ds, n.at AS received_at, n.valid_until, count(*) AS n_readings, count(*) FILTER (WHERE o.ts IS NULL) AS n_new,
       count(*) FILTER (WHERE o.ts IS NOT NULL AND (o.kwh IS DISTINCT FROM n.kwh OR o.co2_t IS DISTINCT FROM n.co2_t)) AS n_changed,
       coalesce(sum(n.kwh), 0) AS kwh, coalesce(sum(n.co2_t), 0) AS co2_t
FROM seen n LEFT JOIN seen o ON o.meter_id = n.meter_id AND o.ts = n.ts AND o.at = n.before
GROUP BY ALL
