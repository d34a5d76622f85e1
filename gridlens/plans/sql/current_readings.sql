-- One current row per (meter_id, ts): latest delivery wins, then the largest measures.
SELECT meter_id, ts, kwh, co2_t, kvarh_lag, kvarh_lead, pf_lag, pf_lead,
       week_status, load_type, nsm, batch_id, received_at
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY meter_id, ts
           ORDER BY received_at DESC, batch_id DESC, kwh DESC NULLS LAST, co2_t DESC NULLS LAST,
                    kvarh_lag DESC NULLS LAST, kvarh_lead DESC NULLS LAST, pf_lag DESC NULLS LAST,
                    pf_lead DESC NULLS LAST, week_status DESC NULLS LAST, load_type DESC NULLS LAST,
                    nsm DESC NULLS LAST) AS rn
  FROM (
    SELECT meter_id,
           CAST(try_strptime(trim(raw_ts), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS ts,
           CASE WHEN isfinite(kwh) THEN kwh END AS kwh,
           CASE WHEN isfinite(co2_t) THEN co2_t END AS co2_t,
           CASE WHEN isfinite(kvarh_lag) THEN kvarh_lag END AS kvarh_lag,
           CASE WHEN isfinite(kvarh_lead) THEN kvarh_lead END AS kvarh_lead,
           CASE WHEN isfinite(pf_lag) THEN pf_lag END AS pf_lag,
           CASE WHEN isfinite(pf_lead) THEN pf_lead END AS pf_lead,
           week_status, load_type, nsm, batch_id, received_at
    FROM interval_readings
  ) parsed
  WHERE ts IS NOT NULL
) ranked
WHERE rn = 1
