SELECT meter_id, ds, count(*) AS n_readings,
       CAST(floor(24.0 / max(interval_h) + 0.5) AS BIGINT) AS expected,
       100.0 * count(*) / nullif(CAST(floor(24.0 / max(interval_h) + 0.5) AS BIGINT), 0) AS coverage_pct
FROM prepare_readings GROUP BY meter_id, ds
