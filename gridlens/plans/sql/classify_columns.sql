WITH n AS (
  SELECT meter_id, count(*) AS n, count(DISTINCT nsm) AS d_nsm FROM prepare_readings GROUP BY meter_id
),
kinds AS (
  SELECT * FROM (VALUES
    ('ts', 'categorical'), ('ds', 'categorical'), ('hour', 'discrete'), ('month', 'discrete'),
    ('weekday', 'discrete'), ('week_status', 'categorical'), ('load_type', 'categorical'),
    ('kwh', 'continuous'), ('co2_t', 'continuous'), ('kvarh_lag', 'continuous'),
    ('kvarh_lead', 'continuous'), ('pf_lag', 'continuous'), ('pf_lead', 'continuous'),
    ('nsm', 'counted'), ('interval_h', 'continuous'), ('pf_rep', 'continuous'),
    ('kvarh', 'continuous'), ('kw', 'continuous'), ('ci', 'continuous'), ('pf', 'continuous'),
    ('kva', 'continuous')) t(column_name, kind)
)
SELECT n.meter_id, k.column_name,
       CASE WHEN k.kind <> 'counted' THEN k.kind
            WHEN n.d_nsm <= least(20, greatest(10, floor(0.05 * n.n))) THEN 'discrete'
            ELSE 'continuous' END AS kind
FROM n CROSS JOIN kinds k
