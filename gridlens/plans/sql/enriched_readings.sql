SELECT p.meter_id, p.ts, p.ds, p.kwh, p.co2_t, p.kw, p.ci, p.pf, p.kva,
       m.site_code, m.line_name, m.meter_role, s.grid_zone
FROM prepare_readings p LEFT JOIN meters m ON p.meter_id = m.meter_id
LEFT JOIN sites s ON m.site_code = s.site_code
