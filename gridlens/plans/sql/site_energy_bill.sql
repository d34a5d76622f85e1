WITH hours AS (SELECT unnest(range(24)) AS h),
prices AS (
  SELECT site_code, h, max(inr_per_kwh) AS price FROM tariff_bands, hours
  WHERE CASE WHEN hour_from < hour_to THEN h >= hour_from AND h < hour_to ELSE h >= hour_from OR h < hour_to END
  GROUP BY ALL
)
SELECT m.site_code, CAST(date_trunc('month', p.ds) AS DATE) AS month, coalesce(sum(p.kwh), 0) AS total_kwh,
  coalesce(sum(p.kwh * coalesce(prices.price, s.tariff_inr_per_kwh)), 0) AS band_cost_inr,
  coalesce(sum(p.kwh), 0) * max(s.tariff_inr_per_kwh) AS flat_cost_inr
FROM prepare_readings p JOIN meters m USING (meter_id) LEFT JOIN sites s ON s.site_code = m.site_code
LEFT JOIN prices ON prices.site_code = m.site_code AND prices.h = p.hour
GROUP BY ALL
