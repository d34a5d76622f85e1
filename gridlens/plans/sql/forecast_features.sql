SELECT * FROM (
SELECT meter_id, ds, y,
       lag(y, 1) OVER w AS lag_1,
       lag(y, 2) OVER w AS lag_2,
       lag(y, 3) OVER w AS lag_3,
       lag(y, 4) OVER w AS lag_4,
       lag(y, 5) OVER w AS lag_5,
       lag(y, 6) OVER w AS lag_6,
       lag(y, 7) OVER w AS lag_7,
       lag(y, 8) OVER w AS lag_8,
       lag(y, 9) OVER w AS lag_9,
       lag(y, 10) OVER w AS lag_10,
       lag(y, 11) OVER w AS lag_11,
       lag(y, 12) OVER w AS lag_12,
       lag(y, 13) OVER w AS lag_13,
       lag(y, 14) OVER w AS lag_14,
       lag(y, 15) OVER w AS lag_15,
       lag(y, 16) OVER w AS lag_16,
       lag(y, 17) OVER w AS lag_17,
       lag(y, 18) OVER w AS lag_18,
       lag(y, 19) OVER w AS lag_19,
       lag(y, 20) OVER w AS lag_20,
       lag(y, 21) OVER w AS lag_21,
       lag(y, 22) OVER w AS lag_22,
       lag(y, 23) OVER w AS lag_23,
       lag(y, 24) OVER w AS lag_24,
       lag(y, 25) OVER w AS lag_25,
       lag(y, 26) OVER w AS lag_26,
       lag(y, 27) OVER w AS lag_27,
       lag(y, 28) OVER w AS lag_28,
       CASE WHEN count(y) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) = 3 THEN avg(y) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS roll_mean_3,
       CASE WHEN count(y) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7 THEN avg(y) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS roll_mean_7,
       CASE WHEN count(y) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) = 14 THEN avg(y) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) END AS roll_mean_14,
       CASE WHEN count(y) OVER (w ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING) = 21 THEN avg(y) OVER (w ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING) END AS roll_mean_21,
       CASE WHEN count(y) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) = 28 THEN avg(y) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END AS roll_mean_28,
       CASE WHEN count(y) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) = 3 THEN stddev_samp(y) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS roll_std_3,
       CASE WHEN count(y) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7 THEN stddev_samp(y) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS roll_std_7,
       CASE WHEN count(y) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) = 14 THEN stddev_samp(y) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) END AS roll_std_14,
       CASE WHEN count(y) OVER (w ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING) = 21 THEN stddev_samp(y) OVER (w ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING) END AS roll_std_21,
       CASE WHEN count(y) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) = 28 THEN stddev_samp(y) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END AS roll_std_28,
       CASE WHEN count(y) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) = 3 THEN median(y) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS roll_median_3,
       CASE WHEN count(y) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7 THEN median(y) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS roll_median_7,
       CASE WHEN count(y) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) = 14 THEN median(y) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) END AS roll_median_14,
       CASE WHEN count(y) OVER (w ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING) = 21 THEN median(y) OVER (w ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING) END AS roll_median_21,
       CASE WHEN count(y) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) = 28 THEN median(y) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END AS roll_median_28,
       lag(y, 7) OVER w AS same_weekday_last_week,
       CAST(isodow(ds) - 1 AS INTEGER) AS weekday,
       CAST(month(ds) AS INTEGER) AS month,
       CASE WHEN isodow(ds) - 1 >= 5 THEN 1 ELSE 0 END AS is_weekend,
       sin(2 * pi() * 1 * dayofyear(ds) / 365.25) AS sin_1,
       cos(2 * pi() * 1 * dayofyear(ds) / 365.25) AS cos_1,
       sin(2 * pi() * 2 * dayofyear(ds) / 365.25) AS sin_2,
       cos(2 * pi() * 2 * dayofyear(ds) / 365.25) AS cos_2
FROM (SELECT meter_id, ds, coalesce(sum(kwh), 0) AS y FROM prepare_readings GROUP BY meter_id, ds) s
WINDOW w AS (PARTITION BY meter_id ORDER BY ds)
) f
WHERE lag_28 IS NOT NULL AND roll_std_28 IS NOT NULL
