-- Clean readings with slot, month, season, hour, day of year and year.
WITH r AS (
  SELECT site_id, measure, ts, arg_min(kwh, reading_id) AS kwh, min(reading_id) AS reading_id
  FROM meter_readings
  WHERE kwh IS NOT NULL AND NOT isnan(kwh)
  GROUP BY site_id, measure, ts
)
SELECT site_id, measure, ts, kwh,
  (hour(ts) * 4 + minute(ts) // 15)::INT AS slot,
  month(ts)::INT AS month,
  CASE WHEN month(ts) IN (12, 1, 2) THEN 'Hiver' WHEN month(ts) IN (3, 4, 5) THEN 'Printemps'
       WHEN month(ts) IN (6, 7, 8) THEN 'Été' ELSE 'Automne' END AS season,
  hour(ts)::INT AS hour, dayofyear(ts)::INT AS day_of_year, year(ts)::INT AS year
FROM r
