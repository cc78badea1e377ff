-- Completeness grade of catalog series and series with readings.
WITH r AS (
  SELECT site_id, measure, ts, arg_min(kwh, reading_id) AS kwh, min(reading_id) AS reading_id
  FROM meter_readings
  WHERE kwh IS NOT NULL AND NOT isnan(kwh)
  GROUP BY site_id, measure, ts),
cat AS (
  SELECT site_id, measure, file_id, site_order FROM (
    SELECT site_id, site_order, unnest(map_keys(files)) AS measure, unnest(map_values(files)) AS file_id FROM meter_sites)
  WHERE file_id IS NOT NULL),
cb AS (SELECT site_id, measure, min(ts) AS t0, max(ts) AS t1, count(*) AS present FROM r GROUP BY ALL),
comp AS (
  SELECT site_id, measure, (epoch_us(t1) - epoch_us(t0)) // 900000000 + 1 AS expected, present,
    round_even(100.0 * ((epoch_us(t1) - epoch_us(t0)) // 900000000 + 1 - present)
               / ((epoch_us(t1) - epoch_us(t0)) // 900000000 + 1), 2) AS pct_missing
  FROM cb),
keys AS (SELECT site_id, measure FROM cat UNION SELECT site_id, measure FROM comp),
grades AS (
  SELECT k.site_id, k.measure, c.pct_missing, round_even(100 - c.pct_missing, 1) AS pct_present,
    CASE WHEN c.pct_missing IS NULL THEN 'n/d' WHEN c.pct_missing < 2 THEN 'good'
         WHEN c.pct_missing < 15 THEN 'warn' ELSE 'bad' END AS grade
  FROM keys k LEFT JOIN comp c USING (site_id, measure))
SELECT * FROM grades
