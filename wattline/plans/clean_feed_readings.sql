-- Clean feed readings: one usable message per series and timestamp, smallest id.
WITH r AS (
  SELECT site_id, measure, ts, arg_min(kwh, reading_id) AS kwh, min(reading_id) AS reading_id
  FROM meter_readings
  WHERE kwh IS NOT NULL AND NOT isnan(kwh)
  GROUP BY site_id, measure, ts)
SELECT site_id, measure, ts, kwh, reading_id FROM r
