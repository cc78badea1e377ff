-- Expected, present and missing quarter hours per series, and percent missing.
WITH r AS (
  SELECT site_id, measure, ts, arg_min(kwh, reading_id) AS kwh, min(reading_id) AS reading_id
  FROM meter_readings
  WHERE kwh IS NOT NULL AND NOT isnan(kwh)
  GROUP BY site_id, measure, ts
),
b AS (SELECT site_id, measure, min(ts) AS t0, max(ts) AS t1, count(*) AS present FROM r GROUP BY ALL),
co AS (
  SELECT site_id, measure, t0::DATE AS start_date, t1::DATE AS end_date,
    (epoch_us(t1) - epoch_us(t0)) // 900000000 + 1 AS expected, present
  FROM b)
SELECT site_id, measure, start_date, end_date, expected, present, expected - present AS missing,
  round_even(100.0 * (expected - present) / expected, 2) AS pct_missing
FROM co
