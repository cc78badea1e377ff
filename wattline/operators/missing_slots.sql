-- Every unfilled quarter-hour slot between each series' first and last reading.
WITH r AS (
  SELECT site_id, measure, ts, arg_min(kwh, reading_id) AS kwh, min(reading_id) AS reading_id
  FROM meter_readings
  WHERE kwh IS NOT NULL AND NOT isnan(kwh)
  GROUP BY site_id, measure, ts
),
b AS (SELECT site_id, measure, min(ts) AS t0, max(ts) AS t1 FROM r GROUP BY ALL),
g AS (SELECT site_id, measure, t0 + to_minutes(15 * i) AS ts
      FROM b, LATERAL (SELECT unnest(range(0, (epoch_us(t1) - epoch_us(t0)) // 900000000 + 1)) AS i))
SELECT g.site_id, g.measure, g.ts FROM g
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.site_id = g.site_id AND r.measure = g.measure AND r.ts = g.ts)
