-- Runs of at least 192 consecutive unfilled quarter-hour slots per series.
WITH r AS (
  SELECT site_id, measure, ts, arg_min(kwh, reading_id) AS kwh, min(reading_id) AS reading_id
  FROM meter_readings
  WHERE kwh IS NOT NULL AND NOT isnan(kwh)
  GROUP BY site_id, measure, ts
),
b AS (SELECT site_id, measure, min(ts) AS t0, max(ts) AS t1 FROM r GROUP BY ALL),
f AS (
  SELECT r.site_id, r.measure, b.t0, (epoch_us(r.ts) - epoch_us(b.t0)) // 900000000 AS idx,
    (epoch_us(b.t1) - epoch_us(b.t0)) // 900000000 + 1 AS expected
  FROM r JOIN b USING (site_id, measure)
  WHERE (epoch_us(r.ts) - epoch_us(b.t0)) % 900000000 = 0),
runs AS (
  SELECT site_id, measure, t0, idx + 1 AS i0,
    coalesce(lead(idx) OVER (PARTITION BY site_id, measure ORDER BY idx), expected) - 1 AS i1
  FROM f),
gaps AS (
  SELECT site_id, measure, (t0 + to_minutes((i0 * 15)::BIGINT))::DATE AS gap_start,
    (t0 + to_minutes((i1 * 15)::BIGINT))::DATE AS gap_end, i1 - i0 + 1 AS slots,
    round_even((i1 - i0 + 1) / 96.0, 1) AS days
  FROM runs WHERE i1 - i0 + 1 >= 192)
SELECT * FROM gaps
