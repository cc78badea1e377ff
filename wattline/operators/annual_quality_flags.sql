-- Annual overview with long-gap and partial-year (2026) flags.
WITH r AS (
  SELECT site_id, measure, ts, arg_min(kwh, reading_id) AS kwh, min(reading_id) AS reading_id
  FROM meter_readings
  WHERE kwh IS NOT NULL AND NOT isnan(kwh)
  GROUP BY site_id, measure, ts),
ms AS (SELECT site_id, measure, date_trunc('month', ts)::DATE AS month, sum(kwh) AS kwh FROM r GROUP BY ALL),
ys AS (SELECT site_id, measure, year(month)::INT AS year, sum(kwh) AS kwh FROM ms GROUP BY ALL),
span AS (SELECT site_id, measure, min(year) AS y0, max(year) AS y1 FROM ys GROUP BY ALL),
yrs AS (SELECT DISTINCT measure, unnest(range(y0, y1 + 1))::INT AS year FROM span),
overview AS (
  SELECT s.measure, s.site_id, y.year, coalesce(ys.kwh / 1000, 0) AS mwh
  FROM span s JOIN yrs y USING (measure) LEFT JOIN ys ON ys.site_id = s.site_id AND ys.measure = s.measure AND ys.year = y.year),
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
    (t0 + to_minutes((i1 * 15)::BIGINT))::DATE AS gap_end, i1 - i0 + 1 AS slots
  FROM runs WHERE i1 - i0 + 1 >= 192),
gy AS (SELECT DISTINCT site_id, measure, unnest(range(year(gap_start), year(gap_end) + 1))::INT AS year FROM gaps),
flags AS (
  SELECT o.measure, o.site_id, o.year, o.mwh, o.mwh > 0 AND gy.year IS NOT NULL AS has_gap,
    o.mwh > 0 AND o.year = 2026 AS is_partial
  FROM overview o LEFT JOIN gy ON gy.site_id = o.site_id AND gy.measure = o.measure AND gy.year = o.year)
SELECT * FROM flags
