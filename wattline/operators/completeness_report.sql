-- Completeness record per series with heatmap year and its long gaps, longest first.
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
  FROM b),
hy AS (
  SELECT site_id, measure, coalesce(max(CASE WHEN kwh > 0 AND year < 2026 THEN year END),
                                    max(CASE WHEN kwh > 0 THEN year END), max(year))::INT AS year
  FROM (SELECT site_id, measure, year(ts) AS year, sum(kwh) AS kwh FROM r GROUP BY ALL) GROUP BY ALL),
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
  FROM runs WHERE i1 - i0 + 1 >= 192),
gl AS (
  SELECT site_id, measure,
    list({'start': gap_start, 'end': gap_end, 'days': days} ORDER BY days DESC, gap_start) AS gaps
  FROM gaps GROUP BY ALL)
SELECT co.site_id, co.measure, co.start_date, co.end_date, co.expected, co.present, co.expected - co.present AS missing,
  round_even(100.0 * (co.expected - co.present) / co.expected, 2) AS pct_missing, hy.year AS heatmap_year,
  coalesce(gl.gaps, []) AS gaps
FROM co JOIN hy USING (site_id, measure) LEFT JOIN gl USING (site_id, measure)
