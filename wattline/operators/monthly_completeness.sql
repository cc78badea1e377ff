-- Completeness per series and month: grid slots (anchored at the first reading) in the month, readings present.
WITH r AS (
  SELECT site_id, measure, ts, arg_min(kwh, reading_id) AS kwh
  FROM meter_readings
  WHERE kwh IS NOT NULL AND NOT isnan(kwh)
  GROUP BY site_id, measure, ts),
b AS (SELECT site_id, measure, min(ts) AS t0, max(ts) AS t1,
        (epoch_us(max(ts)) - epoch_us(min(ts))) // 900000000 + 1 AS expected FROM r GROUP BY ALL),
m AS (SELECT site_id, measure, t0, expected,
        unnest(generate_series(date_trunc('month', t0)::DATE, date_trunc('month', t1)::DATE, INTERVAL 1 MONTH))::DATE AS month
      FROM b),
c AS (SELECT site_id, measure, date_trunc('month', ts)::DATE AS month, count(*) AS present FROM r GROUP BY ALL),
e AS (SELECT m.*,
        least(greatest(ceil((epoch_us((m.month + INTERVAL 1 MONTH)::TIMESTAMP) - epoch_us(t0)) / 900000000.0), 0), expected)
        - least(greatest(ceil((epoch_us(m.month::TIMESTAMP) - epoch_us(t0)) / 900000000.0), 0), expected) AS exp_m
      FROM m)
SELECT e.site_id, e.measure, e.month, e.exp_m::BIGINT AS expected, coalesce(c.present, 0) AS present,
  e.exp_m::BIGINT - coalesce(c.present, 0) AS missing,
  CASE WHEN e.exp_m > 0 THEN round_even(100.0 * (e.exp_m - coalesce(c.present, 0)) / e.exp_m, 2) END AS pct_missing
FROM e LEFT JOIN c USING (site_id, measure, month)
