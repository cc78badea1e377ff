-- Monthly MWh as year x month per series; NULL outside the span; last year flagged.
WITH r AS (
  SELECT site_id, measure, ts, arg_min(kwh, reading_id) AS kwh, min(reading_id) AS reading_id
  FROM meter_readings
  WHERE kwh IS NOT NULL AND NOT isnan(kwh)
  GROUP BY site_id, measure, ts
),
m AS (SELECT site_id, measure, date_trunc('month', ts)::DATE AS month, sum(kwh) AS kwh FROM r GROUP BY ALL),
b AS (SELECT site_id, measure, min(month) AS m0, max(month) AS m1 FROM m GROUP BY ALL),
me AS (
  SELECT s.site_id, s.measure, s.month, coalesce(m.kwh / 1000, 0) AS mwh
  FROM (SELECT site_id, measure, unnest(generate_series(m0, m1, INTERVAL 1 MONTH))::DATE AS month FROM b) s
  LEFT JOIN m USING (site_id, measure, month)),
yb AS (SELECT site_id, measure, year(m0)::INT AS y0, year(m1)::INT AS y1 FROM b),
g AS (SELECT site_id, measure, y1, unnest(range(y0, y1 + 1))::INT AS year FROM yb),
gm AS (SELECT g.*, mo::INT AS month_of_year FROM g, range(1, 13) t(mo))
SELECT gm.site_id, gm.measure, gm.year, gm.month_of_year, me.mwh, gm.year = gm.y1 AS is_latest
FROM gm LEFT JOIN me ON me.site_id = gm.site_id AND me.measure = gm.measure
  AND year(me.month) = gm.year AND month(me.month) = gm.month_of_year
