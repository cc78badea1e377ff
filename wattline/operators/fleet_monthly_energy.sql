-- Fleet MWh per measure and month, series spanning it and series with data.
WITH r AS (
  SELECT site_id, measure, ts, arg_min(kwh, reading_id) AS kwh, min(reading_id) AS reading_id
  FROM meter_readings
  WHERE kwh IS NOT NULL AND NOT isnan(kwh)
  GROUP BY site_id, measure, ts),
ms AS (SELECT site_id, measure, date_trunc('month', ts)::DATE AS month, sum(kwh) AS kwh FROM r GROUP BY ALL),
ys AS (SELECT site_id, measure, year(month)::INT AS year, sum(kwh) AS kwh FROM ms GROUP BY ALL),
mb AS (SELECT site_id, measure, min(month) AS m0, max(month) AS m1 FROM ms GROUP BY ALL),
g AS (SELECT site_id, measure, unnest(generate_series(m0, m1, INTERVAL 1 MONTH))::DATE AS month FROM mb)
SELECT g.measure, g.month, coalesce(sum(ms.kwh) / 1000, 0) AS mwh, count(*) AS series, count(ms.kwh) AS with_data
FROM g LEFT JOIN ms USING (site_id, measure, month) GROUP BY g.measure, g.month
