-- MWh per measure, site and year over the union of the measure's years.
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
  FROM span s JOIN yrs y USING (measure) LEFT JOIN ys ON ys.site_id = s.site_id AND ys.measure = s.measure AND ys.year = y.year)
SELECT * FROM overview
