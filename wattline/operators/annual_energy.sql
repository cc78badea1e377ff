-- Annual MWh per series over its span of years, empty years 0.
WITH r AS (
  SELECT site_id, measure, ts, arg_min(kwh, reading_id) AS kwh, min(reading_id) AS reading_id
  FROM meter_readings
  WHERE kwh IS NOT NULL AND NOT isnan(kwh)
  GROUP BY site_id, measure, ts
),
y AS (SELECT site_id, measure, year(ts)::INT AS year, sum(kwh) AS kwh FROM r GROUP BY ALL),
b AS (SELECT site_id, measure, min(year) AS y0, max(year) AS y1 FROM y GROUP BY ALL),
s AS (SELECT site_id, measure, unnest(range(y0, y1 + 1))::INT AS year FROM b)
SELECT s.site_id, s.measure, s.year, coalesce(y.kwh / 1000, 0) AS mwh
FROM s LEFT JOIN y USING (site_id, measure, year)
