-- Hour x day heatmap of mean quarter-hour kWh in each series' heatmap year.
WITH r AS (
  SELECT site_id, measure, ts, arg_min(kwh, reading_id) AS kwh, min(reading_id) AS reading_id
  FROM meter_readings
  WHERE kwh IS NOT NULL AND NOT isnan(kwh)
  GROUP BY site_id, measure, ts
),
hy AS (
  SELECT site_id, measure, coalesce(max(CASE WHEN kwh > 0 AND year < 2026 THEN year END),
                                    max(CASE WHEN kwh > 0 THEN year END), max(year))::INT AS year
  FROM (SELECT site_id, measure, year(ts) AS year, sum(kwh) AS kwh FROM r GROUP BY ALL) GROUP BY ALL),
cells AS (
  SELECT r.site_id, r.measure, hy.year, dayofyear(r.ts)::INT AS day_of_year, hour(r.ts)::INT AS hour, avg(r.kwh) AS kwh
  FROM r JOIN hy ON r.site_id = hy.site_id AND r.measure = hy.measure AND year(r.ts) = hy.year
  GROUP BY ALL),
days AS (SELECT DISTINCT site_id, measure, year, day_of_year FROM cells),
hm AS (
  SELECT d.site_id, d.measure, d.year, d.day_of_year, h::INT AS hour, c.kwh
  FROM days d CROSS JOIN range(0, 24) t(h)
  LEFT JOIN cells c ON c.site_id = d.site_id AND c.measure = d.measure AND c.day_of_year = d.day_of_year AND c.hour = h)
SELECT * FROM hm
