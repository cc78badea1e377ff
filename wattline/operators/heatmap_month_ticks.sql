-- Day of year of each month start in every series' heatmap year (as of 2026-07-01).
WITH r AS (
  SELECT site_id, measure, ts, arg_min(kwh, reading_id) AS kwh
  FROM meter_readings
  WHERE kwh IS NOT NULL AND NOT isnan(kwh)
  GROUP BY site_id, measure, ts),
hy AS (
  SELECT site_id, measure, coalesce(max(CASE WHEN kwh > 0 AND year < 2026 THEN year END),
                                    max(CASE WHEN kwh > 0 THEN year END), max(year))::INT AS year
  FROM (SELECT site_id, measure, year(ts) AS year, sum(kwh) AS kwh FROM r GROUP BY ALL) GROUP BY ALL)
SELECT site_id, measure, year, m::INT AS month, dayofyear(make_date(year, m::INT, 1))::INT AS day_of_year
FROM hy CROSS JOIN range(1, 13) t(m)
