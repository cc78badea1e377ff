-- Monthly MWh per series over its span, empty months 0.
WITH r AS (
  SELECT site_id, measure, ts, arg_min(kwh, reading_id) AS kwh, min(reading_id) AS reading_id
  FROM meter_readings
  WHERE kwh IS NOT NULL AND NOT isnan(kwh)
  GROUP BY site_id, measure, ts
),
m AS (SELECT site_id, measure, date_trunc('month', ts)::DATE AS month, sum(kwh) AS kwh FROM r GROUP BY ALL),
b AS (SELECT site_id, measure, min(month) AS m0, max(month) AS m1 FROM m GROUP BY ALL),
s AS (SELECT site_id, measure, unnest(generate_series(m0, m1, INTERVAL 1 MONTH))::DATE AS month FROM b)
SELECT s.site_id, s.measure, s.month, coalesce(m.kwh / 1000, 0) AS mwh
FROM s LEFT JOIN m USING (site_id, measure, month)
