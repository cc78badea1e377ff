-- Seasonal typical day: 4 x mean kWh per season and slot, 0 where none; 384 rows per series.
WITH r AS (
  SELECT site_id, measure, ts, arg_min(kwh, reading_id) AS kwh, min(reading_id) AS reading_id
  FROM meter_readings
  WHERE kwh IS NOT NULL AND NOT isnan(kwh)
  GROUP BY site_id, measure, ts
),
c AS (SELECT site_id, measure, month(ts) AS mo, (hour(ts) * 4 + minute(ts) // 15)::INT AS slot, kwh FROM r),
seasons AS (SELECT * FROM (VALUES ('Hiver', 1), ('Printemps', 2), ('Été', 3), ('Automne', 4)) t(season, season_order)),
a AS (
  SELECT site_id, measure, slot,
    CASE WHEN mo IN (12, 1, 2) THEN 1 WHEN mo IN (3, 4, 5) THEN 2 WHEN mo IN (6, 7, 8) THEN 3 ELSE 4 END AS season_order,
    avg(kwh) AS kwh
  FROM c GROUP BY ALL),
k AS (SELECT DISTINCT site_id, measure FROM r),
g AS (SELECT k.site_id, k.measure, s.season, s.season_order, sl::INT AS slot FROM k, seasons s, range(0, 96) t(sl))
SELECT g.site_id, g.measure, g.season, g.season_order, g.slot, coalesce(a.kwh * 4, 0) AS kw
FROM g LEFT JOIN a USING (site_id, measure, season_order, slot)
