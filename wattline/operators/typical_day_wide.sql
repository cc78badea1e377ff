-- Seasonal typical day, one kW column per season.
WITH r AS (
  SELECT site_id, measure, ts, arg_min(kwh, reading_id) AS kwh, min(reading_id) AS reading_id
  FROM meter_readings
  WHERE kwh IS NOT NULL AND NOT isnan(kwh)
  GROUP BY site_id, measure, ts
),
c AS (SELECT site_id, measure, month(ts) AS mo, (hour(ts) * 4 + minute(ts) // 15)::INT AS slot, kwh FROM r),
a AS (
  SELECT site_id, measure, slot,
    avg(CASE WHEN mo IN (12, 1, 2) THEN kwh END) AS h, avg(CASE WHEN mo IN (3, 4, 5) THEN kwh END) AS p,
    avg(CASE WHEN mo IN (6, 7, 8) THEN kwh END) AS e, avg(CASE WHEN mo IN (9, 10, 11) THEN kwh END) AS au
  FROM c GROUP BY ALL),
k AS (SELECT DISTINCT site_id, measure FROM r),
g AS (SELECT k.site_id, k.measure, sl::INT AS slot FROM k, range(0, 96) t(sl))
SELECT g.site_id, g.measure, g.slot, coalesce(a.h * 4, 0) AS kw_hiver, coalesce(a.p * 4, 0) AS kw_printemps,
  coalesce(a.e * 4, 0) AS kw_ete, coalesce(a.au * 4, 0) AS kw_automne
FROM g LEFT JOIN a USING (site_id, measure, slot)
