-- Months where production (2018..2023) and location irradiance both exist.
WITH r AS (
  SELECT site_id, measure, ts, arg_min(kwh, reading_id) AS kwh, min(reading_id) AS reading_id
  FROM meter_readings
  WHERE kwh IS NOT NULL AND NOT isnan(kwh)
  GROUP BY site_id, measure, ts),
il AS (SELECT file_name, line_no, line, trim(line, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS s FROM irradiance_lines),
hdr AS (
  SELECT file_name, min(line_no) AS header_no, arg_min(line, line_no) AS header
  FROM il WHERE starts_with(s, 'time,') GROUP BY ALL),
hpos AS (
  SELECT file_name, header_no,
    list_filter(list_transform(string_split(header, ','), lambda x, i: CASE WHEN starts_with(trim(x, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), 'G(') THEN i END),
                lambda p: p IS NOT NULL)[1] AS pos
  FROM hdr),
rirr AS (
  SELECT split_part(il.file_name, '/', 1) AS location_id, il.file_name, il.line_no,
    trim(string_split(il.line, ',')[1], chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS time_raw, string_split(il.line, ',')[h.pos] AS value_raw
  FROM il JOIN hpos h ON h.file_name = il.file_name AND h.pos IS NOT NULL AND il.line_no > h.header_no
  WHERE regexp_matches(il.s, '^\d{8}:\d{4},')),
pirr AS (
  SELECT *, trim(value_raw, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS vs FROM rirr),
hourly AS (
  SELECT location_id, file_name, line_no,
    CASE WHEN regexp_full_match(time_raw, '\d{8}:\d{4}') AND substr(time_raw, 1, 4) <> '0000'
              AND TRY_CAST(substr(time_raw, 10, 2) AS INT) <= 23 AND TRY_CAST(substr(time_raw, 12, 2) AS INT) <= 59
         THEN try_strptime(substr(time_raw, 1, 8), '%Y%m%d')
              + to_minutes(TRY_CAST(substr(time_raw, 10, 2) AS INT) * 60 + TRY_CAST(substr(time_raw, 12, 2) AS INT)) END AS ts,
    CASE WHEN regexp_full_match(vs, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(vs AS DOUBLE))
         THEN greatest(TRY_CAST(vs AS DOUBLE), 0.0) END AS irr_wm2
  FROM pirr),
ch AS (SELECT location_id, file_name, line_no, ts, irr_wm2, irr_wm2 / 1000 AS kwh_m2 FROM hourly WHERE ts IS NOT NULL),
mi_s AS (SELECT location_id, date_trunc('month', ts)::DATE AS month, sum(kwh_m2) AS kwh_m2 FROM ch GROUP BY ALL),
mi_b AS (SELECT location_id, min(month) AS m0, max(month) AS m1 FROM mi_s GROUP BY ALL),
mirr AS (
  SELECT g.location_id, g.month, coalesce(s.kwh_m2, 0) AS kwh_m2
  FROM (SELECT location_id, unnest(generate_series(m0, m1, INTERVAL 1 MONTH))::DATE AS month FROM mi_b) g
  LEFT JOIN mi_s s USING (location_id, month)),
ai_s AS (SELECT location_id, year(ts)::INT AS year, sum(kwh_m2) AS kwh_m2 FROM ch GROUP BY ALL),
ai_b AS (SELECT location_id, min(year) AS y0, max(year) AS y1 FROM ai_s GROUP BY ALL),
airr AS (
  SELECT g.location_id, g.year, coalesce(s.kwh_m2, 0) AS kwh_m2
  FROM (SELECT location_id, unnest(range(y0, y1 + 1))::INT AS year FROM ai_b) g
  LEFT JOIN ai_s s USING (location_id, year)),
nm AS (SELECT site_id, measure, date_trunc('month', ts)::DATE AS month, sum(kwh) AS kwh FROM r
      WHERE ts >= TIMESTAMP '2018-01-01' AND ts < TIMESTAMP '2024-01-01' GROUP BY ALL),
nb AS (SELECT site_id, measure, min(month) AS m0, max(month) AS m1 FROM nm GROUP BY ALL),
nullable AS (
  SELECT g.site_id, g.measure, g.month, nm.kwh / 1000 AS mwh
  FROM (SELECT site_id, measure, unnest(generate_series(m0, m1, INTERVAL 1 MONTH))::DATE AS month FROM nb) g
  LEFT JOIN nm USING (site_id, measure, month)),
aligned AS (
  SELECT n.site_id, s.location_id, n.month, n.mwh, i.kwh_m2
  FROM nullable n JOIN meter_sites s ON s.site_id = n.site_id AND s.location_id IS NOT NULL
  JOIN mirr i ON i.location_id = s.location_id AND i.month = n.month
  WHERE n.measure = 'production' AND n.mwh IS NOT NULL),
ps AS (
  SELECT DISTINCT r.site_id, s.location_id FROM r JOIN meter_sites s USING (site_id)
  WHERE r.measure = 'production' AND s.location_id IS NOT NULL),
fitp AS (
  SELECT site_id, count(*) AS n, regr_slope(mwh, kwh_m2) AS sl, regr_intercept(mwh, kwh_m2) AS ic,
    corr(mwh, kwh_m2) AS rho, max(kwh_m2) > min(kwh_m2) AS xv, max(mwh) > min(mwh) AS yv,
    min(kwh_m2) AS x_min, max(kwh_m2) AS x_max
  FROM aligned GROUP BY site_id),
excl AS (SELECT site_id, count(*) FILTER (WHERE mwh IS NULL) AS months_excluded FROM nullable WHERE measure = 'production' GROUP BY site_id),
fits AS (
  SELECT ps.site_id, ps.location_id, coalesce(f.n, 0) AS n,
    CASE WHEN f.n > 2 AND f.xv THEN f.sl END AS slope,
    CASE WHEN f.n > 2 AND f.xv THEN f.ic END AS intercept,
    CASE WHEN f.n > 2 AND f.xv AND f.yv THEN f.rho * f.rho END AS r2,
    coalesce(e.months_excluded, 0) AS months_excluded, f.x_min, f.x_max
  FROM ps LEFT JOIN fitp f USING (site_id) LEFT JOIN excl e USING (site_id))
SELECT site_id, location_id, month, mwh, kwh_m2 FROM aligned
