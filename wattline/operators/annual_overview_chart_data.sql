-- Chart rows: energy, flags, stack bounds, fleet total and irradiance.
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
  FROM span s JOIN yrs y USING (measure) LEFT JOIN ys ON ys.site_id = s.site_id AND ys.measure = s.measure AND ys.year = y.year),
b AS (SELECT site_id, measure, min(ts) AS t0, max(ts) AS t1 FROM r GROUP BY ALL),
f AS (
  SELECT r.site_id, r.measure, b.t0, (epoch_us(r.ts) - epoch_us(b.t0)) // 900000000 AS idx,
    (epoch_us(b.t1) - epoch_us(b.t0)) // 900000000 + 1 AS expected
  FROM r JOIN b USING (site_id, measure)
  WHERE (epoch_us(r.ts) - epoch_us(b.t0)) % 900000000 = 0),
runs AS (
  SELECT site_id, measure, t0, idx + 1 AS i0,
    coalesce(lead(idx) OVER (PARTITION BY site_id, measure ORDER BY idx), expected) - 1 AS i1
  FROM f),
gaps AS (
  SELECT site_id, measure, (t0 + to_minutes((i0 * 15)::BIGINT))::DATE AS gap_start,
    (t0 + to_minutes((i1 * 15)::BIGINT))::DATE AS gap_end, i1 - i0 + 1 AS slots
  FROM runs WHERE i1 - i0 + 1 >= 192),
gy AS (SELECT DISTINCT site_id, measure, unnest(range(year(gap_start), year(gap_end) + 1))::INT AS year FROM gaps),
flags AS (
  SELECT o.measure, o.site_id, o.year, o.mwh, o.mwh > 0 AND gy.year IS NOT NULL AS has_gap,
    o.mwh > 0 AND o.year = 2026 AS is_partial
  FROM overview o LEFT JOIN gy ON gy.site_id = o.site_id AND gy.measure = o.measure AND gy.year = o.year),
stack AS (
  SELECT o.*, coalesce(sum(o.mwh) OVER (PARTITION BY o.measure, o.year ORDER BY s.site_order NULLS LAST, o.site_id
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS stack_low
  FROM overview o LEFT JOIN meter_sites s USING (site_id)),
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
  LEFT JOIN ai_s s USING (location_id, year))
SELECT f.measure, f.site_id, f.year, f.mwh, f.has_gap, f.is_partial, s.stack_low, s.stack_low + s.mwh AS stack_high,
  sum(f.mwh) OVER (PARTITION BY f.measure, f.year) AS fleet_mwh,
  CASE WHEN f.measure = 'production' THEN a.kwh_m2 END AS irr_kwh_m2
FROM flags f JOIN stack s USING (measure, site_id, year)
LEFT JOIN meter_sites ms ON ms.site_id = f.site_id
LEFT JOIN airr a ON a.location_id = ms.location_id AND a.year = f.year
