-- Monthly energy of series present both in export files and in the feed.
WITH cat AS (
  SELECT site_id, measure, file_id, site_order FROM (
    SELECT site_id, site_order, unnest(map_keys(files)) AS measure, unnest(map_values(files)) AS file_id FROM meter_sites)
  WHERE file_id IS NOT NULL),
names AS (SELECT DISTINCT file_name FROM meter_export_lines),
fm AS (SELECT c.site_id, c.measure, c.file_id, n.file_name FROM cat c JOIN names n ON contains(n.file_name, c.file_id)),
pick AS (
  SELECT site_id, measure, min(file_name) AS file_name, count(*) AS candidates
  FROM fm WHERE ends_with(lower(file_name), '.csv') GROUP BY ALL),
resolved AS (
  SELECT c.site_id, c.measure, c.file_id, p.file_name, p.file_name IS NOT NULL AS found,
    coalesce(p.candidates, 0) AS candidates
  FROM cat c LEFT JOIN pick p USING (site_id, measure)),
body AS (
  SELECT file_name, line_no, line,
    CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM meter_export_lines WHERE line_no > 1),
raw AS (
  SELECT p.site_id, p.measure, b.file_name, b.line_no, b.line,
    string_split(b.text, ';')[4] AS date_raw, string_split(b.text, ';')[5] AS time_raw,
    string_split(b.text, ';')[10] AS value_raw
  FROM body b JOIN resolved p ON p.found AND p.file_name = b.file_name
  WHERE b.text <> ''),
st AS (
  SELECT *, trim(date_raw, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS d, trim(time_raw, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS t,
    replace(trim(value_raw, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), ',', '.') AS v
  FROM raw),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(d, '\d{2}\.\d{2}\.\d{4}') AND substr(d, 7, 4) <> '0000'
              AND regexp_full_match(t, '([01]?\d|2[0-3]):[0-5]\d:[0-5]\d')
         THEN try_strptime(d, '%d.%m.%Y') + to_seconds(split_part(t, ':', 1)::INT * 3600
              + split_part(t, ':', 2)::INT * 60 + split_part(t, ':', 3)::INT) END AS ts,
    CASE WHEN regexp_full_match(v, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
              AND isfinite(TRY_CAST(v AS DOUBLE)) THEN TRY_CAST(v AS DOUBLE) END AS kwh
  FROM st),
clean AS (SELECT site_id, measure, file_name, line_no, ts, kwh FROM parsed WHERE ts IS NOT NULL AND kwh IS NOT NULL),
dedup AS (SELECT site_id, measure, ts, arg_min(kwh, line_no) AS kwh FROM clean GROUP BY ALL),
r AS (
  SELECT site_id, measure, ts, arg_min(kwh, reading_id) AS kwh, min(reading_id) AS reading_id
  FROM meter_readings
  WHERE kwh IS NOT NULL AND NOT isnan(kwh)
  GROUP BY site_id, measure, ts),
fmon AS (SELECT site_id, measure, date_trunc('month', ts)::DATE AS month, sum(kwh) AS k, count(*) AS n FROM dedup GROUP BY ALL),
rmon AS (SELECT site_id, measure, date_trunc('month', ts)::DATE AS month, sum(kwh) AS k, count(*) AS n FROM r GROUP BY ALL),
both_s AS (SELECT DISTINCT site_id, measure FROM dedup INTERSECT SELECT DISTINCT site_id, measure FROM r)
SELECT coalesce(f.site_id, m.site_id) AS site_id, coalesce(f.measure, m.measure) AS measure, coalesce(f.month, m.month) AS month,
  f.k / 1000 AS file_mwh, m.k / 1000 AS feed_mwh, coalesce(f.n, 0) AS file_rows, coalesce(m.n, 0) AS feed_rows,
  f.k / 1000 - m.k / 1000 AS diff_mwh
FROM fmon f FULL JOIN rmon m USING (site_id, measure, month)
WHERE (coalesce(f.site_id, m.site_id), coalesce(f.measure, m.measure)) IN (SELECT (site_id, measure) FROM both_s)
