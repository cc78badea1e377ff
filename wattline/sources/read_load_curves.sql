-- Raw date, time and value fields of every line of the resolved export files.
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
  WHERE b.text <> '')
SELECT site_id, measure, file_name, line_no, date_raw, time_raw, value_raw FROM raw
