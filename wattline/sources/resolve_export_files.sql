-- Per catalog series, the smallest landed .csv name containing its file id.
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
  FROM cat c LEFT JOIN pick p USING (site_id, measure))
SELECT site_id, measure, file_id, file_name, found, candidates FROM resolved
