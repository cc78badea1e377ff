-- Every landed file, the catalog series it matches, and whether it is the resolved one.
WITH cat AS (
  SELECT site_id, measure, file_id, site_order FROM (
    SELECT site_id, site_order, unnest(map_keys(files)) AS measure, unnest(map_values(files)) AS file_id FROM meter_sites)
  WHERE file_id IS NOT NULL),
names AS (SELECT file_name, count(*) AS lines FROM meter_export_lines GROUP BY 1),
fm AS (SELECT c.site_id, c.measure, n.file_name FROM cat c JOIN names n ON contains(n.file_name, c.file_id)),
pick AS (SELECT site_id, measure, min(file_name) AS picked FROM fm WHERE ends_with(lower(file_name), '.csv') GROUP BY ALL)
SELECT n.file_name, fm.site_id, fm.measure, n.lines, ends_with(lower(n.file_name), '.csv') AS is_csv,
  coalesce(p.picked = n.file_name, false) AS used
FROM names n LEFT JOIN fm USING (file_name) LEFT JOIN pick p ON p.site_id = fm.site_id AND p.measure = fm.measure
