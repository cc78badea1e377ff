-- Issues of the site catalog against landed files, the feed and irradiance exports.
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
r AS (
  SELECT site_id, measure, ts, arg_min(kwh, reading_id) AS kwh, min(reading_id) AS reading_id
  FROM meter_readings
  WHERE kwh IS NOT NULL AND NOT isnan(kwh)
  GROUP BY site_id, measure, ts),
locs AS (SELECT DISTINCT location_id FROM meter_sites s WHERE EXISTS (
    SELECT 1 FROM irradiance_lines i WHERE starts_with(i.file_name, s.location_id || '/')))
SELECT site_id, measure, 'no_file' AS issue FROM resolved WHERE NOT found
UNION ALL
SELECT site_id, measure, 'shared_file_id' FROM resolved WHERE file_id IN (SELECT file_id FROM resolved GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT site_id, NULL, 'no_data' FROM meter_sites s
WHERE NOT list_bool_or(list_transform(map_values(files), lambda x: x IS NOT NULL))
  AND site_id NOT IN (SELECT site_id FROM r)
UNION ALL
SELECT site_id, NULL, 'no_online_since' FROM meter_sites WHERE online_since IS NULL
UNION ALL
SELECT site_id, NULL, 'no_location' FROM meter_sites WHERE location_id IS NULL
UNION ALL
SELECT site_id, NULL, 'unknown_location' FROM meter_sites WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM locs)
