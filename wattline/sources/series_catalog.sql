-- Catalog series: each site and files entry with a non-null file id.
WITH cat AS (
  SELECT site_id, measure, file_id, site_order FROM (
    SELECT site_id, site_order, unnest(map_keys(files)) AS measure, unnest(map_values(files)) AS file_id FROM meter_sites)
  WHERE file_id IS NOT NULL)
SELECT site_id, measure, file_id, site_order FROM cat
