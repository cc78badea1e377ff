-- Sites with a production file: start month and days online at 2026-07-01.
WITH s AS (SELECT * FROM meter_sites WHERE files['production'] IS NOT NULL)
SELECT site_id, site_name, site_order, online_since AS start_date, datediff('day', online_since, DATE '2026-07-01')::INT AS days_online FROM s
