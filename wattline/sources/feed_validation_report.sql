-- Per feed series: total, invalid, duplicate, kept and off-grid messages.
WITH v AS (SELECT *, kwh IS NOT NULL AND NOT isnan(kwh) AS ok FROM meter_readings),
pt AS (SELECT site_id, measure, ts, count(*) AS total, count(*) FILTER (WHERE NOT ok) AS invalid,
         count(*) FILTER (WHERE ok) AS valid FROM v GROUP BY ALL)
SELECT site_id, measure, sum(total)::BIGINT AS total, sum(invalid)::BIGINT AS invalid,
  sum(greatest(valid - 1, 0))::BIGINT AS duplicates, count(*) FILTER (WHERE valid > 0) AS kept,
  count(*) FILTER (WHERE valid > 0 AND (epoch_us(ts) % 900000000) <> 0) AS off_grid,
  bool_or(site_id IN (SELECT site_id FROM meter_sites)) AS known_site
FROM pt GROUP BY site_id, measure
