-- Per series and month that gained readings after the cutoff: the new ones, all of the month, and their energy.
WITH winners AS (
    SELECT site_id, measure, ts, arg_min(kwh, reading_id) AS kwh, arg_min(received_at, reading_id) AS received_at
    FROM meter_readings
    WHERE kwh IS NOT NULL AND NOT isnan(kwh)
    GROUP BY site_id, measure, ts
)
SELECT site_id, measure, CAST(date_trunc('month', ts) AS DATE) AS month,
       count(*) FILTER (received_at > TIMESTAMPTZ '2026-06-15 00:00:00+00') AS new_readings,
       count(*) AS readings,
       sum(kwh) / 1000 AS mwh
FROM winners
GROUP BY ALL
HAVING new_readings > 0
