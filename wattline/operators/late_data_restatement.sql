-- Monthly totals that change between data received by 2026-06-20 00:00 UTC and all data.
WITH rb AS (SELECT site_id, measure, ts, arg_min(kwh, reading_id) AS kwh FROM meter_readings
         WHERE kwh IS NOT NULL AND NOT isnan(kwh) AND received_at <= TIMESTAMPTZ '2026-06-20 00:00:00+00' GROUP BY ALL),
ra AS (SELECT site_id, measure, ts, arg_min(kwh, reading_id) AS kwh FROM meter_readings
         WHERE kwh IS NOT NULL AND NOT isnan(kwh) GROUP BY ALL),
sb AS (SELECT site_id, measure, date_trunc('month', ts)::DATE AS month, sum(kwh) AS kwh FROM rb GROUP BY ALL),
sa AS (SELECT site_id, measure, date_trunc('month', ts)::DATE AS month, sum(kwh) AS kwh FROM ra GROUP BY ALL),
mb AS (SELECT g.site_id, g.measure, g.month, coalesce(m.kwh / 1000, 0) AS mwh
  FROM (SELECT site_id, measure, unnest(generate_series(m0, m1, INTERVAL 1 MONTH))::DATE AS month
        FROM (SELECT site_id, measure, min(month) AS m0, max(month) AS m1 FROM sb GROUP BY ALL)) g
  LEFT JOIN sb m USING (site_id, measure, month)),
ma AS (SELECT g.site_id, g.measure, g.month, coalesce(m.kwh / 1000, 0) AS mwh
  FROM (SELECT site_id, measure, unnest(generate_series(m0, m1, INTERVAL 1 MONTH))::DATE AS month
        FROM (SELECT site_id, measure, min(month) AS m0, max(month) AS m1 FROM sa GROUP BY ALL)) g
  LEFT JOIN sa m USING (site_id, measure, month))
SELECT coalesce(b.site_id, a.site_id) AS site_id, coalesce(b.measure, a.measure) AS measure, coalesce(b.month, a.month) AS month,
  b.mwh AS mwh_before, a.mwh AS mwh_after
FROM mb b FULL JOIN ma a USING (site_id, measure, month)
WHERE b.mwh IS NULL OR a.mwh IS NULL OR abs(b.mwh - a.mwh) > 1e-9
