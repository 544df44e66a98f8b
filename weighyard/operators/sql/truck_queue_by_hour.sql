-- Trucks planned by a full hour and not weighed in by then, within the lookback (DuckDB dialect).
SELECT s.plant, h.hour, COUNT(*) AS trucks
FROM shipment_snapshot s
JOIN (SELECT unnest(generate_series(TIMESTAMP '2023-12-01 00:00:00', TIMESTAMP '2024-03-15 14:30:00', INTERVAL 1 HOUR)) AS hour) h
  ON s.planning_ts <= h.hour AND (s.weighin_ts IS NULL OR s.weighin_ts > h.hour)
 AND CAST(s.planning_ts AS DATE) >= CAST(h.hour AS DATE) - 8
WHERE s.plant IS NOT NULL
GROUP BY s.plant, h.hour
