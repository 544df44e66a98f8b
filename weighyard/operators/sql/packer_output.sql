-- Packer table of the reported plants (DuckDB dialect).
SELECT s.plant, packer, CAST(COALESCE(SUM(planned_qty), 0) AS DECIMAL(28,3)) AS qty
FROM shipment_snapshot s JOIN plants p ON s.plant = p.plant AND p.reported
WHERE CAST(planning_ts AS DATE) >= DATE '2024-03-15' - INTERVAL 8 DAY
  AND CAST(weighout_ts AS DATE) = DATE '2024-03-15' AND packer IS NOT NULL
GROUP BY s.plant, packer
