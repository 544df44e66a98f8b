-- Shipments not yet weighed in, however old, per plant, material and planned day (DuckDB dialect).
SELECT plant, material, CAST(planning_ts AS DATE) AS planning_date, COUNT(*) AS trucks,
       CAST(COALESCE(SUM(planned_qty), 0) AS DECIMAL(28,3)) AS qty
FROM shipment_snapshot
WHERE weighin_ts IS NULL AND plant IS NOT NULL AND material IS NOT NULL
GROUP BY ALL
