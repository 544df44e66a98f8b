-- Departed quantities per day, plant, customer, division and material (DuckDB dialect).
SELECT CAST(weighout_ts AS DATE) AS day, plant, customer, division, material, COUNT(*) AS trucks,
       CAST(COALESCE(SUM(CASE WHEN division = '01' THEN planned_qty ELSE net_weight END), 0) AS DECIMAL(28,3)) AS qty
FROM shipment_snapshot
WHERE weighout_ts IS NOT NULL AND division IN ('01', '02')
  AND plant IS NOT NULL AND customer IS NOT NULL AND material IS NOT NULL
GROUP BY ALL
