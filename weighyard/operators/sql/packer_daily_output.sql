-- Departed planned quantity per day, plant and packer over the whole snapshot (DuckDB dialect).
SELECT CAST(weighout_ts AS DATE) AS day, plant, packer, COUNT(*) AS trucks,
       CAST(COALESCE(SUM(planned_qty), 0) AS DECIMAL(28,3)) AS qty
FROM shipment_snapshot
WHERE weighout_ts IS NOT NULL AND plant IS NOT NULL AND packer IS NOT NULL
GROUP BY ALL
