-- Trucks that stay, or stayed, longer than four hours (DuckDB dialect).
SELECT shipment_no, plant, truck_number, weighin_ts, weighin_ts + INTERVAL 4 HOUR AS overdue_since, weighout_ts
FROM shipment_snapshot
WHERE coalesce(weighout_ts, TIMESTAMP '2024-03-15 14:30:00') - weighin_ts > INTERVAL 4 HOUR
