-- Lookback shipments numbered by planned arrival, ties by shipment number (DuckDB dialect).
SELECT row_number() OVER (ORDER BY planning_ts, shipment_no) AS seq,
       shipment_no, plant, material, customer, planning_ts, weighin_ts, weighout_ts
FROM shipment_snapshot
WHERE CAST(planning_ts AS DATE) >= DATE '2024-03-15' - INTERVAL 8 DAY
