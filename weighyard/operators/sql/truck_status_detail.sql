-- Lookback shipments with at least one status flag, and the flags (DuckDB dialect).
SELECT * FROM (
  SELECT shipment_no, plant, material, customer, truck_number, planning_ts, weighin_ts, weighout_ts,
         weighin_ts IS NULL AS waiting,
         COALESCE(CAST(weighin_ts AS DATE) = DATE '2024-03-15', FALSE) AS inside,
         COALESCE(CAST(weighout_ts AS DATE) = DATE '2024-03-15', FALSE) AS departed
  FROM shipment_snapshot
  WHERE CAST(planning_ts AS DATE) >= DATE '2024-03-15' - INTERVAL 8 DAY
) WHERE waiting OR inside OR departed
