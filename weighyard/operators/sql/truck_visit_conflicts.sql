-- Visits that overlap another visit of the same truck, found by comparing all pairs (DuckDB dialect).
WITH visits AS (
  SELECT shipment_no, truck_number, plant, weighin_ts, weighout_ts
  FROM shipment_snapshot WHERE truck_number <> '' AND weighin_ts < weighout_ts
)
SELECT a.shipment_no, a.truck_number, a.plant, a.weighin_ts, a.weighout_ts, COUNT(*) AS conflicts
FROM visits a JOIN visits b ON a.truck_number = b.truck_number AND a.shipment_no <> b.shipment_no
  AND a.weighin_ts < b.weighout_ts AND b.weighin_ts < a.weighout_ts
GROUP BY ALL
