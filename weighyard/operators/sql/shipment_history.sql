-- Every state in which a shipment was known: at each landing the best row landed by then (DuckDB dialect).
WITH landings AS (SELECT DISTINCT shipment_no, landed_at AS known_from FROM ranked_records WHERE landed_at IS NOT NULL),
current_rows AS (
  SELECT r.*, known_from FROM landings l JOIN ranked_records r ON r.shipment_no = l.shipment_no AND r.landed_at <= known_from
  QUALIFY row_number() OVER (PARTITION BY l.shipment_no, known_from ORDER BY version_rank) = 1),
states AS (
  SELECT *, row(fetch_id, plant, division, customer_no, customer, material_no, material, truck_number, packer, planned_qty,
                weighin_weight, weighout_weight, net_weight, planning_ts, weighin_ts, weighout_ts, created_at, modified_at) AS state
  FROM current_rows),
periods AS (
  SELECT * FROM states QUALIFY lag(state) OVER (PARTITION BY shipment_no ORDER BY known_from) IS DISTINCT FROM state)
SELECT shipment_no, fetch_id, plant, division, customer_no, customer, material_no, material, truck_number, packer,
       planned_qty, weighin_weight, weighout_weight, net_weight, planning_ts, weighin_ts, weighout_ts, created_at, modified_at,
       known_from, lead(known_from) OVER (PARTITION BY shipment_no ORDER BY known_from) AS known_until
FROM periods
