-- Customer table of the reported plants (DuckDB dialect): bagged and bulk sums per customer and
-- material, paired per plant and customer by a full outer join.
WITH d AS (
  SELECT s.* FROM shipment_snapshot s JOIN plants p ON s.plant = p.plant AND p.reported
  WHERE CAST(planning_ts AS DATE) >= DATE '2024-03-15' - INTERVAL 8 DAY
    AND CAST(weighout_ts AS DATE) = DATE '2024-03-15'
), bagged AS (
  SELECT plant, customer, material AS bagged_material, COALESCE(SUM(planned_qty), 0) AS qty_bagged
  FROM d WHERE division = '01' AND customer IS NOT NULL AND material IS NOT NULL GROUP BY ALL
), bulk AS (
  SELECT plant, customer, material AS bulk_material, CAST(COALESCE(SUM(net_weight), 0) AS DECIMAL(28,3)) AS qty_bulk
  FROM d WHERE division = '02' AND customer IS NOT NULL AND material IS NOT NULL GROUP BY ALL
)
SELECT COALESCE(b.plant, k.plant) AS plant, COALESCE(b.customer, k.customer) AS customer, b.bagged_material,
       CAST(COALESCE(b.qty_bagged, 0) AS BIGINT) AS qty_bagged, k.bulk_material, k.qty_bulk
FROM bagged b FULL JOIN bulk k ON b.plant = k.plant AND b.customer = k.customer
