-- The current version of each shipment (DuckDB dialect).
SELECT shipment_no, fetch_id, plant, division, customer_no, customer, material_no, material, truck_number, packer,
       planned_qty, weighin_weight, weighout_weight, net_weight, planning_ts, weighin_ts, weighout_ts, created_at, modified_at
FROM ranked_records WHERE version_rank = 1
