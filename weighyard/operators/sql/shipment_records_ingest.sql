-- Every landed shipment record typed by the ingest rules (DuckDB dialect): one row per landed row.
SELECT shipment_no, fetch_id, plant, division, customer_no, customer, material_no, material, truck_number, packer,
       planned_qty, weighin_weight, weighout_weight, net_weight, planning_ts, weighin_ts, weighout_ts, created_at, modified_at
FROM typed_records
