-- Landed shipment records typed by the ingest rules (DuckDB dialect), one row per record,
-- followed by the delivered text fields.
SELECT
  tedlr_shipment_no AS shipment_no,
  CAST(fetch_id AS BIGINT) AS fetch_id,
  tedlr_plant AS plant,
  tedlr_division AS division,
  tedlr_customer_no AS customer_no,
  tedlr_customer_name AS customer,
  tedlr_material_no AS material_no,
  tedlr_material_description AS material,
  tedlr_truck_number AS truck_number,
  tedlr_packerid AS packer,
  CASE WHEN regexp_full_match(trim(tedlr_planned_qty), '-?[0-9]+(\.[0-9]{1,3})?') THEN TRY_CAST(trim(tedlr_planned_qty) AS DECIMAL(18,3)) END AS planned_qty,
  CASE WHEN regexp_full_match(trim(tedlr_weighin), '-?[0-9]+(\.[0-9]{1,3})?') THEN TRY_CAST(trim(tedlr_weighin) AS DECIMAL(18,3)) END AS weighin_weight,
  CASE WHEN regexp_full_match(trim(tedlr_weighout), '-?[0-9]+(\.[0-9]{1,3})?') THEN TRY_CAST(trim(tedlr_weighout) AS DECIMAL(18,3)) END AS weighout_weight,
  CASE WHEN regexp_full_match(trim(tedlr_net_weight), '-?[0-9]+(\.[0-9]{1,3})?') THEN TRY_CAST(trim(tedlr_net_weight) AS DECIMAL(18,3)) END AS net_weight,
  CASE WHEN tedlr_planning_date = '' AND tedlr_planning_time = '' THEN NULL
       WHEN regexp_full_match(tedlr_planning_date || tedlr_planning_time, '[0-9]{14}')
       THEN try_strptime(tedlr_planning_date || tedlr_planning_time, '%Y%m%d%H%M%S') END AS planning_ts,
  CASE WHEN tedlr_weighin_date = '' AND tedlr_weighin_time = '' THEN NULL
       WHEN regexp_full_match(tedlr_weighin_date || tedlr_weighin_time, '[0-9]{14}')
       THEN try_strptime(tedlr_weighin_date || tedlr_weighin_time, '%Y%m%d%H%M%S') END AS weighin_ts,
  CASE WHEN tedlr_weighout_date = '' AND tedlr_weighout_time = '' THEN NULL
       WHEN regexp_full_match(tedlr_weighout_date || tedlr_weighout_time, '[0-9]{14}')
       THEN try_strptime(tedlr_weighout_date || tedlr_weighout_time, '%Y%m%d%H%M%S') END AS weighout_ts,
  CASE WHEN regexp_full_match(createdon, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(createdon AS TIMESTAMP) END AS created_at,
  CASE WHEN regexp_full_match(modifiedon, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(modifiedon AS TIMESTAMP) END AS modified_at,
  shipment_records.* EXCLUDE (fetch_id)
FROM shipment_records
