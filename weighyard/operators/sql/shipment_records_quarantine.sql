-- Landed records with a malformed stamp or quantity, as delivered, with the names of the malformed
-- feed fields, stamps first (DuckDB dialect). A stamp is malformed when it is present (no part NULL,
-- not both parts empty) but does not parse; a quantity when it is present, not blank, and does not parse.
WITH checked AS (
  SELECT t.tedlr_shipment_no, t.tedlr_plant, t.tedlr_division, t.tedlr_distribution_channel, t.tedlr_customer_no, t.tedlr_customer_name, t.tedlr_material_no, t.tedlr_material_description, t.tedlr_truck_number, t.tedlr_driver_code, t.tedlr_driver_name, t.tedlr_packerid, t.tedlr_dispatcher, t.tedlr_planned_qty, t.tedlr_weighin, t.tedlr_weighout, t.tedlr_net_weight, t.tedlr_planning_date, t.tedlr_planning_time, t.tedlr_weighin_date, t.tedlr_weighin_time, t.tedlr_weighout_date, t.tedlr_weighout_time, t.createdon, t.tedlr_name, t.modifiedon, t.fetch_id,
    list_filter([
      CASE WHEN t.tedlr_planning_date IS NOT NULL AND t.tedlr_planning_time IS NOT NULL
                AND NOT (t.tedlr_planning_date = '' AND t.tedlr_planning_time = '') AND t.planning_ts IS NULL
           THEN 'tedlr_planning_date' END,
      CASE WHEN t.tedlr_planning_date IS NOT NULL AND t.tedlr_planning_time IS NOT NULL
                AND NOT (t.tedlr_planning_date = '' AND t.tedlr_planning_time = '') AND t.planning_ts IS NULL
           THEN 'tedlr_planning_time' END,
      CASE WHEN t.tedlr_weighin_date IS NOT NULL AND t.tedlr_weighin_time IS NOT NULL
                AND NOT (t.tedlr_weighin_date = '' AND t.tedlr_weighin_time = '') AND t.weighin_ts IS NULL
           THEN 'tedlr_weighin_date' END,
      CASE WHEN t.tedlr_weighin_date IS NOT NULL AND t.tedlr_weighin_time IS NOT NULL
                AND NOT (t.tedlr_weighin_date = '' AND t.tedlr_weighin_time = '') AND t.weighin_ts IS NULL
           THEN 'tedlr_weighin_time' END,
      CASE WHEN t.tedlr_weighout_date IS NOT NULL AND t.tedlr_weighout_time IS NOT NULL
                AND NOT (t.tedlr_weighout_date = '' AND t.tedlr_weighout_time = '') AND t.weighout_ts IS NULL
           THEN 'tedlr_weighout_date' END,
      CASE WHEN t.tedlr_weighout_date IS NOT NULL AND t.tedlr_weighout_time IS NOT NULL
                AND NOT (t.tedlr_weighout_date = '' AND t.tedlr_weighout_time = '') AND t.weighout_ts IS NULL
           THEN 'tedlr_weighout_time' END,
      CASE WHEN trim(t.tedlr_planned_qty) <> '' AND t.planned_qty IS NULL THEN 'tedlr_planned_qty' END,
      CASE WHEN trim(t.tedlr_weighin) <> '' AND t.weighin_weight IS NULL THEN 'tedlr_weighin' END,
      CASE WHEN trim(t.tedlr_weighout) <> '' AND t.weighout_weight IS NULL THEN 'tedlr_weighout' END,
      CASE WHEN trim(t.tedlr_net_weight) <> '' AND t.net_weight IS NULL THEN 'tedlr_net_weight' END
    ], lambda x: x IS NOT NULL) AS malformed_fields
  FROM typed_records t
)
SELECT * FROM checked WHERE len(malformed_fields) > 0
