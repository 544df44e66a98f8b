-- Per fetch that landed records: rows, repeats, malformed values and missing keys (DuckDB dialect).
WITH flagged AS (
  SELECT fetch_id,
    ((tedlr_planning_date IS NOT NULL AND tedlr_planning_time IS NOT NULL
      AND NOT (tedlr_planning_date = '' AND tedlr_planning_time = '')
      AND try_strptime(CASE WHEN regexp_full_match(tedlr_planning_date || tedlr_planning_time, '[0-9]{14}')
                            THEN tedlr_planning_date || tedlr_planning_time END, '%Y%m%d%H%M%S') IS NULL)
     OR (tedlr_weighin_date IS NOT NULL AND tedlr_weighin_time IS NOT NULL
      AND NOT (tedlr_weighin_date = '' AND tedlr_weighin_time = '')
      AND try_strptime(CASE WHEN regexp_full_match(tedlr_weighin_date || tedlr_weighin_time, '[0-9]{14}')
                            THEN tedlr_weighin_date || tedlr_weighin_time END, '%Y%m%d%H%M%S') IS NULL)
     OR (tedlr_weighout_date IS NOT NULL AND tedlr_weighout_time IS NOT NULL
      AND NOT (tedlr_weighout_date = '' AND tedlr_weighout_time = '')
      AND try_strptime(CASE WHEN regexp_full_match(tedlr_weighout_date || tedlr_weighout_time, '[0-9]{14}')
                            THEN tedlr_weighout_date || tedlr_weighout_time END, '%Y%m%d%H%M%S') IS NULL)
    ) AS bad_stamp,
    (   (trim(tedlr_planned_qty) <> '' AND NOT regexp_full_match(trim(tedlr_planned_qty), '-?[0-9]+(\.[0-9]{1,3})?'))
     OR (trim(tedlr_weighin) <> '' AND NOT regexp_full_match(trim(tedlr_weighin), '-?[0-9]+(\.[0-9]{1,3})?'))
     OR (trim(tedlr_weighout) <> '' AND NOT regexp_full_match(trim(tedlr_weighout), '-?[0-9]+(\.[0-9]{1,3})?'))
     OR (trim(tedlr_net_weight) <> '' AND NOT regexp_full_match(trim(tedlr_net_weight), '-?[0-9]+(\.[0-9]{1,3})?'))
    ) AS bad_qty,
    (tedlr_plant IS NULL OR tedlr_division IS NULL OR tedlr_customer_name IS NULL
     OR tedlr_material_description IS NULL) AS missing_key
  FROM shipment_records
), per_fetch AS (
  SELECT fetch_id, COUNT(*) AS n_rows,
         COUNT(*) FILTER (WHERE COALESCE(bad_stamp, FALSE)) AS malformed_stamp_rows,
         COUNT(*) FILTER (WHERE COALESCE(bad_qty, FALSE)) AS malformed_qty_rows,
         COUNT(*) FILTER (WHERE missing_key) AS missing_key_rows
  FROM flagged GROUP BY fetch_id
), uniq AS (
  SELECT fetch_id, COUNT(*) AS n_distinct FROM (SELECT DISTINCT * FROM shipment_records) GROUP BY fetch_id
)
SELECT f.fetch_id, f.requested_at,
       COALESCE(p.n_rows, 0) AS n_rows,
       COALESCE(p.n_rows - u.n_distinct, 0) AS repeated_rows,
       COALESCE(p.malformed_stamp_rows, 0) AS malformed_stamp_rows,
       COALESCE(p.malformed_qty_rows, 0) AS malformed_qty_rows,
       COALESCE(p.missing_key_rows, 0) AS missing_key_rows
FROM feed_fetches f LEFT JOIN per_fetch p USING (fetch_id) LEFT JOIN uniq u USING (fetch_id)
WHERE f.landing = 'records'
