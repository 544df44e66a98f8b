-- Landed rows of every fetch by table, and where they disagree with the fetch log (DuckDB dialect).
WITH ids AS (
  SELECT fetch_id FROM feed_fetches UNION SELECT fetch_id FROM shipment_records
  UNION SELECT fetch_id FROM shipment_corrections UNION SELECT fetch_id FROM feed_pages
), counted AS (
  SELECT i.fetch_id, f.landing, f.fetch_id IS NOT NULL AS logged,
         (SELECT COUNT(*) FROM shipment_records r WHERE r.fetch_id = i.fetch_id) AS record_rows,
         (SELECT COUNT(*) FROM shipment_corrections c WHERE c.fetch_id = i.fetch_id) AS correction_rows,
         (SELECT COUNT(*) FROM feed_pages p WHERE p.fetch_id = i.fetch_id) AS page_rows
  FROM ids i LEFT JOIN feed_fetches f ON f.fetch_id = i.fetch_id
)
SELECT fetch_id, landing, record_rows, correction_rows, page_rows,
       CASE WHEN NOT logged THEN 'unlogged'
            WHEN record_rows + correction_rows > 0 AND landing IS DISTINCT FROM 'records' THEN 'misfiled'
            WHEN page_rows > 0 AND landing IS DISTINCT FROM 'pages' THEN 'misfiled'
            WHEN landing = 'records' AND record_rows + correction_rows = 0 THEN 'empty'
            WHEN landing = 'pages' AND page_rows = 0 THEN 'empty' END AS finding
FROM counted
