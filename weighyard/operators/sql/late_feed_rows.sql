-- Versions that landed after a newer version of the same shipment (DuckDB dialect).
WITH t AS (
  SELECT DISTINCT r.shipment_no, r.fetch_id, r.modified_at, f.requested_at
  FROM typed_records r JOIN feed_fetches f ON r.fetch_id = f.fetch_id
  WHERE r.modified_at IS NOT NULL
)
SELECT a.shipment_no, a.fetch_id, a.modified_at, MAX(b.modified_at) AS newer_modified_at
FROM t a JOIN t b ON a.shipment_no = b.shipment_no AND b.requested_at < a.requested_at
GROUP BY a.shipment_no, a.fetch_id, a.modified_at
HAVING MAX(b.modified_at) > a.modified_at
