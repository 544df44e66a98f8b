-- The typed records with their place among the versions of a shipment, the current one first (DuckDB
-- dialect): greatest modified_at, then the later requested fetch, then the larger fetch_id; remaining ties are
-- settled by the typed values from plant to created_at, the greater first and NULL last.
SELECT t.*, f.landed_at, row_number() OVER (
    PARTITION BY t.shipment_no
    ORDER BY t.modified_at DESC NULLS LAST, f.requested_at DESC NULLS LAST, t.fetch_id DESC NULLS LAST,
             plant DESC NULLS LAST, division DESC NULLS LAST, customer_no DESC NULLS LAST, customer DESC NULLS LAST,
             material_no DESC NULLS LAST, material DESC NULLS LAST, truck_number DESC NULLS LAST, packer DESC NULLS LAST,
             planned_qty DESC NULLS LAST, weighin_weight DESC NULLS LAST, weighout_weight DESC NULLS LAST,
             net_weight DESC NULLS LAST, planning_ts DESC NULLS LAST, weighin_ts DESC NULLS LAST,
             weighout_ts DESC NULLS LAST, created_at DESC NULLS LAST) AS version_rank
FROM typed_records t LEFT JOIN feed_fetches f ON t.fetch_id = f.fetch_id
