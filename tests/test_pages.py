"""Raw response pages: readable pages, cut-off bodies, error objects, missing and extra fields.

Every body here is made up for the test.
"""

import json

import pytest
from weighyard.schema import FEED_FIELDS


def _record(no, **overrides):
    rec = {f: "" for f in FEED_FIELDS}
    rec.update(tedlr_shipment_no=no, tedlr_planned_qty="40.000")
    rec.update(overrides)
    return rec


def _brute_force_pages(path):
    """Records and quarantines of a landed pages table, parsed in plain Python."""
    import pyarrow.parquet as pq

    pages = {}
    for row in pq.read_table(path).to_pylist():
        pages.setdefault((row["fetch_id"], row["page_no"]), row["body"])
    records, bad_pages, bad_records = {}, set(), {}
    for key, body in pages.items():
        try:
            items = json.loads(body, parse_int=str, parse_float=str)
        except (TypeError, ValueError):
            items = None
        if not isinstance(items, list) or not all(isinstance(i, dict) for i in items):
            bad_pages.add(key)
            continue
        for no, item in enumerate(items, start=1):
            missing = [f for f in FEED_FIELDS if f not in item]
            if missing:
                bad_records[key + (no,)] = missing
            else:
                records[key + (no,)] = tuple(item[f] for f in FEED_FIELDS)
    return records, bad_pages, bad_records


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_snapshot_over_both_routes_matches_reference_sql(spark, data_dir, scratch, folder):
    import duckdb
    import pyarrow as pa

    from weighyard.operators.sql import reference_sql
    from weighyard.plans.landing import shipment_snapshot_all_sources

    tables = f"{data_dir}/{folder}"
    page_rows, _, _ = _brute_force_pages(f"{tables}/feed_pages.parquet")
    parsed = pa.table({**{f: [v[i] for v in page_rows.values()] for i, f in enumerate(FEED_FIELDS)},
                       "fetch_id": pa.array([k[0] for k in page_rows], pa.int64())})
    con = duckdb.connect()
    con.register("parsed_pages", parsed)
    con.execute(f"CREATE VIEW shipment_records AS SELECT * FROM '{tables}/shipment_records.parquet' "
                f"UNION ALL BY NAME SELECT * FROM parsed_pages")
    con.execute(f"CREATE VIEW feed_fetches AS SELECT * FROM '{tables}/feed_fetches.parquet'")
    expected = con.execute(reference_sql("shipment_snapshot")).fetchall()
    got = shipment_snapshot_all_sources(spark, tables, workspace=scratch).collect()

    def norm(r):
        return tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") else v for v in r)

    assert sorted(map(norm, got), key=repr) == sorted(map(norm, expected), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])  # sf0.1 holds a rejected page
def test_quarantine_jobs_match_brute_force(spark, data_dir, scratch, folder):
    from weighyard.plans.landing import feed_pages_rejected, feed_records_incomplete

    tables = f"{data_dir}/{folder}"
    _, want_pages, want_missing = _brute_force_pages(f"{tables}/feed_pages.parquet")
    rejected = feed_pages_rejected(spark, tables, workspace=scratch).collect()
    assert {(r.fetch_id, r.page_no) for r in rejected} == want_pages and len(rejected) == len(want_pages)
    assert all(r.reason and r.body is not None for r in rejected)
    incomplete = feed_records_incomplete(spark, tables, workspace=scratch).collect()
    assert {(r.fetch_id, r.page_no, r.record_no): list(r.missing_fields) for r in incomplete} == want_missing
    assert len(incomplete) == len(want_missing)
