"""Jobs compared with reference SQL run by DuckDB over the same landed tables."""

import datetime as dt
import decimal
from collections import Counter

import duckdb
import pytest

from weighyard.operators.sql import reference_sql
from weighyard.plans import jobs, landing
from weighyard.streaming import boards

JOBS = {
    "shipment_snapshot": landing.shipment_snapshot_job,
    "dispatch_status_consolidated": jobs.dispatch_status_consolidated,
    "dispatch_status_by_plant": jobs.dispatch_status_by_plant,
    "dispatch_status_every_plant": jobs.dispatch_status_every_plant,
    "customer_dispatch": jobs.customer_dispatch,
    "packer_output": jobs.packer_output,
    "waiting_backlog": jobs.waiting_backlog,
    "daily_dispatch_history": jobs.daily_dispatch_history,
    "customer_dispatch_history": jobs.customer_dispatch_history,
    "packer_daily_output": jobs.packer_daily_output,
    "truck_status_detail": jobs.truck_status_detail,
    "planning_order_listing": jobs.planning_order_listing,
    "duplicate_feed_rows": jobs.duplicate_feed_rows,
    "customer_name_collisions": jobs.customer_name_collisions,
    "feed_coverage_by_day": jobs.feed_coverage_by_day,
    "late_feed_rows": jobs.late_feed_rows,
    "feed_quality_by_fetch": jobs.feed_quality_by_fetch,
    "customer_dispatch_every_plant": jobs.customer_dispatch_every_plant,
    "customer_dispatch_lenient": jobs.customer_dispatch_lenient,
    "customer_dispatch_day_of_month": jobs.customer_dispatch_day_of_month,
    "packer_output_every_plant": jobs.packer_output_every_plant,
    "packer_output_day_of_month": jobs.packer_output_day_of_month,
    "dispatch_status_day_of_month": jobs.dispatch_status_day_of_month,
    "truck_turnaround_by_day": jobs.truck_turnaround_by_day,
    "weighbridge_mismatch": jobs.weighbridge_mismatch,
    "truck_queue_by_hour": jobs.truck_queue_by_hour,
    "truck_visit_conflicts": jobs.truck_visit_conflicts,
    "plan_fulfilment_by_day": jobs.plan_fulfilment_by_day,
    "packer_fill_weight": jobs.packer_fill_weight,
    "turnaround_outliers": jobs.turnaround_outliers,
    "active_customers_rolling": jobs.active_customers_rolling,
    "fetch_reconciliation": jobs.fetch_reconciliation,
    "departure_reporting_delay": jobs.departure_reporting_delay,
    "weighbridge_drift": jobs.weighbridge_drift,
    "truck_departure_estimates": jobs.truck_departure_estimates,
    "customer_name_matches": jobs.customer_name_matches,
    "shipment_history": landing.shipment_history,
    "trucks_overdue_inside": boards.trucks_overdue_inside,
}


def _norm(v):
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 3)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _duck(folder):
    con = duckdb.connect()
    for t in ("shipment_records", "shipment_corrections", "feed_fetches", "feed_pages", "plants"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


PAST_CUTOFF_UTC = "2024-03-10 09:00:00"  # the default past moment, 12:00 plant time (UTC+03:00)

VARIANTS = {
    "dispatch_restatement": (jobs.dispatch_restatement, lambda: reference_sql("dispatch_restatement", corrections=True)),
    "shipment_records_ingest": (landing.shipment_records_ingest, lambda: reference_sql("shipment_records_ingest")),
    "shipment_records_quarantine": (landing.shipment_records_quarantine,
                                    lambda: reference_sql("shipment_records_quarantine")),
    "shipment_snapshot_as_of": (landing.shipment_snapshot_as_of,
                                lambda: reference_sql("shipment_snapshot", landed_by=PAST_CUTOFF_UTC)),
    "dispatch_status_point_in_time": (jobs.dispatch_status_point_in_time,
                                      lambda: reference_sql("dispatch_status_every_plant", landed_by=PAST_CUTOFF_UTC,
                                                            report_day="2024-03-10")),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(VARIANTS))
def test_past_and_ingest_jobs_match_reference_sql(spark, data_dir, scratch, folder, name):
    tables = f"{data_dir}/{folder}"
    job, sql = VARIANTS[name]
    df = job(spark, tables, workspace=scratch) if name.startswith("shipment_records_") else job(spark, tables)
    q = _duck(tables).execute(sql())
    assert [d[0] for d in q.description] == df.columns
    expected = q.fetchall()
    assert Counter(tuple(map(_norm, r)) for r in df.collect()) == Counter(tuple(map(_norm, r)) for r in expected)


def test_snapshot_as_of_after_last_landing_equals_snapshot(spark, data_dir):
    tables = f"{data_dir}/odd"
    late = landing.shipment_snapshot_as_of(spark, tables, cutoff_utc=dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc))
    now = landing.shipment_snapshot_job(spark, tables)
    assert Counter(tuple(map(_norm, r)) for r in late.collect()) == Counter(tuple(map(_norm, r)) for r in now.collect())
