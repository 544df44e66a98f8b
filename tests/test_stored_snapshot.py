"""The stored snapshot that the boards read, and the report that replaces the one before."""

import datetime as dt

from weighyard.operators.snapshot import shipment_snapshot
from weighyard.plans import jobs, landing
from weighyard.plans.versions import newest_versions
from weighyard.schema import SHIPMENT_COLUMNS
from weighyard.sources.feed import read_feed_fetches, read_shipment_records


def _tables(spark, data_dir, scratch):
    """The odd landed tables in a folder of their own, so that the test can add to them."""
    for name in ("shipment_records", "feed_fetches", "plants"):
        spark.read.parquet(f"{data_dir}/odd/{name}.parquet").write.parquet(f"{scratch}/tables/{name}.parquet")
    return f"{scratch}/tables"


def _rows(df):
    return sorted(repr(tuple(r[c] for c in SHIPMENT_COLUMNS)) for r in df.collect())


def test_snapshot_is_stored_until_landed_files_change(spark, data_dir, scratch):
    tables = _tables(spark, data_dir, scratch)
    first = landing.stored_snapshot(spark, tables, scratch)
    expected = shipment_snapshot(read_shipment_records(spark, tables), read_feed_fetches(spark, tables))
    assert _rows(first) == _rows(expected)
    assert landing.stored_snapshot(spark, tables, scratch).inputFiles() == first.inputFiles()
    more = spark.read.parquet(f"{data_dir}/sf0.001/shipment_records.parquet")
    more.write.mode("append").parquet(f"{tables}/shipment_records.parquet")
    grown = landing.stored_snapshot(spark, tables, scratch)
    assert _rows(grown) == _rows(shipment_snapshot(read_shipment_records(spark, tables), read_feed_fetches(spark, tables)))


def test_board_reads_only_the_days_of_its_lookback(spark, data_dir, scratch):
    tables = _tables(spark, data_dir, scratch)
    board = jobs.dispatch_status_consolidated(spark, tables, shipments=jobs.snapshot(spark, tables, scratch))
    plan = board._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(planned_on" in plan and str(dt.date(2024, 3, 7)) in plan
    assert "tedlr_" not in plan  # no landed record is read


def test_report_location_holds_one_report_after_two_runs(spark, data_dir, scratch):
    tables = _tables(spark, data_dir, scratch)
    first = jobs.dispatch_report(spark, tables, workspace=scratch)
    [path] = first.inputFiles()
    lines = first.count()
    second = jobs.dispatch_report(spark, tables, as_of="2024-03-14 10:00:00", workspace=scratch)
    assert second.inputFiles() == [path]
    published = spark.read.parquet(path.rsplit("/", 1)[0])
    titles = [r.cells[0] for r in published.where("section = 0").collect()]
    assert titles == ["Dispatch Status for 14-03-2024 at 10:00"] and lines > 10


def test_newest_versions_move_once(spark, data_dir):
    newest = newest_versions(read_shipment_records(spark, f"{data_dir}/sf0.001"))
    assert newest._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
