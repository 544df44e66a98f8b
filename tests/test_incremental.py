"""Resuming jobs: incremental ingest, the fetch-by-fetch merge and the streamed snapshot."""

import datetime as dt

import pytest
from fixtures import record, records_frame
from pyspark.sql import functions as F

from weighyard.operators.snapshot import shipment_snapshot
from weighyard.plans.landing import ingest_records, merge_fetches, read_quarantine
from weighyard.plans.versions import add_records, current_shipments, stored_versions
from weighyard.schema import FETCH_SCHEMA, SHIPMENT_COLUMNS
from weighyard.streaming.snapshot_stream import run_snapshot_stream

UTC = dt.timezone.utc


def _fetches(spark, n):
    rows = []
    for i in range(1, n + 1):
        req = dt.datetime(2024, 3, 1, tzinfo=UTC) + dt.timedelta(minutes=15 * i)
        rows.append((i, "S", "20240222", req, req + dt.timedelta(seconds=30), 200, "records"))
    return spark.createDataFrame(rows, FETCH_SCHEMA)


def _records(n_fetches=8):
    rows = []
    for f in range(1, n_fetches + 1):
        for s in range(5):
            minute = (f * 7 + s) % 50
            rows.append(record(tedlr_shipment_no=f"S{s}", fetch_id=f, modifiedon=f"2024-03-01 10:{minute:02d}:00",
                               tedlr_plant=str(f), tedlr_planned_qty="1.000"))
    rows.append(rows[0])  # an exact repeat
    return rows


def _rows(df):
    return sorted(tuple(r[c] for c in SHIPMENT_COLUMNS) for r in df.collect())


def test_ingest_only_new_fetches(spark, scratch):
    first = records_frame(spark, [r for r in _records() if r[-1] <= 3])
    everything = records_frame(spark, _records())
    root = f"{scratch}/typed"
    assert ingest_records(first, root).count() == 15 + 1
    assert ingest_records(everything, root).count() == 41
    assert ingest_records(everything, root).count() == 41


def test_ingest_takes_in_the_rest_of_a_fetch_landed_in_parts(spark, scratch):
    rows = [record(tedlr_shipment_no=f"S{i}", fetch_id=f, tedlr_planned_qty="N/A" if i % 2 else "1")
            for f in (1, 2) for i in range(4)]
    root = f"{scratch}/typed"
    for landed in (rows[:6], rows[:7], rows, rows):  # fetch 2 lands in three parts
        typed = ingest_records(records_frame(spark, landed), root)
        assert sorted((r.fetch_id, r.shipment_no) for r in typed.collect()) == [(r[-1], r[0]) for r in landed]
        bad = [(r.fetch_id, r.tedlr_shipment_no) for r in read_quarantine(spark, root).collect()]
        assert sorted(bad) == [(r[-1], r[0]) for r in landed if "N/A" in r]


def test_merge_resumes_and_equals_snapshot(spark, scratch):
    fetches = _fetches(spark, 8)
    records = records_frame(spark, _records())
    expected = _rows(shipment_snapshot(records, fetches))
    root = f"{scratch}/merge"
    merge_fetches(records, fetches, root, batch_size=3, max_batches=1)  # stop after one batch
    final = merge_fetches(records, fetches, root, batch_size=2)          # resume
    assert _rows(final) == expected


def test_merge_applies_rows_of_quiet_and_unlogged_fetches(spark, scratch):
    # Fetch 2 is logged as failed yet has rows; fetch 9 is missing from the log.
    logged = _fetches(spark, 8).withColumn(
        "http_status", F.when(F.col("fetch_id") == 2, F.lit(500)).otherwise(F.col("http_status")))
    rows = [r for r in _records() if r[-1] != 2]
    rows += [record(tedlr_shipment_no="S1", fetch_id=2, modifiedon="2024-03-01 11:59:00", tedlr_plant="quiet"),
             record(tedlr_shipment_no="S9", fetch_id=9, modifiedon="2024-03-01 09:00:00", tedlr_plant="unlogged")]
    records = records_frame(spark, rows)
    expected = _rows(shipment_snapshot(records, logged))
    root = f"{scratch}/merge"
    assert _rows(merge_fetches(records, logged, root, batch_size=3)) == expected
    assert _rows(merge_fetches(records, logged, root, batch_size=3)) == expected
    plants = {r.shipment_no: r.plant for r in merge_fetches(records, logged, root).collect()}
    assert plants["S1"] == "quiet" and plants["S9"] == "unlogged"


def test_adding_records_twice_is_unchanged(spark, scratch):
    fetches, records, root = _fetches(spark, 8), records_frame(spark, _records()), f"{scratch}/store"
    add_records(spark, root, records)
    once = _rows(current_shipments(spark, root, fetches))
    add_records(spark, root, records)
    assert _rows(current_shipments(spark, root, fetches)) == once and len(once) == 5


def test_merge_takes_in_late_fetches_and_writes_only_their_shipments(spark, scratch):
    fetches, root = _fetches(spark, 8), f"{scratch}/merge"
    rows = _records()
    merge_fetches(records_frame(spark, [r for r in rows if r[-1] not in (2, 5)]), fetches, root)
    before = set(stored_versions(spark, root).inputFiles())
    # Fetches 2 and 5 land after later ones; of fetch 5 only a part at first.
    late = record(tedlr_shipment_no="LATE", fetch_id=5, modifiedon="2024-03-01 10:00:00")
    merge_fetches(records_frame(spark, [r for r in rows if r[-1] != 5] + [late]), fetches, root)
    written = spark.read.parquet(*set(stored_versions(spark, root).inputFiles()) - before)
    assert {r.fetch_id for r in written.select("fetch_id").distinct().collect()} == {2, 5}
    everything = records_frame(spark, rows + [late])
    assert _rows(merge_fetches(everything, fetches, root)) == _rows(shipment_snapshot(everything, fetches))


def test_merge_in_many_batches_appends_to_one_parquet_table(spark, scratch):
    fetches, records, root = _fetches(spark, 8), records_frame(spark, _records()), f"{scratch}/merge"
    add_records(spark, root, records.where("fetch_id < 3"))  # as if stopped before the fetches were noted
    merged = merge_fetches(records, fetches, root, batch_size=1)
    assert _rows(merged) == _rows(shipment_snapshot(records, fetches))
    assert {r.fetch_id for r in spark.read.parquet(f"{root}/versions").collect()} == set(range(1, 9))


def test_stream_with_restarts_and_late_files(spark, scratch):
    fetches = _fetches(spark, 8)
    rows = _records()
    landing = f"{scratch}/landing"
    root = f"{scratch}/stream"
    # Newer fetches land first; older versions arrive later, and one file is landed twice.
    order = [[7, 8], [1, 2, 3], [5, 6], [4], [1, 2, 3]]
    for group in order:
        part = [r for r in rows if r[-1] in group]
        records_frame(spark, part).coalesce(1).write.mode("append").parquet(landing)
        run_snapshot_stream(spark, landing, root)
    expected = _rows(shipment_snapshot(records_frame(spark, rows), fetches))
    assert _rows(current_shipments(spark, root, fetches)) == expected


def test_record_streamed_before_its_fetch_is_logged_wins_its_tie(spark, scratch):
    rows = [record(tedlr_shipment_no="S", fetch_id=f, modifiedon="2024-03-01 10:00:00", tedlr_plant=str(f)) for f in (2, 3)]
    root, landing = f"{scratch}/stream", f"{scratch}/landing"
    records_frame(spark, rows).write.parquet(landing)
    run_snapshot_stream(spark, landing, root)
    logged = _fetches(spark, 3)
    early = logged.where("fetch_id = 2")
    assert [r.plant for r in current_shipments(spark, root, early).collect()] == ["2"]
    assert [r.plant for r in current_shipments(spark, root, logged).collect()] == ["3"]


@pytest.fixture()
def parted_tables(spark, data_dir, scratch):
    """The small landed tables with records and pages stored as folders of part files."""
    folder = f"{scratch}/tables"
    for name in ("shipment_records", "feed_pages", "feed_fetches", "plants"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_streams_read_folders_of_part_files(spark, parted_tables, scratch, data_dir):
    from weighyard.plans import jobs, landing
    from weighyard.streaming import boards, pages_stream

    def same(stream, batch, **parameters):
        got = sorted(map(repr, stream(spark, parted_tables, workspace=scratch, **parameters).collect()))
        assert got == sorted(map(repr, batch(spark, parted_tables, **parameters).collect())) and got

    same(boards.shipment_snapshot_stream, landing.shipment_snapshot_job)
    same(boards.dispatch_status_stream, jobs.dispatch_status_every_plant)
    same(boards.dispatch_status_stream, jobs.dispatch_status_every_plant, as_of="2024-03-10 12:00:00")
    same(boards.packer_output_stream, jobs.packer_output)
    same(pages_stream.feed_pages_stream, landing.feed_pages_ingest)
    # Another part file lands.
    more = spark.read.parquet(f"{data_dir}/odd/shipment_records.parquet").limit(500)
    more.write.mode("append").parquet(f"{parted_tables}/shipment_records.parquet")
    same(boards.dispatch_status_stream, jobs.dispatch_status_every_plant)


def test_stop_before_publishing_is_made_up_for(spark, parted_tables, scratch, monkeypatch):
    from weighyard.plans import jobs
    from weighyard.sources import storage
    from weighyard.streaming import boards

    with monkeypatch.context() as stopped:
        stopped.setattr(storage, "publish", lambda *a, **k: 1 / 0)
        with pytest.raises(Exception):
            boards.packer_output_stream(spark, parted_tables, workspace=scratch)
    got = boards.packer_output_stream(spark, parted_tables, workspace=scratch).collect()
    assert sorted(got) == sorted(jobs.packer_output(spark, parted_tables).collect())


def test_merge_keeps_state_per_input_folder(spark, scratch, data_dir):
    from weighyard.plans.landing import shipment_snapshot_merge
    from weighyard.sources.feed import read_feed_fetches, read_shipment_records

    for folder in (f"{data_dir}/sf0.001", f"{data_dir}/odd", f"{data_dir}/sf0.001"):
        merged = shipment_snapshot_merge(spark, folder, workspace=scratch, batch_size=500)
        expected = shipment_snapshot(read_shipment_records(spark, folder), read_feed_fetches(spark, folder))
        assert _rows(merged) == _rows(expected)


def test_report_stream_equals_report(spark, scratch, data_dir):
    from weighyard.plans import jobs
    from weighyard.streaming.boards import dispatch_report_stream

    tables = f"{data_dir}/odd"
    expected = sorted((r.section, r.line, tuple(r.cells)) for r in jobs.dispatch_report(spark, tables, workspace=scratch).collect())
    for _ in range(2):
        got = sorted((r.section, r.line, tuple(r.cells)) for r in dispatch_report_stream(spark, tables, workspace=scratch).collect())
        assert got == expected
