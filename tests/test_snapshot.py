"""The version rule of the shipment snapshot, checked against a brute-force pick in Python."""

import datetime as dt
import random

from fixtures import record, records_frame

from weighyard.operators.changes import shipment_version_changes
from weighyard.operators.feed_health import late_rows
from weighyard.operators.known_history import shipment_history
from weighyard.operators.restatement import dispatch_restatement
from weighyard.operators.snapshot import for_records, shipment_snapshot, snapshot_as_of
from weighyard.schema import FETCH_SCHEMA

UTC = dt.timezone.utc


def _fetches(spark, n=6):
    rows = []
    for i in range(1, n + 1):
        req = dt.datetime(2024, 3, 1, tzinfo=UTC) + dt.timedelta(hours=i)
        rows.append((i, "S", "20240222", req, req + dt.timedelta(minutes=5 * i), 200, "records"))
    return spark.createDataFrame(rows, FETCH_SCHEMA)


def test_latest_version_wins(spark):
    rows = [
        record(tedlr_shipment_no="A", fetch_id=1, modifiedon="2024-03-01 10:00:00", tedlr_plant="1000"),
        record(tedlr_shipment_no="A", fetch_id=3, modifiedon="2024-03-01 09:00:00", tedlr_plant="late"),
        record(tedlr_shipment_no="A", fetch_id=2, modifiedon="2024-03-01 10:00:00", tedlr_plant="2000"),
        record(tedlr_shipment_no="B", fetch_id=1, modifiedon="garbage", tedlr_plant="x"),
        record(tedlr_shipment_no="B", fetch_id=1, modifiedon="2024-01-01 00:00:00", tedlr_plant="y"),
        record(tedlr_shipment_no="C", fetch_id=4, modifiedon="2024-03-01 00:00:00", tedlr_plant="c"),
        record(tedlr_shipment_no="C", fetch_id=4, modifiedon="2024-03-01 00:00:00", tedlr_plant="c"),
    ]
    snap = shipment_snapshot(records_frame(spark, rows), _fetches(spark))
    got = {r.shipment_no: (r.plant, r.fetch_id) for r in snap.collect()}
    assert got == {"A": ("2000", 2), "B": ("y", 1), "C": ("c", 4)}


def _brute_force(rows, requested):
    best = {}
    for r in rows:
        no, fetch, modified, plant = r
        try:
            mod = dt.datetime.strptime(modified, "%Y-%m-%d %H:%M:%S")
        except (TypeError, ValueError):
            mod = None
        key = (mod is not None, mod or dt.datetime.min, requested.get(fetch) is not None,
               requested.get(fetch) or dt.datetime.min.replace(tzinfo=UTC), fetch, plant or "")
        if no not in best or key > best[no][0]:
            best[no] = (key, (plant, fetch))
    return {no: v[1] for no, v in best.items()}


def test_random_versions_match_brute_force(spark):
    rnd = random.Random(7)
    raw = []
    for _ in range(400):
        no = f"S{rnd.randint(1, 40)}"
        fetch = rnd.randint(1, 7)  # fetch 7 is missing from the fetch log
        minute = rnd.choice([None, "bad"] + [f"2024-03-01 10:{m:02d}:00" for m in range(5)])
        plant = rnd.choice(["1000", "2000", None])
        raw.append((no, fetch, minute, plant))
    fetches = _fetches(spark)
    requested = {r.fetch_id: r.requested_at.astimezone(UTC) for r in fetches.collect()}
    rows = [record(tedlr_shipment_no=n, fetch_id=f, modifiedon=m, tedlr_plant=p) for n, f, m, p in raw]
    snap = shipment_snapshot(records_frame(spark, rows), fetches)
    got = {r.shipment_no: (r.plant, r.fetch_id) for r in snap.collect()}
    assert got == _brute_force(raw, requested)


def test_snapshot_as_of_uses_landed_fetches_only(spark):
    rows = [
        record(tedlr_shipment_no="A", fetch_id=1, modifiedon="2024-03-01 10:00:00", tedlr_plant="old"),
        record(tedlr_shipment_no="A", fetch_id=5, modifiedon="2024-03-01 11:00:00", tedlr_plant="new"),
        record(tedlr_shipment_no="B", fetch_id=6, modifiedon="2024-03-01 11:00:00", tedlr_plant="b"),
    ]
    fetches = _fetches(spark)
    cutoff = dt.datetime(2024, 3, 1, 3, 0, tzinfo=UTC)
    got = {r.shipment_no: r.plant for r in snapshot_as_of(records_frame(spark, rows), fetches, cutoff).collect()}
    assert got == {"A": "old"}
    late = dt.datetime(2030, 1, 1, tzinfo=UTC)
    full = {r.shipment_no: r.plant for r in snapshot_as_of(records_frame(spark, rows), fetches, late).collect()}
    assert full == {"A": "new", "B": "b"}


def test_differing_ties_settle_on_typed_values(spark):
    """Rows tied on the rank are compared by their typed values in column order, NULL lowest."""
    rnd = random.Random(11)
    quantities = {"N/A": None, "": None, None: None, "9": 9, "10": 10, " 10.5 ": 10.5, "1,5": None}
    stamps = {("", ""): None, (None, "093000"): None, ("00000000", "000000"): None, ("20240301", "93000"): None,
              ("20240301", "093000"): dt.datetime(2024, 3, 1, 9, 30), ("20240229", "235959"): dt.datetime(2024, 2, 29, 23, 59, 59)}
    rows, best = [], {}
    for _ in range(400):
        no, fetch = f"S{rnd.randint(1, 40)}", rnd.randint(1, 2)
        plant, qty, stamp, carried = rnd.choice([None, "", "9", "10", "é"]), rnd.choice(list(quantities)), rnd.choice(list(stamps)), rnd.choice("az")
        rows.append(record(tedlr_shipment_no=no, fetch_id=fetch, modifiedon="2024-03-01 10:00:00", tedlr_plant=plant,
                           tedlr_planned_qty=qty, tedlr_weighin_date=stamp[0], tedlr_weighin_time=stamp[1], tedlr_driver_name=carried))
        values = (plant, quantities[qty], stamps[stamp])
        key = (fetch, *((v is not None, v if v is not None else 0) for v in values))
        best[no] = max(best.get(no, (key, values)), (key, values), key=lambda kv: kv[0])
    snap = shipment_snapshot(records_frame(spark, rows), _fetches(spark)).collect()
    got = {r.shipment_no: (r.plant, None if r.planned_qty is None else float(r.planned_qty), r.weighin_ts) for r in snap}
    assert got == {no: values for no, (_, values) in best.items()}


def test_records_move_once_whatever_the_planner_broadcasts(spark):
    """The log is sent to the records even if the planner would rather deal both out by fetch."""
    rows = [record(tedlr_shipment_no="A", fetch_id=f, modifiedon="2024-03-01 10:00:00", tedlr_plant=str(f)) for f in (1, 2, 5, 9)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        snap = snapshot_as_of(records_frame(spark, rows), _fetches(spark), dt.datetime(2024, 3, 1, 3, 0, tzinfo=UTC))
        assert snap._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
        assert [r.plant for r in snap.collect()] == ["2"]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_log_too_long_to_send_gives_the_same_join(spark):
    log = _fetches(spark).select("fetch_id")
    records = spark.range(1, 10).withColumnRenamed("id", "fetch_id")
    sent, moved = (sorted(r.fetch_id for r in records.join(for_records(log, most), "fetch_id").collect()) for most in (6, 5))
    assert sent == moved == [1, 2, 3, 4, 5, 6]


def test_no_job_deals_whole_records_out_by_fetch(spark):
    """The stored snapshot behind the boards and the customer table, and the histories of shipments."""
    records = records_frame(spark, [record(tedlr_shipment_no="A", fetch_id=1, modifiedon="2024-03-01 10:00:00")])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (shipment_snapshot, shipment_history, dispatch_restatement, shipment_version_changes, late_rows):
            plan = job(records, _fetches(spark))._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan, job.__name__
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
