"""Overlapping visits and restated days, on hand-made rows."""

import datetime as dt
import random
from decimal import Decimal

from weighyard.operators.planning import packer_fill_weight
from weighyard.operators.restatement import dispatch_restatement
from weighyard.operators.visits import truck_visit_conflicts
from weighyard.schema import FETCH_SCHEMA, RECORD_SCHEMA, SHIPMENT_COLUMNS, SHIPMENT_SCHEMA

START = dt.datetime(2024, 3, 15)


def _visit(no, truck, begins, ends, **more):
    row = dict.fromkeys(SHIPMENT_COLUMNS) | {"shipment_no": no, "fetch_id": 1, "truck_number": truck, "plant": "2000"}
    row["weighin_ts"], row["weighout_ts"] = (None if m is None else START + dt.timedelta(minutes=m) for m in (begins, ends))
    return tuple((row | more)[c] for c in SHIPMENT_COLUMNS)


def _conflicts(spark, rows):
    found = truck_visit_conflicts(spark.createDataFrame(rows, SHIPMENT_SCHEMA)).collect()
    return {r.shipment_no: r.conflicts for r in found}


def test_only_overlapping_visits_of_one_truck_conflict(spark):
    rows = [
        _visit("A", "T1", 0, 60), _visit("B", "T1", 60, 90),      # these two only touch
        _visit("C", "T1", 80, 300), _visit("D", "T1", 100, 110),  # C overlaps B and D
        _visit("E", "T2", 0, 60), _visit("F", "t2", 0, 60),       # different trucks
        _visit("G", "", 0, 60), _visit("H", "", 0, 60), _visit("I", None, 0, 60), _visit("J", None, 0, 60),
        _visit("K", "T3", 30, 30), _visit("L", "T3", 0, 60), _visit("M", "T3", 50, 20), _visit("N", "T3", 10, None),
        _visit("O", "T4", 0, 60), _visit("P", "T4", 0, 60),       # the same span twice
    ]
    assert _conflicts(spark, rows) == {"B": 1, "C": 2, "D": 1, "O": 1, "P": 1}
    assert _conflicts(spark, rows[:1]) == {}


def test_conflicts_of_a_busy_truck_number_match_all_pairs(spark):
    rng = random.Random(4)
    spans = {f"S{i}": (a := rng.randrange(3000), a + rng.randrange(1, 400)) for i in range(150)}
    expected = {n: sum(a < d and c < b for m, (c, d) in spans.items() if m != n) for n, (a, b) in spans.items()}
    assert _conflicts(spark, [_visit(n, "SHARED", a, b) for n, (a, b) in spans.items()]) == {
        n: c for n, c in expected.items() if c}


def test_bag_weight_lies_between_its_extremes(spark):
    loads = [("100.000", "5.010"), ("700.000", "35.070"), ("300.000", "15.030")]  # 50.1 kg a bag in each
    rows = [_visit(f"S{i}", "T", 0, 60, division="01", packer="", material="OPC Bag", planned_qty=Decimal(bags),
                   net_weight=Decimal(net)) for i, (bags, net) in enumerate(loads)]
    rows.append(_visit("NONE", "T", 0, 60, division="01", packer="", material="OPC Bag", planned_qty=Decimal(0),
                       net_weight=Decimal(1)))
    (row,) = packer_fill_weight(spark.createDataFrame(rows, SHIPMENT_SCHEMA)).collect()
    assert (row.trucks, row.lightest_kg, row.kg_per_bag, row.heaviest_kg) == (3, 50.1, 50.1, 50.1)


def test_restated_days(spark):
    def record(no, fetch, modified, left, material="OPC", qty="10"):
        row = dict.fromkeys(RECORD_SCHEMA.fieldNames()) | {
            "tedlr_shipment_no": no, "fetch_id": fetch, "modifiedon": f"2024-03-{modified}", "tedlr_plant": "2000",
            "tedlr_material_description": material, "tedlr_planned_qty": qty,
            "tedlr_weighout_date": left, "tedlr_weighout_time": "120000"}
        return tuple(row[c] for c in RECORD_SCHEMA.fieldNames())

    def fetch(no, landed):
        row = dict.fromkeys(FETCH_SCHEMA.fieldNames()) | {
            "fetch_id": no, "requested_at": landed, "landed_at": landed}
        return tuple(row[c] for c in FETCH_SCHEMA.fieldNames())

    utc = dt.timezone.utc
    midnight = dt.datetime(2024, 3, 10, 21, tzinfo=utc)  # ends 10 March on plant clocks
    fetches = [fetch(1, midnight), fetch(2, midnight + dt.timedelta(microseconds=1))]
    records = [
        record("IN TIME", 1, "10 12:00:00", "20240310"),
        record("LATE", 2, "10 12:00:00", "20240310"),
        record("EDITED", 1, "10 12:00:00", "20240310"), record("EDITED", 2, "11 12:00:00", "20240310", qty="7"),
        record("MOVED", 1, "10 12:00:00", "20240310"), record("MOVED", 2, "11 12:00:00", "20240309"),
        record("UNLOGGED", 9, "10 12:00:00", "20240310"),
        record("OLD NEWS", 1, "10 12:00:00", "20240310"), record("OLD NEWS", 2, "09 12:00:00", "20240309"),
    ]
    found = {r.day.day: (r.trucks_then, r.trucks_now, r.qty_then, r.qty_now) for r in dispatch_restatement(
        spark.createDataFrame(records, RECORD_SCHEMA), spark.createDataFrame(fetches, FETCH_SCHEMA)).collect()}
    assert found == {10: (4, 5, 40, 47), 9: (0, 1, 0, 10)}
