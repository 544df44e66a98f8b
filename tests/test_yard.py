"""Time at the plant, weighbridge agreement and active customers, on hand-made shipment rows."""

import datetime as dt
from decimal import Decimal

from weighyard.operators.activity import active_customers_rolling
from weighyard.operators.yard import truck_turnaround_by_day, turnaround_outliers, weighbridge_mismatch
from weighyard.schema import SHIPMENT_COLUMNS, SHIPMENT_SCHEMA


def _row(no, weighin=None, weighout=None, weights=(None, None, None), plant="2000", material="OPC Bulk"):
    row = dict.fromkeys(SHIPMENT_COLUMNS)
    row.update(shipment_no=no, fetch_id=1, plant=plant, material=material, weighin_ts=weighin, weighout_ts=weighout)
    row["weighin_weight"], row["weighout_weight"], row["net_weight"] = (
        None if w is None else Decimal(w) for w in weights)
    return tuple(row[c] for c in SHIPMENT_COLUMNS)


def _at(hh, mm, day=15):
    return dt.datetime(2024, 3, day, hh, mm)


def test_turnaround_quantiles_and_inverted_trucks(spark):
    stays = [30, 45, 60, 90, 120, 240]
    rows = [_row(f"S{i}", _at(8, 0), _at(8, 0) + dt.timedelta(minutes=m)) for i, m in enumerate(stays)]
    rows += [
        _row("BACK", _at(12, 0), _at(11, 0)),                 # weighed out before weighed in
        _row("OPEN", _at(9, 0), None),                        # still inside
        _row("NOMAT", _at(8, 0), _at(9, 0), material=None),   # no material: not reported
        _row("NEXT", _at(23, 30), _at(0, 15, day=16)),        # leaves the next day
    ]
    got = {(r.day.day, r.material): r for r in truck_turnaround_by_day(
        spark.createDataFrame(rows, SHIPMENT_SCHEMA)).collect()}
    assert set(got) == {(15, "OPC Bulk"), (16, "OPC Bulk")}
    today = got[(15, "OPC Bulk")]
    assert (today.trucks, today.inverted_trucks) == (6, 1)
    assert today.avg_minutes == sum(stays) / 6
    assert (today.p50_minutes, today.p90_minutes, today.max_minutes) == (60.0, 240.0, 240.0)
    assert (got[(16, "OPC Bulk")].trucks, got[(16, "OPC Bulk")].p50_minutes) == (1, 45.0)


def test_weighbridge_mismatch_beyond_tolerance_only(spark):
    left = {"weighin": _at(8, 0), "weighout": _at(9, 0)}
    rows = [
        _row("OK", weights=("13.200", "50.440", "37.240"), **left),
        _row("ROUND", weights=("13.199", "50.439", "37.241"), **left),   # off by exactly the tolerance
        _row("OFF", weights=("13.200", "50.440", "36.240"), **left),
        _row("PART", weights=("13.200", None, "37.240"), **left),        # a weight missing: nothing to compare
        _row("INSIDE", weights=("13.200", "0.000", "0.000"), weighin=_at(8, 0)),  # not weighed out yet
        _row("ZERO", weights=("13.200", "0.000", "0.000"), **left),      # stamped, but no weight taken
    ]
    got = {r.shipment_no: r.difference for r in weighbridge_mismatch(spark.createDataFrame(rows, SHIPMENT_SCHEMA)).collect()}
    assert got == {"OFF": Decimal("-1.000")}


def test_turnaround_outliers_are_judged_against_their_own_kind(spark):
    rows = [_row(f"S{i}", _at(8, 0), _at(9, 0) + dt.timedelta(seconds=i)) for i in range(9)]  # seconds apart
    rows += [
        _row("LONG", _at(8, 0), _at(9, 6)),
        _row("SHORT", _at(8, 0), _at(8, 50)),
        _row("EDGE", _at(8, 0), _at(9, 5) + dt.timedelta(seconds=4)),          # exactly five minutes off the median
        _row("OTHER", _at(8, 0), _at(12, 0), material="PPC Bag"),              # usual for its own material
        _row("OPEN", _at(8, 0), None), _row("BACK", _at(12, 0), _at(8, 0)), _row("NOPLANT", _at(8, 0), _at(20, 0), plant=None),
    ]
    got = {r.shipment_no: (r.stay_s, r.usual_s, r.distance_s) for r in turnaround_outliers(
        spark.createDataFrame(rows, SHIPMENT_SCHEMA)).collect()}
    assert got == {"LONG": (3960, 3604, 60), "SHORT": (3000, 3604, 60)}


def test_active_customers_over_gaps(spark):
    served = {"A": [1, 29], "B": [1, 30], "C": [3, 3, 5], None: [2], "": [2]}
    rows = [(c, "2000", dt.datetime(2024, 3, 1) + dt.timedelta(days=d - 1, hours=9)) for c, days in served.items() for d in days]
    rows += [("A", None, rows[0][2]), ("A", "1000", dt.datetime(2024, 3, 1)), ("A", "1000", dt.datetime(2024, 4, 9)), ("D", "2000", None)]
    got = {(r.plant, (r.day - dt.date(2024, 2, 29)).days): tuple(r)[2:] for r in active_customers_rolling(
        spark.createDataFrame(rows, "customer_no string, plant string, weighout_ts timestamp_ntz")).collect()}
    assert len(got) == 30 + 40
    assert got["2000", 1] == (2, 2, 2, 0)
    assert got["2000", 3] == (3, 3, 1, 0)
    assert got["2000", 8] == (1, 3, 0, 0)    # A and B were served seven days ago
    assert got["2000", 28] == (0, 3, 0, 0)
    assert got["2000", 29] == (1, 2, 0, 1)   # A comes back just in time, B is lost
    assert got["2000", 30] == (2, 3, 1, 0)   # and won again
    assert got["1000", 29] == (0, 0, 0, 1) and got["1000", 35] == (0, 0, 0, 0) and got["1000", 40] == (1, 1, 1, 0)
