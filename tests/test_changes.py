"""Version changes on hand-made records."""

import datetime as dt

from fixtures import record, records_frame

from weighyard.operators.changes import shipment_version_changes
from weighyard.schema import FETCH_SCHEMA

UTC = dt.timezone.utc


def test_changes_between_versions(spark):
    log = [(i, "S", "20240301", dt.datetime(2024, 3, 1, i, tzinfo=UTC), dt.datetime(2024, 3, 1, i, tzinfo=UTC), 200, "records")
           for i in (1, 2, 3)]
    base = dict(tedlr_shipment_no="S", tedlr_planned_qty="40.000", tedlr_weighout_date="", tedlr_weighout_time="")
    left = {**base, "tedlr_weighout_date": "20240301", "tedlr_weighout_time": "120000"}
    rows = [
        record(**base, fetch_id=1, modifiedon="2024-03-01 08:00:00", tedlr_plant="old"),
        record(**base, fetch_id=2, modifiedon="2024-03-01 08:00:00", tedlr_plant="1000"),  # the later fetch wins
        record(**left, fetch_id=2, modifiedon="2024-03-01 12:00:00", tedlr_plant="1000"),
        record(**left, fetch_id=1, modifiedon="2024-03-01 12:00:00", tedlr_plant="1000"),  # a repeat
        record(**{**left, "tedlr_planned_qty": "41.5"}, fetch_id=3, modifiedon="2024-03-02 09:00:00", tedlr_plant=None),
        record(tedlr_shipment_no="ONE", fetch_id=1, modifiedon="2024-03-01 08:00:00"),
    ]
    got = shipment_version_changes(records_frame(spark, rows), spark.createDataFrame(log, FETCH_SCHEMA)).collect()
    assert {(r.modified_at.day, r.field): (r.old_value, r.new_value, r.after_weighout) for r in got} == {
        (1, "weighout_ts"): (None, "2024-03-01 12:00:00", False),
        (2, "planned_qty"): ("40.000", "41.500", True),
        (2, "plant"): ("1000", None, True),
    }
