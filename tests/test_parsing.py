"""Stamp, quantity and record-time parsing, and the naming of malformed fields."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from fixtures import record, records_frame

from weighyard.functions.numbers import parse_quantity, quantity_is_malformed, to_whole
from weighyard.functions.stamps import parse_stamp, stamp_is_malformed
from weighyard.operators.ingest import malformed_fields, type_records
from weighyard.schema import FEED_FIELDS, require_columns

STAMPS = [
    ("20240315", "143000", dt.datetime(2024, 3, 15, 14, 30), False),
    ("", "", None, False),
    (None, "143000", None, False),
    ("20240315", None, None, False),
    ("00000000", "000000", None, True),
    ("20240315", "", None, True),
    ("20240315", "63000", None, True),
    ("20240230", "100000", None, True),
    ("20240315", "246000", None, True),
    ("2024031", "5123456", dt.datetime(2024, 3, 15, 12, 34, 56), False),
    ("20240310", "023000", dt.datetime(2024, 3, 10, 2, 30), False),
]


def test_stamps(spark):
    df = spark.createDataFrame([(d, t) for d, t, _, _ in STAMPS], "d string, t string")
    got = df.select(parse_stamp("d", "t").alias("ts"), stamp_is_malformed("d", "t").alias("bad")).collect()
    assert [(r.ts, r.bad) for r in got] == [(ts, bad) for _, _, ts, bad in STAMPS]


def test_strict_stamp_raises(spark):
    df = spark.createDataFrame([("00000000", "000000")], "d string, t string")
    with pytest.raises(Exception, match="malformed stamp"):
        df.select(parse_stamp("d", "t", strict=True)).collect()


QUANTITIES = [
    ("50", Decimal("50.000"), False),
    (" 340.000 ", Decimal("340.000"), False),
    ("-1.5", Decimal("-1.500"), False),
    ("", None, False),
    ("   ", None, False),
    (None, None, False),
    ("N/A", None, True),
    ("35,000", None, True),
    ("1.2345", None, True),
    ("1e3", None, True),
    (".5", None, True),
    ("780.0", Decimal("780.000"), False),
]


def test_quantities(spark):
    df = spark.createDataFrame([(q,) for q, _, _ in QUANTITIES], "q string")
    got = df.select(parse_quantity("q").alias("v"), quantity_is_malformed("q").alias("bad")).collect()
    assert [(r.v, r.bad) for r in got] == [(v, bad) for _, v, bad in QUANTITIES]


def test_to_whole(spark):
    df = spark.createDataFrame([(Decimal("10.000"),)], "q decimal(28,3)")
    assert df.select(to_whole("q")).collect()[0][0] == 10
    frac = spark.createDataFrame([(Decimal("10.500"),)], "q decimal(28,3)")
    with pytest.raises(Exception, match="fractional"):
        frac.select(to_whole("q")).collect()
    assert frac.select(to_whole("q", strict=False)).collect()[0][0] == Decimal("10.500")


def test_type_records_and_malformed_fields(spark):
    rows = [
        record(tedlr_shipment_no="1", tedlr_planned_qty=" 12.5 ", tedlr_planning_date="20240315",
               tedlr_planning_time="101010", modifiedon="2024-03-15 10:10:10", tedlr_material_description=" Mixed  "),
        record(tedlr_shipment_no="2", tedlr_planned_qty="N/A", tedlr_weighin_date="00000000",
               tedlr_weighin_time="000000", modifiedon="not a time"),
        record(tedlr_shipment_no="2", tedlr_planned_qty="N/A", tedlr_weighin_date="00000000",
               tedlr_weighin_time="000000", modifiedon="not a time"),
    ]
    recs = records_frame(spark, rows)
    typed = type_records(recs).orderBy("shipment_no").collect()
    assert len(typed) == 3
    assert typed[0].planned_qty == Decimal("12.500")
    assert typed[0].material == " Mixed  "
    assert typed[0].planning_ts == dt.datetime(2024, 3, 15, 10, 10, 10)
    assert typed[0].modified_at == dt.datetime(2024, 3, 15, 10, 10, 10)
    assert typed[1].planned_qty is None and typed[1].weighin_ts is None and typed[1].modified_at is None
    found = [r[0] for r in recs.select(malformed_fields()).collect()]
    assert sorted(map(len, found)) == [0, 3, 3]
    assert sorted(max(found, key=len)) == ["tedlr_planned_qty", "tedlr_weighin_date", "tedlr_weighin_time"]


def test_missing_field_is_named():
    with pytest.raises(ValueError, match="tedlr_plant"):
        require_columns(["tedlr_shipment_no"], ["tedlr_shipment_no", "tedlr_plant"])


def test_reading_a_table_without_a_field_fails(spark, scratch):
    from weighyard.sources.feed import read_shipment_records

    rows = [record(tedlr_shipment_no="1")]
    records_frame(spark, rows).drop("tedlr_plant").write.parquet(f"{scratch}/shipment_records.parquet")
    with pytest.raises(ValueError, match="tedlr_plant"):
        read_shipment_records(spark, scratch)


def test_json_round_trip(spark, scratch):
    import json
    from pathlib import Path

    from weighyard.plans.landing import ingest_response_files
    from weighyard.schema import FEED_FIELDS

    rows = [record(tedlr_shipment_no="1", tedlr_division="01", tedlr_material_description=" Ça\n va ", fetch_id=7),
            record(tedlr_shipment_no="2", tedlr_plant=None, fetch_id=8), record(tedlr_shipment_no="3", fetch_id=8)]
    for fetch in (7, 8):
        folder = Path(scratch, "responses", f"fetch_id={fetch}")
        folder.mkdir(parents=True)
        (folder / "response.json").write_text(json.dumps(
            [dict(zip(FEED_FIELDS, r)) for r in rows if r[-1] == fetch], indent=1, ensure_ascii=False))
    got = ingest_response_files(spark, f"{scratch}/responses", workspace=scratch).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, map(tuple, rows)))


def _python_quantity(text):
    """The quantity rule in plain Python: optional '-', digits, optionally '.' and 1-3 digits."""
    import re

    if text is None:
        return None
    s = re.sub(r"^\s+|\s+$", "", text)
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]{1,3})?", s):
        return None
    value = Decimal(s)
    return value.quantize(Decimal("0.001")) if abs(value) < Decimal(10) ** 15 else None


def _python_stamp(date, time):
    """The stamp rule in plain Python: NULL part or two empty parts is absent; else 14 digits of a real time."""
    import datetime as dt
    import re

    if date is None or time is None or (date == "" and time == ""):
        return None
    text = date + time
    if not re.fullmatch(r"[0-9]{14}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y%m%d%H%M%S")
    except ValueError:
        return None


def test_quantities_and_stamps_match_plain_python_on_odd_text(spark):
    import random

    from weighyard.functions.numbers import parse_quantity
    from weighyard.functions.stamps import parse_stamp

    rnd = random.Random(5)
    pieces = ["0", "7", "40", "-", ".", "000", " ", "\t", "N/A", ",", "1e3", "99999999999999999", "12.3456"]
    quantities = [None, "", " ", "35,000", "-0.000", "007.5"] + [
        "".join(rnd.choice(pieces) for _ in range(rnd.randint(1, 4))) for _ in range(400)]
    dates = [None, "", "20240229", "20230229", "20241301", "00000000", "2024031", "20240315"]
    times = [None, "", "000000", "235959", "240000", "93000", "126000", "101010"]
    stamps = [(rnd.choice(dates), rnd.choice(times)) for _ in range(300)]
    rows = [(q, d, t) for q, (d, t) in zip(quantities, stamps + [(None, None)] * len(quantities))]
    df = spark.createDataFrame(rows, "q string, d string, t string")
    got = df.select("q", "d", "t", parse_quantity("q").alias("qty"), parse_stamp("d", "t").alias("ts")).collect()
    for r in got:
        assert r.qty == _python_quantity(r.q), r.q
        assert r.ts == _python_stamp(r.d, r.t), (r.d, r.t)


def test_malformed_fields_show_in_the_typed_columns(spark):
    rows = [record(tedlr_planned_qty=q, tedlr_planning_date=d, tedlr_planning_time=t)
            for (q, _, _), (d, t, _, _) in zip(QUANTITIES, STAMPS + STAMPS)]
    typed = type_records(records_frame(spark, rows), {f: F.col(f) for f in FEED_FIELDS})
    found = typed.select(malformed_fields(), malformed_fields(typed=True)).collect()
    assert all(a == b for a, b in found) and len({tuple(a) for a, _ in found}) == 4
