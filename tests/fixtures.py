"""Small hand-made shipment tables shared by the tests. All values are invented."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from weighyard.schema import RECORD_COLUMNS, RECORD_SCHEMA, SHIPMENT_COLUMNS, SHIPMENT_SCHEMA

AS_OF = dt.datetime(2024, 3, 15, 14, 30)

# shipment_no, plant, division, customer, material, packer, planned_qty, net_weight, planning, weighin, weighout
# (\N is NULL, '' the empty string; stamps are yyyyMMddHHmmss)
GOLDEN = r"""
01|2000|01|Acme|OPC Bag|P1|50|50.2|20240315060000|20240315070000|20240315080000
02|2000|01|Acme|SRC Bag|P1|30|30.1|20240314200000|20240314233000|20240315000000
03|2000|02|Acme|OPC Bulk|P2|40|39.75|20240315063000|20240315073000|20240315090000
04|2000|02|Acme|SRC Bulk|P2|20|20.5|20240315064500|20240315074500|20240315091500
05|2000|01|Acme|OPC Bag|\N|25|\N|20240307000000|\N|\N
06|2000|01|Birch|OPC Bag|P1|35|\N|20240315100000|20240315110000|\N
07|1000|01|C&D <Co>|OPC Bag|P3|60|60.3|20240315050000|20240315060000|20240315070000
08|1000|02|Delta|OPC Bulk|\N|45|44.125|20240315080000|20240315090000|20240315100000
09|1000|02|Delta|SRC Bulk|\N|\N|\N|20240315120000||
10|3000|01|Elm|OPC Bag|P9|10|\N|20240315130000|\N|\N
11|1000|01|Elm|\N|P3|15|15|20240315070000|20240315080000|20240315090000
12|1000|01|Elm|White Bag|P3|70|70|20240314070000|20240314080000|20240314235959
13|2000|03|Birch|Clinker|P2|12|12.4|20240315090000|20240315100000|20240315110000
14|1000|01|Elm|OPC Bag|P3|5|5|20240215070000|20240215080000|20240215090000
15|1000|01|\N|OPC Bag||8|8|20240315110000|\N|20240315130000
"""


def _value(text):
    return None if text == r"\N" else text


def golden_raw_rows():
    rows = []
    for line in GOLDEN.strip().splitlines():
        parts = [_value(p) for p in line.split("|")]
        rows.append(parts)
    return rows


def _stamp(text):
    if text is None or text == "":
        return None
    return dt.datetime.strptime(text, "%Y%m%d%H%M%S")


def golden_shipments(spark):
    """The golden rows as typed shipments."""
    out = []
    for no, plant, div, cust, mat, packer, qty, net, planning, win, wout in golden_raw_rows():
        row = {c: None for c in SHIPMENT_COLUMNS}
        row.update(
            shipment_no=no, fetch_id=1, plant=plant, division=div, customer=cust, material=mat, packer=packer,
            planned_qty=Decimal(qty) if qty else None, net_weight=Decimal(net) if net else None,
            planning_ts=_stamp(planning), weighin_ts=_stamp(win), weighout_ts=_stamp(wout),
        )
        out.append(tuple(row[c] for c in SHIPMENT_COLUMNS))
    return spark.createDataFrame(out, SHIPMENT_SCHEMA)


def record(**fields):
    """One landed record with every field NULL unless given (fetch_id defaults to 1)."""
    row = {c: None for c in RECORD_COLUMNS}
    row["fetch_id"] = 1
    row.update(fields)
    return tuple(row[c] for c in RECORD_COLUMNS)


def records_frame(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)
