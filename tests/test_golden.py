"""The board, customer and packer tables on a hand-made shipment set with worked-out results."""

from decimal import Decimal

import pytest
from fixtures import AS_OF, golden_shipments

from weighyard.functions.days import DAY_MATCH_DAY_OF_MONTH
from weighyard.operators.customers import customer_dispatch
from weighyard.operators.packers import packer_output

STATUS = """
all,Clinker,0,0,1,1
all,OPC Bag,43,3,3,3
all,OPC Bulk,0,0,2,2
all,SRC Bag,0,0,0,1
all,SRC Bulk,0,1,1,1
all,Total,43,4,7,8
2000,Clinker,0,0,1,1
2000,OPC Bag,25,1,2,1
2000,OPC Bulk,0,0,1,1
2000,SRC Bag,0,0,0,1
2000,SRC Bulk,0,0,1,1
2000,Total,25,1,5,5
1000,OPC Bag,8,1,1,2
1000,OPC Bulk,0,0,1,1
1000,SRC Bulk,0,1,0,0
1000,Total,8,2,2,3
"""


def _status_rows(df):
    return sorted(
        (r.scope, r.material, r.is_total, float(r.qty), r.trucks_awaiting, r.trucks_inside, r.trucks_departed)
        for r in df.collect()
    )


def _expected_status(text):
    out = []
    for line in text.strip().splitlines():
        scope, mat, qty, a, i, d = line.split(",")
        out.append((scope, mat, mat == "Total", float(qty), int(a), int(i), int(d)))
    return sorted(out)


CUSTOMERS = [
    ("2000", "Acme", "OPC Bag", 50, "OPC Bulk", 39.75),
    ("2000", "Acme", "OPC Bag", 50, "SRC Bulk", 20.5),
    ("2000", "Acme", "SRC Bag", 30, "OPC Bulk", 39.75),
    ("2000", "Acme", "SRC Bag", 30, "SRC Bulk", 20.5),
    ("1000", "C&D <Co>", "OPC Bag", 60, None, None),
    ("1000", "Delta", None, 0, "OPC Bulk", 44.125),
]


def _customer_rows(df):
    return sorted(
        (r.plant, r.customer, r.bagged_material, r.qty_bagged, r.bulk_material,
         None if r.qty_bulk is None else float(r.qty_bulk))
        for r in df.collect()
    )


def _key(rows):
    return sorted(rows, key=lambda r: tuple("" if v is None else str(v) for v in r))


def test_customer_pairs(spark):
    df = customer_dispatch(golden_shipments(spark), AS_OF, ["2000", "1000"], 8)
    assert _key(_customer_rows(df)) == _key(CUSTOMERS)
    assert dict(df.dtypes)["qty_bagged"] == "bigint"


def test_customer_day_of_month_without_lookback(spark):
    df = customer_dispatch(golden_shipments(spark), AS_OF, ["1000"], 40, day_match=DAY_MATCH_DAY_OF_MONTH)
    assert ("1000", "Elm", "OPC Bag", 5, None, None) in _customer_rows(df)


def test_fractional_bagged_sum_fails_unless_lenient(spark):
    ships = golden_shipments(spark)
    from pyspark.sql import functions as F

    fractional = ships.withColumn(
        "planned_qty", F.when(F.col("shipment_no") == "01", F.lit(Decimal("10.5")).cast("decimal(18,3)"))
        .otherwise(F.col("planned_qty")))
    with pytest.raises(Exception, match="fractional"):
        customer_dispatch(fractional, AS_OF, ["2000"], 8).collect()
    lenient = customer_dispatch(fractional, AS_OF, ["2000"], 8, strict=False)
    assert Decimal("10.500") in {r.qty_bagged for r in lenient.collect()}


def test_packers(spark):
    df = packer_output(golden_shipments(spark), AS_OF, ["2000", "1000"], 8)
    got = sorted((r.plant, r.packer, float(r.qty)) for r in df.collect())
    assert got == sorted([("2000", "P1", 80.0), ("2000", "P2", 72.0), ("1000", "", 8.0), ("1000", "P3", 75.0)])


def test_packers_day_of_month(spark):
    df = packer_output(golden_shipments(spark), AS_OF, ["1000"], 40, day_match=DAY_MATCH_DAY_OF_MONTH)
    assert {r.packer: float(r.qty) for r in df.collect()}["P3"] == 80.0
