"""Material spelling variants and customer-name collisions against brute force in Python.

The names are made up for the test.
"""

from collections import Counter, defaultdict

from fixtures import record, records_frame

from weighyard.operators.names import customer_name_collisions, material_name_variants

MATERIALS = ["OPC Bag 50kg", "opc bag 50kg", " OPC  Bag 50kg", "OPC Bag 50kg", "OPC-Bag 50kg", "Straße Mix",
             "STRASSE MIX", "White Bag", "White Bag", None, "OPC Bag 50kg"]


def test_material_variants(spark):
    rows = [record(tedlr_shipment_no=str(i), tedlr_material_description=m) for i, m in enumerate(MATERIALS)]
    got = {(r.normalized, r.description, r.n_rows) for r in material_name_variants(records_frame(spark, rows))
           .collect()}
    counts = Counter(m for m in MATERIALS if m is not None)
    groups = defaultdict(set)
    for m in counts:
        groups[" ".join(m.casefold().split())].add(m)
    expected = {(n, m, counts[m]) for n, ms in groups.items() if len(ms) > 1 for m in ms}
    assert got == expected
    assert ("opc-bag 50kg", "OPC-Bag 50kg", 1) not in got


def test_customer_collisions(spark):
    pairs = [("Acme", "1"), ("Acme", "2"), ("Acme", "2"), ("acme", "3"), ("Birch", "4"), ("Birch", "4"),
             (None, "5"), ("Acme", None)]
    rows = [record(tedlr_shipment_no=str(i), tedlr_customer_name=n, tedlr_customer_no=c)
            for i, (n, c) in enumerate(pairs)]
    got = sorted(tuple(r) for r in customer_name_collisions(records_frame(spark, rows)).collect())
    assert got == [("Acme", "1", 2, 1), ("Acme", "2", 2, 2)]
