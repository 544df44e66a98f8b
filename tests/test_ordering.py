"""Distributed row numbering against Python's sort."""

import random

from weighyard.operators.ordering import number_rows


def test_number_rows_matches_sorted_positions(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", "c"]), rnd.randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, k int, id int").repartition(7)
    got = {r.id: r.seq for r in number_rows(df, ["k", "id"], num_partitions=5).collect()}
    expected = {row[2]: i + 1 for i, row in enumerate(sorted(rows, key=lambda r: (r[1], r[2])))}
    assert got == expected


def test_number_rows_within_groups(spark):
    rnd = random.Random(4)
    rows = [(rnd.choice(["a", "b", "c"]), rnd.randint(0, 50), i) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, k int, id int")
    got = {r.id: r.n for r in number_rows(df, ["k", "id"], partition_by=["g"], name="n", start=2,
                                          num_partitions=4).collect()}
    expected = {}
    for g in "abc":
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        expected.update({r[2]: i + 2 for i, r in enumerate(members)})
    assert got == expected
