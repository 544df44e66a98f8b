"""Repeated feed rows: what counts as identical, and how much of a row moves to find out."""

import pytest
from fixtures import record, records_frame
from pyspark.sql import functions as F

from weighyard.operators.feed_health import duplicate_rows, feed_quality_by_fetch
from weighyard.schema import FETCH_SCHEMA

ROWS = [record(tedlr_plant="ab", tedlr_division="c"), record(tedlr_plant="a", tedlr_division="bc"),
        record(tedlr_plant=None, tedlr_division="x"), record(tedlr_plant="x", tedlr_division=None),
        record(tedlr_plant=None, tedlr_division="x"), record(tedlr_plant="", tedlr_division="x")]


@pytest.mark.parametrize("most_sent", [100, 0])
def test_only_rows_identical_in_every_column_are_repeats(spark, most_sent):
    found = duplicate_rows(records_frame(spark, ROWS), most_sent).collect()
    assert [(r.tedlr_plant, r.tedlr_division, r.copies) for r in found] == [(None, "x", 2)]


def test_quality_counts_repeats_without_moving_whole_rows(spark):
    records = records_frame(spark, ROWS)
    fetches = records.select("fetch_id").distinct().select(
        *[(F.col("fetch_id") if f.name == "fetch_id" else F.lit("records" if f.name == "landing" else None).cast(f.dataType)).alias(f.name)
          for f in FETCH_SCHEMA])
    quality = feed_quality_by_fetch(records, fetches)
    assert [(r.n_rows, r.repeated_rows, r.missing_key_rows) for r in quality.collect()] == [(6, 1, 6)]
    plan = quality._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(tedlr_" not in plan
