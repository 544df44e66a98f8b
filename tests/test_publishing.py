"""Published files: one task writes them, and no more than that."""

from pyspark.sql import functions as F

from weighyard.sources.storage import publish_file


def test_rows_are_finished_before_one_task_writes_them(spark, scratch):
    rows = spark.range(0, 80, 1, 8).select("id", F.spark_partition_id().alias("made_in"))
    written = spark.read.parquet(publish_file(rows, scratch)).collect()
    assert len(written) == 80 and {r.made_in for r in written} == set(range(8))
