"""A Spark session configured for these jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from weighyard.sources.storage import checkpoint_dir as checkpoint_dir_of


def build_session(app_name: str = "weighyard", master: str | None = None, shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """Get or create a session with adaptive execution on and the session clock pinned to UTC.

    Plant stamps are zone-free (TIMESTAMP_NTZ) and fetch times are instants, so results do not
    depend on the zone; UTC only makes displayed instants unambiguous. Pass `checkpoint_dir` only
    where the cluster does not name a shared `spark.checkpoint.dir` itself.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_dir_of(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
