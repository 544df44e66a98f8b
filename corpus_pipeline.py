"""From raw web documents to shards of a training corpus.

Each stage takes the documents that the one before kept and returns them with the same columns; the last
one adds the shard. `run` writes every stage as Parquet in the session's shared folder and reads it again,
so a lost executor costs no earlier stage.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.partitionBy("shard").parquet("/data/shards")
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighyard.llm import decontamination, frames, mixing, near_duplicates, quality, queries, sharding
from weighyard.sources.storage import workspace

#: A document goes if it is more likely bad than good.
LEAST_QUALITY = 0.5


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier, fitted on the labels in the folder, calls good. Null and
    empty texts are scored like any other."""
    score = quality.quality_score(queries.quality_model(spark, docs, tables_dir))
    return docs.where(score("text") >= LEAST_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each class of near duplicates, whatever ids its rows have; rows without words stay.

    A row is known by a 64-bit hash of its id and text, and the smallest of a class stays. Rows that agree in
    both share a hash, so what is left of those is reduced to one row in a second step that moves no others.
    """
    marked = docs.withColumn("__row", F.xxhash64("doc_id", F.lit("|"), "text"))
    classes = frames.cut_lineage(near_duplicates.near_duplicates(marked.select("__row", "text"), key="__row").where("n_shingles > 0"))
    others = frames.cut_lineage(classes.where("component_id <> __row").select("__row").distinct())
    kept = frames.without_keys(marked, others, "__row")
    repeated = frames.cut_lineage(classes.where("component_id = __row").groupBy("__row").count().where("count > 1").select("__row"))
    if not repeated.limit(1).count():
        return kept.drop("__row")
    single = kept.join(repeated, "__row", "left_semi").dropDuplicates(["__row"])
    return frames.without_keys(kept, repeated, "__row").unionByName(single).drop("__row")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that hold no passage of the benchmark in the folder."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source meets its share of words. A null source is a source;
    documents without words stay once."""
    # The document travels as one column, so its own columns never meet those of the mix.
    packed = docs.select(F.struct(*docs.columns).alias("__document"), "doc_id", "source", "text")
    measured = queries.measured(packed).drop("doc_id", "text")
    mixed = mixing.apply_mix(measured, mixing.plan_mix(measured))
    return mixed.select("__document", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("__document.*")


def cut_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the shard, of 16 with near-equal bytes. A null or empty text counts one byte; a column named shard is
    replaced."""
    return sharding.label_shards(docs, shards=16)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    root = f"{workspace(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/stage={number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
