"""The text operators applied to a folder of tables, each over its whole table.

Every function takes the session and the folder and returns one row for each document,
conversation, page or match, as its docstring says.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighyard.llm import chat as chat_format
from weighyard.llm import decontamination, frames, infilling, licenses, mixing, near_duplicates, neighbours, quality, sharding, token_alignment, token_files, toxicity, urls
from weighyard.sources.storage import workspace


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into 16 contiguous shards of near-equal bytes."""
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", sharding.byte_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    placed = sharding.assign_shards(docs, shards=16, order_by=("doc_id", "text_crc32"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def measured(docs: DataFrame) -> DataFrame:
    """Add the words of each document and a number in [0, 1) that its id and text decide."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumns({"__size": frames.word_count(F.col("text")),
                             "__dice": mixing.dice(F.col("doc_id"), F.crc32(text))})


def balanced_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the sources to weighted word targets; `taken` counts repeats of a document."""
    docs = measured(_table(spark, tables_dir, "documents")).select("doc_id", "source", "__size", "__dice")
    docs = frames.cut_lineage(docs)
    mixed = mixing.apply_mix(docs, mixing.plan_mix(docs))
    return mixed.select("doc_id", F.col("__size").alias("size"), "source_size", "target",
                        (F.col("copies") * F.col("__size")).alias("taken"),
                        "source", "copies")


URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every page's url by the longest host and path rule; pages that no rule fits are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(_table(spark, tables_dir, "pages"), rules)


def scanned_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan every document for license phrases and notices."""
    return licenses.scan_licenses(_table(spark, tables_dir, "documents"))


def _chat_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for key, formatted, *tokens in zip(*(batch.column(name) for name in (
                "conv_id", "formatted", "token_starts", "token_ends", "loss_mask"))):
            formatted = formatted.as_py()
            starts, ends, mask = (t.values.to_numpy(zero_copy_only=False) for t in tokens)
            turns = chat_format.read_turns(formatted)
            learned = "".join(chat_format.masked_text(formatted, starts, ends, mask))
            rows.append({
                "conv_id": key.as_py(), "n_turns": len(turns),
                "turns_sha256": hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                "loss_chars": len(learned), "loss_sha256": hashlib.sha256(learned.encode()).hexdigest(),
                "formatted_chars": len(formatted), "n_tokens": len(mask)})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
            ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("n_tokens", pa.int64())]))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations (columns conv_id, turn, role, text) and read the result back: digests of the
    turns parsed from the formatted text, and of the text that the loss mask covers."""
    return chat_format.format_chats(conversations).mapInArrow(
        _chat_digests, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
                       "formatted_chars bigint, n_tokens bigint")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every row whose vec_id is divisible by 100, among all rows."""
    return neighbours.nearest(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold a benchmark passage, with the passage, its edits and its place."""
    return decontamination.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def _bucket(modulus: int):
    """Remainder of a checksum of the id as text: decides which documents are held out from fitting."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(modulus))


def _labels(spark: SparkSession, tables_dir: str, label: str) -> DataFrame:
    """One label for each document; contradictory rows leave the lower one."""
    return _table(spark, tables_dir, "labels").where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.min(label).alias(label))


def quality_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> quality.QualityModel | None:
    """Fit on documents labelled good and on unlabelled ones, none of them held out."""
    fold = docs.select("doc_id").where(_bucket(4) != 2)
    labels = _labels(spark, tables_dir, "quality")
    return quality.fit_quality(docs, fold.join(labels.where("quality = 1"), "doc_id", "left_semi"),
                               fold.join(labels, "doc_id", "left_anti"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality; 0.7 and above counts as good."""
    docs = _table(spark, tables_dir, "documents")
    score = quality.quality_score(quality_model(spark, docs, tables_dir))
    scored = docs.select("doc_id", (_bucket(4) == 2).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity; 0.5 and above counts as toxic."""
    docs = _table(spark, tables_dir, "documents")
    labels = _labels(spark, tables_dir, "toxic").where(_bucket(5) != 0)
    score = toxicity.toxicity_score(toxicity.fit_toxicity(docs, labels), spark)
    scored = docs.select("doc_id", (_bucket(5) == 0).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near duplicates of every document, at five-word shingles and a similarity of 0.75."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to compressed files and describe each document as read from them:
    where its ids begin in the corpus, their number and their checksum."""
    path = f"{workspace(spark)}/token_files/{uuid.uuid4().hex}"
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path)
    return token_files.read_documents(spark, path).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def infilling_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn all documents into fill-in-the-middle texts and back, and describe both."""
    output = infilling.with_digest(infilling.output_pieces(_table(spark, tables_dir, "documents")), "output_sha256")
    restored = infilling.with_digest(infilling.restored_pieces(output), "restored_sha256").drop("packed")
    same = ["key", "units", "form", "prefix_chars", "middle_chars"]
    documents = restored.groupBy("row").agg(*(F.first(c).alias(c) for c in same), F.max("output_sha256").alias("output_sha256"),
                                            F.max("restored_sha256").alias("restored_sha256"))
    return documents.select(F.col("key").alias("doc_id"), F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
                            "output_sha256", "restored_sha256")


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align the tokens of two vocabularies over all documents, with how common their links are."""
    return token_alignment.align_tokens(_table(spark, tables_dir, "documents"))
