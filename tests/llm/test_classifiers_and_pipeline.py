"""Held-out accuracy of the classifiers, and the stages of the corpus pipeline on the landed tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from weighyard.llm import quality, queries, toxicity


def _held_out(scores, tables, label):
    labels = {r.doc_id: r[label] for r in tables.select("doc_id", label).collect()}
    rows = [r for r in scores.collect() if r.held_out and r.doc_id in labels]
    hits = [(r.predicted, labels[r.doc_id]) for r in rows]
    return (sum(p for p, y in hits if y) / sum(y for _, y in hits),
            sum(p for p, y in hits if not y) / sum(1 - y for _, y in hits))


def test_quality_on_held_out_documents(spark, data_dir):
    good, bad = _held_out(queries.quality_scores(spark, f"{data_dir}/sf0.1"),
                          spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "quality")
    assert good >= 0.97 and bad <= 0.05


def test_toxicity_on_held_out_documents(spark, data_dir):
    toxic, clean = _held_out(queries.toxicity_scores(spark, f"{data_dir}/sf0.1"),
                             spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "toxic")
    assert toxic >= 0.8 and clean <= 0.02


def test_scores_without_a_model_and_of_odd_texts(spark):
    texts = spark.createDataFrame([(1, None), (2, ""), (3, "word " * 50_000)], "doc_id bigint, text string")
    assert quality.fit_quality(texts, texts.limit(0), texts) is None
    assert toxicity.fit_toxicity(texts, texts.selectExpr("doc_id", "CAST(NULL AS int) AS toxic")) is None
    # Labels of both classes, but none for a document that is there.
    assert toxicity.fit_toxicity(texts, spark.createDataFrame([(8, 0), (9, 1)], "doc_id bigint, toxic int")) is None
    both = texts.select(quality.quality_score(None)("text"), toxicity.toxicity_score(None, spark)("text")).collect()
    assert [tuple(r) for r in both] == [(0.5, 0.0)] * 3


def test_toxicity_fits_repeated_rows_once(spark):
    # Texts made up for the test: "vile" marks the toxic ones.
    docs = spark.createDataFrame([(i, f"{'vile' if i % 2 else 'kind'} words {i % 7}") for i in range(60)],
                                 "doc_id bigint, text string")
    labels = docs.selectExpr("doc_id", "CAST(doc_id % 2 AS int) AS toxic")
    odd = spark.createDataFrame([(None, "no id"), (99, None)], docs.schema)
    once, repeated = toxicity.fit_toxicity(docs, labels), toxicity.fit_toxicity(docs.union(docs).union(odd), labels)
    assert (once.embeddings == repeated.embeddings).all() and (once.thresholds == repeated.thresholds).all()
    scores = docs.select("doc_id", toxicity.toxicity_score(once, spark)("text").alias("score")).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in scores)


@pytest.mark.parametrize("folder", ["odd"])
def test_pipeline_stages(spark, data_dir, scratch, folder):
    tables = f"{data_dir}/{folder}"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, labels = docs.columns, {r.doc_id: r.quality for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before = {r[0] for r in docs.select("doc_id").collect()}
        stage(spark, docs, tables).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        after = {r[0] for r in docs.select("doc_id").collect()}
        assert after and after <= before
        assert docs.columns == (columns if number < 4 else [*columns, "shard"])
        if number == 0:
            good = [i for i in before if labels.get(i) == 1]
            assert sum(i in after for i in good) >= 0.97 * len(good)
            assert sum(i in after for i in before if labels.get(i) == 0) <= 3
    assert {r[0] for r in docs.select("shard").distinct().collect()} == set(range(16))


def _stage(name):
    return dict(corpus_pipeline.STAGES)[name]


def test_near_duplicates_go_by_row_not_by_id(spark):
    a, b = "one made up sentence of several plain words", "another text that shares nothing with it at all"
    rows = [(1, a), (1, a), (2, a), (2, b), (3, None), (3, None), (4, ""), (None, b)]
    kept = _stage("n-gram Jaccard join")(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "").collect()
    assert sorted(r.text or "" for r in kept) == sorted(["", "", "", a, b])


def test_mixing_keeps_the_columns_of_the_documents(spark):
    rows = [(i, "some words " * (i + 1), f"s{i % 2}", "mine", "also mine", i, None) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, target string, copies string, "
                                       "source_size int, __size string")
    mixed = _stage("mixing sources to target weights")(spark, docs, "")
    assert mixed.schema == docs.schema
    assert {tuple(r) for r in mixed.collect()} <= {tuple(r) for r in docs.collect()}


def test_stages_accept_an_empty_table(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, f"{data_dir}/odd").collect() == [], name


def test_toxicity_learns_from_every_labelled_document(spark, monkeypatch):
    # Texts made up for the test: "vile" marks the toxic ones.
    docs = spark.range(0, 12_000, 1, 4).selectExpr("id AS doc_id", "concat(IF(id % 2 = 1, 'vile', 'kind'), ' words ', id % 7) AS text")
    seen, first = [], toxicity._first_weights
    monkeypatch.setattr(toxicity, "_first_weights", lambda counts, documents, rng: seen.append(documents) or first(counts, documents, rng))
    monkeypatch.setattr(toxicity, "SHARE_DOCUMENTS", 4_000)
    model = toxicity.fit_toxicity(docs, docs.selectExpr("doc_id", "CAST(doc_id % 2 AS int) AS toxic"))
    assert 9_000 < seen[0].sum() < 10_200  # the others are held back for the thresholds
    wrong = docs.where((toxicity.toxicity_score(model, spark)("text") >= 0.5) != (F.col("doc_id") % 2 == 1))
    assert wrong.count() == 0
