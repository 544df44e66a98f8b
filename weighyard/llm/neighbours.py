"""Nearest neighbours through learned partitions.

The neighbour graph of a sample is cut into parts of equal size that break few of its edges. A small
classifier then learns which part a vector belongs to. Every vector of the table is put into its most
probable part; a query looks into several of the most probable ones, as many as the sample needed to find
nearly all neighbours, and the vectors there are ranked by their exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weighyard.llm.frames import Shared

#: The partitioning is learned from at most about so many vectors; every vector is indexed.
FIT_VECTORS = 8_192
ROWS_PER_PART = 500
MOST_PARTS = 256
#: Share of a sampled vector's neighbours that must lie in the parts it is sent to.
WANTED_RECALL = 0.98
_GRAPH_NEIGHBOURS = 10
#: A task compares about so many queries with about so many rows of one part.
_BLOCK_ROWS, _BLOCK_QUERIES = 20_000, 20_000


def _neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """The k nearest other vectors of each, by blocks of rows. Only the k columns of a block outlive it."""
    squares = (vectors * vectors).sum(1)
    found = []
    for at in range(0, len(vectors), 512):
        gaps = squares - 2 * vectors[at:at + 512] @ vectors.T
        gaps[np.arange(len(gaps)), at + np.arange(len(gaps))] = np.inf
        found.append(np.argpartition(gaps, k - 1, 1)[:, :k].copy())
    return np.concatenate(found)


def partition_graph(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """Cut the graph into parts of at most 1.1 times the mean size. Parts grow around spread centres; then
    vectors move, most wished-for move first, to the part that holds most of their neighbours."""
    rng = np.random.default_rng(seed)
    n, most = len(vectors), int(np.ceil(1.1 * len(vectors) / parts))
    centres = vectors[rng.choice(n, parts, replace=False)]
    for _ in range(8):
        own = ((centres * centres).sum(1) - 2 * vectors @ centres.T).argmin(1)
        for p in np.unique(own):
            centres[p] = vectors[own == p].mean(0)
    wishes = -((centres * centres).sum(1) - 2 * vectors @ centres.T)
    part, sizes = np.full(n, -1), np.zeros(parts, int)
    for _ in range(rounds):
        gain = wishes - (wishes[np.arange(n), part][:, None] if part[0] >= 0 else wishes.mean(1)[:, None])
        target = gain.argmax(1)
        for v in np.argsort(-gain[np.arange(n), target]):
            if part[v] == target[v] or part[v] >= 0 and gain[v, target[v]] <= 0:
                continue
            to = target[v] if sizes[target[v]] < most else -1
            if part[v] < 0 and to < 0:  # its wish is full: the best part with room
                to = max(np.flatnonzero(sizes < most), key=lambda p: wishes[v, p])
            if to >= 0:
                sizes[part[v]] -= part[v] >= 0
                sizes[to] += 1
                part[v] = to
        held = np.zeros((n, parts))
        np.add.at(held, (np.repeat(np.arange(n), graph.shape[1]), part[graph].reshape(-1)), 1.0)
        np.add.at(held, (graph.reshape(-1), np.repeat(part, graph.shape[1])), 1.0)
        wishes = held
    return part


@dataclass
class Router:
    """A linear softmax classifier over scaled vectors, and how many parts a query visits."""

    weights: np.ndarray
    bias: np.ndarray
    scale: float
    visits: int

    def ranked_parts(self, vectors: np.ndarray) -> np.ndarray:
        return np.argsort(-(vectors / self.scale @ self.weights + self.bias), 1, kind="stable")


def fit_router(vectors: np.ndarray, parts: int, seed: int = 5) -> Router:
    """Partition the sample's neighbour graph, learn the parts, and count the visits queries need."""
    scale = float(np.sqrt((vectors * vectors).mean())) or 1.0
    if parts < 2 or len(vectors) <= max(parts, _GRAPH_NEIGHBOURS):
        return Router(np.zeros((vectors.shape[1], 1)), np.zeros(1), scale, 1)
    graph = _neighbour_graph(vectors, _GRAPH_NEIGHBOURS)
    labels = partition_graph(vectors, graph, parts, seed=seed)
    x, truth = vectors / scale, np.eye(parts)[labels]
    values = [np.zeros((x.shape[1], parts)), np.zeros(parts)]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, 301):
        z = x @ values[0] + values[1]
        p = np.exp(z - z.max(1, keepdims=True))
        slope = (p / p.sum(1, keepdims=True) - truth) / len(x)
        for i, g in enumerate((x.T @ slope + 1e-5 * values[0], slope.sum(0))):
            first[i] += 0.1 * (g - first[i])
            second[i] += 0.01 * (g * g - second[i])
            values[i] = values[i] - 0.05 * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.99 ** step)) + 1e-9)
    router = Router(values[0], values[1], scale, 1)
    ranked = router.ranked_parts(vectors)
    place = np.empty_like(ranked)
    np.put_along_axis(place, ranked, np.arange(parts)[None, :], 1)
    needed = np.sort(place[np.arange(len(x))[:, None], ranked[graph, 0]].reshape(-1))
    router.visits = int(min(parts, needed[int(WANTED_RECALL * (len(needed) - 1))] + 2))
    return router


def _rerank(k: int):
    def rank(rows: pa.Table, queries: pa.Table) -> pa.Table:
        out = [[], [], []]
        if rows.num_rows and queries.num_rows:
            vectors, asked = (np.array(t.column("vec").combine_chunks().flatten(), np.float64).reshape(t.num_rows, -1)
                              for t in (rows, queries))
            ids = np.array(rows.column("vec_id"), np.int64)
            for query, vector in zip(queries.column("query_id").to_pylist(), asked):
                gaps = np.sqrt(((vectors - vector) ** 2).sum(1))
                near = np.flatnonzero(ids != query)
                if len(near) > k:
                    near = near[gaps[near] <= np.partition(gaps[near], k - 1)[k - 1]]
                near = near[np.lexsort((ids[near], gaps[near]))[:k]]
                for column, values in zip(out, (np.full(len(near), query), ids[near], gaps[near])):
                    column.append(values)
        joined = [np.concatenate(c) if c else np.empty(0) for c in out]
        return pa.table({"query_id": pa.array(joined[0].astype(np.int64)), "vec_id": pa.array(joined[1].astype(np.int64)),
                         "score": pa.array(joined[2].astype(np.float64))})

    return rank


def nearest(vectors: DataFrame, is_query, k: int = 10, key: str = "vec_id", vector: str = "embedding",
            parts: int | None = None) -> DataFrame:
    """The k nearest rows of every row for which the condition `is_query` holds: query_id, rank, vec_id, score.

    Nearness is the Euclidean distance in double precision; ties go to the smaller id, and a row is no
    neighbour of its own id. Vectors that are null, all zero, hold a null or non-finite component, or have
    another length than most take no part, nor do rows without an id. With fewer than k candidates all are
    returned. Of many equal vectors only the k + 1 smallest ids can be returned, so only those are kept.
    """
    spark = vectors.sparkSession
    sound = ~F.exists(F.col("vec"), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col(key).cast("bigint").alias("vec_id"), F.col(vector).cast("array<double>").alias("vec"),
                          is_query.alias("asks")).where("vec_id IS NOT NULL AND vec IS NOT NULL")
    rows = rows.where(sound & F.exists("vec", lambda x: x != 0))
    lengths = rows.groupBy(F.size("vec").alias("d")).agg(
        F.count(F.lit(1)).alias("count"), F.count_if("asks").alias("asking")).orderBy(F.desc("count"), "d").first()
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    if lengths is None:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("vec") == lengths["d"])
    total = lengths["count"]
    share = min(1.0, FIT_VECTORS / total)
    sample = rows.where(F.pmod(F.xxhash64(F.lit("fit"), "vec_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    fitted = sample.orderBy("vec_id", "vec").select("vec").toArrow().column("vec").combine_chunks()
    fitted = np.unique(np.array(fitted.flatten(), np.float64).reshape(len(fitted), -1), axis=0)
    if parts is None:
        parts = min(MOST_PARTS, total // ROWS_PER_PART, len(fitted) // 40)
    router = Shared(spark, fit_router(fitted, max(1, parts)))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vec")
            if batch.num_rows:
                ranked = router.value.ranked_parts(np.array(column.flatten(), np.float64).reshape(batch.num_rows, -1))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(list(ranked.astype(np.int32)), pa.list_(pa.int32()))],
                    [*batch.schema.names, "parts"])

    same = Window.partitionBy("vec").orderBy("vec_id")
    kept = rows.select("vec_id", "vec").withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
    indexed = kept.drop("copy").mapInArrow(route, "vec_id bigint, vec array<double>, parts array<int>").select(
        "vec_id", "vec", F.element_at("parts", 1).alias("part"))
    sizes = {r["part"]: r["count"] for r in indexed.groupBy("part").count().collect()}  # one row a part
    blocks = {p: -(-n // _BLOCK_ROWS) for p, n in sizes.items()}
    lookup = F.create_map(*[F.lit(v) for pair in blocks.items() for v in pair])
    size_of = F.create_map(*[F.lit(v) for pair in sizes.items() for v in pair])

    asked = rows.where("asks").select(F.col("vec_id").alias("query_id"), "vec").distinct().withColumnRenamed("query_id", "vec_id")
    asked = asked.mapInArrow(route, "vec_id bigint, vec array<double>, parts array<int>").withColumnRenamed("vec_id", "query_id")
    # Visit the wanted number of parts, and more while those before hold too few rows to fill the answer.
    before = F.aggregate(F.slice("parts", 1, F.col("at")), F.lit(0).cast("bigint"),
                         lambda n, p: n + F.coalesce(size_of[p], F.lit(0)))
    visits = asked.select("query_id", "vec", "parts", F.posexplode("parts").alias("at", "part")).where(
        (F.col("at") < router.value.visits) | (before <= k)).where(lookup[F.col("part")].isNotNull())
    # Many queries may visit one part, so they too are cut into batches, each of which meets every block of rows.
    batches = -(-lengths["asking"] // _BLOCK_QUERIES) or 1
    visits = visits.select("query_id", "vec", "part", F.pmod(F.xxhash64("query_id"), F.lit(batches)).cast("int").alias("batch"),
                           F.explode(F.sequence(F.lit(0), lookup[F.col("part")] - 1)).alias("block"))
    placed = indexed.withColumn("block", F.pmod(F.xxhash64("vec_id"), lookup[F.col("part")]).cast("int")).withColumn(
        "batch", F.explode(F.sequence(F.lit(0), F.lit(batches - 1))))
    pair = ["part", "block", "batch"]
    found = placed.groupBy(*pair).cogroup(visits.groupBy(*pair)).applyInArrow(
        _rerank(k), "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    best = found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")
