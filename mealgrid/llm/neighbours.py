"""Nearest neighbours by a graph that links each vector with others close to it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mealgrid.llm.tables import read_table, stored

EDGES = "a long, b long, near float"
DEGREE = 32
BUCKET = 1000
# Searches also start from this many nodes anywhere, as no links may lead away from a query's own.
ENTRIES = 32


def _matrix(codes: pa.Array) -> np.ndarray:
    """Codes as rows of a matrix; a code is a vector of length 1 in single precision."""
    data = b"".join(codes.to_pylist())
    return np.frombuffer(data, np.float32).reshape(len(codes), -1)


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, codes = [], []
        for i, v in zip(batch.column("id").to_pylist(), batch.column("vector")):
            x = v.values.to_numpy(zero_copy_only=False).astype(float)
            ids.append(i)
            x = x / np.abs(x).max()
            codes.append((x / np.linalg.norm(x)).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(codes, pa.binary())], ["id", "code"])


def _closest(edges: DataFrame, degree: int = DEGREE) -> DataFrame:
    """Each node's nearest neighbours so far."""
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("near"), "b"))
    return edges.groupBy("a", "b").agg(F.max("near").alias("near")).withColumn("_r", rank).where(F.col("_r") <= degree).drop("_r")


def _all_near(group: pd.DataFrame) -> pd.DataFrame:
    """The nearest neighbours of every member within a small group."""
    ids, x = group["id"].to_numpy(), _matrix(pa.array(group["code"]))
    near = x @ x.T
    np.fill_diagonal(near, -2)
    k = min(DEGREE // 2, len(ids) - 1)
    if k < 1:
        return pd.DataFrame({"a": ids[:0], "b": ids[:0], "near": near[0, :0]})
    best = np.argpartition(-near, k - 1, axis=1)[:, :k]
    return pd.DataFrame({"a": np.repeat(ids, k), "b": ids[best].ravel(), "near": np.take_along_axis(near, best, 1).ravel()})


def _introduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Introduce the neighbours of a node to each other; keep what improves on their worst."""
    for batch in batches:
        out = []
        for row in batch.column("around"):
            around = row.values
            ids, x = around.field("b").to_numpy(), _matrix(around.field("code"))
            near = x @ x.T
            np.fill_diagonal(near, -2)
            k = min(8, len(ids))
            best = np.argpartition(-near, k - 1, axis=1)[:, :k]
            value = np.take_along_axis(near, best, 1)
            i, j = np.nonzero(value > around.field("worst").to_numpy()[:, None])
            out.append((ids[i], ids[best[i, j]], value[i, j]))
        a, b, near = (np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.float32),)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(near, pa.float32())], ["a", "b", "near"])


def neighbour_graph(points: DataFrame, rounds: int = 3, tables: int = 3, seed: int = 7) -> DataFrame:
    """NN-descent: a, b and near (cosine) for about the ``DEGREE`` nearest neighbours of each node.

    ``points`` has id and code.  Random planes deal nodes into small groups for a first guess; then
    every round joins each node's neighbours, and nodes that name it, with one another, since a
    neighbour of a neighbour is likely one too.
    """
    count = points.count()
    bits = max(0, int(np.ceil(np.log2(max(count, 1) / (BUCKET / 2)))))

    def dealt(batches):
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column("code"))
                planes = np.random.default_rng(seed).normal(size=(tables, x.shape[1], bits))
                for t in range(tables):
                    side = (x @ planes[t] > 0) @ (1 << np.arange(bits, dtype=np.int64))
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(x), t, np.int32)), pa.array(side.astype(np.int64))],
                                                     ["id", "code", "table", "bucket"])

    buckets = stored(points.mapInArrow(dealt, "id long, code binary, table int, bucket long"), "vector-buckets")
    sizes = buckets.groupBy("table", "bucket").agg(F.ceil(F.count("*") / BUCKET).alias("_parts"))
    # A crowded bucket is dealt on at random.
    groups = buckets.join(sizes, ["table", "bucket"]).withColumn("_part", F.pmod(F.xxhash64("id", "table"), F.col("_parts")))
    graph = stored(_closest(groups.groupBy("table", "bucket", "_part").applyInPandas(_all_near, EDGES)), "graph")
    for _ in range(rounds):
        worst = graph.groupBy("a").agg(F.min("near").alias("_near"), F.count("*").alias("_n")).select(
            F.col("a").alias("b"), F.when(F.col("_n") >= DEGREE, F.col("_near")).otherwise(-2.0).cast("float").alias("worst"))
        known = points.select(F.col("id").alias("b"), "code").join(worst, "b")
        named = _closest(graph.select(F.col("b").alias("a"), F.col("a").alias("b"), "near"), DEGREE // 2)
        around = (graph.select("a", "b").unionByName(named.select("a", "b")).distinct().join(known, "b")
                  .groupBy("a").agg(F.collect_list(F.struct("b", "code", "worst")).alias("around")))
        graph = stored(_closest(graph.unionByName(around.select("around").mapInArrow(_introduced, EDGES))), "graph")
    return graph


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            near = np.einsum("ij,ij->i", _matrix(batch.column("asked")), _matrix(batch.column("code")))
            yield pa.RecordBatch.from_arrays([batch.column("query"), batch.column("node"), pa.array(near, pa.float32())],
                                             ["query", "node", "near"])


def greedy_search(graph: DataFrame, points: DataFrame, queries: DataFrame, beam: int = 400, step: int = 80,
                  entries: int = ENTRIES) -> DataFrame:
    """Walk the graph from each query's node, and from ``entries`` others, to the nearest ones: query, node, near.

    ``queries`` has query and node.  Every round follows the links of the ``step`` nearest nodes not yet
    followed among the ``beam`` nearest seen, for all queries at once, until none is left.
    """
    asked = queries.join(points, F.col("node") == F.col("id")).select("query", F.col("code").alias("asked"))
    links = graph.select(F.col("a").alias("node"), "b")

    def compared(pairs: DataFrame) -> DataFrame:
        return (pairs.join(points.withColumnRenamed("id", "node"), "node").join(asked, "query")
                .select("query", "node", "asked", "code").mapInArrow(_compared, "query long, node long, near float")
                .withColumn("followed", F.lit(False)))

    anywhere = [r.id for r in points.select("id").orderBy(F.xxhash64("id"), "id").limit(entries).collect()]
    starts = F.array_distinct(F.concat(F.array("node"), F.array(*[F.lit(i) for i in anywhere]).cast("array<bigint>")))
    seen = stored(compared(queries.select("query", F.explode(starts).alias("node"))), "seen")
    order = Window.partitionBy("query").orderBy(F.desc("near"), "node")
    while True:
        ranked = seen.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= beam).drop("_r")
        turn = F.row_number().over(Window.partitionBy("query", "followed").orderBy(F.desc("near"), "node"))
        now = stored(ranked.withColumn("_now", ~F.col("followed") & (turn <= step)), "turn")
        if now.where("_now").isEmpty():
            break
        new = (now.where("_now").select("query", "node").join(links, "node").select("query", F.col("b").alias("node")).distinct()
               .join(seen.select("query", "node"), ["query", "node"], "left_anti"))
        seen = stored(now.select("query", "node", "near", (F.col("followed") | F.col("_now")).alias("followed"))
                      .unionByName(compared(new)), "seen")
    return seen.select("query", "node", "near")


def _exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        score = []
        for a, b in zip(batch.column("asked"), batch.column("vector")):
            x, y = (v.values.to_numpy(zero_copy_only=False).astype(float) for v in (a, b))
            score.append(float(x @ y / (np.sqrt(x @ x) * np.sqrt(y @ y))))
        yield pa.RecordBatch.from_arrays([batch.column("query"), batch.column("ids"), pa.array(score, pa.float64())], ["query", "ids", "score"])


def nearest(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """The ``k`` nearest other rows of each query row by cosine: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on vec_id.  Equal vectors are one
    node of the graph, which stands for its smallest ids; so a vector that fills a third of the
    table costs no more than others.  The nearest nodes found are compared again exactly.

    Ties go to the smaller id.  Vectors that are null, empty or zero, or hold null or non-finite
    components, and rows with a null id take no part, nor do vectors whose length isn't the commonest (of
    equally common ones the smallest); a query has fewer rows if there are
    fewer candidates; an empty table gives an empty one; other columns are ignored.
    """
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    valid = vectors.where(F.col("vec_id").isNotNull() & F.forall("embedding", fine) & F.exists("embedding", lambda x: x != 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda x: x + F.lit(0).cast("float")).alias("vector"))
    length = valid.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    valid = valid.where(F.size("vector") == (length.n if length else 0))
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    nodes = stored(valid.withColumn("_r", rank).where(F.col("_r") <= k + 1).groupBy("vector")
                   .agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).withColumn("id", F.get("ids", F.lit(0))), "vectors")
    points = stored(nodes.select("id", "vector").mapInArrow(_coded, "id long, code binary"), "vector-codes")
    queries = stored(valid.where(is_query).join(nodes.select("vector", "id"), "vector").select(
        F.col("vec_id").alias("query"), F.col("id").alias("node"), F.col("vector").alias("asked")), "queries")
    found = greedy_search(neighbour_graph(points), points, queries.select("query", "node"), entries=max(ENTRIES, k + 1))
    close = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("near"), "node"))
    pairs = (found.withColumn("_r", close).where(F.col("_r") <= 4 * k + 1).join(nodes.withColumnRenamed("id", "node"), "node")
             .join(queries.select("query", "asked"), "query").select("query", "ids", "asked", "vector"))
    each = (pairs.mapInArrow(_exact, "query long, ids array<long>, score double")
            .select(F.col("query").alias("query_id"), F.explode("ids").alias("vec_id"), "score").where(F.col("query_id") != F.col("vec_id")))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return each.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
