"""Approximate nearest neighbours by inner product, with a graph built by NN-descent.

Every vector starts with neighbours from random buckets. Then the neighbours of each node, forwards
and backwards, meet in a Spark join and are compared with each other: a neighbour of a neighbour is
likely a neighbour. Queries walk the graph greedily, always to the best nodes found so far, and the
nodes at the end are ranked by their exact scores. Equal vectors share a node. Long vectors can be
the nearest of queries that lie far from them, so each walk also starts from the longest ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from quarry.llm.storage import stored

NEAREST = 20
#: Neighbours that each node keeps.
DEGREE = 24
TABLES = 4
ROUNDS = 4
#: Best nodes of a query that are walked to; a search ends when all of them have been visited.
BEAM = 256
#: Expected nodes of a starting bucket, and most nodes that are compared with each other at once.
BUCKET, GROUP = 64, 256
#: Longest nodes that every query is compared with, and how many of them, the best, it walks on from.
LONGEST, ENTRIES = 256, 8
#: Neighbours that a node can gain from one group.
_GAINED = 5


def _codes(batches: Iterator[pa.RecordBatch], longest: float) -> Iterator[pa.RecordBatch]:
    """Vectors as one byte per number on a scale of their own, behind that scale, the squared length and the rest.

    The rest is one more number that gives all vectors the same length. With equal lengths, the
    largest inner product is also the least distance, which the descent needs.
    """
    for batch in batches:
        vectors = np.array(batch.column("vector").to_pylist(), np.float64).reshape(batch.num_rows, -1)
        squares, scales = (vectors**2).sum(axis=1), np.abs(vectors).max(axis=1, initial=0) / 127
        heads = np.column_stack([scales, squares, np.sqrt(np.maximum(longest**2 - squares, 0))])
        codes = np.rint(vectors / scales[:, None]).astype(np.int8)
        joined = [h.tobytes() + c.tobytes() for h, c in zip(heads, codes)]
        yield pa.RecordBatch.from_pydict({"node": batch.column("node"), "code": pa.array(joined, pa.binary()), "length": np.sqrt(squares)})


def _decoded(codes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of each vector on its own scale, and the columns scale, squared length and rest."""
    data = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(len(codes), -1)
    return data[:, 24:].view(np.int8).astype(np.float32), np.ascontiguousarray(data[:, :24]).view(np.float64)


def _buckets(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Each node in a random bucket of every table: the sides of hyperplanes on which it lies."""
    random = np.random.default_rng(11)
    planes = None
    for batch in batches:
        vectors, _ = _decoded(batch.column("code"))
        planes = random.normal(size=(TABLES, vectors.shape[1], bits)) if planes is None else planes
        for table in range(TABLES):
            sides = vectors @ planes[table] > 0 if bits else np.zeros((len(vectors), 0), bool)
            centre = table << 48 | (sides * (1 << np.arange(bits, dtype=np.int64))).sum(axis=1).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"centre": centre, "node": batch.column("node"), "code": batch.column("code")})


def _best_pairs(batches: Iterator[pa.RecordBatch], gained: int) -> Iterator[pa.RecordBatch]:
    """The best partners of each node in its group; the rows of a group lie together."""

    def compared(rows: pa.Table) -> pa.RecordBatch:
        keys = np.stack([rows.column(c).to_numpy() for c in ("centre", "piece")])
        cuts = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0), [True]]))
        nodes, (vectors, heads) = rows.column("node").to_numpy(), _decoded(rows.column("code"))
        out = []
        for a, b in zip(cuts, cuts[1:]):
            own, single = np.unique(nodes[a:b], return_index=True)
            if len(own) < 2:
                continue
            part, (scales, squares, rests) = vectors[a:b][single], heads[a:b][single].T
            distances = squares[:, None] + squares - 2 * (part @ part.T) * scales[:, None] * scales
            scores = -distances - (rests[:, None] - rests) ** 2
            np.fill_diagonal(scores, -np.inf)
            most = min(gained, len(own) - 1)
            best = np.argpartition(-scores, most - 1, axis=1)[:, :most]
            out.append((np.repeat(own, most), own[best].ravel(), np.take_along_axis(scores, best, axis=1).ravel()))
        node, near, score = map(np.concatenate, zip(*out)) if out else (np.zeros(0, np.int64),) * 2 + (np.zeros(0),)
        return pa.RecordBatch.from_pydict({"node": node, "near": near, "score": score})

    held = None
    for batch in batches:
        held = pa.concat_tables([held, pa.Table.from_batches([batch])]) if held is not None else pa.Table.from_batches([batch])
        last = [held.column(c)[held.num_rows - 1].as_py() if held.num_rows else None for c in ("centre", "piece")]
        open_ = (held.column("centre").to_numpy() == last[0]) & (held.column("piece").to_numpy() == last[1])
        if not open_.all():
            yield compared(held.filter(pa.array(~open_)))
            held = held.filter(pa.array(open_))
    if held is not None and held.num_rows:
        yield compared(held)


def _meet(groups: DataFrame, gained: int) -> DataFrame:
    """Compare all nodes of each group (centre, node, code); larger groups are split at random."""
    sizes = groups.groupBy("centre").agg(F.ceil(F.count("*") / GROUP).alias("pieces"))
    groups = groups.join(sizes, "centre").withColumn("piece", F.pmod(F.xxhash64("node", "centre"), "pieces"))
    ordered = groups.select("centre", "piece", "node", "code").repartition("centre", "piece").sortWithinPartitions("centre", "piece")
    return ordered.mapInArrow(lambda batches: _best_pairs(batches, gained), "node long, near long, score double")


def _kept(pairs: DataFrame, most: int, owner: str = "node") -> DataFrame:
    """The best partners of each owner."""
    rank = F.row_number().over(Window.partitionBy(owner).orderBy(F.col("score").desc(), "near"))
    return pairs.groupBy(owner, "near").agg(F.max("score").alias("score")).withColumn("rank", rank).where(F.col("rank") <= most).drop("rank")


def neighbour_graph(nodes: DataFrame, degree: int = DEGREE, rounds: int = ROUNDS) -> DataFrame:
    """NN-descent over nodes (node, code): the neighbours (node, near, score) of each."""
    bits = max(0, math.ceil(math.log2(max(1, nodes.count()) / BUCKET)))
    started = nodes.mapInArrow(lambda batches: _buckets(batches, bits), "centre long, node long, code binary")
    graph = stored(_kept(_meet(started, degree), degree), "graph")
    for _ in range(rounds):
        both = graph.select(F.col("node").alias("centre"), F.col("near").alias("node")).union(graph.select(F.col("near").alias("centre"), "node"))
        graph = stored(_kept(_meet(both.distinct().join(nodes, "node"), _GAINED).union(graph), degree), "graph")
    return graph


@F.arrow_udf(DoubleType())
def _nearness(wanted: pa.Array, other: pa.Array) -> pa.Array:
    """Inner products, on the scale of the wanted vector."""
    if not len(wanted):
        return pa.array([], pa.float64())
    vectors, heads = _decoded(other)
    return pa.array((_decoded(wanted)[0] * vectors).sum(axis=1) * heads[:, 0], pa.float64())


def _entries(batches: Iterator[pa.RecordBatch], nodes: list[int], codes: list[bytes]) -> Iterator[pa.RecordBatch]:
    """Each start with all given nodes but itself; those that it does not walk on from count as seen."""
    (vectors, heads), nodes = _decoded(pa.array(codes, pa.binary())), np.array(nodes, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        scores = _decoded(batch.column("wanted"))[0] @ vectors.T * heads[:, 0]
        seen = np.argsort(np.argsort(-scores, axis=1), axis=1) >= ENTRIES
        start, near = np.repeat(batch.column("start").to_numpy(), len(nodes)), np.tile(nodes, batch.num_rows)
        rows = pa.RecordBatch.from_pydict({"start": start, "near": near, "score": scores.ravel(), "seen": seen.ravel()})
        yield rows.filter(pa.array(start != near))


def graph_search(graph: DataFrame, nodes: DataFrame, starts: DataFrame, beam: int = BEAM) -> DataFrame:
    """Greedy search over nodes (node, code, length) for each start node: (start, near, score) of the best nodes that its walk found."""
    longest = nodes.orderBy(F.col("length").desc(), "node").limit(LONGEST).collect()
    nodes = nodes.select("node", "code")
    links = stored(graph.select("node", "near").union(graph.select(F.col("near").alias("node"), F.col("node").alias("near"))).distinct(), "links")
    own = starts.join(nodes, starts.start == nodes.node).select("start", F.col("code").alias("wanted"))
    pool = own.select("start", F.col("start").alias("near"), _nearness("wanted", "wanted").alias("score"), F.lit(False).alias("seen"))
    if longest:
        ids, codes = [r.node for r in longest], [bytes(r.code) for r in longest]
        pool = pool.union(own.mapInArrow(lambda batches: _entries(batches, ids, codes), "start long, near long, score double, seen boolean"))
    pool = stored(pool, "pool")
    rank = F.row_number().over(Window.partitionBy("start").orderBy(F.col("score").desc(), "near"))
    while True:
        ahead = pool.where("not seen").select("start", F.col("near").alias("node")).join(links, "node").select("start", "near").distinct()
        ahead = ahead.join(pool.select("start", "near"), ["start", "near"], "left_anti")
        ahead = ahead.join(own, "start").join(nodes.withColumnRenamed("node", "near"), "near")
        found = ahead.select("start", "near", _nearness("wanted", "code").alias("score"), F.lit(False).alias("seen"))
        pool = pool.withColumn("seen", F.lit(True)).union(found).withColumn("rank", rank).where(F.col("rank") <= beam).drop("rank")
        pool = stored(pool, "pool")
        if pool.where("not seen").isEmpty():
            return pool.drop("seen")


def _product(one: Column, other: Column) -> Column:
    """Inner product in double precision."""
    return F.aggregate(F.zip_with(one, other, lambda a, b: a.cast("double") * b.cast("double")), F.lit(0.0), lambda total, x: total + x)


def nearest_neighbours(vectors: DataFrame, wanted: Column, k: int = NEAREST, degree: int = DEGREE, beam: int = BEAM) -> DataFrame:
    """The k nearest other rows of each wanted row of vectors (vec_id, embedding), by largest inner product.

    Returns query_id, rank (from 1, ties to the lesser vec_id), vec_id and score (the inner product in
    double precision). Vectors that are null or zero, hold null or non-finite numbers, or differ in
    length from the most frequent one take no part, nor do null ids; repeated rows count once. With
    fewer than k candidates all are returned.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    vectors = vectors.select("vec_id", "embedding", wanted.alias("wanted")).where(F.col("vec_id").isNotNull() & finite)
    size = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(F.col("count").desc(), "size").first()
    vectors = vectors.where(F.size("embedding") == (size["size"] if size else 0)).withColumn("node", F.xxhash64("embedding"))
    classes = stored(vectors.groupBy("node").agg(F.first("embedding").alias("vector")), "vectors")
    longest = float(classes.agg(F.max(F.sqrt(_product(F.col("vector"), F.col("vector"))))).first()[0] or 1)
    nodes = stored(classes.mapInArrow(lambda batches: _codes(batches, longest), "node long, code binary, length double"), "codes")

    graph = neighbour_graph(nodes.select("node", "code"), max(degree, k), ROUNDS)
    asked = vectors.where("wanted").select(F.col("vec_id").alias("query_id"), F.col("node").alias("start")).distinct()
    found = graph_search(graph, nodes, asked.select("start").distinct(), max(beam, k + 1))
    exact = found.join(classes.select(F.col("node").alias("start"), F.col("vector").alias("one")), "start")
    exact = exact.join(classes.select(F.col("node").alias("near"), F.col("vector").alias("other")), "near")
    exact = exact.select("start", "near", _product(F.col("one"), F.col("other")).alias("score"))
    # of equal vectors, only those with the least ids can be among the nearest
    place = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    members = vectors.select("node", "vec_id").distinct().withColumn("place", place).where(F.col("place") <= k + 1).drop("place")
    order = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    pairs = asked.join(exact, "start").join(members, F.col("near") == members.node).where("vec_id <> query_id")
    return pairs.withColumn("rank", order).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20, among all others."""
    return nearest_neighbours(spark.read.parquet(f"{base}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
