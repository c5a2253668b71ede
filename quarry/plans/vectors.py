"""Dense-vector jobs: exact k-nearest-neighbour search and kNN outlier scores.

Vectors are scored in Arrow batches with numpy inside Spark tasks. Each task
keeps only its local top k per query, so the shuffle before the final top-k
carries at most (tasks x queries x k) rows however many vectors there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from quarry.operators.aggs import materialize
from quarry.operators.neighbours import neighbour_lists
from quarry.operators.sorts import global_position
from quarry.sources.tables import read_table

DIMS = 32


def complete_vectors(spark: SparkSession, base: str, dims: int = DIMS) -> DataFrame:
    """Listings with a complete ``dims``-number embedding."""
    lst = read_table(spark, base, "listings").select("listing_id", F.transform("embedding", lambda x: x.cast("double")).alias("v"))
    return lst.filter(F.col("v").isNotNull() & (F.size("v") == dims) & F.forall("v", lambda x: x.isNotNull()))


def usable_vectors(spark: SparkSession, base: str, dims: int = DIMS) -> DataFrame:
    """Complete embeddings that have a direction: cosine similarity needs a norm above zero."""
    return complete_vectors(spark, base, dims).filter(F.exists("v", lambda x: x != 0))


_HIT = T.StructType([
    T.StructField("query_id", T.LongType()), T.StructField("listing_id", T.LongType()),
    T.StructField("similarity", T.DoubleType()), T.StructField("dot", T.DoubleType()),
    T.StructField("l1", T.DoubleType()), T.StructField("l2", T.DoubleType()),
])


def knn_search(vectors: DataFrame, queries: list[tuple[int, list[float]]], k: int) -> DataFrame:
    """Exact top-k by cosine similarity for a bounded batch of query vectors (self excluded)."""
    qids = np.array([q[0] for q in queries], dtype=np.int64)
    qmat = np.array([q[1] for q in queries], dtype=np.float64).reshape(len(queries), -1)
    qnorm = np.linalg.norm(qmat, axis=1)

    def score(batches):
        for pdf in batches:
            if pdf.empty or len(qids) == 0:
                continue
            ids = pdf["listing_id"].to_numpy(dtype=np.int64)
            m = np.stack(pdf["v"].to_numpy()).astype(np.float64)
            dots = m @ qmat.T
            sims = dots / (np.linalg.norm(m, axis=1)[:, None] * qnorm[None, :])
            sims[ids[:, None] == qids[None, :]] = -np.inf
            rows = []
            take = min(k, len(ids))
            for j in range(len(qids)):
                col = np.round(sims[:, j], 6)
                order = np.lexsort((ids, -col))[:take]
                for i in order:
                    if np.isfinite(sims[i, j]):
                        diff = m[i] - qmat[j]
                        rows.append((int(qids[j]), int(ids[i]), float(sims[i, j]), float(dots[i, j]),
                                     float(np.abs(diff).sum()), float(np.sqrt((diff * diff).sum()))))
            if rows:
                yield pd.DataFrame(rows, columns=[f.name for f in _HIT.fields])

    local = vectors.mapInPandas(score, _HIT)
    w = Window.partitionBy("query_id").orderBy(F.round("similarity", 6).desc(), F.col("listing_id").asc())
    return local.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def vector_knn_listings(spark: SparkSession, base: str, n_queries: int = 50, k: int = 10) -> DataFrame:
    """Exact cosine nearest neighbours for the embeddings of the first listings by id."""
    vec = usable_vectors(spark, base)
    q = [(int(r["listing_id"]), list(r["v"])) for r in vec.orderBy("listing_id").limit(n_queries).collect()]
    return knn_search(vec, q, k).select("query_id", "rank", "listing_id", "similarity", "dot", "l1", "l2")


def knn_distances(vectors: DataFrame, k: int = 5) -> DataFrame:
    """Exact mean distance of every vector (listing_id, v) to its k nearest other vectors; equal vectors are at distance 0."""
    points = vectors.groupBy("v").agg(F.min("listing_id").alias("id"), F.count(F.lit(1)).alias("n"))
    points = materialize(points)
    nearer = Window.partitionBy("id").orderBy("distance", "other").rowsBetween(Window.unboundedPreceding, -1)
    lists = neighbour_lists(points, k).withColumn("_before", F.coalesce(F.sum("n").over(nearer), F.lit(0)))
    taken = F.least("n", F.greatest(F.lit(k) - F.col("_before"), F.lit(0)))
    means = lists.groupBy("id").agg((F.sum(F.col("distance") * taken) / F.sum(taken)).alias("knn_distance"))
    return vectors.join(points.join(means, "id").select("v", "knn_distance"), "v").select("listing_id", "knn_distance")


def listing_embedding_outliers(spark: SparkSession, base: str, k: int = 5, share: float = 0.01) -> DataFrame:
    """kNN-distance outlier scores of all listing embeddings; the top 1% are flagged."""
    from quarry.session import shared_dir

    shared_dir(spark)
    vec = complete_vectors(spark, base).checkpoint()
    scored = knn_distances(vec, k).checkpoint()
    n_out = int(np.ceil(scored.count() * share))
    pos = global_position(scored, [F.col("knn_distance").desc(), F.col("listing_id").asc()], "_pos")
    return pos.select("listing_id", "knn_distance", (F.col("_pos") <= n_out).alias("is_outlier"))
