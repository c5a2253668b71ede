"""Sorting, positions and keyset paging without a single-partition window.

``global_position`` numbers rows in a total order: Spark range-partitions and
sorts the rows, each partition's row count gives it an offset, and a row's
position is its partition offset plus its index inside the partition. The sorted
frame is checkpointed to the shared checkpoint folder first, so the counting
pass and the numbering pass read the same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.session import shared_dir


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position in the total order ``order`` (which must break all ties)."""
    spark = df.sparkSession
    shared_dir(spark)
    ordered = df.orderBy(*order).withColumns(
        {"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}
    ).checkpoint(eager=True)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    # One row per partition: a bounded lookup.
    out = ordered.join(F.broadcast(offsets.select("_pid", "_off", "_first")), "_pid")
    pos = F.col("_off") + (F.col("_mid") - F.col("_first")) + F.lit(1)
    return out.withColumn(name, pos.cast("long")).drop("_pid", "_mid", "_off", "_first")


def search_after(df: DataFrame, keys: list[tuple[str, bool]], after: tuple | None, size: int) -> DataFrame:
    """One keyset page: rows strictly after ``after`` in the order of ``keys``.

    ``keys`` holds (column, descending) pairs; nulls sort last ascending and first
    descending never happen here because callers pass null-free sort keys.
    """
    out = df
    if after is not None:
        cond, prefix = None, F.lit(True)
        for (k, desc), v in zip(keys, after):
            c = F.col(k)
            beyond = (c < F.lit(v)) if desc else (c > F.lit(v))
            term = prefix & beyond
            cond = term if cond is None else cond | term
            prefix = prefix & (c == F.lit(v))
        out = out.filter(cond)
    return out.orderBy(*[F.col(k).desc() if d else F.col(k).asc() for k, d in keys]).limit(size)
