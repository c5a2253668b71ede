"""Bucket and metric aggregation building blocks.

Buckets become ``groupBy`` keys; empty buckets come from a spine built with
``sequence`` per parent key and a left join; metrics are built-in aggregates,
so every aggregation combines partially before its shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage: write ``df`` to the shared checkpoint folder and read it back.

    Used for an aggregate or a narrow projection that a job reads more than once,
    so the expensive input (such as parsing raw lines) runs a single time.
    """
    from quarry.session import shared_dir

    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate (corpus totals, bounds) to every row of ``df``.

    The aggregate is computed first and its bounded scalar values become literals,
    so the plan needs no join at all.
    """
    rows = totals.limit(2).collect()
    if len(rows) != 1:
        raise ValueError("totals must have exactly one row")
    row = rows[0]
    fields = {f.name: f.dataType for f in totals.schema.fields}
    return df.withColumns({k: F.lit(row[k]).cast(fields[k]) for k in totals.columns})


def time_spine(bounds: DataFrame, start: str, end: str, step: str, out: str) -> DataFrame:
    """One row per step from ``start`` to ``end`` (inclusive) for each row of ``bounds``.

    ``step`` is an interval literal such as ``'1 hour'``. The spine size is set by
    the time range, not by the number of input rows.
    """
    others = [c for c in bounds.columns if c not in (start, end)]
    return bounds.select(
        *others, F.explode(F.sequence(F.col(start), F.col(end), F.expr(f"INTERVAL {step}"))).alias(out)
    )


def gap_fill(counts: DataFrame, keys: list[str], ts: str, step: str, fill: dict[str, object] | None = None,
             global_range: bool = False) -> DataFrame:
    """Insert the missing buckets between each key's first and last bucket.

    With ``global_range`` every key gets every bucket from the overall first to the
    overall last. Filled rows take ``fill`` values (other columns null).
    """
    counts = materialize(counts)
    if global_range:
        rng = counts.agg(F.min(ts).alias("_lo"), F.max(ts).alias("_hi"))
        bounds = attach_totals(counts.select(*keys).distinct(), rng)
    else:
        bounds = counts.groupBy(*keys).agg(F.min(ts).alias("_lo"), F.max(ts).alias("_hi"))
    spine = time_spine(bounds, "_lo", "_hi", step, ts)
    out = spine.join(counts, keys + [ts], "left")
    if fill:
        out = out.fillna(fill)
    return out


def nearest_rank(sorted_values: Column, pct: float) -> Column:
    """Nearest-rank percentile of an ascending array: the ceil(p*n)-th value."""
    n = F.size(sorted_values)
    k = F.greatest(F.lit(1), F.ceil(F.lit(pct / 100.0) * n).cast("int"))
    return F.when(n > 0, F.element_at(sorted_values, k))


def shannon_entropy(text: Column) -> tuple[Column, Column]:
    """(entropy in bits per code point, number of code points) of a string."""
    n = F.length(text)
    return F.when(n > 0, _entropy(text)).otherwise(F.lit(0.0)), n


@F.pandas_udf(T.DoubleType())
def _entropy(texts: pd.Series) -> pd.Series:
    """Counts the code points of a batch of texts together; null texts give 0."""
    points = [np.frombuffer((t or "").encode("utf-32-le", "surrogatepass"), np.uint32) for t in texts]
    sizes = np.array([len(p) for p in points], np.int64)
    text = np.repeat(np.arange(len(points)), sizes)
    pairs, times = np.unique((text << 21) | np.concatenate([np.zeros(0, np.uint32), *points]), return_counts=True)
    sums = np.bincount(pairs >> 21, times * np.log2(times), len(points))
    return pd.Series(np.log2(np.maximum(sizes, 1)) - sums / np.maximum(sizes, 1))


def median_and_mad(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group: exact median and median absolute deviation of ``value``.

    Even counts take the mean of the two middle values. Two aggregations joined on
    the group key; both combine partially.
    """
    med = df.groupBy(*keys).agg(F.median(value).alias("median"))
    dev = df.join(med, keys).withColumn("_dev", F.abs(F.col(value) - F.col("median")))
    mad = dev.groupBy(*keys).agg(F.median("_dev").alias("mad"))
    return med.join(mad, keys)


def first_bucket_running_distinct(df: DataFrame, keys: list[str], bucket: str, value: str) -> DataFrame:
    """Exact running distinct count of ``value`` per key over ordered buckets.

    Each value counts in the first bucket it appears in; a running sum of those
    first appearances is the cumulative distinct count.
    """
    from pyspark.sql.window import Window

    firsts = df.groupBy(*keys, value).agg(F.min(bucket).alias(bucket))
    new = firsts.groupBy(*keys, bucket).agg(F.count(F.lit(1)).alias("_new"))
    w = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, 0)
    return new.withColumn("_cum", F.sum("_new").over(w))
