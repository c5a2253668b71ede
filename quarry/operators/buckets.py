"""Generic bucket, metric and pipeline aggregations over any DataFrame.

Each function returns a flat frame: one key column per bucket level, a
``doc_count`` and the metrics. Documents with array values count once per
distinct value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.operators.aggs import attach_totals


def terms_agg(df: DataFrame, field: str, size: int = 10, is_array: bool = False, by: list[str] | None = None,
              order: str = "count") -> DataFrame:
    """Top values by document count (ties by key), per parent bucket ``by``."""
    by = by or []
    key = F.explode(F.array_distinct(F.col(field))) if is_array else F.col(field)
    t = df.select(*by, key.alias("key")).filter(F.col("key").isNotNull())
    counts = t.groupBy(*by, "key").agg(F.count(F.lit(1)).alias("doc_count"))
    o = [F.col("doc_count").desc(), F.col("key").asc()] if order == "count" else [F.col("key").asc()]
    w = Window.partitionBy(*by).orderBy(*o) if by else Window.orderBy(*o)
    return counts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= size).drop("_r")


def rare_terms(df: DataFrame, field: str, max_doc_count: int = 1, is_array: bool = False) -> DataFrame:
    key = F.explode(F.array_distinct(F.col(field))) if is_array else F.col(field)
    counts = df.select(key.alias("key")).filter(F.col("key").isNotNull()).groupBy("key").agg(F.count(F.lit(1)).alias("doc_count"))
    return counts.filter(F.col("doc_count") <= max_doc_count)


def significant_terms(df: DataFrame, field: str, foreground: Column, min_doc_count: int = 1, size: int = 10) -> DataFrame:
    """Terms by JLH score of their foreground share against the background share."""
    docs = df.select(F.array_distinct(F.col(field)).alias("_t"), F.coalesce(foreground, F.lit(False)).alias("_fg"))
    occ = docs.select("_fg", F.explode("_t").alias("key"))
    c = occ.groupBy("key").agg(F.count_if("_fg").alias("fg_count"), F.count(F.lit(1)).alias("bg_count"))
    c = attach_totals(c, docs.agg(F.count_if("_fg").alias("fg_total"), F.count(F.lit(1)).alias("bg_total")))
    fgp, bgp = F.col("fg_count") / F.col("fg_total"), F.col("bg_count") / F.col("bg_total")
    c = c.withColumn("score", F.when(fgp > bgp, (fgp - bgp) * fgp / bgp)).filter(
        F.col("score").isNotNull() & (F.col("fg_count") >= min_doc_count)
    )
    return c.orderBy(F.col("score").desc(), F.col("key").asc()).limit(size)


def histogram(df: DataFrame, field: str, interval: float, min_doc_count: int = 0, metrics: list[Column] | None = None) -> DataFrame:
    """Fixed-width buckets floor(x / interval) * interval; empty buckets kept between min and max."""
    k = F.floor(F.col(field) / F.lit(interval)).cast("long")
    counts = df.filter(F.col(field).isNotNull()).groupBy(k.alias("_k")).agg(F.count(F.lit(1)).alias("doc_count"), *(metrics or []))
    if min_doc_count > 0:
        out = counts.filter(F.col("doc_count") >= min_doc_count)
    else:
        spine = counts.agg(F.min("_k").alias("_lo"), F.max("_k").alias("_hi")).select(F.explode(F.sequence("_lo", "_hi")).alias("_k"))
        out = spine.join(counts, "_k", "left").fillna({"doc_count": 0})
    return out.withColumn("key", F.col("_k") * F.lit(interval)).drop("_k")


def date_histogram(df: DataFrame, field: str, interval: str, time_zone: str | None = None) -> DataFrame:
    """Calendar buckets (``'hour'``, ``'day'``, ``'week'``, ``'month'``...) in an optional time zone."""
    ts = F.col(field).cast("timestamp")
    local = F.from_utc_timestamp(ts, time_zone) if time_zone else ts
    key = F.date_trunc(interval, local)
    return df.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("doc_count"))


def range_agg(df: DataFrame, field: str, ranges: list[tuple[str, object, object]]) -> DataFrame:
    """One bucket per (name, from inclusive, to exclusive); ranges may overlap; empty ones kept."""
    c = F.col(field)
    names = []
    for name, lo, hi in ranges:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (c >= F.lit(lo))
        if hi is not None:
            cond = cond & (c < F.lit(hi))
        names.append(F.when(F.coalesce(cond, F.lit(False)), F.lit(name)))
    hits = df.select(F.explode(F.array_compact(F.array(*names))).alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("doc_count"))
    spine = df.sparkSession.createDataFrame([(n,) for n, _, _ in ranges], "key string")
    return spine.join(hits, "key", "left").fillna({"doc_count": 0})


def filters_agg(df: DataFrame, named: dict[str, Column]) -> DataFrame:
    """One bucket per named filter (all filters reported, empty ones with 0)."""
    return df.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in named.items()]).select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("key"), F.col(n).alias("doc_count")) for n in named]))
    )


def adjacency_matrix(df: DataFrame, named: dict[str, Column], separator: str = "&") -> DataFrame:
    """Counts per filter and per pair of filters in name order; non-empty cells only."""
    names = sorted(named)
    flags = {n: F.coalesce(named[n], F.lit(False)) for n in names}
    cells = [F.when(flags[n], F.lit(n)) for n in names]
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            cells.append(F.when(flags[a] & flags[b], F.lit(f"{a}{separator}{b}")))
    hits = df.select(F.explode(F.array_compact(F.array(*cells))).alias("key"))
    return hits.groupBy("key").agg(F.count(F.lit(1)).alias("doc_count"))


def missing_agg(df: DataFrame, field: str, is_array: bool = False) -> DataFrame:
    c = F.col(field)
    miss = (c.isNull() | (F.size(F.array_compact(c)) == 0)) if is_array else c.isNull()
    return df.agg(F.count_if(miss).alias("doc_count"))


def composite(df: DataFrame, sources: list[tuple[str, Column]], aggs: list[Column], after: tuple | None = None,
              size: int = 10) -> DataFrame:
    """One page of ordered multi-key groups after an ``after`` key; null keys form groups and sort first."""
    names = [n for n, _ in sources]
    g = df.groupBy(*[c.alias(n) for n, c in sources]).agg(F.count(F.lit(1)).alias("doc_count"), *aggs)
    if after is not None:
        cond, prefix = None, F.lit(True)
        for n, v in zip(names, after):
            c = F.col(n)
            beyond = c.isNotNull() if v is None else F.coalesce(c > F.lit(v), F.lit(False))
            term = prefix & beyond
            cond = term if cond is None else cond | term
            prefix = prefix & (c.isNull() if v is None else F.coalesce(c == F.lit(v), F.lit(False)))
        g = g.filter(cond)
    return g.orderBy(*[F.col(n).asc_nulls_first() for n in names]).limit(size)


def extended_stats(df: DataFrame, field: str, by: list[str] | None = None, sigma: float = 2.0) -> DataFrame:
    x = F.col(field)
    out = df.groupBy(*(by or [])).agg(
        F.count(x).alias("count"), F.min(x).alias("min"), F.max(x).alias("max"), F.avg(x).alias("avg"), F.sum(x).alias("sum"),
        F.sum(x * x).alias("sum_of_squares"), F.var_pop(x).alias("variance"), F.stddev_pop(x).alias("std_deviation"),
    )
    return out.withColumns({"upper": F.col("avg") + sigma * F.col("std_deviation"), "lower": F.col("avg") - sigma * F.col("std_deviation")})


def weighted_avg(value: str, weight: str) -> Column:
    return F.try_divide(F.sum(F.col(value) * F.col(weight)), F.sum(F.when(F.col(value).isNotNull(), F.col(weight))))


def percentile_ranks(field: str, values: list[float]) -> list[Column]:
    """Percent of values at or below each threshold (exact)."""
    return [(F.avg((F.col(field) <= F.lit(v)).cast("double")) * 100).alias(f"rank_{v:g}") for v in values]


def string_stats(df: DataFrame, field: str, by: list[str] | None = None) -> DataFrame:
    """Count, length statistics and character entropy of a string field."""
    by = by or []
    lengths = df.groupBy(*by).agg(
        F.count(F.col(field)).alias("count"), F.min(F.length(field)).alias("min_length"),
        F.max(F.length(field)).alias("max_length"), F.avg(F.length(field)).alias("avg_length"),
    )
    chars = df.select(*by, F.explode(F.regexp_extract_all(F.col(field), F.lit(r"(?s)(.)"), 1)).alias("_c"))
    per = chars.groupBy(*by, "_c").agg(F.count(F.lit(1)).alias("_n"))
    tot = per.groupBy(*by).agg(F.sum("_n").alias("_t"))
    p = per.join(tot, by) if by else attach_totals(per, tot)
    ent = p.groupBy(*by).agg((-F.sum((F.col("_n") / F.col("_t")) * F.log2(F.col("_n") / F.col("_t")))).alias("entropy"))
    return lengths.join(ent, by, "left").fillna({"entropy": 0.0}) if by else attach_totals(lengths, ent)


def top_hits(df: DataFrame, by: list[str], order: list[Column], size: int = 3) -> DataFrame:
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= size)


# Pipeline aggregations over ordered buckets (keys, bucket, value).

def derivative(keys: list[str], bucket: str, value: str, lag: int = 1) -> Column:
    return F.col(value) - F.lag(value, lag).over(Window.partitionBy(*keys).orderBy(bucket))


def cumulative_sum(keys: list[str], bucket: str, value: str) -> Column:
    return F.sum(value).over(Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, 0))


def bucket_selector(df: DataFrame, cond: Column) -> DataFrame:
    return df.filter(cond)


def extreme_buckets(df: DataFrame, keys: list[str], bucket: str, value: str, mode: str = "max") -> DataFrame:
    """max_bucket / min_bucket: the extreme value per parent and every bucket reaching it."""
    agg = F.max(value) if mode == "max" else F.min(value)
    best = df.groupBy(*keys).agg(agg.alias("_v"))
    hits = df.join(best, keys).filter(F.col(value) == F.col("_v"))
    return hits.groupBy(*keys).agg(F.first("_v").alias("value"), F.array_sort(F.collect_list(bucket)).alias("keys"))


def scripted_metric(df: DataFrame, by: list[str], init, map_, combine, reduce_, schema: str) -> DataFrame:
    """A user aggregate in four phases, as in a scripted metric.

    Map: every Arrow batch of every partition is folded, per group, into a
    partial state (``init()`` then ``map_(state, pdf)``); each task emits one
    pickled partial per group it saw. Combine and reduce: per group, the partials
    (at most one per task, never the raw rows) are merged with ``combine(states)``
    and turned into output values with ``reduce_(state)``, a dict matching ``schema``.
    """
    import pickle

    import pandas as pd
    from pyspark.sql import types as T

    keys = list(by)
    key_types = df.select(*keys).schema

    def partials(batches):
        states = {}
        for pdf in batches:
            for k, part in pdf.groupby(keys, dropna=False, sort=False):
                k = k if isinstance(k, tuple) else (k,)
                states[k] = map_(states.get(k, init()), part)
        if states:
            rows = [dict(zip(keys, k), _state=pickle.dumps(st)) for k, st in states.items()]
            yield pd.DataFrame(rows)

    part_schema = T.StructType(list(key_types.fields) + [T.StructField("_state", T.BinaryType())])
    parts = df.mapInPandas(partials, part_schema)

    def finish(pdf: pd.DataFrame) -> pd.DataFrame:
        merged = combine([pickle.loads(b) for b in pdf["_state"]])
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(reduce_(merged))
        return pd.DataFrame([row])

    full = ", ".join([f"{k} {t}" for k, t in df.select(*keys).dtypes] + [schema])
    return parts.groupBy(*keys).applyInPandas(finish, full)
