"""Join helpers: enrichment by key, range and geo joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def multi_get(ids: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Fetch rows of ``table`` by the ids in ``ids[key]``; ``found`` says whether each exists."""
    hit = table.withColumn("_found", F.lit(True))
    return ids.join(hit, key, "left").withColumn("found", F.coalesce(F.col("_found"), F.lit(False))).drop("_found")


def has_child(parents: DataFrame, children: DataFrame, key: str, min_children: int = 1) -> DataFrame:
    """Parents with at least ``min_children`` matching children, with the child count."""
    counts = children.groupBy(key).agg(F.count(F.lit(1)).alias("child_count"))
    return parents.join(counts.filter(F.col("child_count") >= min_children), key, "inner")


def has_parent(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Children whose parent matches (a semi join: the parent side is only probed)."""
    return children.join(parents.select(key).distinct(), key, "left_semi")


def enrich_match(df: DataFrame, lookup: DataFrame, field: str, match_field: str, target_field: str,
                 max_matches: int = 1, order: list | None = None) -> DataFrame:
    """Attach lookup rows whose ``match_field`` equals ``field`` as ``target_field``.

    With ``max_matches`` 1 the target is a struct, otherwise an array of at most
    ``max_matches`` structs (the first by ``order``, else by the match key). The
    lookup is grouped by its key first, so the join is one row per key.
    """
    from pyspark.sql.window import Window

    cols = [c for c in lookup.columns if c != match_field]
    w = Window.partitionBy(match_field).orderBy(*(order or [F.col(c) for c in cols[:1]]))
    ranked = lookup.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= max_matches)
    grouped = ranked.groupBy(match_field).agg(F.array_sort(F.collect_list(F.struct("_r", *cols))).alias("_m"))
    value = F.transform("_m", lambda x: F.struct(*[x[c].alias(c) for c in cols]))
    grouped = grouped.select(F.col(match_field).alias("_key"), (value[0] if max_matches == 1 else value).alias(target_field))
    return df.join(grouped, df[field] == grouped["_key"], "left").drop("_key")


def indices_boost(df: DataFrame, weights: dict[str, float], index_col: str = "_index", score: str = "_score") -> DataFrame:
    """Multiply scores by a per-source-table weight (1 when the table is not listed)."""
    m = F.create_map(*[x for k, v in weights.items() for x in (F.lit(k), F.lit(float(v)))])
    return df.withColumn(score, F.col(score) * F.coalesce(m[F.col(index_col)], F.lit(1.0)))
