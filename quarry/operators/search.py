"""Full-text relevance on DataFrames: postings, corpus statistics and BM25.

A corpus is a frame of ``(field, id, terms)`` rows from the standard analyzer.
Scoring joins the query terms to the corpus occurrences of those terms only,
adds the per-field statistics (computed over the whole corpus, never only over
the matches) and sums the per-term contributions per document:

    idf     = ln(1 + (n - df + 0.5) / (df + 0.5))
    tf_norm = tf / (tf + k1 * (1 - b + b * dl / avgdl))
"""

from __future__ import annotations

import unicodedata

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.text import terms as analyze_col
from quarry.operators.aggs import materialize

K1 = 1.2
B = 0.75

_TERM = regex.compile(r"[\p{L}\p{N}]+")


def analyze(text: str) -> list[str]:
    """The standard analyzer applied to a literal query string."""
    return _TERM.findall(unicodedata.normalize("NFKC", text).lower())


def field_tokens(
    df: DataFrame, id_col: str, fields: list[str] | tuple[str, ...], materialized: bool = True, only: list[str] | None = None
) -> DataFrame:
    """``(field, <id_col>, terms, dl)`` for every non-empty field, in one scan of ``df``.

    Scoring reads the tokens twice (corpus statistics and matches), so by default
    the analyzed corpus is checkpointed once instead of being analyzed twice. With
    ``only``, the terms of a query, no others are kept; ``dl`` still counts all terms.
    """
    parts = F.array(*[F.struct(F.lit(f).alias("field"), analyze_col(F.col(f)).alias("terms")) for f in fields])
    out = df.select(F.col(id_col), F.inline(parts))
    out = out.withColumn("dl", F.size("terms")).filter(F.col("dl") > 0)
    if only is not None:
        out = out.withColumn("terms", F.filter("terms", lambda t: t.isin(only)))
    return materialize(out) if materialized else out


def field_stats(tokens: DataFrame) -> DataFrame:
    """Per field: ``n`` documents with at least one term and ``avgdl``."""
    return tokens.groupBy("field").agg(F.count(F.lit(1)).alias("n"), F.avg("dl").alias("avgdl"))


def occurrences(tokens: DataFrame, id_col: str) -> DataFrame:
    """``(field, id, dl, pos, term)``: one row per term occurrence, positions from 0."""
    return tokens.select("field", id_col, "dl", F.posexplode("terms").alias("pos", "term"))


def postings(tokens: DataFrame, id_col: str) -> DataFrame:
    """``(field, term, id, tf, positions, dl)``."""
    occ = occurrences(tokens, id_col)
    return occ.groupBy("field", "term", id_col).agg(
        F.count(F.lit(1)).cast("int").alias("tf"),
        F.array_sort(F.collect_list(F.col("pos").cast("int"))).alias("positions"),
        F.first("dl").cast("int").alias("dl"),
    )


def term_stats(post: DataFrame) -> DataFrame:
    """Per (field, term): ``df`` documents holding it and ``ttf`` total occurrences."""
    return post.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").cast("long").alias("ttf"))


def matched_terms(tokens: DataFrame, id_col: str, query_terms: list[str]) -> DataFrame:
    """``(field, id, term, tf, dl)`` for the literal query terms only (no full postings)."""
    q = F.array(*[F.lit(t) for t in query_terms]) if query_terms else F.array().cast("array<string>")
    hits = tokens.select("field", id_col, "dl", F.explode(F.filter("terms", lambda t: F.array_contains(q, t))).alias("term"))
    return hits.groupBy("field", id_col, "term").agg(F.count(F.lit(1)).cast("int").alias("tf"), F.first("dl").cast("int").alias("dl"))


def bm25_parts(matches: DataFrame, stats: DataFrame, k1: float = K1, b: float = B, few_terms: bool = False) -> DataFrame:
    """Add ``df, n, avgdl, idf, tf_norm, contribution`` to per (field, id, term) matches.

    ``df`` is counted from the matches themselves (every holder of a query term is
    a match), ``n`` and ``avgdl`` come from the whole-corpus statistics.
    With ``few_terms``, those of some queries, the matches stay where they are.
    """
    df_t = matches.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"))
    df_t = F.broadcast(df_t) if few_terms else df_t
    out = matches.join(df_t, ["field", "term"]).join(F.broadcast(stats), "field")
    idf = F.ln(F.lit(1.0) + (F.col("n") - F.col("df") + F.lit(0.5)) / (F.col("df") + F.lit(0.5)))
    tf_norm = F.col("tf") / (F.col("tf") + F.lit(k1) * (F.lit(1 - b) + F.lit(b) * F.col("dl") / F.col("avgdl")))
    return out.withColumns({"idf": idf, "tf_norm": tf_norm}).withColumn("contribution", F.col("idf") * F.col("tf_norm"))


def bm25_search(tokens: DataFrame, id_col: str, query: str | list[str], stats: DataFrame | None = None, minimum: int = 1) -> DataFrame:
    """``(id, score)`` of every document holding ``minimum`` distinct query terms in any of its fields, summed over fields."""
    qterms = sorted(set(analyze(query) if isinstance(query, str) else query))
    stats = field_stats(tokens) if stats is None else stats
    parts = bm25_parts(matched_terms(tokens, id_col, qterms), stats)
    scored = parts.groupBy(id_col).agg(F.sum("contribution").alias("score"), F.size(F.collect_set("term")).alias("_terms"))
    return scored.filter(F.col("_terms") >= minimum).drop("_terms")


def rank_column(score: str, id_col: str, partition: list[str] | None = None, digits: int = 6) -> Column:
    """Rank by score rounded to ``digits`` descending, then id ascending."""
    w = Window.orderBy(F.round(F.col(score), digits).desc(), F.col(id_col).asc())
    if partition:
        w = Window.partitionBy(*partition).orderBy(F.round(F.col(score), digits).desc(), F.col(id_col).asc())
    return F.row_number().over(w)


def top_hits(scored: DataFrame, score: str, id_col: str, k: int, partition: list[str] | None = None) -> DataFrame:
    """The best ``k`` rows (per partition) with their ``rank``.

    The filter on a row number with a literal bound lets Spark keep only the top k
    of each partition before the shuffle.
    """
    return scored.withColumn("rank", rank_column(score, id_col, partition).cast("int")).filter(F.col("rank") <= k)


def phrase_starts(occ: DataFrame, id_col: str, phrase: list[str], slop: int = 0) -> DataFrame:
    """``(id, start)`` where the phrase's terms occur in order within ``slop``.

    The total shift is the sum over terms of (actual - expected position). Each next
    term is looked up at its few admissible positions with an equi-join, so the
    work stays linear in the number of occurrences even in long documents.
    """
    first = occ.filter(F.col("term") == phrase[0]).select(
        id_col, F.col("pos").alias("start"), F.col("pos").alias("_last"), F.lit(0).alias("_shift")
    )
    state = first
    for i, term in enumerate(phrase[1:], start=1):
        nxt = occ.filter(F.col("term") == term).select(id_col, F.col("pos").alias("_pos"))
        lo = F.col("_last") + 1
        hi = F.col("start") + F.lit(i) + F.lit(slop) - F.col("_shift")
        cand = state.select(
            id_col, "start", "_shift",
            F.explode(F.when(hi >= lo, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))).alias("_pos"),
        )
        state = cand.join(nxt, [id_col, "_pos"]).select(
            id_col, "start", F.col("_pos").alias("_last"),
            (F.col("_shift") + F.col("_pos") - F.col("start") - F.lit(i)).alias("_shift"),
        ).filter(F.col("_shift") <= slop)
    return state.select(id_col, "start").distinct()


def contains_phrase(terms: Column, phrase: list[str]) -> Column:
    """Whether a term array holds the phrase's terms consecutively (slop 0)."""
    if not phrase:
        return F.lit(False)
    joined = F.concat(F.lit(" "), F.array_join(terms, " "), F.lit(" "))
    return F.coalesce(F.instr(joined, " " + " ".join(phrase) + " ") > 0, F.lit(False))


def match_bool_prefix(terms_col: Column, query: str) -> Column:
    """Any query term but the last is a term of the field, or the last is a prefix of one."""
    q = analyze(query)
    if not q:
        return F.lit(False)
    return F.exists(terms_col, lambda x: x.isin(q[:-1]) | x.startswith(q[-1]))


def common_terms_search(tokens: DataFrame, id_col: str, query: str, cutoff: float = 0.01) -> DataFrame:
    """Rare query terms (df below ``cutoff`` of the corpus) select documents; frequent ones only add score."""
    stats = field_stats(tokens)
    qterms = sorted(set(analyze(query)))
    parts = bm25_parts(matched_terms(tokens, id_col, qterms), stats)
    parts = parts.withColumn("_rare", F.col("df") < F.col("n") * F.lit(cutoff))
    per = parts.groupBy(id_col).agg(F.sum("contribution").alias("score"), F.max(F.col("_rare").cast("int")).alias("_has_rare"))
    any_rare = parts.filter("_rare").limit(1).count() > 0
    return (per.filter(F.col("_has_rare") == 1) if any_rare else per).drop("_has_rare")
