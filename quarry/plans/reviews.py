"""Review corpus jobs: term vectors, analyzers, shingles, stems, parent/child joins,
thread resolution, significant text and sparse vector search.

Review bodies are analyzed with the standard analyzer unless a job adds
language-specific steps. Dictionary-like steps (stemming, accent folding) run
once per distinct term and are joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.text import clean_key, fold_accents, normalise_query, terms
from quarry.operators.aggs import attach_totals
from quarry.operators.search import bm25_search, field_tokens
from quarry.plans.catalog import jlh, top_category
from quarry.session import shared_dir
from quarry.sources.tables import read_table


def reviews(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "reviews")


def review_term_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Per review and term: frequency, positions, the body's token count, and corpus df/ttf."""
    t = reviews(spark, base).select("review_id", terms("body").alias("_t")).withColumn("token_count", F.size("_t"))
    occ = t.filter(F.col("token_count") > 0).select("review_id", "token_count", F.posexplode("_t").alias("pos", "term"))
    tv = occ.groupBy("review_id", "term").agg(
        F.count(F.lit(1)).cast("int").alias("tf"),
        F.array_sort(F.collect_list(F.col("pos").cast("int"))).alias("positions"),
        F.first("token_count").cast("int").alias("token_count"),
    )
    stats = tv.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").cast("long").alias("ttf"))
    return tv.join(stats, "term").select("review_id", "term", "tf", "positions", "token_count", "df", "ttf")


# Stop words per review language.
LANGUAGE_STOP_WORDS = {
    "en": ["the", "a", "and", "of", "to", "is", "it", "this", "for", "with", "in", "on"],
    "fr": ["le", "la", "les", "un", "une", "et", "avec", "pour"],
    "de": ["der", "die", "das", "ein", "eine", "und", "mit"],
    "es": ["el", "la", "los", "un", "una", "y", "con", "para"],
}
FOLDED_LANGUAGES = ("fr",)


def _stop_map():
    return F.create_map(*[x for lang, ws in LANGUAGE_STOP_WORDS.items() for x in (F.lit(lang), F.array(*[F.lit(w) for w in ws]))])


def language_analyzed_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Term counts per language after per-language stop words and (for French) accent folding."""
    stops = F.coalesce(_stop_map()[F.col("lang")], F.array().cast("array<string>"))
    t = reviews(spark, base).select(
        "review_id", "lang", F.filter(terms("body"), lambda x: ~F.array_contains(stops, x)).alias("_t")
    )
    per = t.select("review_id", "lang", F.explode("_t").alias("term")).groupBy("lang", "term", "review_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    vocab = per.filter(F.col("lang").isin(*FOLDED_LANGUAGES)).select("lang", "term").distinct()
    folded = vocab.withColumn("_folded", fold_accents(F.col("term")))
    out = per.join(folded, ["lang", "term"], "left").withColumn("term", F.coalesce("_folded", "term"))
    out = out.filter(~F.coalesce(F.array_contains(F.coalesce(_stop_map()[F.col("lang")], F.array().cast("array<string>")), F.col("term")), F.lit(False)))
    return out.groupBy("lang", "term").agg(
        F.sum("_n").cast("long").alias("occurrences"), F.count_distinct("review_id").alias("reviews")
    )


FILLER = "_"


def review_shingle_counts(spark: SparkSession, base: str, min_reviews: int = 5) -> DataFrame:
    """Word 2- and 3-grams of English reviews, removed stop words kept as a filler position."""
    stop = F.array(*[F.lit(w) for w in LANGUAGE_STOP_WORDS["en"]])
    t = reviews(spark, base).filter(F.col("lang") == "en").select(
        "review_id", F.transform(terms("body"), lambda x: F.when(F.array_contains(stop, x), F.lit(FILLER)).otherwise(x)).alias("_t")
    )
    n = F.size("_t")

    def grams(k: int):
        idx = F.sequence(F.lit(0), n - k)
        return F.when(n >= k, F.transform(idx, lambda i: F.struct(
            F.concat_ws(" ", *[F.col("_t")[i + j] for j in range(k)]).alias("shingle"),
            F.lit(k).alias("size"),
            (F.col("_t")[i] == FILLER).alias("_head"),
            (F.col("_t")[i + k - 1] == FILLER).alias("_tail"),
        ))).otherwise(F.array())

    sh = t.select("review_id", F.inline(F.concat(grams(2), grams(3))))
    sh = sh.filter(~F.col("_head") & ~F.col("_tail"))
    out = sh.groupBy("shingle", "size").agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("review_id").alias("reviews"))
    return out.filter(F.col("reviews") >= min_reviews).select("shingle", F.col("size").cast("int"), "occurrences", "reviews")


# Stemming table: overrides, protected words and suffix rules (suffix, replacement).
STEM_OVERRIDES = {"broke": "break", "returned": "return"}
STEM_PROTECTED = ["battery", "delivery"]
STEM_SUFFIXES = [("ings", ""), ("ing", ""), ("ies", "y"), ("ed", ""), ("es", ""), ("ly", ""), ("s", "")]
STEM_MIN_STEM = 3


def stem(term):
    """Stem of a term: override, protected word, or the longest applicable suffix rule."""
    expr = None
    for k, v in STEM_OVERRIDES.items():
        cond = term == k
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    expr = expr.when(term.isin(*STEM_PROTECTED), term)
    for suffix, repl in sorted(STEM_SUFFIXES, key=lambda r: -len(r[0])):
        cond = term.endswith(suffix) & (F.length(term) - len(suffix) >= STEM_MIN_STEM)
        if suffix == "s":
            cond = cond & ~term.endswith("ss")
        expr = expr.when(cond, F.concat(F.substring(term, F.lit(1), F.length(term) - F.lit(len(suffix))), F.lit(repl)))
    return expr.otherwise(term)


def stem_review_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """The English review vocabulary mapped to stems, with source terms and occurrences per stem."""
    occ = reviews(spark, base).filter(F.col("lang") == "en").select(F.explode(terms("body")).alias("term"))
    vocab = occ.groupBy("term").agg(F.count(F.lit(1)).alias("_n"))
    stems = vocab.withColumn("stem", stem(F.col("term")))
    return stems.groupBy("stem").agg(F.array_sort(F.collect_list("term")).alias("terms"), F.sum("_n").cast("long").alias("occurrences"))


def top_reviews_per_listing(spark: SparkSession, base: str, size: int = 3) -> DataFrame:
    """Top hits per listing bucket: the most helpful reviews, newest first on ties."""
    r = reviews(spark, base)
    totals = r.groupBy("listing_id").agg(F.count(F.lit(1)).alias("reviews_total"))
    w = Window.partitionBy("listing_id").orderBy(F.col("helpful_votes").desc(), F.col("created_at").desc(), F.col("review_id").asc())
    top = r.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= size)
    return top.join(totals, "listing_id").select("listing_id", "rank", "review_id", "helpful_votes", "reviews_total")


def review_thread_depth(spark: SparkSession, base: str) -> DataFrame:
    """Root review and depth of every review by pointer jumping over reply links.

    Each round doubles the distance covered, so a thread of depth d resolves in
    about log2(d) joins. A round that resolves no further review leaves only those
    whose chain never reaches a root (cycles); they get null. Each round's state is checkpointed.
    """
    shared_dir(spark)
    r = reviews(spark, base).select("review_id", "listing_id", "reply_to")
    ids = r.select(F.col("review_id").alias("reply_to"), F.lit(True).alias("_exists"))
    nodes = r.join(ids, "reply_to", "left").select(
        "review_id", F.when(F.col("_exists"), F.col("reply_to")).alias("parent")
    )
    state = nodes.select(
        "review_id",
        F.coalesce("parent", "review_id").alias("ptr"),
        F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("dist"),
        F.col("parent").isNull().alias("done"),
    ).checkpoint()
    before, unresolved = None, state.filter(~F.col("done")).count()
    while unresolved and unresolved != before:
        nxt = state.select(F.col("review_id").alias("ptr"), F.col("ptr").alias("_p2"), F.col("dist").alias("_d2"), F.col("done").alias("_done2"))
        stepped = state.join(nxt, "ptr", "left")
        state = stepped.select(
            "review_id",
            F.when(F.col("done"), F.col("ptr")).otherwise(F.col("_p2")).alias("ptr"),
            F.when(F.col("done"), F.col("dist")).otherwise(F.col("dist") + F.col("_d2")).alias("dist"),
            (F.col("done") | F.col("_done2")).alias("done"),
        ).checkpoint()
        before, unresolved = unresolved, state.filter(~F.col("done")).count()
    roots = state.select(
        "review_id",
        F.when(F.col("done"), F.col("ptr")).alias("root_id"),
        F.when(F.col("done"), F.col("dist") + 1).cast("int").alias("depth"),
    )
    lst = r.select("review_id", "listing_id")
    root_listing = r.select(F.col("review_id").alias("root_id"), F.col("listing_id").alias("_root_listing"))
    out = lst.join(roots, "review_id").join(root_listing, "root_id", "left")
    return out.select(
        "review_id", "listing_id", "root_id", "depth",
        F.when(F.col("root_id").isNotNull(), F.coalesce(F.col("listing_id") == F.col("_root_listing"), F.lit(False))).alias("listing_matches"),
    )


def reviews_of_matching_listings(spark: SparkSession, base: str) -> DataFrame:
    """has_parent: reviews of listings passing a filter; plus matching listings with no reviews."""
    lst = read_table(spark, base, "listings").filter(
        F.col("category_path").startswith("electronics/") & (F.col("price") >= 100.00)
    ).select("listing_id")
    r = reviews(spark, base).select("review_id", "listing_id")
    children = r.join(lst, "listing_id", "left_semi").select(F.lit("child").alias("kind"), "listing_id", "review_id")
    childless = lst.join(r, "listing_id", "left_anti").select(
        F.lit("childless").alias("kind"), "listing_id", F.lit(None).cast("bigint").alias("review_id")
    )
    return children.unionByName(childless)


def listings_with_matching_reviews(spark: SparkSession, base: str, min_children: int = 2, size: int = 3) -> DataFrame:
    """has_child with a child query and score mode sum, with the best matching reviews attached."""
    lst = read_table(spark, base, "listings").select("listing_id")
    t = terms("body")
    r = reviews(spark, base).filter(
        (F.array_contains(t, "broke") | F.array_contains(t, "defective")) & F.coalesce(F.col("stars") <= 2, F.lit(False))
    ).join(lst, "listing_id", "left_semi")
    per = r.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("matching_reviews"), F.avg("helpful_votes").alias("avg_helpful")
    ).filter(F.col("matching_reviews") >= min_children)
    w = Window.partitionBy("listing_id").orderBy(F.col("helpful_votes").desc(), F.col("review_id").asc())
    top = r.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= size)
    top = top.groupBy("listing_id").agg(F.array_sort(F.collect_list(F.struct("_r", "review_id"))).alias("_top"))
    out = per.join(top, "listing_id")
    return out.select(
        "listing_id", "matching_reviews", F.col("matching_reviews").cast("double").alias("score"), "avg_helpful",
        F.transform("_top", lambda x: x["review_id"]).alias("top_review_ids"),
    )


def review_stars_by_category(spark: SparkSession, base: str) -> DataFrame:
    """children aggregation: category buckets of listings moved to their reviews' stars."""
    lst = read_table(spark, base, "listings").select("listing_id", top_category().alias("category"))
    r = reviews(spark, base).select("listing_id", "stars").join(lst, "listing_id")
    per = r.groupBy("category", "stars").agg(F.count(F.lit(1)).alias("reviews"), F.count_distinct("listing_id").alias("listings"))
    total = r.groupBy("category").agg(F.count(F.lit(1)).alias("reviews"), F.count_distinct("listing_id").alias("listings"))
    return per.unionByName(total.withColumn("stars", F.lit(0))).select("category", F.col("stars").cast("int"), "reviews", "listings")


def diversified_review_sample(spark: SparkSession, base: str, query: str = "broke returned", sample: int = 200,
                              max_per_listing: int = 2) -> DataFrame:
    """Diversified sampler: the best matches, at most two per listing, aggregated by brand."""
    r = reviews(spark, base)
    scored = bm25_search(field_tokens(r, "review_id", ("body",)), "review_id", query)
    scored = scored.join(r.select("review_id", "listing_id"), "review_id")
    w = Window.partitionBy("listing_id").orderBy(F.round("score", 6).desc(), F.col("review_id").asc())
    capped = scored.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= max_per_listing)
    wg = Window.orderBy(F.round("score", 6).desc(), F.col("review_id").asc())
    top = capped.withColumn("_g", F.row_number().over(wg)).filter(F.col("_g") <= sample)
    brands = read_table(spark, base, "listings").select("listing_id", clean_key("brand").alias("_b"))
    out = top.join(brands, "listing_id", "left").withColumn("brand", F.coalesce("_b", F.lit("(none)")))
    return out.groupBy("brand").agg(F.count(F.lit(1)).alias("reviews"), F.count_distinct("listing_id").alias("listings"))


def significant_review_text(spark: SparkSession, base: str, min_fg: int = 5, size: int = 20) -> DataFrame:
    """Words characterising low-star English reviews, with repeated texts filtered out."""
    r = reviews(spark, base).filter(F.col("lang") == "en").withColumn("_norm", normalise_query(F.col("body")))
    firsts = r.groupBy("_norm").agg(F.min("review_id").alias("review_id"))
    r = r.join(firsts.select("review_id"), "review_id", "left_semi")
    docs = r.select("review_id", F.coalesce(F.col("stars") <= 2, F.lit(False)).alias("_fg"), F.array_distinct(terms("body")).alias("_t"))
    occ = docs.select("_fg", F.explode("_t").alias("term"))
    counts = occ.groupBy("term").agg(F.count_if("_fg").alias("fg_count"), F.count(F.lit(1)).alias("bg_count"))
    totals = docs.agg(F.count_if("_fg").alias("fg_total"), F.count(F.lit(1)).alias("bg_total"))
    scored = attach_totals(counts.filter(F.col("fg_count") >= min_fg), totals)
    scored = scored.withColumn("score", jlh("fg_count", "fg_total", "bg_count", "bg_total")).filter(F.col("score").isNotNull())
    top = scored.withColumn("rank", F.row_number().over(Window.orderBy(F.col("score").desc(), F.col("term").asc())).cast("int"))
    return top.filter(F.col("rank") <= size).select("rank", "term", "fg_count", "bg_count", "score")


def sparse_term_vector_search(spark: SparkSession, base: str, n_queries: int = 20, k: int = 5) -> DataFrame:
    """Nearest reviews by cosine similarity of sparse tf-idf vectors, for a batch of query reviews.

    Only the postings of the query reviews' terms are joined, so the work is the
    queries' vocabularies times their posting lists, not all review pairs.
    """
    r = reviews(spark, base)
    occ = r.select("review_id", F.explode(terms("body")).alias("term"))
    tf = occ.groupBy("review_id", "term").agg(F.count(F.lit(1)).alias("tf"))
    n = r.agg(F.count(F.lit(1)).alias("_N"))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    vec = attach_totals(tf.join(df, "term"), n).withColumn("w", F.col("tf") * F.ln(F.col("_N") / F.col("_df")))
    vec = vec.filter(F.col("w") != 0).select("review_id", "term", "w")
    norms = vec.groupBy("review_id").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("_norm"))
    qids = norms.select("review_id").orderBy("review_id").limit(n_queries)
    q = vec.join(qids, "review_id", "left_semi").select(F.col("review_id").alias("query_id"), "term", F.col("w").alias("_qw"))
    dots = q.join(vec, "term").filter(F.col("review_id") != F.col("query_id")).groupBy("query_id", "review_id").agg(
        F.sum(F.col("_qw") * F.col("w")).alias("_dot")
    )
    qn = norms.select(F.col("review_id").alias("query_id"), F.col("_norm").alias("_qn"))
    sim = dots.join(norms, "review_id").join(qn, "query_id").withColumn("similarity", F.col("_dot") / (F.col("_norm") * F.col("_qn")))
    sim = sim.filter(F.col("similarity") > 0)
    w = Window.partitionBy("query_id").orderBy(F.round("similarity", 9).desc(), F.col("review_id").asc())
    return sim.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k).select(
        "query_id", "rank", "review_id", "similarity"
    )


# Expected results of some of these jobs, stated as DuckDB SQL over the input tables.

TOP_REVIEWS_PER_LISTING_SQL = """
WITH r AS (SELECT listing_id, review_id, helpful_votes,
                  row_number() OVER (PARTITION BY listing_id ORDER BY helpful_votes DESC, created_at DESC, review_id) AS rank,
                  count(*) OVER (PARTITION BY listing_id) AS reviews_total
           FROM reviews)
SELECT listing_id, CAST(rank AS INTEGER) AS rank, review_id, helpful_votes, reviews_total FROM r WHERE rank <= 3
"""

REVIEWS_OF_MATCHING_LISTINGS_SQL = """
WITH l AS (SELECT listing_id FROM listings WHERE starts_with(category_path, 'electronics/') AND price >= 100.00)
SELECT 'child' AS kind, r.listing_id, r.review_id FROM reviews r SEMI JOIN l USING (listing_id)
UNION ALL
SELECT 'childless' AS kind, l.listing_id, CAST(NULL AS BIGINT) AS review_id FROM l ANTI JOIN reviews r USING (listing_id)
"""

REVIEW_STARS_BY_CATEGORY_SQL = """
WITH r AS (SELECT r.listing_id, r.stars, split_part(l.category_path, '/', 1) AS category
           FROM reviews r JOIN listings l USING (listing_id))
SELECT category, stars, count(*) AS reviews, count(DISTINCT listing_id) AS listings FROM r GROUP BY 1, 2
UNION ALL
SELECT category, 0 AS stars, count(*) AS reviews, count(DISTINCT listing_id) AS listings FROM r GROUP BY 1
"""
