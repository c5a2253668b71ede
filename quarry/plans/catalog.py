"""Catalogue analytics: facets, terms and significant terms, histograms, nested
offers, field profiles, dedup, paging, rewrites and structured filters.

Keyword-like values (brands, tags) are compared trimmed and lower-cased unless a
job says otherwise; the top level of ``category_path`` is its first segment.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from quarry.functions.text import clean_key, extract_terms, fold_lower, nfkc, squash_spaces, strip, terms
from quarry.operators.fields import select_fields
from quarry.operators.sorts import global_position
from quarry.sources.tables import read_table, write_snapshot

NO_BRAND = "(missing)"


def listings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "listings")


def mean_price(price: str):
    """Mean of exact decimals as a double, without the rounding of a decimal average."""
    return F.sum(price).cast("double") / F.count(price)


def top_category(col: str = "category_path"):
    return F.split(F.col(col), "/", 2)[0]


def norm_tags(col: str = "tags"):
    """Distinct trimmed lower-cased non-null tags (a listing counts once per tag)."""
    return F.array_distinct(F.filter(F.transform(F.col(col), clean_key), lambda t: t.isNotNull()))


def faceted_search_counts(spark: SparkSession, base: str, word: str = "wireless", brand: str = "norvik",
                          category: str = "electronics") -> DataFrame:
    """Facet counts where each facet ignores its own selection (post_filter semantics)."""
    lst = listings(spark, base)
    base_set = lst.filter(F.array_contains(terms("title"), word)).select(
        F.coalesce(clean_key("brand"), F.lit(NO_BRAND)).alias("_brand"), top_category().alias("_cat")
    )
    sel_brand = F.col("_brand") == brand
    sel_cat = F.col("_cat") == category
    tagged = base_set.select(
        F.inline(
            F.array(
                F.struct(F.lit("brand").alias("facet"), F.col("_brand").alias("value"), sel_cat.alias("_in")),
                F.struct(F.lit("category").alias("facet"), F.col("_cat").alias("value"), sel_brand.alias("_in")),
                F.struct(F.lit("hits").alias("facet"), F.lit("total").alias("value"), (sel_brand & sel_cat).alias("_in")),
            )
        )
    ).filter(F.coalesce(F.col("_in"), F.lit(False)))
    return tagged.groupBy("facet", "value").agg(F.count(F.lit(1)).alias("doc_count"))


def top_brands_per_category(spark: SparkSession, base: str, size: int = 5) -> DataFrame:
    """Two-level terms aggregation: top brands by listing count inside each top category."""
    lst = listings(spark, base).select(top_category().alias("category"), clean_key("brand").alias("brand"), "price")
    cat_counts = lst.groupBy("category").agg(F.count(F.lit(1)).alias("category_count"))
    per = lst.filter(F.col("brand").isNotNull()).groupBy("category", "brand").agg(
        F.count(F.lit(1)).alias("doc_count"), mean_price("price").alias("avg_price")
    )
    w = Window.partitionBy("category").orderBy(F.col("doc_count").desc(), F.col("brand").asc())
    top = per.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= size).drop("_r")
    return top.join(cat_counts, "category").select("category", "brand", "doc_count", "avg_price", "category_count")


def rare_listing_tags(spark: SparkSession, base: str, max_doc_count: int = 2) -> DataFrame:
    """Tags held by at most ``max_doc_count`` listings (rare terms)."""
    t = listings(spark, base).select(F.explode(norm_tags()).alias("tag")).filter(F.col("tag") != "")
    return t.groupBy("tag").agg(F.count(F.lit(1)).alias("doc_count")).filter(F.col("doc_count") <= max_doc_count)


def jlh(fg: str, fg_total: str, bg: str, bg_total: str):
    """JLH significance: (fg% - bg%) * fg% / bg%, when the foreground share is larger."""
    fgp = F.col(fg) / F.col(fg_total)
    bgp = F.col(bg) / F.col(bg_total)
    return F.when(fgp > bgp, (fgp - bgp) * fgp / bgp)


def significant_terms_by_category(spark: SparkSession, base: str, min_fg: int = 3, size: int = 10) -> DataFrame:
    """Title terms unusually frequent in each top category versus the whole catalogue."""
    lst = listings(spark, base).select("listing_id", top_category().alias("category"), F.array_distinct(terms("title")).alias("_t"))
    occ = lst.select("category", F.explode("_t").alias("term"))
    bg = occ.groupBy("term").agg(F.count(F.lit(1)).alias("bg_count"))
    fg = occ.groupBy("category", "term").agg(F.count(F.lit(1)).alias("fg_count")).filter(F.col("fg_count") >= min_fg)
    totals = lst.groupBy("category").agg(F.count(F.lit(1)).alias("fg_total"))
    bg_total = lst.agg(F.count(F.lit(1)).alias("bg_total"))
    from quarry.operators.aggs import attach_totals

    scored = attach_totals(fg.join(bg, "term").join(totals, "category"), bg_total)
    scored = scored.withColumn("score", jlh("fg_count", "fg_total", "bg_count", "bg_total")).filter(F.col("score").isNotNull())
    w = Window.partitionBy("category").orderBy(F.col("score").desc(), F.col("term").asc())
    out = scored.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= size)
    return out.select("category", "rank", "term", "fg_count", "bg_count", "fg_total", "bg_total", "score")


def price_histogram(spark: SparkSession, base: str, interval: int = 25) -> DataFrame:
    """Fixed-width price buckets from the lowest to the highest, empty ones kept."""
    lst = listings(spark, base).filter(F.col("price").isNotNull()).select(
        F.floor(F.col("price") / F.lit(interval)).cast("long").alias("_k"), "rating"
    )
    counts = lst.groupBy("_k").agg(F.count(F.lit(1)).alias("doc_count"), F.avg("rating").cast("double").alias("avg_rating"))
    bounds = counts.agg(F.min("_k").alias("_lo"), F.max("_k").alias("_hi"))
    spine = bounds.select(F.explode(F.sequence("_lo", "_hi")).alias("_k"))
    out = spine.join(counts, "_k", "left").fillna({"doc_count": 0})
    return out.select((F.col("_k") * F.lit(interval)).cast("decimal(12,2)").alias("bucket"), "doc_count", "avg_rating")


def tag_adjacency_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Counts per named filter and per pair of filters, non-empty cells only."""
    from quarry.operators.buckets import adjacency_matrix

    lst = listings(spark, base).select(norm_tags().alias("_t"), "rating", "price")
    filters = {
        "A": F.array_contains("_t", "eco"),
        "B": F.array_contains("_t", "sale"),
        "C": F.col("rating") >= 4.5,
        "D": F.col("price") < 20.00,
    }
    return adjacency_matrix(lst, filters).withColumnRenamed("key", "cell")


# English stop words removed by the fingerprint analyzer.
FINGERPRINT_STOP_WORDS = ["a", "an", "and", "the", "of", "for", "with", "to", "in", "on"]


def fingerprint(col: str):
    """Sorted distinct folded terms (accents folded, lower-cased, stop words removed)."""
    stop = F.array(*[F.lit(w) for w in FINGERPRINT_STOP_WORDS])
    t = F.array_except(extract_terms(fold_lower(F.col(col))), stop)
    return F.array_join(F.array_sort(t), " ")


def fingerprint_dedup_listings(spark: SparkSession, base: str) -> DataFrame:
    """Listings whose titles share a fingerprint, keeping the lowest id of each group."""
    fp = listings(spark, base).select("listing_id", fingerprint("title").alias("fingerprint")).filter(
        F.col("fingerprint").isNotNull() & (F.col("fingerprint") != "")
    )
    g = fp.groupBy("fingerprint").agg(F.array_sort(F.collect_list("listing_id")).alias("_ids"))
    g = g.filter(F.size("_ids") >= 2)
    return g.select(
        "fingerprint", F.col("_ids")[0].alias("kept_id"), F.slice("_ids", 2, 1 << 30).alias("duplicate_ids"),
        F.size("_ids").alias("group_size"),
    )


def soundex(col):
    """American Soundex of the letters A-Z of a string (null when it has none)."""
    s = F.upper(F.regexp_replace(col, "[^A-Za-z]", ""))
    first = F.substring(s, 1, 1)
    # Letter codes; H and W are dropped so they never separate equal codes.
    codes = F.translate(s, "ABCDEFGIJKLMNOPQRSTUVXYZHW", "012301202245501262301202")
    collapsed = F.regexp_replace(codes, r"(\d)\1+", "$1")
    tail = F.when(first.isin("H", "W"), collapsed).otherwise(F.substring(collapsed, 2, 1 << 30))
    code = F.concat(first, F.substring(F.concat(F.regexp_replace(tail, "0", ""), F.lit("000")), 1, 3))
    return F.when(F.length(s) > 0, code)


def brand_sound_groups(spark: SparkSession, base: str) -> DataFrame:
    """Brand spellings grouped by Soundex code, with the listings per code."""
    b = listings(spark, base).select(strip("brand").alias("spelling")).filter(F.col("spelling").isNotNull())
    per = b.groupBy("spelling").agg(F.count(F.lit(1)).alias("_n")).withColumn("code", soundex(F.col("spelling")))
    per = per.filter(F.col("code").isNotNull())
    return per.groupBy("code").agg(
        F.array_sort(F.collect_set("spelling")).alias("spellings"), F.sum("_n").cast("long").alias("listings")
    )


def edge_ngram_index(spark: SparkSession, base: str, min_gram: int = 2, max_gram: int = 10) -> DataFrame:
    """Leading character grams of title terms, each pointing to its listings and full terms."""
    t = listings(spark, base).select("listing_id", F.explode(F.array_distinct(terms("title"))).alias("term"))
    t = t.filter(F.length("term") >= min_gram)
    grams = t.select(
        "listing_id", "term",
        F.explode(
            F.transform(F.sequence(F.lit(min_gram), F.least(F.length("term"), F.lit(max_gram))), lambda n: F.substring("term", 1, n))
        ).alias("gram"),
    )
    return grams.groupBy("gram", "listing_id").agg(F.array_sort(F.collect_set("term")).alias("terms"))


def tag_terms_lookup(spark: SparkSession, base: str, n_refs: int = 25) -> DataFrame:
    """Listings sharing a tag with each reference listing (terms looked up from that document)."""
    lst = listings(spark, base).select("listing_id", "tags", norm_tags().alias("_t"))
    refs = lst.filter(F.exists("tags", lambda t: t.isNotNull())).orderBy("listing_id").limit(n_refs)
    ref_terms = refs.select(F.col("listing_id").alias("reference_id"), F.explode("_t").alias("tag"))
    others = lst.select("listing_id", F.explode("_t").alias("tag"))
    j = ref_terms.join(others, "tag").filter(F.col("listing_id") != F.col("reference_id"))
    return j.groupBy("reference_id", "listing_id").agg(F.count_distinct("tag").cast("int").alias("shared"))


def category_path_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Listing counts at every level of the category tree (path hierarchy terms)."""
    parts = F.split(F.col("category_path"), "/")
    prefixes = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), "/"))
    p = listings(spark, base).select("price", F.explode(prefixes).alias("path"))
    return p.groupBy("path").agg(
        F.count(F.lit(1)).alias("doc_count"), mean_price("price").alias("avg_price")
    ).select("path", F.size(F.split("path", "/")).alias("depth"), "doc_count", "avg_price")


def _offer_prices():
    return F.filter(F.transform("offers", lambda o: o["price"]), lambda p: p.isNotNull())


def cheapest_offer_sort(spark: SparkSession, base: str) -> DataFrame:
    """Listings ordered by their cheapest offer (sort mode min), priceless ones last."""
    prices = _offer_prices()
    lst = listings(spark, base).select(
        "listing_id",
        F.array_min(prices).alias("min_offer"),
        F.when(F.size(prices) > 0, F.aggregate(prices, F.lit(0).cast("decimal(38,2)"), lambda a, x: (a + x).cast("decimal(38,2)")).cast("double") / F.size(prices)).alias("avg_offer"),
    )
    order = [F.col("min_offer").asc_nulls_last(), F.col("avg_offer").asc_nulls_last(), F.col("listing_id").asc()]
    return global_position(lst, order).select("listing_id", "min_offer", "avg_offer", F.col("position").cast("int"))


def nested_offer_match(spark: SparkSession, base: str, max_price: float = 50.00, countries=("DE", "NL"),
                       size: int = 3) -> DataFrame:
    """Listings with one offer meeting all conditions at once, with those offers as inner hits."""
    q = F.filter(
        "offers",
        lambda o: F.coalesce(o["in_stock"], F.lit(False))
        & F.coalesce(o["price"] <= F.lit(max_price), F.lit(False))
        & F.coalesce(o["ships_from"].isin(*countries), F.lit(False)),
    )
    lst = listings(spark, base).select("listing_id", q.alias("_q")).filter(F.size("_q") > 0)
    ordered = F.array_sort(F.transform("_q", lambda o: F.struct(o["price"].alias("p"), o["seller"].alias("s"))))
    return lst.select(
        "listing_id", F.size("_q").alias("offers_matched"), F.slice(F.transform(ordered, lambda o: o["s"]), 1, size).alias("inner_hits")
    )


def offer_stats_nested(spark: SparkSession, base: str) -> DataFrame:
    """Nested offer statistics per (ships_from, top category), counting parents back (reverse nested)."""
    o = listings(spark, base).select("listing_id", top_category().alias("category"), F.explode("offers").alias("o"))
    return o.groupBy(F.col("o.ships_from").alias("ships_from"), "category").agg(
        F.count(F.lit(1)).alias("offers"),
        F.count_if(F.coalesce(F.col("o.in_stock"), F.lit(False))).alias("in_stock_offers"),
        F.min("o.price").alias("min_price"),
        mean_price("o.price").alias("avg_price"),
        F.count_distinct("listing_id").alias("listings"),
    )


MISSING_FIELDS = ["description", "brand", "price", "rating", "location", "embedding", "tags", "attributes", "offers"]


def missing_field_counts(spark: SparkSession, base: str, fields: list[str] = MISSING_FIELDS) -> DataFrame:
    """Listings without a value per field: null, empty array or map, or only null elements."""
    lst = listings(spark, base)
    types = {f.name: f.dataType.typeName() for f in lst.schema.fields}

    def missing(f: str):
        c = F.col(f)
        if types[f] == "array":
            return c.isNull() | (F.size(F.array_compact(c)) == 0)
        if types[f] == "map":
            return c.isNull() | (F.size(c) == 0)
        return c.isNull()

    one = lst.agg(*[F.count_if(missing(f)).alias(f"m_{f}") for f in fields], F.count(F.lit(1)).alias("_n"))
    rows = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"m_{f}").alias("missing"), (F.col("_n") - F.col(f"m_{f}")).alias("present")) for f in fields])
    return one.select(F.inline(rows))


def brand_sql_report(spark: SparkSession, base: str, min_rows: int = 5) -> DataFrame:
    """GROUP BY brand, lang with HAVING and ordering by an aggregate, as SQL."""
    view = "catalog_listings_report"
    listings(spark, base).createOrReplaceTempView(view)
    report = spark.sql(
        f"""
        SELECT brand, lang, COUNT(*) AS n, CAST(SUM(price) AS DOUBLE) / COUNT(price) AS avg_price, MAX(rating) AS max_rating
        FROM {view}
        GROUP BY brand, lang
        HAVING COUNT(*) >= {int(min_rows)}
        """
    )
    order = [F.col("avg_price").desc_nulls_first(), F.col("brand").asc_nulls_last(), F.col("lang").asc_nulls_last()]
    return global_position(report, order).withColumn("position", F.col("position").cast("int"))


def keyset_paged_listings(spark: SparkSession, base: str, page_size: int = 500) -> DataFrame:
    """The whole catalogue in keyset pages sorted by rating (nulls last) then id, both descending."""
    lst = listings(spark, base).select("listing_id", "rating")
    pos = global_position(lst, [F.col("rating").desc_nulls_last(), F.col("listing_id").desc()])
    return pos.select(
        "listing_id",
        (F.floor((F.col("position") - 1) / page_size) + 1).cast("int").alias("page"),
        (((F.col("position") - 1) % page_size) + 1).cast("int").alias("position"),
        "rating",
    )


def export_listing_slices(spark: SparkSession, base: str, slices: int = 8) -> DataFrame:
    """Disjoint, reproducible export slices by a stable hash of the id."""
    return listings(spark, base).select("listing_id", F.pmod(F.xxhash64("listing_id"), F.lit(slices)).cast("int").alias("slice"))


def write_listing_slices(spark: SparkSession, base: str, out_dir: str, slices: int = 8) -> str:
    """Write one folder per slice with the full listing rows."""
    lst = listings(spark, base).withColumn("slice", F.pmod(F.xxhash64("listing_id"), F.lit(slices)).cast("int"))
    return write_snapshot(lst, out_dir, ["slice"])


# What shop partners may see: no sellers, and no attribute whose name begins with "s".
PUBLIC_FIELDS = ["listing_id", "title", "category_path", "offers.*", "attributes.*"]
PRIVATE_FIELDS = ["*.seller", "attributes.s*"]


def public_catalogue_export(spark: SparkSession, base: str) -> DataFrame:
    """The whole catalogue with only its public fields."""
    return select_fields(read_table(spark, base, "listings"), PUBLIC_FIELDS, PRIVATE_FIELDS)


def write_public_catalogue(spark: SparkSession, base: str, out_dir: str) -> str:
    """Write the public catalogue to a new folder."""
    return write_snapshot(public_catalogue_export(spark, base), out_dir)


def reindex_listings_by_lang(spark: SparkSession, base: str) -> DataFrame:
    """Matching listings copied with transformed fields, routed to per-language tables."""
    lst = listings(spark, base).filter(F.col("price").isNotNull() & F.col("description").isNotNull())
    return lst.select(
        "listing_id",
        F.concat(F.lit("listings_"), F.col("lang")).alias("dest"),
        squash_spaces("title").alias("title"),
        clean_key("brand").alias("brand"),
        (F.col("price") * 100).cast("long").alias("price_cents"),
    )


def write_reindexed(spark: SparkSession, base: str, out_dir: str) -> str:
    """Write one destination table (folder) per language."""
    return write_snapshot(reindex_listings_by_lang(spark, base), out_dir, ["dest"])


def canonical_brands(lst: DataFrame) -> DataFrame:
    """(brand, canonical): the most used normalised spelling per case-insensitive brand."""
    norm = lst.filter(F.col("brand").isNotNull()).select("brand", squash_spaces(nfkc(F.col("brand"))).alias("_norm"))
    spell = norm.groupBy("_norm").agg(F.count(F.lit(1)).alias("_n")).withColumn("_key", F.lower("_norm"))
    w = Window.partitionBy("_key").orderBy(F.col("_n").desc(), F.col("_norm").asc())
    best = spell.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).select("_key", F.col("_norm").alias("canonical"))
    return norm.select("brand", F.lower("_norm").alias("_key")).distinct().join(best, "_key").select("brand", "canonical")


def normalise_brands(lst: DataFrame) -> DataFrame:
    """Rewrite matching brands (update by query); every other row is carried over untouched."""
    canon = canonical_brands(lst)
    out = lst.join(canon, "brand", "left")
    changed = F.coalesce(F.col("brand") != F.col("canonical"), F.lit(False))
    return out.withColumn("changed", changed).withColumn("brand", F.when(changed, F.col("canonical")).otherwise(F.col("brand"))).drop("canonical")


def normalise_brands_by_query(spark: SparkSession, base: str) -> DataFrame:
    """Brands rewritten to their canonical form where they differ from it."""
    return normalise_brands(listings(spark, base)).select("listing_id", "brand", "changed")


def write_normalised_brands(spark: SparkSession, base: str, out_dir: str) -> int:
    """Write the updated snapshot and return the number of updated rows."""
    out = normalise_brands(listings(spark, base)).cache()
    n = out.filter("changed").count()
    write_snapshot(out.drop("changed"), out_dir)
    out.unpersist()
    return n


def structured_listing_filter(spark: SparkSession, base: str) -> DataFrame:
    """bool query of term, range, prefix, wildcard, regexp and exists clauses.

    A clause on a null field is false; ``must_not`` keeps rows whose field is null.
    """
    lst = listings(spark, base)
    tags = norm_tags()
    must = [
        F.col("lang").isin("en", "de"),
        (F.col("price") >= 10.00) & (F.col("price") < 300.00),
        F.col("category_path").startswith("home/"),
        clean_key("brand").like("%a_%"),
        F.col("sku").rlike(r"^[A-Z]{3}-[0-4][0-9]{5}$"),
        F.map_contains_key("attributes", "material"),
    ]
    should = [F.array_contains(tags, "eco"), F.col("rating") >= 4.0]
    must_not = [F.array_contains(tags, "sale")]
    # Positive clauses stay bare filters (a null is dropped like false), so the
    # scan receives them; only negated clauses need the null guard.
    out = lst
    for c in must:
        out = out.filter(c)
    out = out.filter(F.coalesce(should[0], F.lit(False)) | F.coalesce(should[1], F.lit(False)))
    for c in must_not:
        out = out.filter(~F.coalesce(c, F.lit(False)))
    return out.select("listing_id", "price", "category_path", "brand")


def named_clause_matches(spark: SparkSession, base: str, minimum_should_match: int = 2) -> DataFrame:
    """Which named clauses each hit of a bool query matched."""
    lst = listings(spark, base)
    clauses = [
        ("title_kettle", F.array_contains(terms("title"), "kettle")),
        ("cheap", F.col("price") < 30.00),
        ("top_rated", F.col("rating") >= 4.5),
        ("in_stock", F.exists("offers", lambda o: F.coalesce(o["in_stock"], F.lit(False)))),
    ]
    matched = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in clauses]))
    out = lst.select("listing_id", matched.alias("matched"))
    return out.withColumn("n_matched", F.size("matched")).filter(F.col("n_matched") >= minimum_should_match)


def multi_get_clicked(spark: SparkSession, base: str) -> DataFrame:
    """Clicked listing ids fetched by id, reporting the ids not found."""
    clicks = read_table(spark, base, "search_requests").select(F.explode("clicked_ids").alias("listing_id"))
    ids = clicks.filter(F.col("listing_id").isNotNull()).groupBy("listing_id").agg(F.count(F.lit(1)).alias("clicks"))
    lst = listings(spark, base).select("listing_id", "title", "price", F.lit(True).alias("_hit"))
    out = ids.join(lst, "listing_id", "left")
    return out.select("listing_id", F.coalesce("_hit", F.lit(False)).alias("found"), "title", "price", "clicks")


def weighted_brand_rating(spark: SparkSession, base: str) -> DataFrame:
    """Review-count-weighted brand rating and the median absolute deviation of prices per brand."""
    from quarry.operators.aggs import median_and_mad

    lst = listings(spark, base).select("listing_id", clean_key("brand").alias("brand"), "rating", "price").filter(F.col("brand").isNotNull())
    weights = read_table(spark, base, "reviews").groupBy("listing_id").agg(F.count(F.lit(1)).alias("_w"))
    lw = lst.join(weights, "listing_id", "left").fillna({"_w": 0})
    use = F.col("rating").isNotNull() & (F.col("_w") > 0)
    per = lw.groupBy("brand").agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum(F.when(use, F.col("rating") * F.col("_w"))).alias("_num"),
        F.sum(F.when(use, F.col("_w"))).alias("_den"),
    )
    prices = lw.filter(F.col("price").isNotNull()).withColumn("price", F.col("price").cast("double"))
    spread = median_and_mad(prices, ["brand"], "price").withColumnRenamed("median", "median_price").withColumnRenamed("mad", "price_mad")
    out = per.join(spread, "brand", "left")
    return out.select(
        "brand", "listings",
        F.when(F.coalesce(F.col("_den"), F.lit(0)) > 0, F.col("_num") / F.col("_den")).cast("double").alias("weighted_rating"),
        "median_price", "price_mad",
    )


def tag_cooccurrence_graph(spark: SparkSession, base: str, seed: str = "wireless", hops: int = 2, size: int = 5,
                           min_doc_count: int = 3) -> DataFrame:
    """Graph exploration over tag co-occurrence from a seed tag, hop by hop, by significance.

    Each hop joins the current frontier (at most ``size`` tags) to the listing/tag
    pairs, so the work per hop is the listings of the frontier, not all tag pairs.
    """
    from quarry.operators.aggs import attach_totals

    lt = listings(spark, base).select("listing_id", F.explode(norm_tags()).alias("tag")).cache()
    bg = lt.groupBy("tag").agg(F.count(F.lit(1)).alias("_bg"))
    bg_total = listings(spark, base).agg(F.count(F.lit(1)).alias("_bg_total"))
    seed_count = lt.filter(F.col("tag") == seed).count()
    rows = [(0, seed, seed_count, None, None)]
    found = {seed}
    frontier = [seed]
    for hop in range(1, hops + 1):
        fr = lt.filter(F.col("tag").isin(*frontier))
        docs = fr.select("listing_id").distinct()
        fg_total = docs.count()
        cand = lt.join(docs, "listing_id", "left_semi").filter(~F.col("tag").isin(*found))
        fg = cand.groupBy("tag").agg(F.count(F.lit(1)).alias("doc_count")).filter(F.col("doc_count") >= min_doc_count)
        scored = attach_totals(fg.join(bg, "tag"), bg_total).withColumn(
            "score", F.col("doc_count") / F.lit(float(max(fg_total, 1))) - F.col("_bg") / F.col("_bg_total")
        )
        top = scored.orderBy(F.col("score").desc(), F.col("tag").asc()).limit(size).collect()
        if not top:
            break
        new = [r["tag"] for r in top]
        pairs = fr.select("listing_id", F.col("tag").alias("_from")).join(lt.filter(F.col("tag").isin(*new)), "listing_id")
        shared = pairs.groupBy("tag", "_from").agg(F.count(F.lit(1)).alias("_n"))
        w = Window.partitionBy("tag").orderBy(F.col("_n").desc(), F.col("_from").asc())
        conn = {r["tag"]: r["_from"] for r in shared.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).collect()}
        for r in top:
            rows.append((hop, r["tag"], int(r["doc_count"]), float(r["score"]), conn.get(r["tag"])))
        found.update(new)
        frontier = new
    lt.unpersist()
    return spark.createDataFrame(rows, "hop int, tag string, doc_count bigint, score double, connected_from string")


def shingle_sets(lst: DataFrame, size: int = 3) -> DataFrame:
    """(listing_id, shingles): distinct word n-grams of the description (n = ``size``)."""
    t = lst.select("listing_id", terms("description").alias("_t")).filter(F.size("_t") >= size)
    grams = F.transform(F.sequence(F.lit(0), F.size("_t") - size), lambda i: F.array_join(F.slice("_t", i + 1, size), " "))
    return t.select("listing_id", F.array_sort(F.array_distinct(grams)).alias("shingles"))


_PRIME = (1 << 31) - 1


def minhash_signature(hashes, n: int, seed: int = 7):
    """MinHash signature of an array of 64-bit shingle hashes.

    n universal hash functions (a*x + b) mod (2^31 - 1) are applied to every shingle
    and minimised over the set; with 31-bit operands the products fit in uint64, so
    each row is one vectorised numpy expression.
    """
    rng = np.random.default_rng(seed)
    a = rng.integers(1, _PRIME, size=(n, 1), dtype=np.uint64)
    b = rng.integers(0, _PRIME, size=(n, 1), dtype=np.uint64)
    p = np.uint64(_PRIME)

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def signature(col: pd.Series) -> pd.Series:
        out = []
        for hs in col:
            x = np.asarray(hs, dtype=np.int64).view(np.uint64) % p
            out.append(((a * x[None, :] + b) % p).min(axis=1).astype(np.int64))
        return pd.Series(out)

    return signature(hashes)


def near_duplicate_pairs(sets: DataFrame, threshold: float = 0.8, bands: int = 20, rows: int = 5) -> DataFrame:
    """Pairs with shingle Jaccard >= threshold by MinHash banding plus exact verification.

    Identical shingle sets are collapsed first (their pairs have Jaccard 1), so
    repeated copies never crowd an LSH bucket. With 20 bands of 5 hashes a pair at
    Jaccard 0.8 becomes a candidate with probability above 0.999; every reported
    pair carries its exact Jaccard value.
    """
    keyed = sets.withColumn("_set", F.xxhash64(F.array_join("shingles", "\u0001")))
    groups = keyed.groupBy("_set").agg(F.min("listing_id").alias("_rep"), F.array_sort(F.collect_list("listing_id")).alias("_ids"))
    # Texts shrink far more in files than in memory, which makes shingle sets look small enough to broadcast.
    keyed = keyed.hint("merge")
    reps = keyed.join(groups.select("_set", F.col("_rep").alias("listing_id")), ["_set", "listing_id"])
    hashes = F.transform("shingles", lambda s: F.xxhash64(s))
    sig = reps.select("listing_id", "_set", minhash_signature(hashes, bands * rows).alias("_mh"))
    band_keys = F.array(*[F.struct(F.lit(b).alias("band"), F.xxhash64(*[F.col("_mh")[b * rows + j] for j in range(rows)]).alias("bucket")) for b in range(bands)])
    bucketed = sig.select("listing_id", F.inline(band_keys))
    cand = bucketed.alias("a").join(bucketed.alias("b"), ["band", "bucket"]).filter(F.col("a.listing_id") < F.col("b.listing_id"))
    cand = cand.select(F.col("a.listing_id").alias("_a"), F.col("b.listing_id").alias("_b")).distinct()
    s = reps.select("listing_id", "shingles").hint("merge")
    j = cand.join(s.withColumnRenamed("listing_id", "_a").withColumnRenamed("shingles", "_sa"), "_a").join(
        s.withColumnRenamed("listing_id", "_b").withColumnRenamed("shingles", "_sb"), "_b"
    )
    inter = F.size(F.array_intersect("_sa", "_sb"))
    jac = inter / (F.size("_sa") + F.size("_sb") - inter)
    similar_reps = j.withColumn("jaccard", jac.cast("double")).filter(F.col("jaccard") >= threshold).select("_a", "_b", "jaccard")
    members = groups.select(F.col("_rep"), F.explode("_ids").alias("_m"))
    expanded = similar_reps.join(members.withColumnRenamed("_rep", "_a").withColumnRenamed("_m", "_ma"), "_a").join(
        members.withColumnRenamed("_rep", "_b").withColumnRenamed("_m", "_mb"), "_b"
    ).select(F.least("_ma", "_mb").alias("listing_a"), F.greatest("_ma", "_mb").alias("listing_b"), "jaccard")
    same = groups.filter(F.size("_ids") > 1).select(F.explode("_ids").alias("_x"), "_ids").select(
        F.col("_x").alias("listing_a"), F.explode(F.filter("_ids", lambda y: y > F.col("_x"))).alias("listing_b")
    ).withColumn("jaccard", F.lit(1.0))
    return expanded.unionByName(same).distinct()


def near_duplicate_listings(spark: SparkSession, base: str) -> DataFrame:
    """Listing pairs whose descriptions are near duplicates (word 3-shingle Jaccard >= 0.8)."""
    from quarry.operators.aggs import materialize

    return near_duplicate_pairs(materialize(shingle_sets(listings(spark, base))))


# Expected results of some of these jobs, stated as DuckDB SQL over the input tables.

PRICE_HISTOGRAM_SQL = """
WITH b AS (SELECT CAST(floor(price / 25) AS BIGINT) AS k, rating FROM listings WHERE price IS NOT NULL),
c AS (SELECT k, count(*) AS doc_count, avg(rating) AS avg_rating FROM b GROUP BY k),
sp AS (SELECT unnest(generate_series(min(k), max(k))) AS k FROM c)
SELECT CAST(sp.k * 25 AS DECIMAL(12,2)) AS bucket, coalesce(c.doc_count, 0) AS doc_count, c.avg_rating
FROM sp LEFT JOIN c USING (k)
"""

CATEGORY_PATH_ROLLUP_SQL = """
WITH p AS (SELECT price, string_split(category_path, '/') AS parts FROM listings),
e AS (SELECT price, array_to_string(parts[1:i], '/') AS path FROM p, range(1, len(parts) + 1) t(i))
SELECT path, len(string_split(path, '/')) AS depth, count(*) AS doc_count, avg(price)::DOUBLE AS avg_price
FROM e GROUP BY path
"""

NESTED_OFFER_MATCH_SQL = """
WITH o AS (SELECT listing_id, unnest(offers) AS o FROM listings),
q AS (SELECT listing_id, o.seller AS seller, o.price AS price FROM o
      WHERE o.in_stock AND o.price <= 50.00 AND o.ships_from IN ('DE', 'NL'))
SELECT listing_id, CAST(count(*) AS INTEGER) AS offers_matched,
       list(seller ORDER BY price, seller NULLS FIRST)[1:3] AS inner_hits
FROM q GROUP BY listing_id
"""

OFFER_STATS_NESTED_SQL = """
WITH o AS (SELECT listing_id, split_part(category_path, '/', 1) AS category, unnest(offers) AS o FROM listings)
SELECT o.ships_from AS ships_from, category, count(*) AS offers,
       count(*) FILTER (WHERE coalesce(o.in_stock, false)) AS in_stock_offers,
       min(o.price) AS min_price, avg(o.price)::DOUBLE AS avg_price, count(DISTINCT listing_id) AS listings
FROM o GROUP BY 1, 2
"""

MISSING_FIELD_COUNTS_SQL = """
WITH m AS (
  SELECT description IS NULL AS description, brand IS NULL AS brand, price IS NULL AS price, rating IS NULL AS rating,
         location IS NULL AS location,
         (embedding IS NULL OR len(list_filter(embedding, lambda x: x IS NOT NULL)) = 0) AS embedding,
         (tags IS NULL OR len(list_filter(tags, lambda x: x IS NOT NULL)) = 0) AS tags,
         (attributes IS NULL OR cardinality(attributes) = 0) AS attributes,
         (offers IS NULL OR len(list_filter(offers, lambda x: x IS NOT NULL)) = 0) AS offers
  FROM listings)
SELECT field, count(*) FILTER (WHERE missing) AS missing, count(*) FILTER (WHERE NOT missing) AS present
FROM (UNPIVOT m ON description, brand, price, rating, location, embedding, tags, attributes, offers INTO NAME field VALUE missing)
GROUP BY field
"""

BRAND_SQL_REPORT_SQL = """
WITH g AS (SELECT brand, lang, count(*) AS n, avg(price)::DOUBLE AS avg_price, max(rating) AS max_rating
           FROM listings GROUP BY brand, lang HAVING count(*) >= 5)
SELECT brand, lang, n, avg_price, max_rating,
       CAST(row_number() OVER (ORDER BY avg_price DESC NULLS FIRST, brand ASC NULLS LAST, lang ASC NULLS LAST) AS INTEGER) AS position
FROM g
"""

KEYSET_PAGED_LISTINGS_SQL = """
WITH o AS (SELECT listing_id, rating, row_number() OVER (ORDER BY rating DESC NULLS LAST, listing_id DESC) AS pos FROM listings)
SELECT listing_id, CAST((pos - 1) // 500 + 1 AS INTEGER) AS page, CAST((pos - 1) % 500 + 1 AS INTEGER) AS position, rating
FROM o
"""

CHEAPEST_OFFER_SORT_SQL = """
WITH p AS (SELECT listing_id, list_filter(list_transform(offers, lambda o: o.price), lambda x: x IS NOT NULL) AS prices FROM listings),
s AS (SELECT listing_id, list_min(prices) AS min_offer,
             CASE WHEN len(prices) > 0 THEN list_sum(prices)::DOUBLE / len(prices) END AS avg_offer FROM p)
SELECT listing_id, min_offer, avg_offer,
       CAST(row_number() OVER (ORDER BY min_offer ASC NULLS LAST, avg_offer ASC NULLS LAST, listing_id) AS INTEGER) AS position
FROM s
"""

MULTI_GET_CLICKED_SQL = """
WITH c AS (SELECT unnest(clicked_ids) AS listing_id FROM search_requests),
ids AS (SELECT listing_id, count(*) AS clicks FROM c WHERE listing_id IS NOT NULL GROUP BY listing_id)
SELECT ids.listing_id, l.listing_id IS NOT NULL AS found, l.title, l.price, ids.clicks
FROM ids LEFT JOIN listings l USING (listing_id)
"""
