"""Search-log analytics: calendar histograms in a time zone, automatic intervals,
relative date ranges, string statistics and the per-query entity table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.text import normalise_query
from quarry.session import use_utc
from quarry.sources.tables import drop_copies, read_table, write_snapshot


def search_log(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "search_requests")


def hourly_requests_local(spark: SparkSession, base: str, tz: str = "Europe/Berlin") -> DataFrame:
    """Requests per local calendar hour of ``tz`` (daylight saving handled), empty hours kept.

    The zone's offsets are whole hours, so each local hour is exactly one UTC hour:
    buckets are UTC hours, labelled with their local wall-clock start.
    """
    r = search_log(spark, base).withColumn("utc_start", F.date_trunc("hour", "ts"))
    counts = r.groupBy("utc_start").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("user_id").isNull()).alias("anonymous"),
        F.count_distinct("session_id").alias("distinct_sessions"),
    )
    bounds = counts.agg(F.min("utc_start").alias("_lo"), F.max("utc_start").alias("_hi"))
    spine = bounds.select(F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 HOUR"))).alias("utc_start"))
    out = spine.join(counts, "utc_start", "left").fillna({"requests": 0, "anonymous": 0, "distinct_sessions": 0})
    return out.select(F.from_utc_timestamp("utc_start", tz).alias("local_hour"), "utc_start", "requests", "anonymous", "distinct_sessions")


# Interval ladder: (label, width in seconds); weeks start on Monday.
INTERVAL_LADDER = [("1m", 60), ("10m", 600), ("30m", 1800), ("1h", 3600), ("3h", 10800), ("12h", 43200), ("1d", 86400), ("7d", 604800)]
MONDAY_EPOCH_S = 4 * 86400  # 1970-01-05, the first Monday after the epoch


def _bucket_index(epoch_s, width: int, offset: int):
    return F.floor((epoch_s - F.lit(offset)) / F.lit(width)).cast("long")


def auto_interval_histogram(spark: SparkSession, base: str, target: int = 50) -> DataFrame:
    """Histogram with the finest ladder interval that needs at most ``target`` buckets."""
    r = search_log(spark, base).select(F.unix_seconds(F.col("ts").cast("timestamp")).alias("_s"))
    lo, hi = r.agg(F.min("_s"), F.max("_s")).first()
    label, width = INTERVAL_LADDER[-1]
    if lo is not None:
        for lab, wd in INTERVAL_LADDER:
            off = MONDAY_EPOCH_S if lab == "7d" else 0
            if (hi - off) // wd - (lo - off) // wd + 1 <= target:
                label, width = lab, wd
                break
    offset = MONDAY_EPOCH_S if label == "7d" else 0
    counts = r.groupBy(_bucket_index(F.col("_s"), width, offset).alias("_k")).agg(F.count(F.lit(1)).alias("requests"))
    bounds = counts.agg(F.min("_k").alias("_lo"), F.max("_k").alias("_hi"))
    spine = bounds.select(F.explode(F.sequence("_lo", "_hi")).alias("_k"))
    out = spine.join(counts, "_k", "left").fillna({"requests": 0})
    start = F.timestamp_seconds(F.col("_k") * F.lit(width) + F.lit(offset))
    return out.select(F.lit(label).alias("interval_label"), start.alias("bucket_start"), "requests")


def request_date_ranges(spark: SparkSession, base: str, now: str = "2026-03-31 00:00:00") -> DataFrame:
    """Requests and users in named relative date ranges from a fixed now (date math with rounding)."""
    r = search_log(spark, base)
    n = F.lit(now).cast("timestamp")
    day = F.expr("INTERVAL 1 DAY")
    week = F.expr("INTERVAL 7 DAYS")
    ts = F.col("ts").cast("timestamp")
    ranges = [
        ("last_day", ts >= n - day, ts < n),
        ("last_week", ts >= F.date_trunc("day", n - week), ts < n),
        ("this_month", ts >= F.date_trunc("month", n), ts < n),
        ("older", F.lit(True), ts < n - week),
    ]
    names = F.array_compact(F.array(*[F.when(a & b, F.lit(name)) for name, a, b in ranges]))
    hits = r.select("user_id", F.explode(names).alias("range_name"))
    counts = hits.groupBy("range_name").agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("user_id").alias("users"))
    all_names = spark.createDataFrame([(name,) for name, _, _ in ranges], "range_name string")
    return all_names.join(counts, "range_name", "left").fillna({"requests": 0, "users": 0})


def query_text_stats(spark: SparkSession, base: str) -> DataFrame:
    """String statistics of query texts per category context, with character entropy."""
    r = search_log(spark, base).select(
        F.coalesce(F.split("category_filter", "/", 2)[0], F.lit("none")).alias("context"), "query_text"
    )
    lengths = r.groupBy("context").agg(
        F.count(F.lit(1)).alias("count"),
        F.min(F.length("query_text")).alias("min_length"),
        F.max(F.length("query_text")).alias("max_length"),
        F.avg(F.length("query_text")).alias("avg_length"),
    )
    chars = r.select("context", F.explode(F.regexp_extract_all("query_text", F.lit(r"(?s)(.)"), 1)).alias("c"))
    per_char = chars.groupBy("context", "c").agg(F.count(F.lit(1)).alias("_n"))
    tot = per_char.groupBy("context").agg(F.sum("_n").alias("_total"))
    p = per_char.join(tot, "context").withColumn("_p", F.col("_n") / F.col("_total"))
    ent = p.groupBy("context").agg((-F.sum(F.col("_p") * F.log2("_p"))).alias("entropy"))
    out = lengths.join(ent, "context", "left").fillna({"entropy": 0.0})
    return out.select("context", "count", F.col("min_length").cast("int"), F.col("max_length").cast("int"), "avg_length", "entropy")


def query_entities(r: DataFrame) -> DataFrame:
    """Entity rows per normalised query (exact distinct users and nearest-rank median latency)."""
    q = r.select(normalise_query("query_text").alias("query"), "user_id", "clicked_ids", "took_ms", "ts").filter(F.col("query") != "")
    per = q.groupBy("query").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("user_id").alias("users"),
        F.sum(F.size("clicked_ids")).cast("long").alias("clicks"),
        F.count_if(F.size("clicked_ids") == 0).alias("zero_click"),
        F.avg("took_ms").alias("avg_took_ms"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    lat = q.groupBy("query", "took_ms").agg(F.count(F.lit(1)).alias("_n"))
    w_all = Window.partitionBy("query")
    lat = lat.withColumns({"_cum": F.sum("_n").over(w_all.orderBy("took_ms").rowsBetween(Window.unboundedPreceding, 0)), "_tot": F.sum("_n").over(w_all)})
    p50 = lat.filter(F.col("_cum") * 2 >= F.col("_tot")).groupBy("query").agg(F.min("took_ms").cast("int").alias("p50_took_ms"))
    return per.join(p50, "query").select(
        "query", F.sha2(F.col("query"), 256).alias("entity_id"), "requests", "users", "clicks", "zero_click",
        "avg_took_ms", "p50_took_ms", "first_ts", "last_ts",
    )


def query_stats_transform(spark: SparkSession, base: str) -> DataFrame:
    """Entity table of the search log, one row per normalised query."""
    return query_entities(search_log(spark, base))


def write_query_entities(spark: SparkSession, base: str, out_dir: str) -> str:
    ent = query_stats_transform(spark, base)
    return write_snapshot(ent.repartition("entity_id").sortWithinPartitions("entity_id"), out_dir)



# Expected results of some of these jobs, stated as DuckDB SQL over the input tables.

REQUEST_DATE_RANGES_SQL = """
WITH n AS (SELECT TIMESTAMP '2026-03-31 00:00:00' AS now),
r AS (
  SELECT 'last_day' AS range_name, user_id FROM search_requests, n WHERE ts >= now - INTERVAL 1 DAY AND ts < now
  UNION ALL SELECT 'last_week', user_id FROM search_requests, n WHERE ts >= date_trunc('day', now - INTERVAL 7 DAY) AND ts < now
  UNION ALL SELECT 'this_month', user_id FROM search_requests, n WHERE ts >= date_trunc('month', now) AND ts < now
  UNION ALL SELECT 'older', user_id FROM search_requests, n WHERE ts < now - INTERVAL 7 DAY),
names AS (SELECT unnest(['last_day', 'last_week', 'this_month', 'older']) AS range_name)
SELECT names.range_name, count(r.range_name) AS requests, count(DISTINCT r.user_id) AS users
FROM names LEFT JOIN r USING (range_name) GROUP BY names.range_name
"""


# Incremental maintenance of the query entity table ---------------------------------

def query_partials(r: DataFrame) -> dict[str, DataFrame]:
    """Mergeable state of a slice of the log: per-query sums, distinct users, latency counts."""
    q = r.select(normalise_query("query_text").alias("query"), "user_id", "clicked_ids", "took_ms", "ts").filter(F.col("query") != "")
    sums = q.groupBy("query").agg(
        F.count(F.lit(1)).alias("requests"), F.sum(F.size("clicked_ids")).cast("long").alias("clicks"),
        F.count_if(F.size("clicked_ids") == 0).alias("zero_click"), F.sum("took_ms").cast("long").alias("took_sum"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )
    users = q.filter(F.col("user_id").isNotNull()).select("query", "user_id").distinct()
    took = q.groupBy("query", "took_ms").agg(F.count(F.lit(1)).alias("n"))
    return {"sums": sums, "users": users, "took": took}


def merge_query_partials(a: dict[str, DataFrame], b: dict[str, DataFrame]) -> dict[str, DataFrame]:
    sums = a["sums"].unionByName(b["sums"]).groupBy("query").agg(
        F.sum("requests").alias("requests"), F.sum("clicks").alias("clicks"), F.sum("zero_click").alias("zero_click"),
        F.sum("took_sum").alias("took_sum"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
    )
    users = a["users"].unionByName(b["users"]).distinct()
    took = a["took"].unionByName(b["took"]).groupBy("query", "took_ms").agg(F.sum("n").alias("n"))
    return {"sums": sums, "users": users, "took": took}


def entities_from_partials(p: dict[str, DataFrame]) -> DataFrame:
    users = p["users"].groupBy("query").agg(F.count(F.lit(1)).alias("users"))
    w_all = Window.partitionBy("query")
    lat = p["took"].withColumns({
        "_cum": F.sum("n").over(w_all.orderBy("took_ms").rowsBetween(Window.unboundedPreceding, 0)),
        "_tot": F.sum("n").over(w_all),
    })
    p50 = lat.filter(F.col("_cum") * 2 >= F.col("_tot")).groupBy("query").agg(F.min("took_ms").cast("int").alias("p50_took_ms"))
    out = p["sums"].join(users, "query", "left").fillna({"users": 0}).join(p50, "query")
    return out.select(
        "query", F.sha2(F.col("query"), 256).alias("entity_id"), F.col("requests").cast("long"), F.col("users").cast("long"),
        F.col("clicks").cast("long"), F.col("zero_click").cast("long"), (F.col("took_sum") / F.col("requests")).alias("avg_took_ms"),
        "p50_took_ms", "first_ts", "last_ts",
    )


def update_query_entities(spark: SparkSession, new_rows: DataFrame, state_dir: str, out_dir: str) -> dict[str, str]:
    """Fold a new slice of the log into the stored partial state and write the entity table.

    ``state_dir`` holds the state written by the previous update (absent the first
    time); the new state and entity table go to ``out_dir``, keyed by entity_id.
    """
    from quarry.session import path_exists

    part = query_partials(new_rows)
    if path_exists(spark, f"{state_dir}/sums"):
        prev = {k: spark.read.parquet(f"{state_dir}/{k}") for k in ("sums", "users", "took")}
        part = merge_query_partials(prev, part)
    paths = {k: write_snapshot(v, f"{out_dir}/state/{k}") for k, v in part.items()}
    state = {k: spark.read.parquet(v) for k, v in paths.items()}
    ent = entities_from_partials(state)
    paths["entities"] = write_snapshot(ent.repartition("entity_id").sortWithinPartitions("entity_id"), f"{out_dir}/entities")
    return paths


def click_through_by_rank(spark: SparkSession, base: str) -> DataFrame:
    """Share of result views with a click, per rank shown; double clicks count once."""
    views = drop_copies(read_table(spark, base, "result_views").select("view_id", "first_rank", "shown_ids", "clicks"), "view_id")
    places = F.when(F.size("shown_ids") > 0, F.sequence("first_rank", F.col("first_rank") + F.size("shown_ids") - 1))
    shown = views.select(F.explode(places).alias("rank"), F.transform("clicks", lambda c: c["rank"]).alias("_clicked"))
    clicked = F.coalesce(F.exists("_clicked", lambda c: c.eqNullSafe(F.col("rank"))), F.lit(False))
    counts = shown.groupBy("rank").agg(F.count(F.lit(1)).alias("views"), F.count_if(clicked).alias("clicked_views"))
    return counts.withColumn("ctr", F.col("clicked_views") / F.col("views"))
