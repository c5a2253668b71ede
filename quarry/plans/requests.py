"""Jobs over the web-server request log.

``ingest_access_logs`` turns shipped lines into typed request rows; every other
job here takes those rows (``parsed_requests``) and aggregates them. Hourly,
daily and 15-minute buckets are computed on the event time in UTC.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.geo import haversine
from quarry.functions.net import ipv4_number
from quarry.operators.aggs import attach_totals, first_bucket_running_distinct, gap_fill, materialize, median_and_mad, shannon_entropy
from quarry.operators.logs import classify_agents, enrich_networks, parse_lines, structure_access_logs
from quarry.operators.series import fold_series, holt_winters
from quarry.operators.sorts import global_position
from quarry.session import use_utc
from quarry.sources.tables import read_table, write_snapshot

CRAWLER_ADDRESS = "198.51.100.23"


def parsed_requests_and_rejects(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return structure_access_logs(
        read_table(spark, base, "access_logs"), read_table(spark, base, "ip_blocks"), read_table(spark, base, "agent_rules")
    )


def parsed_requests(spark: SparkSession, base: str) -> DataFrame:
    """The typed request table (one row per distinct, parsable log line)."""
    return parsed_requests_and_rejects(spark, base)[0]


def ingest_access_logs(spark: SparkSession, base: str) -> DataFrame:
    """Typed, enriched request rows; lines that do not parse go to the rejects frame."""
    return parsed_requests(spark, base)


def write_ingest(spark: SparkSession, base: str, out_dir: str) -> dict[str, str]:
    """Write requests partitioned by UTC day and the quarantined lines with their reason.

    The output depends only on the input rows; when the tables already exist in
    ``out_dir`` a re-run over the same input leaves them unchanged.
    """
    good, rejects = parsed_requests_and_rejects(spark, base)
    req_path = write_snapshot(good.withColumn("day", F.to_date("event_ts")), f"{out_dir}/requests", ["day"], mode="ignore")
    rej_path = write_snapshot(rejects, f"{out_dir}/rejects", mode="ignore")
    return {"requests": req_path, "rejects": rej_path}


def client_traffic_transform(spark: SparkSession, base: str) -> DataFrame:
    """Entity table: one row per client address with traffic totals and first/last seen."""
    r = parsed_requests(spark, base)
    return r.groupBy("client_ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") >= 500).alias("error_requests"),
        F.count_if(F.col("status") == 404).alias("not_found"),
        F.sum(F.coalesce("bytes", F.lit(0))).cast("long").alias("total_bytes"),
        F.count_distinct("url_path").alias("distinct_paths"),
        F.min("event_ts").alias("first_seen"),
        F.max("event_ts").alias("last_seen"),
        F.max("country_code").alias("country_code"),
    ).select(
        "client_ip", F.sha2(F.col("client_ip"), 256).alias("entity_id"), "requests", "error_requests", "not_found",
        "total_bytes", "distinct_paths", "first_seen", "last_seen", "country_code",
    )


def write_client_entities(spark: SparkSession, base: str, out_dir: str) -> str:
    """Write the client entity table keyed (and bucketed on disk) by entity_id."""
    ent = client_traffic_transform(spark, base)
    return write_snapshot(ent.repartition("entity_id").sortWithinPartitions("entity_id"), out_dir)


def _hourly(r: DataFrame, keys: list[str]) -> DataFrame:
    return r.groupBy(*keys, F.date_trunc("hour", "event_ts").alias("hour")).agg(F.count(F.lit(1)).alias("requests"))


def busiest_hour_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day: the busiest hour(s) and statistics over the 24 hourly counts."""
    r = parsed_requests(spark, base).select(F.to_date("event_ts").alias("day"), F.hour("event_ts").alias("h"))
    counts = r.groupBy("day", "h").agg(F.count(F.lit(1)).alias("n"))
    spine = counts.select("day").distinct().select("day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h"))
    full = spine.join(counts, ["day", "h"], "left").fillna({"n": 0})
    per_day = full.groupBy("day").agg(
        F.max("n").alias("max_requests"),
        F.array_sort(F.collect_list(F.struct("n", "h"))).alias("_cells"),
        F.avg("n").alias("avg_requests"),
        F.min("n").alias("min_requests"),
        F.sum("n").alias("sum_requests"),
        F.stddev_pop("n").alias("std_requests"),
    )
    counts_sorted = F.transform("_cells", lambda x: x["n"])
    return per_day.select(
        "day",
        "max_requests",
        F.array_sort(F.transform(F.filter("_cells", lambda x: x["n"] == F.col("max_requests")), lambda x: x["h"])).alias("max_hours"),
        "avg_requests",
        "min_requests",
        F.col("sum_requests").cast("long").alias("sum_requests"),
        "std_requests",
        F.element_at(counts_sorted, F.ceil(F.size(counts_sorted) * F.lit(0.9)).cast("int")).alias("p90_requests"),
    )


def client_population_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Clients whose hourly volume is far above the hour's median, in MAD units."""
    hourly = materialize(_hourly(parsed_requests(spark, base), ["client_ip"]))
    stats = median_and_mad(hourly, ["hour"], "requests")
    out = hourly.join(stats, "hour").filter(F.col("mad") > 0)
    out = out.withColumn("ratio", (F.col("requests") - F.col("median")) / F.col("mad"))
    return out.filter(F.col("ratio") >= 10).select("hour", "client_ip", "requests", "median", "mad", "ratio")


def host_services(spark: SparkSession, base: str) -> DataFrame:
    """The service each host runs, from the metrics table (one per host)."""
    return read_table(spark, base, "host_metrics").groupBy("host").agg(F.min("service").alias("service"))


def composite_paging(spark: SparkSession, base: str, page_size: int = 100) -> DataFrame:
    """All (service, day, status class) groups in ascending key order, paged by an after key.

    The keyed groups are aggregated first; paging then walks the ordered group keys,
    where page n starts after the last key of page n-1 (the page number is the
    group's ordinal divided by the page size). Null keys sort first.
    """
    r = parsed_requests(spark, base).join(host_services(spark, base), "host", "left")
    groups = r.groupBy(
        "service",
        F.to_date("event_ts").alias("day"),
        (F.floor(F.col("status") / 100) * 100).cast("int").alias("status_class"),
    ).agg(F.count(F.lit(1)).alias("requests"), F.avg("response_ms").alias("avg_response_ms"))
    order = [F.col(c).asc_nulls_first() for c in ("service", "day", "status_class")]
    return global_position(groups, order).withColumn("page", (F.floor((F.col("position") - 1) / page_size) + 1).cast("int")).select(
        "page", "service", "day", "status_class", "requests", "avg_response_ms"
    )


def _after(col, v):
    """Strictly after ``v`` in ascending order with nulls first."""
    return col.isNotNull() if v is None else F.coalesce(col > F.lit(v), F.lit(False))


def _same(col, v):
    return col.isNull() if v is None else F.coalesce(col == F.lit(v), F.lit(False))


def composite_page(groups: DataFrame, after: tuple | None, size: int = 100,
                   keys: tuple[str, ...] = ("service", "day", "status_class")) -> DataFrame:
    """One page of ordered groups strictly after the key ``after`` (keyset paging)."""
    out = groups
    if after is not None:
        cond, prefix = None, F.lit(True)
        for k, v in zip(keys, after):
            term = prefix & _after(F.col(k), v)
            cond = term if cond is None else cond | term
            prefix = prefix & _same(F.col(k), v)
        out = out.filter(cond)
    return out.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(size)


def distinct_clients_daily(spark: SparkSession, base: str) -> DataFrame:
    """Distinct client addresses per host and day, with the running distinct count."""
    r = materialize(parsed_requests(spark, base).select("host", F.to_date("event_ts").alias("day"), "client_ip").distinct())
    daily = r.groupBy("host", "day").agg(F.count(F.lit(1)).alias("distinct_clients"))
    running = first_bucket_running_distinct(r, ["host"], "day", "client_ip").select("host", "day", "_new")
    filled = gap_fill(daily, ["host"], "day", "1 day", {"distinct_clients": 0})
    out = filled.join(running, ["host", "day"], "left").fillna({"_new": 0})
    w = Window.partitionBy("host").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return out.select(
        "host", "day", F.col("distinct_clients").cast("long").alias("distinct_clients"),
        F.sum("_new").over(w).cast("long").alias("cumulative_clients"),
    )


def error_ratio_selector(spark: SparkSession, base: str, min_requests: int = 20, threshold: float = 0.05) -> DataFrame:
    """Hourly 5xx ratio per host, keeping buckets over the threshold (a bucket selector)."""
    r = parsed_requests(spark, base)
    b = r.groupBy("host", F.date_trunc("hour", "event_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") >= 500).alias("errors")
    )
    b = b.withColumn("error_ratio", F.col("errors") / F.col("requests"))
    return b.filter((F.col("requests") >= min_requests) & (F.col("error_ratio") > threshold))


TRACKING_KEYS = ["q", "page", "k0", "k1", "k2"]


def _form_decode(c):
    return F.coalesce(F.try_url_decode(c), c)


def extract_tracking_params(spark: SparkSession, base: str, keys: list[str] = TRACKING_KEYS) -> DataFrame:
    """Key/value pairs of each query string as a map of the listed keys (last value wins)."""
    r = parsed_requests(spark, base).filter(F.col("query_string").isNotNull())
    pairs = F.filter(F.split("query_string", "&"), lambda p: F.instr(p, "=") > 0)
    kv = F.transform(
        pairs,
        lambda p: F.struct(
            _form_decode(F.substring_index(p, "=", 1)).alias("k"),
            _form_decode(F.substring(p, F.instr(p, "=") + 1, 1 << 30)).alias("v"),
        ),
    )
    r = r.select("log_id", kv.alias("_kv"))
    rev = F.reverse("_kv")
    entries = []
    for k in keys:
        entries += [F.lit(k), F.try_element_at(F.filter(rev, lambda e: e["k"] == F.lit(k)), F.lit(1))["v"]]
    params = F.map_filter(F.create_map(*entries), lambda k, v: v.isNotNull())
    out = r.select("log_id", params.alias("params"), F.size("_kv").alias("n_pairs"))
    return out.filter(F.size("params") > 0)


def hourly_serial_difference(spark: SparkSession, base: str, lag: int = 24) -> DataFrame:
    """Hourly requests per host with the change against 24 buckets earlier and a running total."""
    hourly = gap_fill(_hourly(parsed_requests(spark, base), ["host"]), ["host"], "hour", "1 hour", {"requests": 0})
    w = Window.partitionBy("host").orderBy("hour")
    return hourly.select(
        "host", "hour", "requests",
        (F.col("requests") - F.lag("requests", lag).over(w)).alias("diff_24h"),
        F.sum("requests").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("long").alias("cumulative"),
    )


def volume_forecast(hourly: DataFrame, horizon: int = 24) -> DataFrame:
    """Expected requests per host and hour, from hourly counts (host, hour, requests) without gaps.

    Holt-Winters smoothing with a daily season. Known hours come with the prediction that was made
    before them, so that the forecast of the next day can be judged; hosts with less than two days of
    counts have none.
    """
    model = partial(holt_winters, alpha=0.3, beta=0.1, gamma=0.3, period=24, horizon=horizon, step=timedelta(hours=1))
    return fold_series(hourly, ["host"], "hour", "requests", model, "requests long, predicted double")


def request_volume_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Hourly requests of each server with their predictions, and the forecast of the next 24 hours."""
    hourly = _hourly(parsed_requests(spark, base), ["host"])
    return volume_forecast(gap_fill(hourly, ["host"], "hour", "1 hour", {"requests": 0}))


# Named address ranges: (name, from inclusive, to exclusive) in IPv4 address order.
ADDRESS_RANGES = [
    ("private", "10.0.0.0", "11.0.0.0"),
    ("doc_net", "198.51.100.0", "198.51.101.0"),
    ("low", "0.0.0.0", "100.0.0.0"),
    ("high", "100.0.0.0", "224.0.0.0"),
]


def _ip_num(text: str) -> int:
    a, b, c, d = (int(x) for x in text.split("."))
    return (a << 24) | (b << 16) | (c << 8) | d


def ip_range_traffic(spark: SparkSession, base: str) -> DataFrame:
    """Requests and distinct clients per named address range; ranges may overlap."""
    r = parsed_requests(spark, base)
    num = ipv4_number(F.col("client_ip"))
    names = [F.when((num >= _ip_num(lo)) & (num < _ip_num(hi)), F.lit(n)) for n, lo, hi in ADDRESS_RANGES]
    names.append(F.when(F.col("client_ip").contains(":"), F.lit("v6")))
    hits = r.select("client_ip", F.explode(F.array_compact(F.array(*names))).alias("range_name"))
    counts = hits.groupBy("range_name").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("client_ip").alias("distinct_clients")
    )
    all_names = spark.createDataFrame([(n,) for n, _, _ in ADDRESS_RANGES] + [("v6",)], "range_name string")
    return all_names.join(counts, "range_name", "left").fillna({"requests": 0, "distinct_clients": 0})


def purge_crawler_requests(spark: SparkSession, base: str) -> DataFrame:
    """Requests left after deleting the crawler address and every spider agent."""
    r = parsed_requests(spark, base)
    doomed = (F.col("client_ip") == CRAWLER_ADDRESS) | F.coalesce(F.col("device") == "Spider", F.lit(False))
    return r.filter(~doomed).select("log_id", "client_ip")


def write_purged_requests(spark: SparkSession, base: str, out_dir: str) -> dict[str, int]:
    """Write the remaining requests as a new table and report deleted and remaining counts."""
    r = parsed_requests(spark, base)
    doomed = (F.col("client_ip") == CRAWLER_ADDRESS) | F.coalesce(F.col("device") == "Spider", F.lit(False))
    tagged = r.withColumn("_doomed", doomed)
    counts = tagged.groupBy().agg(F.count_if("_doomed").alias("deleted"), F.count_if(~F.col("_doomed")).alias("remaining"))
    write_snapshot(tagged.filter(~F.col("_doomed")).select("log_id", "client_ip"), out_dir)
    row = counts.first()
    return {"deleted": int(row["deleted"]), "remaining": int(row["remaining"])}


def rare_user_agents(spark: SparkSession, base: str, max_clients: int = 3) -> DataFrame:
    """User agents seen from at most a few client addresses, scored by -ln(frequency)."""
    r = parsed_requests(spark, base).filter(F.col("user_agent").isNotNull())
    per = materialize(r.groupBy("user_agent").agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("client_ip").alias("clients")))
    per = attach_totals(per, per.agg(F.sum("requests").alias("_total")))
    return per.filter(F.col("clients") <= max_clients).select(
        "user_agent", "requests", "clients", (-F.ln(F.col("requests") / F.col("_total"))).alias("score")
    )


def request_count_anomalies(spark: SparkSession, base: str, window: int = 96, threshold: float = 3.0) -> DataFrame:
    """15-minute request counts per host scored against the previous 96 buckets."""
    r = parsed_requests(spark, base)
    b = r.groupBy("host", F.window("event_ts", "15 minutes")["start"].alias("bucket")).agg(F.count(F.lit(1)).alias("count"))
    b = b.withColumn("bucket", F.col("bucket").cast("timestamp_ntz"))
    full = gap_fill(b, ["host"], "bucket", "15 minutes", {"count": 0}, global_range=True)
    w = Window.partitionBy("host").orderBy("bucket").rowsBetween(-window, -1)
    scored = full.select(
        "host", "bucket", "count",
        F.avg("count").over(w).alias("baseline_mean"),
        F.stddev_pop("count").over(w).alias("_std"),
        F.count("count").over(w).alias("_n"),
    ).filter(F.col("_n") == window)
    scored = scored.withColumn("z", F.when(F.col("_std") != 0, (F.col("count") - F.col("baseline_mean")) / F.col("_std")))
    side = F.when(F.col("z") >= threshold, F.lit("high")).when(F.col("z") <= -threshold, F.lit("low"))
    return scored.withColumn("side", side).filter(F.col("side").isNotNull()).select(
        "host", "bucket", F.col("count").cast("long").alias("count"), "baseline_mean", "z", "side"
    )


def response_time_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate response-time percentiles per host and exact ranks of two thresholds."""
    r = parsed_requests(spark, base).filter(F.col("response_ms").isNotNull())
    pct = F.percentile_approx("response_ms", [0.5, 0.95, 0.99], 10000)
    out = r.groupBy("host").agg(
        pct.alias("_p"),
        (F.avg((F.col("response_ms") <= 100).cast("double")) * 100).alias("rank_100ms"),
        (F.avg((F.col("response_ms") <= 1000).cast("double")) * 100).alias("rank_1000ms"),
    )
    return out.select(
        "host", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"), F.col("_p")[2].alias("p99"),
        "rank_100ms", "rank_1000ms",
    )


def response_time_stats(spark: SparkSession, base: str, sigma: float = 2.0) -> DataFrame:
    """Extended statistics of response time per host (population variance)."""
    r = parsed_requests(spark, base).filter(F.col("response_ms").isNotNull())
    x = F.col("response_ms")
    out = r.groupBy("host").agg(
        F.count(x).alias("count"), F.min(x).alias("min"), F.max(x).alias("max"), F.avg(x).alias("avg"),
        F.sum(x).alias("sum"), F.sum(x * x).alias("sum_of_squares"), F.var_pop(x).alias("variance"),
        F.stddev_pop(x).alias("std_deviation"),
    )
    return out.withColumns(
        {"upper": F.col("avg") + sigma * F.col("std_deviation"), "lower": F.col("avg") - sigma * F.col("std_deviation")}
    )


def rollover_access_logs(spark: SparkSession, base: str, max_docs: int = 50_000,
                         now: str = "2026-03-31 00:00:00", retention_days: int = 21) -> DataFrame:
    """Daily generations of at most ``max_docs`` rows in event-time order, minus expired days.

    A row's ordinal within its day is the number of that day's rows in earlier
    seconds (a running sum over a per-second count table) plus its rank inside its
    own second, so no single task ever orders a whole day.
    """
    r = parsed_requests(spark, base).select("log_id", "event_ts", F.to_date("event_ts").alias("day"))
    cutoff = F.date_sub(F.to_date(F.lit(now)), retention_days)
    r = materialize(r.filter(F.col("day") >= cutoff))
    per_sec = r.groupBy("day", "event_ts").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("day").orderBy("event_ts").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_sec.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    ranked = r.join(offsets.select("day", "event_ts", "_before"), ["day", "event_ts"])
    ranked = ranked.withColumn(
        "_ord", F.col("_before") + F.row_number().over(Window.partitionBy("day", "event_ts").orderBy("log_id"))
    )
    return ranked.select("log_id", "day", (F.floor((F.col("_ord") - 1) / max_docs) + 1).cast("int").alias("generation"))


def write_rollover(spark: SparkSession, base: str, out_dir: str, **kw) -> str:
    """Write one folder per (day, generation); expired generations are never written."""
    return write_snapshot(rollover_access_logs(spark, base, **kw), out_dir, ["day", "generation"])


def status_by_day_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Daily request counts with one column per status class (a pivot in one pass)."""
    r = parsed_requests(spark, base)
    s = F.col("status")
    cls = {f"s{k}xx": F.count_if((s >= k * 100) & (s <= k * 100 + 99)) for k in (2, 3, 4, 5)}
    return r.groupBy(F.to_date("event_ts").alias("day")).agg(
        *[v.alias(k) for k, v in cls.items()], F.count(F.lit(1)).alias("total")
    )


def unusual_client_location(spark: SparkSession, base: str, pct: float = 99.0) -> DataFrame:
    """Requests far from where their user-agent family usually connects from.

    The per-agent nearest-rank threshold is found from a (agent, distance) count
    table and a running count, so no agent's rows are ever gathered in one place.
    """
    use_utc(spark)
    raw = read_table(spark, base, "access_logs").select("log_id", "received_at", "host", "message").dropDuplicates(["log_id"])
    lines = parse_lines(raw).filter(F.col("_reject").isNull())
    blocks = read_table(spark, base, "ip_blocks").withColumnRenamed("lat", "_blat").withColumnRenamed("lon", "_blon")
    r = enrich_networks(lines, blocks, fields=("country_code", "_blat", "_blon"))
    r = classify_agents(r, read_table(spark, base, "agent_rules"))
    r = r.filter(F.col("_blat").isNotNull() & F.col("agent_name").isNotNull())
    r = materialize(r.select("log_id", "agent_name", "_blat", "_blon"))
    usual = r.groupBy("agent_name").agg(F.avg("_blat").alias("_ulat"), F.avg("_blon").alias("_ulon"))
    d = r.join(usual, "agent_name").withColumn("distance_km", haversine("_blat", "_blon", "_ulat", "_ulon"))
    per_value = d.groupBy("agent_name", "distance_km").agg(F.count(F.lit(1)).alias("_n"))
    w_all = Window.partitionBy("agent_name")
    w_cum = w_all.orderBy("distance_km").rowsBetween(Window.unboundedPreceding, 0)
    ranked = per_value.select(
        "agent_name", "distance_km", F.sum("_n").over(w_cum).alias("_cum"), F.sum("_n").over(w_all).alias("_total")
    )
    thresholds = ranked.filter(F.col("_cum") >= F.ceil(F.col("_total") * F.lit(pct / 100.0))).groupBy("agent_name").agg(
        F.min("distance_km").alias("threshold_km")
    )
    return d.join(thresholds, "agent_name").filter(F.col("distance_km") > F.col("threshold_km")).select(
        "log_id", "agent_name", "distance_km", "threshold_km"
    )


def unusual_request_time(spark: SparkSession, base: str, min_requests: int = 50, min_share: float = 0.005) -> DataFrame:
    """Requests made in an hour of day that is rare for their client."""
    r = materialize(parsed_requests(spark, base).select("log_id", "client_ip", F.hour("event_ts").alias("hour_of_day")))
    per = r.groupBy("client_ip", "hour_of_day").agg(F.count(F.lit(1)).alias("_n"))
    per = per.withColumn("_total", F.sum("_n").over(Window.partitionBy("client_ip")))
    rare = per.filter(F.col("_total") >= min_requests).withColumn("share", F.col("_n") / F.col("_total")).filter(
        F.col("share") < min_share
    )
    return r.join(rare.select("client_ip", "hour_of_day", "share"), ["client_ip", "hour_of_day"]).select(
        "log_id", "client_ip", "hour_of_day", "share"
    )


def unusual_url_information(spark: SparkSession, base: str, min_history: int = 3, sigmas: float = 3.0) -> DataFrame:
    """Client-days whose URLs carry far more information than the client's earlier days."""
    r = parsed_requests(spark, base)
    url = F.when(F.col("query_string").isNull(), F.col("url_path")).otherwise(
        F.concat(F.col("url_path"), F.lit("?"), F.col("query_string"))
    )
    ent, n = shannon_entropy(url)
    info = r.select("client_ip", F.to_date("event_ts").alias("day"), (ent * n).alias("_info"))
    daily = info.groupBy("client_ip", "day").agg(F.avg("_info").alias("value"))
    w = Window.partitionBy("client_ip").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    scored = daily.select(
        "client_ip", "day", "value",
        F.avg("value").over(w).alias("baseline_mean"),
        F.stddev_pop("value").over(w).alias("baseline_std"),
        F.count("value").over(w).alias("_n"),
    )
    return scored.filter(
        (F.col("_n") >= min_history)
        & (F.col("baseline_std") > 0)
        & (F.col("value") > F.col("baseline_mean") + sigmas * F.col("baseline_std"))
    ).drop("_n")


def error_rate_alerts(requests: DataFrame, min_errors: int = 10, min_ratio: float = 0.2,
                      throttle_minutes: int = 30) -> DataFrame:
    """Throttled 5xx-burst alerts over 5-minute windows per host (batch form)."""
    return throttled_alerts(materialize(error_windows(requests)), min_errors, min_ratio, throttle_minutes)


def error_windows(requests: DataFrame) -> DataFrame:
    """Requests and server errors per host and 5-minute window."""
    start = F.window("event_ts", "5 minutes")["start"].cast("timestamp_ntz").alias("window_start")
    return requests.groupBy("host", start).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") >= 500).alias("errors")
    )


def throttled_alerts(windows: DataFrame, min_errors: int = 10, min_ratio: float = 0.2, throttle_minutes: int = 30) -> DataFrame:
    """Alerts on the windows with too many errors, one per host and throttle period.

    The throttle is sequential only within a burst of candidates closer than the
    throttle period; each burst's sorted window starts are folded in one pass.
    """
    win = windows.withColumn("error_ratio", F.col("errors") / F.col("requests"))
    cand = win.filter((F.col("errors") >= min_errors) & (F.col("error_ratio") > min_ratio))
    gap = F.expr(f"INTERVAL {throttle_minutes} MINUTES")
    # A candidate at least the throttle period after the previous candidate always
    # fires, so each burst (chain of close candidates) is throttled independently.
    w = Window.partitionBy("host").orderBy("window_start")
    prev = F.lag("window_start").over(w)
    chained = cand.withColumn("_new", F.when(prev.isNull() | (F.col("window_start") >= prev + gap), 1).otherwise(0))
    chained = chained.withColumn("_chain", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    per_host = chained.groupBy("host", "_chain").agg(F.array_sort(F.collect_list("window_start")).alias("_starts"))
    fired = F.aggregate(
        "_starts",
        F.array().cast("array<timestamp_ntz>"),
        lambda acc, t: F.when(
            (F.size(acc) == 0) | (t >= F.element_at(acc, -1) + gap), F.array_append(acc, t)
        ).otherwise(acc),
    )
    alerts = per_host.select("host", F.explode(fired).alias("window_start"))
    return cand.join(alerts, ["host", "window_start"]).select("host", "window_start", "requests", "errors", "error_ratio")


def error_rate_watch(spark: SparkSession, base: str) -> DataFrame:
    """Final alert table of the error-rate watch over the whole request log."""
    return error_rate_alerts(parsed_requests(spark, base))
