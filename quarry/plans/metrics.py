"""Jobs over the server metrics feed: rollups, gauges, histograms, smoothing and anomalies.

Repeated shipments (equal ``sample_id``) count once. Every bucket is a UTC time
bucket of the sample time ``ts``; arrival time only matters to the delayed-data
audit.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.operators.aggs import gap_fill, materialize
from quarry.operators.neighbours import local_outlier_factor
from quarry.operators.series import anomaly_score, derivative_with_resets, ewma_holt, fold_series, moving_stats, trailing_zscore
from quarry.session import use_utc
from quarry.sources.tables import drop_copies, read_table, write_snapshot

GAUGES = ("cpu_pct", "load_1m", "mem_used_bytes")


def samples(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return drop_copies(read_table(spark, base, "host_metrics"), "sample_id")


def _hour(col: str = "ts"):
    return F.date_trunc("hour", col)


def rollup_metrics(s: DataFrame, keys: tuple[str, ...] = ("host",)) -> DataFrame:
    """Hourly count, sum, min and max of cpu and load per key (averages are sum/count)."""
    cpu, load = F.col("cpu_pct"), F.col("load_1m")
    return s.groupBy(*keys, _hour().alias("hour")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count(cpu).alias("cpu_count"), F.sum(cpu).alias("cpu_sum"), F.min(cpu).alias("cpu_min"), F.max(cpu).alias("cpu_max"),
        F.count(load).alias("load_count"), F.sum(load).alias("load_sum"), F.min(load).alias("load_min"), F.max(load).alias("load_max"),
    )


def rollup_host_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Stored hourly pre-aggregates per host (count, sum, min, max of cpu and load)."""
    return rollup_metrics(samples(spark, base))


def write_rollup(spark: SparkSession, base: str, out_dir: str) -> str:
    return write_snapshot(rollup_host_metrics(spark, base), out_dir)


def rollup_search_cpu(spark: SparkSession, base: str, rolled_until: str = "2026-03-20 00:00:00") -> DataFrame:
    """Daily average CPU per service answered from the hourly rollup plus live samples after it."""
    use_utc(spark)
    raw = read_table(spark, base, "host_metrics")
    cutoff = F.lit(rolled_until).cast("timestamp_ntz")
    # Copies share their sample time, so the time cut can run before removing
    # copies and reach the scan.
    rolled = rollup_metrics(drop_copies(raw.filter(F.col("ts") < cutoff), "sample_id"), ("service", "host")).select(
        "service", F.to_date("hour").alias("day"), "samples", "cpu_count", "cpu_sum"
    )
    live = drop_copies(raw.filter(F.col("ts") >= cutoff), "sample_id").select(
        "service", F.to_date("ts").alias("day"), F.lit(1).cast("long").alias("samples"),
        F.col("cpu_pct").isNotNull().cast("long").alias("cpu_count"), F.col("cpu_pct").alias("cpu_sum"),
    )
    both = rolled.unionByName(live)
    return both.groupBy("service", "day").agg(
        F.sum("samples").cast("long").alias("samples"),
        (F.sum("cpu_sum") / F.sum("cpu_count")).alias("avg_cpu"),
    )


def last_sample_per_host(spark: SparkSession, base: str) -> DataFrame:
    """First and last non-null CPU reading per host by sample time, and the last memory reading."""
    s = samples(spark, base)
    # Structs order by their fields: (ts, sample_id) breaks ties by the smaller id
    # for the first reading and the larger id for the last one.
    cpu_pt = F.when(F.col("cpu_pct").isNotNull(), F.struct("ts", "sample_id", "cpu_pct"))
    mem_pt = F.when(F.col("mem_used_bytes").isNotNull(), F.struct("ts", "sample_id", "mem_used_bytes"))
    out = s.groupBy("host").agg(F.min(cpu_pt).alias("_f"), F.max(cpu_pt).alias("_l"), F.max(mem_pt).alias("_m"))
    return out.select(
        "host",
        F.col("_f.ts").alias("first_ts"), F.col("_f.cpu_pct").alias("first_cpu"),
        F.col("_l.ts").alias("last_ts"), F.col("_l.cpu_pct").alias("last_cpu"),
        F.col("_m.mem_used_bytes").alias("last_mem"),
    )


def latency_histogram_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Nearest-rank percentiles and the mean from pre-aggregated latency histograms."""
    s = samples(spark, base).filter(F.col("latency_ms").isNotNull())
    cells = s.select(
        "service", F.to_date("ts").alias("day"),
        F.inline(F.arrays_zip(F.col("latency_ms.values").alias("v"), F.col("latency_ms.counts").alias("c"))),
    )
    per_value = cells.groupBy("service", "day", "v").agg(F.sum("c").alias("c"))
    w_all = Window.partitionBy("service", "day")
    w_cum = w_all.orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = per_value.withColumns({"_cum": F.sum("c").over(w_cum), "_n": F.sum("c").over(w_all)})

    def pct(p: int):
        return F.min(F.when(F.col("_cum") * 100 >= F.col("_n") * p, F.col("v")))

    return ranked.groupBy("service", "day").agg(
        F.first("_n").cast("long").alias("observations"),
        pct(50).alias("p50"), pct(90).alias("p90"), pct(99).alias("p99"),
        (F.sum(F.col("v") * F.col("c")) / F.sum("c")).alias("mean"),
    )


def host_metric_correlations(spark: SparkSession, base: str, fields: tuple[str, ...] = GAUGES) -> DataFrame:
    """Multi-field statistics (matrix stats) of the gauges over complete samples."""
    s = samples(spark, base).select(*[F.col(f).cast("double").alias(f) for f in fields]).dropna()
    aggs = [F.count(F.lit(1)).alias("count")]
    for a in fields:
        aggs += [F.avg(a).alias(f"mean_{a}"), F.var_samp(a).alias(f"var_{a}"), F.skewness(a).alias(f"skew_{a}"),
                 (F.kurtosis(a) + F.lit(3.0)).alias(f"kurt_{a}")]
        for b in fields:
            aggs += [F.covar_samp(a, b).alias(f"cov_{a}_{b}"), F.corr(a, b).alias(f"corr_{a}_{b}")]
    one = s.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(a).alias("field_a"), F.lit(b).alias("field_b"), F.col("count").alias("count"),
            F.col(f"mean_{a}").alias("mean_a"), F.col(f"var_{a}").alias("variance_a"),
            F.col(f"skew_{a}").alias("skewness_a"), F.col(f"kurt_{a}").alias("kurtosis_a"),
            F.col(f"cov_{a}_{b}").alias("covariance"), F.col(f"corr_{a}_{b}").alias("correlation"),
        )
        for a in fields for b in fields
    ])
    return one.select(F.inline(rows))


def network_rate_derivative(spark: SparkSession, base: str) -> DataFrame:
    """Per-second inbound rate per host from a cumulative counter that sometimes resets."""
    s = samples(spark, base)
    b = s.groupBy("host", F.window("ts", "10 minutes")["start"].cast("timestamp_ntz").alias("bucket")).agg(
        F.max("net_in_bytes").alias("value")
    )
    full = gap_fill(b, ["host"], "bucket", "10 minutes")
    out = full.withColumn("derivative", derivative_with_resets(full, ["host"], "bucket", "value"))
    return out.withColumn("rate_per_s", F.col("derivative") / F.lit(600.0)).select("host", "bucket", "value", "derivative", "rate_per_s")


def _hourly_cpu(s: DataFrame, key: str) -> DataFrame:
    return s.groupBy(key, _hour().alias("hour")).agg(F.avg("cpu_pct").alias("value"))


def cpu_moving_functions(spark: SparkSession, base: str, window: int = 6) -> DataFrame:
    """Trailing moving mean, min, max, std and linearly weighted mean of hourly CPU per host."""
    hourly = gap_fill(_hourly_cpu(samples(spark, base), "host"), ["host"], "hour", "1 hour")
    return moving_stats(hourly, ["host"], "hour", "value", window).select(
        "host", "hour", "value", "mov_avg", "mov_min", "mov_max", "mov_std", "mov_lwavg"
    )


def cpu_holt_smoothing(spark: SparkSession, base: str, alpha: float = 0.3, beta: float = 0.1, horizon: int = 24) -> DataFrame:
    """EWMA and Holt smoothing of hourly service CPU with a 24-hour Holt extrapolation."""
    hourly = gap_fill(_hourly_cpu(samples(spark, base), "service"), ["service"], "hour", "1 hour")
    model = partial(ewma_holt, alpha=alpha, beta=beta, horizon=horizon, step=timedelta(hours=1))
    return fold_series(hourly, ["service"], "hour", "value", model, "value double, ewma double, holt double")


# Scheduled maintenance windows (UTC): no results and no baseline input inside them.
MAINTENANCE_WINDOWS = [("2026-03-13 14:00:00", "2026-03-13 15:00:00"), ("2026-03-22 03:00:00", "2026-03-22 04:00:00")]


def cpu_anomalies(s: DataFrame, baseline: int = 24, min_baseline: int = 6, threshold: float = 4.0,
                  skip_windows: list[tuple[str, str]] | None = None, min_actual: float | None = None) -> DataFrame:
    """Hourly mean CPU per host scored against the host's previous non-null hourly values."""
    hourly = _hourly_cpu(s, "host").filter(F.col("value").isNotNull())
    for lo, hi in skip_windows or []:
        lo_c, hi_c = F.lit(lo).cast("timestamp_ntz"), F.lit(hi).cast("timestamp_ntz")
        overlaps = (F.col("hour") < hi_c) & (F.col("hour") + F.expr("INTERVAL 1 HOUR") > lo_c)
        hourly = hourly.filter(~overlaps)
    scored = trailing_zscore(hourly, ["host"], "hour", "value", baseline, min_baseline)
    scored = scored.filter(F.abs(F.col("z")) >= threshold)
    if min_actual is not None:
        scored = scored.filter(F.col("value") >= min_actual)
    return scored.select("host", "hour", "value", "baseline_mean", "baseline_std", "z", anomaly_score(F.col("z"), 3.0).alias("score"))


def cpu_anomaly_detection(spark: SparkSession, base: str) -> DataFrame:
    """Anomaly records of hourly host CPU against a trailing 24-value baseline (|z| >= 4)."""
    return cpu_anomalies(samples(spark, base))


def write_cpu_anomalies(spark: SparkSession, base: str, out_dir: str) -> str:
    """Write the anomaly records to a results table (a new folder; re-runs leave it unchanged)."""
    return write_snapshot(cpu_anomaly_detection(spark, base), out_dir, mode="ignore")


def maintenance_window_exclusion(spark: SparkSession, base: str) -> DataFrame:
    """CPU anomalies with scheduled maintenance hours skipped and low actual values ignored."""
    return cpu_anomalies(samples(spark, base), skip_windows=MAINTENANCE_WINDOWS, min_actual=20.0)


def delayed_data_audit(spark: SparkSession, base: str, delay_minutes: int = 2) -> DataFrame:
    """Per host and hour: samples a delayed feed saw at close time versus the final count."""
    s = samples(spark, base)
    b = s.withColumn("hour", _hour())
    close = F.col("hour") + F.expr("INTERVAL 1 HOUR") + F.expr(f"INTERVAL {delay_minutes} MINUTES")
    out = b.groupBy("host", "hour").agg(
        F.count_if(F.col("ingested_at") <= close).alias("seen"), F.count(F.lit(1)).alias("total")
    )
    return out.withColumn("missed", F.col("total") - F.col("seen")).filter(F.col("missed") > 0)


HOUR_VALUES = ["cpu_pct", "load_1m", "mem_used_bytes", "latency_ms"]


def server_hours(s: DataFrame) -> DataFrame:
    """One row per host and hour with all four values: mean CPU, load and memory, and mean request latency."""
    latency = F.aggregate(F.arrays_zip("latency_ms.values", "latency_ms.counts"), F.lit(0.0), lambda acc, x: acc + x["values"] * x["counts"])
    requests = F.aggregate("latency_ms.counts", F.lit(0).cast("long"), lambda acc, n: acc + n)
    hours = s.select("host", _hour().alias("hour"), *HOUR_VALUES[:3], latency.alias("_ms"), requests.alias("_n")).groupBy("host", "hour").agg(
        *[F.avg(c).alias(c) for c in HOUR_VALUES[:3]], F.try_divide(F.sum("_ms"), F.sum("_n")).alias("latency_ms")
    )
    return hours.dropna()


def outlying_hours(hours: DataFrame, k: int = 20) -> DataFrame:
    """Add ``lof`` to server hours: how much sparser their surroundings are than those of their ``k`` nearest hours.

    Values are standardised first, so that each counts alike. Hours with equal values are one point.
    """
    hours = materialize(hours)
    scale = hours.agg(*[F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("std")).alias(c) for c in HOUR_VALUES]).first()
    spread = {c: scale[c]["std"] for c in HOUR_VALUES}
    vector = F.array(*[(F.col(c) - scale[c]["mean"]) / spread[c] if spread[c] else F.lit(0.0) for c in HOUR_VALUES])
    # Adding zero makes negative zeros equal to positive ones.
    placed = materialize(hours.withColumn("v", F.transform(vector, lambda x: x + F.lit(0.0))))
    points = placed.groupBy("v").agg(F.count(F.lit(1)).alias("n")).withColumn("id", F.monotonically_increasing_id())
    points = materialize(points)
    return placed.join(points.join(local_outlier_factor(points, k), "id").select("v", "lof"), "v").drop("v")


def unusual_server_hours(spark: SparkSession, base: str) -> DataFrame:
    """Every server hour with its local outlier factor, to find hours that look unlike any other."""
    return outlying_hours(server_hours(samples(spark, base))).select("host", "hour", *HOUR_VALUES, "lof")


def host_cpu_forecast(spark: SparkSession, base: str, origin: str = "2026-03-01 00:00:00", horizon: int = 24) -> DataFrame:
    """Next-day hourly CPU per service from a least-squares trend plus hour-of-day residual means."""
    hourly = _hourly_cpu(samples(spark, base), "service").filter(F.col("value").isNotNull())
    t = (F.unix_micros(F.col("hour").cast("timestamp")) - F.unix_micros(F.lit(origin).cast("timestamp"))) / F.lit(3600e6)
    pts = hourly.withColumn("t", t)
    fit = pts.groupBy("service").agg(
        F.regr_intercept("value", "t").alias("a"), F.regr_slope("value", "t").alias("b"), F.max("hour").alias("_last")
    )
    res = pts.join(fit, "service").withColumn("_res", F.col("value") - (F.col("a") + F.col("b") * F.col("t")))
    seasonal = res.groupBy("service", F.hour("hour").alias("_h")).agg(F.avg("_res").alias("seasonal"))
    future = fit.select("service", "a", "b", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_k"), "_last").select(
        "service", "a", "b", (F.col("_last") + F.col("_k") * F.expr("INTERVAL 1 HOUR")).alias("hour")
    )
    future = future.withColumns({"t": t, "_h": F.hour("hour")})
    out = future.join(seasonal, ["service", "_h"], "left").withColumn("trend", F.col("a") + F.col("b") * F.col("t"))
    return out.select("service", "hour", (F.col("trend") + F.col("seasonal")).alias("forecast"), "trend", "seasonal")


def host_summary(s: DataFrame) -> DataFrame:
    """Entity rows per host from de-duplicated samples."""
    return s.groupBy("host").agg(
        F.first("service").alias("service"), F.first("dc").alias("dc"),
        F.count(F.lit(1)).alias("samples"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.avg("cpu_pct").alias("avg_cpu"), F.max("cpu_pct").alias("max_cpu"),
        F.max("mem_used_bytes").alias("max_mem_used_bytes"), F.min("disk_free_bytes").alias("min_disk_free_bytes"),
    ).select(
        "host", F.sha2(F.col("host"), 256).alias("entity_id"), "service", "dc", "samples", "first_ts", "last_ts",
        "avg_cpu", "max_cpu", "max_mem_used_bytes", "min_disk_free_bytes",
    )


def host_summary_transform(spark: SparkSession, base: str) -> DataFrame:
    """Per-host summary table (the final state of the continuous transform)."""
    return host_summary(samples(spark, base))


# Expected results of some of these jobs, stated as DuckDB SQL over the input tables.

ROLLUP_HOST_METRICS_SQL = """
WITH s AS (SELECT DISTINCT * FROM host_metrics)
SELECT host, date_trunc('hour', ts) AS hour, count(*) AS samples,
       count(cpu_pct) AS cpu_count, sum(cpu_pct) AS cpu_sum, min(cpu_pct) AS cpu_min, max(cpu_pct) AS cpu_max,
       count(load_1m) AS load_count, sum(load_1m) AS load_sum, min(load_1m) AS load_min, max(load_1m) AS load_max
FROM s GROUP BY 1, 2
"""

ROLLUP_SEARCH_CPU_SQL = """
WITH s AS (SELECT DISTINCT * FROM host_metrics)
SELECT service, CAST(ts AS DATE) AS day, count(*) AS samples, avg(cpu_pct) AS avg_cpu
FROM s GROUP BY 1, 2
"""

LAST_SAMPLE_PER_HOST_SQL = """
WITH s AS (SELECT DISTINCT * FROM host_metrics),
f AS (SELECT host, arg_min(ts, (ts, sample_id)) AS first_ts, arg_min(cpu_pct, (ts, sample_id)) AS first_cpu,
             arg_max(ts, (ts, sample_id)) AS last_ts, arg_max(cpu_pct, (ts, sample_id)) AS last_cpu
      FROM s WHERE cpu_pct IS NOT NULL GROUP BY host),
m AS (SELECT host, arg_max(mem_used_bytes, (ts, sample_id)) AS last_mem FROM s WHERE mem_used_bytes IS NOT NULL GROUP BY host),
h AS (SELECT DISTINCT host FROM s)
SELECT h.host, f.first_ts, f.first_cpu, f.last_ts, f.last_cpu, m.last_mem
FROM h LEFT JOIN f USING (host) LEFT JOIN m USING (host)
"""

DELAYED_DATA_AUDIT_SQL = """
WITH s AS (SELECT DISTINCT * FROM host_metrics),
b AS (SELECT host, date_trunc('hour', ts) AS hour, ingested_at FROM s)
SELECT host, hour, count(*) FILTER (WHERE ingested_at <= hour + INTERVAL 1 HOUR + INTERVAL 2 MINUTE) AS seen,
       count(*) AS total,
       count(*) - count(*) FILTER (WHERE ingested_at <= hour + INTERVAL 1 HOUR + INTERVAL 2 MINUTE) AS missed
FROM b GROUP BY 1, 2
HAVING count(*) - count(*) FILTER (WHERE ingested_at <= hour + INTERVAL 1 HOUR + INTERVAL 2 MINUTE) > 0
"""

LATENCY_HISTOGRAM_PERCENTILES_SQL = """
WITH s AS (SELECT DISTINCT * FROM host_metrics WHERE latency_ms IS NOT NULL),
cells AS (SELECT service, CAST(ts AS DATE) AS day, unnest(latency_ms."values") AS v, unnest(latency_ms.counts) AS c FROM s),
per AS (SELECT service, day, v, sum(c) AS c FROM cells GROUP BY 1, 2, 3),
cum AS (SELECT *, sum(c) OVER (PARTITION BY service, day ORDER BY v) AS cum, sum(c) OVER (PARTITION BY service, day) AS n FROM per)
SELECT service, day, max(n) AS observations,
       min(v) FILTER (WHERE cum * 100 >= n * 50) AS p50,
       min(v) FILTER (WHERE cum * 100 >= n * 90) AS p90,
       min(v) FILTER (WHERE cum * 100 >= n * 99) AS p99,
       sum(v * c) / sum(c) AS mean
FROM cum GROUP BY 1, 2
"""

NETWORK_RATE_DERIVATIVE_SQL = """
WITH s AS (SELECT DISTINCT * FROM host_metrics),
b AS (SELECT host, time_bucket(INTERVAL 10 MINUTE, ts) AS bucket, max(net_in_bytes) AS value FROM s GROUP BY 1, 2),
r AS (SELECT host, min(bucket) AS lo, max(bucket) AS hi FROM b GROUP BY 1),
sp AS (SELECT host, unnest(generate_series(lo, hi, INTERVAL 10 MINUTE)) AS bucket FROM r),
f AS (SELECT sp.host, sp.bucket, b.value FROM sp LEFT JOIN b USING (host, bucket)),
d AS (SELECT *, lag(value) OVER (PARTITION BY host ORDER BY bucket) AS prev FROM f)
SELECT host, bucket, value,
       CASE WHEN value IS NULL OR prev IS NULL THEN NULL WHEN value < prev THEN value ELSE value - prev END AS derivative,
       (CASE WHEN value IS NULL OR prev IS NULL THEN NULL WHEN value < prev THEN value ELSE value - prev END) / 600.0 AS rate_per_s
FROM d
"""

HOST_SUMMARY_TRANSFORM_SQL = """
WITH s AS (SELECT DISTINCT * FROM host_metrics)
SELECT host, sha256(host) AS entity_id, min(service) AS service, min(dc) AS dc, count(*) AS samples,
       min(ts) AS first_ts, max(ts) AS last_ts, avg(cpu_pct) AS avg_cpu, max(cpu_pct) AS max_cpu,
       max(mem_used_bytes) AS max_mem_used_bytes, min(disk_free_bytes) AS min_disk_free_bytes
FROM s GROUP BY host
"""

UNUSUAL_SERVER_HOURS_SQL = """
WITH s AS (SELECT DISTINCT * FROM host_metrics),
c AS (SELECT *, list_sum(list_transform(list_zip(latency_ms."values", latency_ms.counts), lambda x: x[1] * x[2])) AS ms, list_sum(latency_ms.counts) AS n FROM s),
p AS (
  SELECT host, date_trunc('hour', ts) AS hour, avg(cpu_pct) AS cpu_pct, avg(load_1m) AS load_1m,
         avg(mem_used_bytes) AS mem_used_bytes, sum(ms) / sum(n) AS latency_ms FROM c GROUP BY 1, 2),
q AS (
  SELECT row_number() OVER () AS i, *, (cpu_pct - avg(cpu_pct) OVER ()) / stddev_pop(cpu_pct) OVER () AS a,
         (load_1m - avg(load_1m) OVER ()) / stddev_pop(load_1m) OVER () AS b,
         (mem_used_bytes - avg(mem_used_bytes) OVER ()) / stddev_pop(mem_used_bytes) OVER () AS c,
         (latency_ms - avg(latency_ms) OVER ()) / stddev_pop(latency_ms) OVER () AS d
  FROM p WHERE cpu_pct IS NOT NULL AND load_1m IS NOT NULL AND mem_used_bytes IS NOT NULL AND latency_ms IS NOT NULL),
e AS (
  SELECT x.i, y.i AS o, sqrt((x.a - y.a) ** 2 + (x.b - y.b) ** 2 + (x.c - y.c) ** 2 + (x.d - y.d) ** 2) AS dist
  FROM q x JOIN q y ON x.i <> y.i),
r AS (SELECT i, o, dist, rank() OVER (PARTITION BY i ORDER BY dist) AS place FROM e),
near AS (SELECT i, o, dist FROM r WHERE place <= 20),
reach AS (SELECT i, max(dist) AS reach FROM near GROUP BY i),
density AS (SELECT near.i, 1 / avg(greatest(dist, reach)) AS density FROM near JOIN reach ON reach.i = near.o GROUP BY near.i),
around AS (SELECT near.i, avg(density) AS around FROM near JOIN density ON density.i = near.o GROUP BY near.i)
SELECT host, hour, cpu_pct, load_1m, mem_used_bytes, latency_ms, around / density AS lof
FROM q JOIN density USING (i) JOIN around USING (i)
"""
