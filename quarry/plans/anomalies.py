"""Cross-job anomaly results: overall hourly buckets with their top influencers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.operators.series import anomaly_score
from quarry.plans.metrics import cpu_anomaly_detection
from quarry.plans.requests import request_count_anomalies


def overall_buckets(records: DataFrame, top: int = 3) -> DataFrame:
    """Per hour: max score, number of jobs and records, and the top hosts by their best score."""
    per = records.groupBy("hour").agg(
        F.max("score").alias("max_score"),
        F.count_distinct("job").cast("int").alias("jobs"),
        F.count(F.lit(1)).alias("records"),
    )
    host_best = records.groupBy("hour", "host").agg(F.max("score").alias("_s"))
    w = Window.partitionBy("hour").orderBy(F.col("_s").desc(), F.col("host").asc())
    tops = host_best.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= top)
    tops = tops.groupBy("hour").agg(F.array_sort(F.collect_list(F.struct("_r", "host"))).alias("_t"))
    return per.join(tops, "hour").select(
        "hour", "max_score", "jobs", "records", F.transform("_t", lambda x: x["host"]).alias("top_hosts")
    )


def anomaly_overall_buckets(spark: SparkSession, base: str) -> DataFrame:
    """Overall hourly anomaly scores from the CPU and the request-count detectors."""
    cpu = cpu_anomaly_detection(spark, base).select(
        F.lit("cpu").alias("job"), "host", F.col("hour").cast("timestamp").alias("hour"), "score"
    )
    req = request_count_anomalies(spark, base).select(
        F.lit("requests").alias("job"), "host", F.date_trunc("hour", "bucket").alias("hour"),
        anomaly_score(F.col("z"), 2.0).alias("score"),
    )
    return overall_buckets(cpu.unionByName(req))
