"""Streaming error-rate watch with throttled alerts.

Requests and errors are counted per host in 5-minute event-time windows. Every micro-batch adds its
counts to the window table and then rewrites the alerts table from it, so the newest window can fire
at once, and lines that arrive late correct alerts that they overturn. The window table has one row
per host and window, however many requests there are. Each batch writes new version folders; one
replayed after a restart skips what it had completed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.logs import parse_lines
from quarry.plans.requests import error_windows, throttled_alerts
from quarry.session import fresh_dir, use_utc
from quarry.sources.tables import stream_path
from quarry.streaming.copies import attempt_folder, batch_tag, complete_folders, without_copies
from quarry.streaming.ingest import log_stream
from quarry.streaming.summary import current_state


def run_error_watch(spark: SparkSession, source_dir: str, out_dir: str, glob: str | None = None,
                    max_files: int | None = None) -> str:
    """Process every available log file; returns the alerts folder."""
    use_utc(spark)
    alerts_dir, windows_dir = os.path.join(out_dir, "alerts"), os.path.join(out_dir, "windows")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        sess = batch.sparkSession
        if complete_folders(sess, alerts_dir, batch_tag(batch_id)):
            return
        lines = without_copies(batch, batch_id, os.path.join(out_dir, "_ids"), "log_id", "received_at")
        parsed = parse_lines(lines.select("log_id", "received_at", "host", "message")).filter(F.col("_reject").isNull())
        counts = error_windows(parsed)
        earlier = [d for d in complete_folders(sess, windows_dir) if d < batch_tag(batch_id)]
        if earlier:
            counts = counts.unionByName(sess.read.parquet(os.path.join(windows_dir, earlier[-1])))
            counts = counts.groupBy("host", "window_start").agg(F.sum("requests").alias("requests"), F.sum("errors").alias("errors"))
        path = attempt_folder(windows_dir, batch_id)
        counts.write.parquet(path)
        throttled_alerts(sess.read.parquet(path)).write.parquet(attempt_folder(alerts_dir, batch_id))

    query = (
        log_stream(spark, source_dir, glob, max_files).writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint")).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return alerts_dir


def error_rate_watch_stream(spark: SparkSession, base: str) -> DataFrame:
    """The alerts table after streaming every shipped log file."""
    alerts_dir = run_error_watch(spark, stream_path(base, "access_logs"), fresh_dir(spark, "error-watch"))
    return current_state(spark, alerts_dir)
