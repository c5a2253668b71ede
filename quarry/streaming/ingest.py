"""Continuous log ingest with Structured Streaming.

Shipped log files are read as a file stream with a declared schema. Repeated
shipments are dropped by comparing each micro-batch with the ids taken before, so
lines count however late they arrive. Each line is parsed and enriched exactly
like the batch ingest; parsed requests and quarantined lines go to two tables with
a folder per batch. A batch replayed after a restart skips what it had completed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.logs import REQUEST_COLUMNS, classify_agents, enrich_networks, parse_lines
from quarry.session import fresh_dir, use_utc
from quarry.sources.tables import read_table, stream_path
from quarry.streaming.copies import attempt_folder, batch_tag, complete_folders, without_copies

# Declared schema of shipped log lines.
RAW_LOG_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("host", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("fields", T.MapType(T.StringType(), T.StringType())),
])


def log_stream(spark: SparkSession, source_dir: str, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RAW_LOG_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source_dir)


def ingest_lines(lines: DataFrame, blocks: DataFrame, rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(requests, rejects) of distinct raw lines, each with its day."""
    parsed = parse_lines(lines.select("log_id", "received_at", "host", "message"))
    rejects = parsed.filter(F.col("_reject").isNotNull()).select(
        "log_id", "host", "received_at", "message", F.col("_reject").alias("reason")
    )
    good = classify_agents(enrich_networks(parsed.filter(F.col("_reject").isNull()), blocks), rules)
    good = good.select(*REQUEST_COLUMNS).withColumn("day", F.to_date("event_ts"))
    return good, rejects.withColumn("day", F.to_date("received_at"))


def run_live_ingest(spark: SparkSession, source_dir: str, lookup_base: str, out_dir: str, glob: str | None = None,
                    max_files: int | None = None) -> dict[str, str]:
    """Run the ingest over every file available now; re-running resumes from the checkpoint."""
    use_utc(spark)
    paths = {"requests": os.path.join(out_dir, "requests"), "rejects": os.path.join(out_dir, "rejects")}

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        sess = batch.sparkSession
        open_tables = [n for n, p in paths.items() if not any(d.startswith(batch_tag(batch_id)) for d in complete_folders(sess, p))]
        if not open_tables:
            return
        lines = without_copies(batch, batch_id, os.path.join(out_dir, "_ids"), "log_id", "received_at")
        good, rejects = ingest_lines(lines, read_table(sess, lookup_base, "ip_blocks"), read_table(sess, lookup_base, "agent_rules"))
        for name, rows in (("requests", good), ("rejects", rejects)):
            if name in open_tables:
                rows.write.partitionBy("day").parquet(attempt_folder(paths[name], batch_id))

    query = (
        log_stream(spark, source_dir, glob, max_files).writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint")).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return paths


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """All rows of the completed batches of one output table."""
    done = [os.path.join(table_dir, d) for d in complete_folders(spark, table_dir)]
    return spark.read.option("basePath", table_dir).parquet(*done).drop("batch")


def live_log_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The streamed request table after processing every shipped log file."""
    out = fresh_dir(spark, "live-ingest")
    paths = run_live_ingest(spark, stream_path(base, "access_logs"), base, out)
    return read_ingested(spark, paths["requests"]).select(
        "log_id", "event_ts", "host", "client_ip", "status", "url_path", "country_code", "agent_name"
    )
