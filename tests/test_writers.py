"""Jobs that write tables: folders, partitions and re-runs."""

import os

from pyspark.sql import functions as F

from quarry.plans import catalog, metrics, requests


def test_ingest_writes_day_partitions_and_rerun_changes_nothing(spark, sf001, tmp_path):
    out = str(tmp_path / "ingest")
    paths = requests.write_ingest(spark, sf001, out)
    days = [d for d in os.listdir(paths["requests"]) if d.startswith("day=")]
    assert len(days) >= 28
    before = spark.read.parquet(paths["requests"]).count()
    stamp = sorted(os.listdir(paths["requests"]))
    requests.write_ingest(spark, sf001, out)
    assert spark.read.parquet(paths["requests"]).count() == before
    assert sorted(os.listdir(paths["requests"])) == stamp
    rej = spark.read.parquet(paths["rejects"])
    assert rej.count() > 0 and rej.filter(F.col("reason").isNull()).count() == 0


def test_purge_counts_add_up(spark, sf001, tmp_path):
    counts = requests.write_purged_requests(spark, sf001, str(tmp_path / "purged"))
    assert counts["deleted"] + counts["remaining"] == requests.ingest_access_logs(spark, sf001).count()
    assert spark.read.parquet(str(tmp_path / "purged")).count() == counts["remaining"]


def test_slices_and_reindex_folders(spark, sf001, tmp_path):
    catalog.write_listing_slices(spark, sf001, str(tmp_path / "slices"))
    assert len([d for d in os.listdir(tmp_path / "slices") if d.startswith("slice=")]) == 8
    catalog.write_reindexed(spark, sf001, str(tmp_path / "reindex"))
    assert {d for d in os.listdir(tmp_path / "reindex") if d.startswith("dest=")} <= {f"dest=listings_{x}" for x in ("en", "fr", "de", "es")}


def test_normalised_brands_idempotent(spark, sf001, tmp_path):
    n = catalog.write_normalised_brands(spark, sf001, str(tmp_path / "b1"))
    assert n > 0
    again = catalog.normalise_brands(spark.read.parquet(str(tmp_path / "b1")))
    assert again.filter("changed").count() == 0


def test_anomaly_records_table(spark, sf001, tmp_path):
    p = metrics.write_cpu_anomalies(spark, sf001, str(tmp_path / "anomalies"))
    assert spark.read.parquet(p).count() == metrics.cpu_anomaly_detection(spark, sf001).count()
