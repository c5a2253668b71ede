"""Streams equal the batch jobs, also when cut into many batches and restarted."""

import os

import pyarrow.parquet as pq

from quarry.plans import requests
from quarry.streaming import ingest


def split_by(src: str, dst: str, order: str, parts: int) -> list[str]:
    """Re-cut one table into ``parts`` files in ``order`` (same rows, arriving in order)."""
    table = pq.read_table(src).sort_by(order)
    os.makedirs(dst, exist_ok=True)
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(dst, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_live_ingest_restart_equals_batch(spark, sf001, tmp_path):
    src = tmp_path / "incoming"
    files = split_by(os.path.join(sf001, "access_logs.parquet"), str(src / "all"), "received_at", 6)
    first = src / "first"
    first.mkdir()
    for f in files[:3]:
        os.link(f, first / os.path.basename(f))
    out = str(tmp_path / "out")
    ingest.run_live_ingest(spark, str(first), sf001, out, max_files=1)
    for f in files[3:]:
        os.link(f, first / os.path.basename(f))
    paths = ingest.run_live_ingest(spark, str(first), sf001, out, max_files=2)
    cols = ["log_id", "event_ts", "host", "client_ip", "status", "url_path", "country_code", "agent_name"]
    streamed = ingest.read_ingested(spark, paths["requests"])
    batch = requests.ingest_access_logs(spark, sf001)
    assert rows(streamed, cols) == rows(batch, cols)
    good, rejects = requests.parsed_requests_and_rejects(spark, sf001)
    assert ingest.read_ingested(spark, paths["rejects"]).count() == rejects.count()


def test_lines_that_arrive_days_late_count_once(spark, sf0001, tmp_path):
    files = split_by(os.path.join(sf0001, "access_logs.parquet"), str(tmp_path / "all"), "received_at", 3)
    src = tmp_path / "incoming"
    src.mkdir()
    for i in (2, 0, 1):
        os.link(files[i], src / os.path.basename(files[i]))
        if i == 1:  # a file that is shipped again
            os.link(files[0], src / "again.parquet")
        paths = ingest.run_live_ingest(spark, str(src), sf0001, str(tmp_path / "out"))
    cols = ["log_id", "event_ts", "host", "status"]
    assert rows(ingest.read_ingested(spark, paths["requests"]), cols) == rows(requests.ingest_access_logs(spark, sf0001), cols)


def test_query_entities_update_incrementally(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from quarry.plans import querylog
    from quarry.sources.tables import read_table

    log = read_table(spark, sf001, "search_requests")
    cut = log.agg(F.percentile_approx("ts", 0.5)).first()[0]
    first = querylog.update_query_entities(spark, log.filter(F.col("ts") < cut), str(tmp_path / "none"), str(tmp_path / "u1"))
    second = querylog.update_query_entities(spark, log.filter(F.col("ts") >= cut), str(tmp_path / "u1" / "state"), str(tmp_path / "u2"))
    got = {r["query"]: r for r in spark.read.parquet(second["entities"]).collect()}
    want = {r["query"]: r for r in querylog.query_stats_transform(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        for c in ("entity_id", "requests", "users", "clicks", "zero_click", "p50_took_ms", "first_ts", "last_ts"):
            assert g[c] == w[c], (k, c)
        assert abs(g["avg_took_ms"] - w["avg_took_ms"]) < 1e-9
    assert first["entities"] != second["entities"]
