"""The index of raw log lines on a few lines made up for the test."""

from datetime import date, datetime

from quarry.plans.logindex import line_postings, line_segments, lines_with_term, write_line_postings

DAY = lambda d: datetime(2026, 3, d, 23, 59)


def test_terms_share_positions(spark):
    rows = [(1, DAY(1), "GET /Cart?id=7&id=7\tÉtÉ-x"), (2, DAY(1), ""), (3, DAY(2), "  "), (4, DAY(2), "A" * 250 + " a"), (5, DAY(2), None), (6, DAY(2), "x x-x")]
    found = line_postings(spark.createDataFrame(rows, "log_id long, received_at timestamp_ntz, message string")).collect()
    assert sorted((r.partition, r.term, r.log_id, r.positions) for r in found) == sorted([
        ("logs-2026-03-01", "get", 1, [0]), ("logs-2026-03-01", "/cart?id=7&id=7", 1, [1]), ("logs-2026-03-01", "cart", 1, [1]),
        ("logs-2026-03-01", "id", 1, [1]), ("logs-2026-03-01", "7", 1, [1]), ("logs-2026-03-01", "été-x", 1, [2]),
        ("logs-2026-03-01", "été", 1, [2]), ("logs-2026-03-01", "x", 1, [2]),
        ("logs-2026-03-02", "a" * 100, 4, [0]), ("logs-2026-03-02", "a", 4, [1]), ("logs-2026-03-02", "x", 6, [0, 1]), ("logs-2026-03-02", "x-x", 6, [1]),
    ])


def test_search_reads_only_its_days(spark, tmp_path):
    rows = [(d, DAY(d), f"GET /item/{d} Slow") for d in range(1, 8)]
    path = str(tmp_path / "index")
    write_line_postings(spark.createDataFrame(rows, "log_id long, received_at timestamp_ntz, message string"), path)
    assert sorted(p.name for p in (tmp_path / "index").glob("partition=*")) == [f"partition=logs-2026-03-0{d}" for d in range(1, 8)]
    found = lines_with_term(spark, path, "SLOW", date(2026, 3, 3), date(2026, 3, 4))
    assert sorted(r.log_id for r in found.collect()) == [3, 4]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(partition" in plan and "PushedFilters: [IsNotNull(term), EqualTo(term,slow)]" in plan


def test_postings_are_sorted_where_their_lines_are(spark):
    rows = [(i, DAY(1 + i % 3), f"GET /item/{i} b a") for i in range(50)]
    segments = line_segments(spark.createDataFrame(rows, "log_id long, received_at timestamp_ntz, message string"), 4)
    assert "Exchange" not in segments._jdf.queryExecution().executedPlan().toString().split("Generate")[0]
    parts = [[(r.partition, r.term, r.log_id) for r in part] for part in segments.rdd.glom().collect()]
    assert len([p for p in parts if p]) == 4 and all(p == sorted(p) for p in parts)
    assert sum(len(p) for p in parts) == 50 * 6
