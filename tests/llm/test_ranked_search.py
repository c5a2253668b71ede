"""Ranked search against a direct computation over all documents."""

import math
import re
from collections import Counter

from quarry.llm import ranked_search
from quarry.llm.ranked_search import benchmark_matches, best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(docs, queries, best=10):
    counts = [(i, Counter(TERM.findall((text or "").translate(LOWER)))) for i, text in docs]
    n, length = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    terms = {}
    for item, text in queries:
        terms.setdefault(item, set()).update(TERM.findall((text or "").translate(LOWER)))
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for own in terms.values() for t in own}
    rows = []
    for item, own in terms.items():
        scored = []
        for doc_id, c in counts:
            m = 10 + 90 * sum(c.values()) * n // max(1, length)
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in own if t in c)
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        rows += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scored)[:best], 1)]
    return sorted(rows, key=str)


def test_whole_tables(spark, sf001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    rows = benchmark_matches(spark, sf001)
    assert rows.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, rows.collect()), key=str) == expected(docs, items)


def test_odd_rows(spark, monkeypatch):
    """Ties, nulls, repeated rows, a very long text, upper-case accents and queries in several blocks."""
    texts = ["red fox", "Red FOX", None, "", "...", "fox " * 40000 + "red", "É red", "é red", "blue"] + ["red fox den"] * 14
    docs = [*enumerate(texts), (None, "red fox"), (0, "red fox")]
    queries = [(1, "fox, RED"), (2, None), (3, "absent"), (4, "É"), (None, "blue"), (5, "red"), (5, "den")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as score", "2 as terms").repartition(3)
    items = spark.createDataFrame(queries, "item_id long, text string")
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 2)
    monkeypatch.setattr(ranked_search, "FIRST_DEPTH", 1)
    assert sorted(map(tuple, best_documents(frame, items).collect()), key=str) == expected(docs, queries)
    assert best_documents(frame.limit(0), items).count() == 0
    assert best_documents(frame, items.limit(0)).count() == 0
