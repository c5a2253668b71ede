"""Generic query and aggregation operators on small rows built here (published golden values)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from quarry.functions import queries as q
from quarry.operators import buckets as b


def test_adjacency_matrix(spark):
    df = spark.createDataFrame([(1, [1, 2]), (2, [2, 3]), (3, [3, 4])], "id int, num array<int>")
    named = {"1": F.array_contains("num", 1), "2": F.array_contains("num", 2), "4": F.array_contains("num", 4)}
    got = {r["key"]: r["doc_count"] for r in b.adjacency_matrix(df, named).collect()}
    assert got == {"1": 1, "1&2": 1, "2": 2, "4": 1}


def test_weighted_avg(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(1, 5)], "int_field int, double_field double")
    assert df.agg(b.weighted_avg("int_field", "double_field")).first()[0] == 3.0


def test_terms_order_on_decimals(spark):
    df = spark.createDataFrame([(Decimal(v),) for v in ["1", "1.53", "-2.1", "1.53"]], "number decimal(10,2)")
    got = [(float(r["key"]), r["doc_count"]) for r in b.terms_agg(df, "number").orderBy(F.col("doc_count").desc(), "key").collect()]
    assert got[0] == (1.53, 2) and sorted(got[1:]) == [(-2.1, 1), (1.0, 1)]


def test_significant_terms_top_term_is_class_name(spark):
    rows = [(1, ["good"], "good"), (2, ["good"], "good"), (3, ["good", "bad"], "good"),
            (4, ["bad"], "bad"), (5, ["bad"], "bad"), (6, ["bad"], "bad"), (7, ["good", "bad"], "bad")]
    df = spark.createDataFrame(rows, "id int, text array<string>, class string")
    for cls in ("good", "bad"):
        top = b.significant_terms(df, "text", F.col("class") == cls).first()
        assert top["key"] == cls


def test_distance_feature_orders_by_recency(spark):
    base = dt.datetime(2026, 1, 1, 8, 0, 30)
    rows = [(1, dt.datetime(2026, 1, 1, 10)), (2, dt.datetime(2026, 1, 1, 11)), (3, dt.datetime(2026, 1, 1, 9))]
    df = spark.createDataFrame(rows, "id int, my_date timestamp")
    secs = F.unix_timestamp("my_date") - F.lit(int(base.replace(tzinfo=dt.timezone.utc).timestamp()))
    got = [r["id"] for r in df.withColumn("s", q.distance_feature(secs.cast("double"), 3600.0)).orderBy(F.col("s").desc()).collect()]
    assert got == [3, 1, 2]


def test_bool_query_minimum_should_match_and_must_not(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "b", 5), (3, "c", 1)], "id int, tag string, n int")
    pred, score = q.bool_query(
        should=[(q.term("tag", "a"), F.lit(1.0)), (q.range_("n", gte=5), F.lit(2.0)), q.exists("n")],
        must_not_=[q.term("n", 1)], minimum_should_match=1,
    )
    got = {r["id"]: r["s"] for r in df.filter(pred).select("id", score.alias("s")).collect()}
    assert got == {1: 1.0, 2: 2.0}
    assert q._min_should("75%", 4, False) == 3 and q._min_should("-25%", 4, False) == 3 and q._min_should(-1, 4, False) == 3


def test_term_level_predicates(spark):
    df = spark.createDataFrame([("kettle-01", "10.1.2.3", ["x", None]), ("Kettle", "192.168.0.1", []), ("k?t", None, None)],
                               "s string, ip string, arr array<string>")
    assert [r[0] for r in df.filter(q.wildcard("s", "k?t")).collect()] == ["k?t"]
    assert [r[0] for r in df.filter(q.regexp("s", "kettle-[0-9]+")).collect()] == ["kettle-01"]
    assert [r[0] for r in df.filter(q.cidr_match("ip", "10.0.0.0/8")).collect()] == ["kettle-01"]
    assert [r[0] for r in df.filter(q.exists("arr", is_array=True)).collect()] == ["kettle-01"]


def test_decay_and_sort_mode(spark):
    df = spark.createDataFrame([(0.0, [3, 1, 2]), (30.0, [4, 4]), (60.0, [])], "d double, v array<int>")
    out = df.select(q.decay("gauss", F.col("d"), 30.0).alias("g"), q.decay("linear", F.col("d"), 30.0).alias("l"),
                    q.decay("exp", F.col("d"), 30.0).alias("e"), q.sort_mode("v", "median").alias("m")).collect()
    assert [round(r["g"], 6) for r in out] == [1.0, 0.5, 0.0625]
    assert [r["l"] for r in out] == [1.0, 0.5, 0.0]
    assert [r["e"] for r in out] == [1.0, 0.5, 0.25]
    assert [r["m"] for r in out] == [2.0, 4.0, None]


def test_histogram_and_composite(spark):
    df = spark.createDataFrame([(1.0, "a"), (7.5, None), (22.0, "b")], "x double, k string")
    h = {r["key"]: r["doc_count"] for r in b.histogram(df, "x", 5.0).collect()}
    assert h == {0.0: 1, 5.0: 1, 10.0: 0, 15.0: 0, 20.0: 1}
    page1 = [r["k"] for r in b.composite(df, [("k", F.col("k"))], [], None, 2).collect()]
    page2 = [r["k"] for r in b.composite(df, [("k", F.col("k"))], [], ("a",), 2).collect()]
    assert page1 == [None, "a"] and page2 == ["b"]


def test_enrich_match_and_boost(spark):
    from quarry.operators.joins import enrich_match, indices_boost

    docs = spark.createDataFrame([(1, "de"), (2, "fr"), (3, "xx")], "id int, cc string")
    lookup = spark.createDataFrame([("de", "Germany", 1), ("fr", "France", 2), ("fr", "Gaul", 1)], "code string, name string, rank int")
    one = {r["id"]: r["country"] for r in enrich_match(docs, lookup, "cc", "code", "country", order=[F.col("rank")]).collect()}
    assert one[1]["name"] == "Germany" and one[2]["name"] == "Gaul" and one[3] is None
    many = {r["id"]: r["c"] for r in enrich_match(docs, lookup, "cc", "code", "c", max_matches=2, order=[F.col("rank")]).collect()}
    assert [x["name"] for x in many[2]] == ["Gaul", "France"]
    hits = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "_index string, _score double")
    assert sorted(r["_score"] for r in indices_boost(hits, {"a": 2.0}).collect()) == [1.0, 2.0]


def test_match_bool_prefix(spark):
    from quarry.operators.search import match_bool_prefix
    from quarry.functions.text import terms

    df = spark.createDataFrame([("quick brown fox",), ("quick fox",), ("brown fox",), ("quickly abroad",)], "t string")
    got = [r[0] for r in df.filter(match_bool_prefix(terms("t"), "quick bro")).collect()]
    assert got == ["quick brown fox", "quick fox", "brown fox"]


def test_bulk_load_keeps_malformed_lines(spark, tmp_path):
    from quarry.sources.tables import bulk_load

    path = tmp_path / "docs.json"
    # Made-up documents, one deliberately broken.
    path.write_text('{"id": 1, "foo": "bar"}\n{"id": 2, "foo": "baz"}\n{"id": 3, "foo": \n')
    good, bad = bulk_load(spark, str(path), "id long, foo string")
    assert sorted(r["id"] for r in good.collect()) == [1, 2]
    assert bad.count() == 1


def test_scripted_metric_profit(spark):
    rows = [("a", "sale", 80.0), ("a", "cost", 10.0), ("a", "sale", 130.0), ("b", "cost", 30.0)]
    # Spread every group over several partitions so partial states must be combined.
    df = spark.createDataFrame(rows, "g string, type string, amount double").repartition(4)
    out = b.scripted_metric(
        df, ["g"],
        init=lambda: {"tx": []},
        map_=lambda st, pdf: {"tx": st["tx"] + [a if t == "sale" else -a for t, a in zip(pdf["type"], pdf["amount"])]},
        combine=lambda states: {"tx": [x for s in states for x in s["tx"]]},
        reduce_=lambda st: {"profit": float(sum(st["tx"]))},
        schema="profit double",
    )
    assert {r["g"]: r["profit"] for r in out.collect()} == {"a": 200.0, "b": -30.0}


def test_auc_counts_ordered_pairs(spark):
    from quarry.plans.ml import binary_metrics

    rows = [(i % 3 % 2, round((i * 37 % 101) / 101, 2)) for i in range(200)] + [(1, 1.0), (0, 0.0)]
    df = spark.createDataFrame([(y, int(p >= 0.5), p) for y, p in rows], "label int, predicted int, probability double")
    pairs = [(p > q) + 0.5 * (p == q) for y, p in rows if y == 1 for z, q in rows if z == 0]
    assert abs(binary_metrics(df).first()["auc"] - sum(pairs) / len(pairs)) < 1e-12
