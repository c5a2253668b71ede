"""Analyzer, phonetic, stemming and geo expressions on small frames built here."""

import math

import pytest
from pyspark.sql import functions as F
from quarry.functions.text import fold_lower, terms
from quarry.operators.aggs import first_bucket_running_distinct, shannon_entropy
from quarry.operators.search import analyze, phrase_starts
from quarry.operators.sorts import global_position, search_after
from quarry.plans.catalog import fingerprint, soundex
from quarry.plans.reviews import stem


def test_standard_analyzer_normalises_unicode(spark):
    rows = [("Café ﬁne  Wi-Fi X2",), ("",), (None,), ("ＷＩＲＥＬＥＳＳ",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(terms("t")).collect()]
    assert got[0] == ["café", "fine", "wi", "fi", "x2"]
    assert got[1] == []
    assert got[2] is None
    assert got[3] == ["wireless"]
    assert analyze("Café ﬁne  Wi-Fi X2") == got[0]


def test_fingerprint_ignores_case_accents_order_and_repeats(spark):
    df = spark.createDataFrame([("The Crème  brûlée, of CREME",), ("brulee creme the creme",), ("the of",)], "t string")
    got = [r[0] for r in df.select(fingerprint("t")).collect()]
    assert got[0] == got[1] == "brulee creme"
    assert got[2] == ""


def test_fold_lower(spark):
    df = spark.createDataFrame([("Élan Ångström",)], "t string")
    assert df.select(fold_lower(F.col("t"))).first()[0] == "elan angstrom"


@pytest.mark.parametrize("name,code", [("Robert", "R163"), ("Rupert", "R163"), ("Ashcraft", "A261"), ("Tymczak", "T522"),
                                       ("Pfister", "P236"), ("Honeyman", "H555"), ("Lee", "L000"), ("O'Hara", "O600"), ("123", None)])
def test_soundex(spark, name, code):
    df = spark.createDataFrame([(name,)], "b string")
    assert df.select(soundex(F.col("b"))).first()[0] == code


@pytest.mark.parametrize("term,expected", [("broke", "break"), ("returned", "return"), ("battery", "battery"), ("batteries", "battery"),
                                           ("charging", "charg"), ("glass", "glass"), ("cables", "cabl"), ("quickly", "quick"),
                                           ("bus", "bus"), ("ties", "tie"), ("sings", "sing")])
def test_stem_rules(spark, term, expected):
    df = spark.createDataFrame([(term,)], "t string")
    assert df.select(stem(F.col("t"))).first()[0] == expected


def test_running_distinct_counts(spark):
    rows = [(1, "a"), (1, "b"), (1, "c"), (2, "a"), (2, "b"), (3, "d")]
    df = spark.createDataFrame(rows, "day int, user string").withColumn("k", F.lit(1))
    out = {r["day"]: r["_cum"] for r in first_bucket_running_distinct(df, ["k"], "day", "user").collect()}
    assert out == {1: 3, 3: 4}
    daily = {r[0]: r[1] for r in df.groupBy("day").agg(F.count_distinct("user")).collect()}
    assert daily == {1: 3, 2: 2, 3: 1}


def test_entropy(spark):
    df = spark.createDataFrame([("aabb",), ("abcd",), ("",)], "s string")
    ent, n = shannon_entropy(F.col("s"))
    got = [(r[0], r[1]) for r in df.select(ent, n).collect()]
    assert got[0] == (1.0, 4) and got[1] == (2.0, 4) and got[2] == (0.0, 0)


def test_entropy_counts_whole_batches(spark):
    df = spark.createDataFrame([("aé😀😀",), (None,), ("aaaa",)], "s string")
    ent, n = shannon_entropy(F.col("s"))
    assert [tuple(r) for r in df.select(ent, n).collect()] == [(1.5, 4), (0.0, None), (0.0, 4)]
    assert "ArrowEvalPython" in df.select(ent)._jdf.queryExecution().executedPlan().toString()


def test_keyset_paging_and_positions(spark):
    df = spark.createDataFrame([(1, "a", 18), (42, "b", 18), (172, "c", 24)], "id long, foo string, age int")
    keys = [("age", True), ("id", True)]
    page1 = [r["id"] for r in search_after(df, keys, None, 2).collect()]
    page2 = [r["id"] for r in search_after(df, keys, (18, 42), 2).collect()]
    assert page1 == [172, 42] and page2 == [1]
    pos = {r["id"]: r["position"] for r in global_position(df.repartition(3), [F.col("age").desc(), F.col("id").desc()]).collect()}
    assert pos == {172: 1, 42: 2, 1: 3}


def test_phrase_positions_with_slop(spark):
    occ = spark.createDataFrame(
        [(1, 0, "love"), (1, 1, "the"), (1, 2, "kettle"), (2, 0, "kettle"), (2, 1, "love"), (3, 5, "love"), (3, 9, "kettle")],
        "id long, pos int, term string",
    )
    got = sorted(tuple(r) for r in phrase_starts(occ, "id", ["love", "kettle"], 2).collect())
    assert got == [(1, 0)]
    assert phrase_starts(occ, "id", ["love", "kettle"], 0).count() == 0
