"""License, personal data and URL list scans on small made-up rows."""

from datetime import datetime
from pathlib import Path

from pyspark.sql import functions as F

from quarry.llm.licenses import license_notices
from quarry.llm.ngram_join import without_near_duplicates
from quarry.llm.personal_data import personal_data, redacted
from quarry.llm.url_lists import judge_captures


def test_license_notices(spark):
    texts = [
        "Released under the MIT  License. See the apache-license and MIT license",
        "Redistribution and use in source and also binary forms, with or without modification, are permitted",
        "general public house license", None, "", "mit",
    ]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string")
    rows = license_notices(docs).orderBy("doc_id").collect()
    assert len(rows) == 7 and rows[0] == rows[1]
    first, notice, near, *rest = rows[1:]
    assert (first.n_words, first.n_base, first.first_word, first.last_word, first.base_labels) == (12, 3, 3, 10, "apache,mit")
    assert notice.n_base == 0 and notice.base_labels == "" and notice.labels == "bsd" and notice.first_word is None
    assert near.n_base == 0 and near.labels == "" and 0 < near.score < 1
    assert [(r.n_words, r.n_base, r.labels, r.score) for r in rest] == [(0, 0, "", 0.0), (0, 0, "", 0.0), (1, 0, "", 0.0)]


def test_exact_personal_data(spark):
    """Addresses and numbers are made up; the card number is a public test number."""
    texts = ["a@b.com_x@y.org é😀 me@x.co 1.2.3.4.5.6.7.8 999.1.1.1 0001.2.3.4", None, "4111 1111 1111 1111 +49 (0)30 123-456-78. +1 2", "x" * 50000 + " 4111-1111-1111-1112 a@b"]
    found = personal_data(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).orderBy("doc_id")
    exact = [[(s["kind"], s["value"]) for s in r.exact] for r in found.collect()]
    assert exact[0] == [("email", "a@b.com"), ("email", "_x@y.org"), ("email", "me@x.co"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("ip", "0001.2.3.4")]
    assert exact[1:] == [[], [("card", "4111 1111 1111 1111"), ("phone", "+49 (0)30 123-456-78")], []]
    frame = spark.createDataFrame([("call +1 now", [(5, 7, "phone"), (6, 7, "ip")])], "text string, spans array<struct<start:int,end:int,kind:string>>")
    assert frame.select(redacted(F.col("text"), F.col("spans"))).first()[0] == "call <phone> now"


def test_captures_use_the_entries_of_their_time(spark):
    day = lambda d: datetime(2024, 1, d)
    entries = [("l", "bad.com", True, day(5)), ("l", "bad.com", False, day(10)), ("m", "ok.org/ads", True, day(1)), ("l", None, True, day(1))]
    entries = spark.createDataFrame(entries, "list string, rule string, listed boolean, changed_at timestamp")
    captures = [("http://u@WWW.bad.com:80/x", day(4)), ("http://www.bad.com/x", day(5)), ("http://bad.com", day(10)), ("https://ok.org/ads/1?q", day(2)), ("https://ok.org/adsense", day(2)), (None, day(2)), ("junk", None)]
    frame = spark.createDataFrame([(i, *c) for i, c in enumerate(captures)], "id int, url string, fetched_at timestamp")
    rows = judge_captures(frame, entries).orderBy("id").collect()
    assert [r.blocked for r in rows] == [False, True, False, True, False, False, False]
    assert rows[1].rule == "bad.com" and rows[3].rule == "ok.org/ads" and rows[3].lists == ["m"] and rows[0].host == "www.bad.com"
    assert judge_captures(frame, entries.limit(0)).where("blocked").count() == 0


def test_listed_paths_with_final_or_double_slash(spark):
    day = lambda d: datetime(2024, 1, d)
    entries = [("l", "Ok.org/Ads/", True, day(1)), ("l", "ok.org//ads", False, day(5)), ("l", "bad.com/", True, day(1))]
    entries = spark.createDataFrame(entries, "list string, rule string, listed boolean, changed_at timestamp")
    captures = [("http://ok.org/ads/", day(2)), ("http://ok.org/ads/x", day(2)), ("http://ok.org/ads/", day(6)), ("http://ok.org/", day(2)), ("http://bad.com/x", day(2))]
    frame = spark.createDataFrame([(i, *c) for i, c in enumerate(captures)], "id int, url string, fetched_at timestamp")
    rows = judge_captures(frame, entries).orderBy("id").collect()
    assert [r.rule for r in rows] == ["ok.org/ads", "ok.org/ads", None, None, "bad.com"]


def test_long_dotted_addresses(spark):
    """A made-up address with 20,000 parts."""
    text = "a@b" + ".c" * 20000 + " 1.2.3.4"
    found = personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [(s["kind"], s["start"], s["end"]) for s in found.exact] == [("email", 0, 40003), ("ip", 40004, 40011)]


def test_trees_find_spelled_out_addresses(spark):
    """Addresses, cards and hosts are made up; numbers that fail their checks must stay unmarked."""
    texts = [f"please mail ann{i}@host{i % 7}.org today" for i in range(150)]
    texts += [f"order 4111 1111 1111 {1000 + i} from 300.{i}.1.1 shipped" for i in range(150)]
    hidden = [f"write to bob{i} (at) host{i} (dot) net please" for i in range(20)]
    docs = spark.createDataFrame([*enumerate(texts + hidden)], "doc_id long, text string")
    added = {r.doc_id: {s["value"] for s in r.spans} - {s["value"] for s in r.exact} for r in personal_data(docs).collect()}
    assert all(added[300 + i] == {f"bob{i} (at) host{i} (dot) net"} for i in range(20))
    assert not any(added[i] for i in range(300))


def test_long_templates_and_scattered_pairs(spark):
    """A made-up license of 200 words, found with some words changed, but not where its word pairs are strewn about."""
    words = [f"w{i * 7919 % 211}" for i in range(200)]
    near = words[:50] + ["added"] + words[50:120] + words[121:]
    strewn = " ".join(f"{a} {b} " + "x " * 3 for a, b in zip(words, words[1:]))
    texts = ["intro " + " ".join(near), " ".join(words[:100]), strewn]
    found = license_notices(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), notices={" ".join(words): "own"})
    rows = found.orderBy("doc_id").collect()
    assert [r.labels for r in rows] == ["own", "", ""]
    assert 0.95 < rows[0].score < 1 and rows[0].notices[0]["start"] == 1 and 0.45 < rows[1].score < 0.55


def test_columns_with_clashing_names(spark):
    names = ["_url", "_at", "_rule", "_active", "_lists", "capture", "host", "valid_from"]
    entries = spark.createDataFrame([("l", "bad.com", True, datetime(2024, 1, 1))], "list string, rule string, listed boolean, changed_at timestamp")
    frame = spark.createDataFrame([("http://bad.com/x", datetime(2024, 1, 2))], "url string, fetched_at timestamp")
    found = judge_captures(frame.select("*", *[F.lit("own").alias(n) for n in names]), entries)
    assert found.columns == ["url", "fetched_at", *[n for n in names if n != "host"], "host", "blocked", "rule", "lists"]
    row = found.first()
    assert row.blocked and row.host == "bad.com" and row.rule == "bad.com" and row._url == row._active == "own"
    docs = spark.createDataFrame([(1, "one two three four five six"), (2, "one two three four five six"), (3, None)], "doc_id long, text string")
    docs = docs.select("*", *[F.lit("own").alias(n) for n in ("_text", "_id", "_kept_id", "_class", "document", "class_key")])
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_trees_learn_from_every_decided_span(spark):
    """Addresses are made up: two in each text, each an example as written and spelled out."""
    kept = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(kept.glob("known-spans-*"))
    docs = spark.range(5500).selectExpr("id AS doc_id", "concat('mail a', id, '@host.org or b', id, '@host.org') AS text")
    assert personal_data(docs).count() == 5500
    (examples,) = set(kept.glob("known-spans-*")) - before
    assert spark.read.parquet(f"{examples}/table").count() == 22_000
