"""Find license notices in documents by diagonal voting.

All rolling word pairs of a text are joined to the positions of the same pairs in license phrases.
A pair votes for the diagonal (its position in the text less that in the phrase). Neighbouring
diagonals are merged, so that a notice with a word added or left out still counts as one. A notice is
accepted if its span is checked: enough of the phrase's pairs stand in it, and it is hardly longer or
shorter than the phrase.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Exact phrases: every place where their words stand in a row counts.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Notices that may differ by some words, and the license that each speaks for. They can be of any length.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis": "apache",
    "you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by 4 0": "cc-by",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "creative commons attribution": "cc-by",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
}
COVERAGE = 0.85
#: Diagonals that lie at most this far apart belong to one notice.
_SHIFT = 2
#: Words that a notice can have more or less than its phrase: this many, and one for each so many words of the phrase.
_DRIFT, _DRIFT_WORDS = 4, 10
_DOCUMENT = -1


def _words(text: Column | str) -> Column:
    """Words of a text with A to Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), upper, upper.lower()), F.lit(WORD), F.lit(0))


def _pairs(words: Column | str) -> Column:
    """A hash of every two neighbouring words."""
    first = F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0)))
    second = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    return F.zip_with(first, second, lambda a, b: F.xxhash64(a, b))


def _phrase_positions(spark: SparkSession, names: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """(hash, phrase, label, exact, at, pairs) for each word pair of all phrases, and a row that every document meets."""
    rows = [(p, label, exact) for group, exact in ((names, True), (notices, False)) for p, label in group.items()]
    listed = F.array(*[F.struct(F.lit(p).alias("phrase"), F.lit(label).alias("label"), F.lit(exact).alias("exact")) for p, label, exact in rows])
    phrases = spark.range(1).select(F.explode(listed).alias("p")).select("p.*", _pairs(_words(F.col("p.phrase"))).alias("hashes"))
    placed = phrases.select("phrase", "label", "exact", F.size("hashes").alias("pairs"), F.posexplode("hashes").alias("at", "hash"))
    return placed.unionByName(spark.range(1).select(F.lit(_DOCUMENT).cast("long").alias("hash")), allowMissingColumns=True)


def license_notices(docs: DataFrame, names: dict[str, str] = NAMES, notices: dict[str, str] = NOTICES, coverage: float = COVERAGE) -> DataFrame:
    """License names and notices of every document (doc_id, text).

    Returns one row per input row: doc_id, n_words, n_base (places of the exact names), first_word
    and last_word (least and greatest start of these, from 0; null without any), base_labels and
    labels (of the names; of the notices too), score (the largest share of a phrase that was found)
    and notices (phrase, label, start and share of each accepted one). Texts without words, also
    null ones, have no notices. Repeated rows give repeated results.
    """
    text = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), _words("text").alias("words"))
    spots = F.concat(F.array(F.lit(_DOCUMENT).cast("long")), _pairs("words"))
    spots = text.select("doc_id", "text_key", F.size("words").alias("n_words"), F.posexplode(spots).alias("place", "hash"))
    phrases = F.broadcast(_phrase_positions(docs.sparkSession, names, notices))  # a few hundred rows
    hits = spots.join(phrases, "hash").where((F.col("place") == 0) == F.col("phrase").isNull())

    # repeated rows vote for the same bits, so they count once
    place = F.col("place") - 1 - F.col("at")
    phrase = ["doc_id", "text_key", "n_words", "phrase", "label", "exact", "pairs"]
    votes = hits.groupBy(*phrase, F.expr("at div 64").alias("block"), place.alias("start")).agg(
        F.bit_or(F.expr("shiftleft(1L, at % 64)")).alias("found"), F.count("*").alias("rows")
    )
    along = Window.partitionBy("doc_id", "text_key", "phrase").orderBy("start")
    apart = F.coalesce(F.col("exact") | (F.col("start") - F.lag("start").over(along) > _SHIFT), F.lit(True))
    votes = votes.withColumn("notice", F.sum(apart.cast("int")).over(along))
    merged = votes.groupBy(*phrase, "notice", "block").agg(
        F.bit_or("found").alias("found"), F.min("start").alias("start"), F.max("start").alias("last"), F.max("rows").alias("rows")
    )
    merged = merged.groupBy(*phrase, "notice").agg(
        F.sum(F.bit_count("found")).alias("found"), F.min("start").alias("start"), F.max("last").alias("last"), F.max("rows").alias("rows")
    )
    share = F.col("found") / F.col("pairs")
    straight = F.col("last") - F.col("start") <= _DRIFT + F.floor(F.col("pairs") / _DRIFT_WORDS)
    accepted = F.when(F.col("exact"), share >= 1.0).otherwise((share >= coverage) & straight)
    merged = merged.withColumn("share", share).withColumn("accepted", accepted)
    base = F.col("accepted") & F.col("exact")
    joined = lambda of: F.array_join(F.array_sort(F.collect_set(F.when(of, F.col("label")))), ",")
    found = merged.groupBy("doc_id", "text_key", "n_words").agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.col("accepted")).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
        F.collect_list(F.when(F.col("accepted"), F.struct("phrase", "label", "start", "share"))).alias("notices"),
        F.max(F.when(F.col("phrase").isNull(), F.col("rows"))).alias("rows"),
    )
    each = found.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
    return each.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), "n_base", "first_word", "last_word", "base_labels", "labels", "score", "notices"
    )


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """License names and notices of every document of the documents table."""
    return license_notices(spark.read.parquet(f"{base}/documents.parquet"))
