"""Passages of listing descriptions that satisfy positional rules, for moderators and merchandisers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import terms
from quarry.operators.aggs import materialize
from quarry.operators.spans import containing, ending_by, near, ordered, term_spans, within
from quarry.sources.tables import read_table


def description_occurrences(listings: DataFrame, words: list[str]) -> DataFrame:
    """``(listing_id, pos, term)`` of the words in the descriptions, read and analyzed once."""
    occurrences = listings.select("listing_id", F.posexplode(terms("description")).alias("pos", "term"))
    return materialize(occurrences.filter(F.col("term").isin(words)))


def description_passages(listings: DataFrame) -> DataFrame:
    """Passages found by each rule: rule, listing_id, span_start, span_end.

    - late_delivery: "slow" or "late" near "delivery"
    - mixed_praise: from "great" to "good", with something "bad" or "poor" in between
    - hidden_flaw: "broke", "returned" or "slow" amid "works" and "great"
    - early_praise: "great" or "perfect" among the first ten words
    """
    words = ["slow", "late", "delivery", "great", "good", "bad", "poor", "broke", "returned", "works", "perfect"]
    occurrences = description_occurrences(listings, words)

    def found(*wanted: str) -> DataFrame:
        return term_spans(occurrences, "listing_id", *wanted)

    rules = {
        "late_delivery": near(found("slow", "late"), found("delivery"), 10),
        "mixed_praise": containing(ordered(found("great"), found("good"), 20), found("bad", "poor")),
        "hidden_flaw": within(found("broke", "returned", "slow"), near(found("works"), found("great"), 20)),
        "early_praise": ending_by(found("great", "perfect"), 10),
    }
    return reduce(DataFrame.union, (spans.select(F.lit(rule).alias("rule"), "*") for rule, spans in rules.items()))


def interval_rule_search(spark: SparkSession, base: str) -> DataFrame:
    """Passages of all listing descriptions that satisfy a positional rule."""
    return description_passages(read_table(spark, base, "listings"))


# All pairs of occurrences within reach, less those that contain another pair.
INTERVAL_RULE_SEARCH_SQL = r"""
WITH t AS (SELECT listing_id, regexp_extract_all(lower(nfc_normalize(description)), '[\p{L}\p{N}]+') AS terms FROM listings),
o AS (SELECT listing_id, unnest(range(len(terms)))::INT AS pos, unnest(terms) AS term FROM t),
p AS (
  SELECT 'late_delivery' AS rule, a.listing_id, least(a.pos, b.pos) AS s, greatest(a.pos, b.pos) + 1 AS e
  FROM o a JOIN o b USING (listing_id)
  WHERE a.term IN ('slow', 'late') AND b.term = 'delivery' AND abs(a.pos - b.pos) <= 11
  UNION
  SELECT 'praise', a.listing_id, a.pos, b.pos + 1 FROM o a JOIN o b USING (listing_id)
  WHERE a.term = 'great' AND b.term = 'good' AND b.pos - a.pos BETWEEN 1 AND 21
  UNION
  SELECT 'works', a.listing_id, least(a.pos, b.pos), greatest(a.pos, b.pos) + 1 FROM o a JOIN o b USING (listing_id)
  WHERE a.term = 'works' AND b.term = 'great' AND abs(a.pos - b.pos) <= 21
),
m AS (
  SELECT * FROM p WHERE NOT EXISTS (
    SELECT 1 FROM p q WHERE q.rule = p.rule AND q.listing_id = p.listing_id AND q.s >= p.s AND q.e <= p.e AND (q.s > p.s OR q.e < p.e))
)
SELECT rule, listing_id, s AS span_start, e AS span_end FROM m WHERE rule = 'late_delivery'
UNION ALL
SELECT 'mixed_praise', listing_id, s, e FROM m WHERE rule = 'praise' AND EXISTS (
  SELECT 1 FROM o WHERE o.listing_id = m.listing_id AND term IN ('bad', 'poor') AND pos >= s AND pos < e)
UNION ALL
SELECT 'hidden_flaw', listing_id, pos, pos + 1 FROM o WHERE term IN ('broke', 'returned', 'slow') AND EXISTS (
  SELECT 1 FROM m WHERE m.rule = 'works' AND m.listing_id = o.listing_id AND pos >= s AND pos < e)
UNION ALL
SELECT 'early_praise', listing_id, pos, pos + 1 FROM o WHERE term IN ('great', 'perfect') AND pos < 10
"""
