"""What clicks say about search results, once the rank at which a listing was shown is allowed for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import normalise_query
from quarry.operators.aggs import materialize
from quarry.sources.tables import drop_copies, read_table


def impressions(views: DataFrame) -> DataFrame:
    """One row per place of every distinct result view: request_id, listing_id (maybe null), rank, clicked."""
    views = drop_copies(views.select("view_id", "request_id", "first_rank", "shown_ids", "clicks"), "view_id")
    shown = views.select("request_id", "first_rank", F.posexplode("shown_ids").alias("_place", "listing_id"), F.col("clicks.rank").alias("_clicked"))
    shown = shown.withColumn("rank", F.col("first_rank") + F.col("_place"))
    clicked = F.coalesce(F.array_contains("_clicked", F.col("rank")), F.lit(False))
    return shown.select("request_id", "listing_id", "rank", clicked.alias("clicked"))


def relevance_from_clicks(views: DataFrame, requests: DataFrame) -> DataFrame:
    """Clicks of each listing for each query against the clicks that its ranks alone would bring.

    Results near the top are clicked whatever they are. ``expected_clicks`` adds up the usual click rate of
    the ranks at which the listing was shown; a ``score`` above 1 means that it was clicked more than that.
    The score is null if no click could be expected.
    """
    shown = materialize(impressions(views))
    usual = shown.groupBy("rank").agg(F.avg(F.col("clicked").cast("int")).alias("ctr"))
    queries = requests.select("request_id", normalise_query("query_text").alias("query")).filter(F.col("query") != "")
    # Impressions of the same query, listing and rank are counted before they meet the click rates.
    counts = shown.filter(F.col("listing_id").isNotNull()).join(queries, "request_id").groupBy("query", "listing_id", "rank").agg(
        F.count(F.lit(1)).alias("_shown"), F.count_if("clicked").alias("_clicked")
    )
    sums = counts.join(usual, "rank").groupBy("query", "listing_id").agg(
        F.sum("_shown").alias("impressions"), F.sum("_clicked").alias("clicks"), F.sum(F.col("_shown") * F.col("ctr")).alias("expected_clicks")
    )
    return sums.withColumn("score", F.try_divide(F.col("clicks").cast("double"), "expected_clicks"))


def click_relevance_scores(spark: SparkSession, base: str) -> DataFrame:
    """Relevance of every listing shown for a logged query, judged from clicks."""
    return relevance_from_clicks(read_table(spark, base, "result_views"), read_table(spark, base, "search_requests"))


CLICK_RELEVANCE_SCORES_SQL = r"""
WITH v AS (SELECT DISTINCT ON (view_id) * FROM result_views),
i AS (SELECT view_id, request_id, unnest(shown_ids) AS listing_id, first_rank + unnest(range(len(shown_ids))) AS rank, clicks FROM v),
s AS (SELECT *, coalesce(list_contains(list_transform(clicks, lambda c: c.rank), rank::INT), false)::INT AS clicked FROM i),
c AS (SELECT rank, avg(clicked) AS ctr FROM s GROUP BY rank),
q AS (SELECT request_id, trim(regexp_replace(lower(nfc_normalize(query_text)), '[\s\x{A0}]+', ' ', 'g')) AS query FROM search_requests)
SELECT query, listing_id, count(*) AS impressions, sum(clicked)::BIGINT AS clicks, sum(ctr) AS expected_clicks,
       CASE WHEN sum(ctr) > 0 THEN sum(clicked) / sum(ctr) END AS score
FROM s JOIN q USING (request_id) JOIN c USING (rank) WHERE listing_id IS NOT NULL AND query <> '' GROUP BY 1, 2
"""
