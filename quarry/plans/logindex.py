"""A term index over raw log lines in daily partitions, so that a search reads only the days it asks for."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import pattern_tokens, token_variants
from quarry.session import fresh_dir, use_utc
from quarry.sources.tables import drop_copies, read_table, text_partitions

LONGEST_TERM = 100
#: Characters of log lines whose postings one task sorts in memory, about.
SEGMENT = 4_000_000


def line_postings(lines: DataFrame) -> DataFrame:
    """Postings of raw lines (log_id, received_at, message): partition, term, log_id, positions.

    Tokens stand between white space. A position holds the whole token and every word or number in it,
    so "GET", "/cart?id=7" and "cart" are all found. ``partition`` is "logs-" and the UTC day of arrival.
    """
    return _postings(_dated(lines))


def _dated(lines: DataFrame) -> DataFrame:
    return lines.select(F.concat(F.lit("logs-"), F.date_format("received_at", "yyyy-MM-dd")).alias("partition"), "log_id", "message")


def _postings(lines: DataFrame) -> DataFrame:
    token = F.transform(pattern_tokens("message", r"[^ \t\r\n]+"), lambda t: token_variants(t, LONGEST_TERM))
    places = lines.select("partition", "log_id", F.posexplode(token).alias("pos", "variants"))
    places = places.select("partition", "log_id", "pos", F.explode("variants").alias("term"))
    return places.groupBy("partition", "term", "log_id").agg(F.sort_array(F.collect_list("pos")).alias("positions"))


def line_segments(lines: DataFrame, segments: int | None = None) -> DataFrame:
    """Postings in segments, each of the lines of some successive ids of a day or of a few days, sorted by term.

    The lines are dealt to the segments before they are taken apart, as postings take many times their room.
    """
    dealt = _dated(lines).repartitionByRange(segments or text_partitions(lines, "message", SEGMENT), "partition", "log_id")
    return _postings(dealt).sortWithinPartitions("partition", "term", "log_id")


def write_line_postings(lines: DataFrame, path: str, segments: int | None = None) -> None:
    """Write the postings to a new folder with one subfolder for each partition, whose files are segments sorted by term."""
    line_segments(lines, segments).write.partitionBy("partition").parquet(path)


def read_line_postings(spark: SparkSession, path: str) -> DataFrame:
    """Written postings, with ``partition`` as text."""
    return spark.read.schema("term string, log_id long, positions array<int>, partition string").parquet(path)


def lines_with_term(spark: SparkSession, path: str, term: str, first: date, last: date) -> DataFrame:
    """Postings of a token, word or number in the lines that arrived from ``first`` to ``last``; case does not matter.

    Only the folders of these days are read, and in their files only the row groups that can hold the term.
    """
    days = F.col("partition").between(f"logs-{first:%Y-%m-%d}", f"logs-{last:%Y-%m-%d}")
    return read_line_postings(spark, path).filter(days & (F.col("term") == term.lower()[:LONGEST_TERM]))


def log_token_index(spark: SparkSession, base: str) -> DataFrame:
    """Write the index of all raw log lines to the shared folder; returns lines and occurrences of each term a day."""
    use_utc(spark)
    path = f"{fresh_dir(spark, 'log-index')}/postings"
    lines = read_table(spark, base, "access_logs")
    write_line_postings(drop_copies(lines, "log_id"), path, text_partitions(lines, "message", SEGMENT))
    return read_line_postings(spark, path).groupBy("partition", "term").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.size("positions")).alias("occurrences")
    )


LOG_TOKEN_INDEX_SQL = r"""
WITH l AS (SELECT DISTINCT log_id, received_at, message FROM access_logs),
t AS (SELECT log_id, received_at, regexp_extract_all(message, '[^ \t\r\n]+') AS tokens FROM l),
p AS (SELECT log_id, received_at, unnest(range(len(tokens))) AS pos, unnest(tokens) AS token FROM t),
v AS (
  SELECT DISTINCT log_id, received_at, pos, lower(unnest(list_concat([token], regexp_extract_all(token, '[\p{L}\p{N}]+'))))[1:100] AS term FROM p)
SELECT 'logs-' || strftime(received_at, '%Y-%m-%d') AS partition, term, count(DISTINCT log_id) AS lines, count(*) AS occurrences
FROM v GROUP BY 1, 2
"""
