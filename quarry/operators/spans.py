"""Positional rules over analyzed text: an algebra of spans.

A span frame has a document id, ``span_start`` and ``span_end`` (the last position plus one). Its spans
are minimal: none contains another one. Every operation takes span frames and returns one, so rules nest.

Operations compare each span with all others of its document by one running aggregate over the
document's spans in order of position. Work therefore grows with the number of occurrences of the
rule's terms, however long a document is and however often it repeats them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def term_spans(occurrences: DataFrame, id_col: str, *terms: str) -> DataFrame:
    """Every occurrence ``(id_col, pos, term)`` of one of the terms, as a span of one position."""
    hits = occurrences.filter(F.col("term").isin(*terms))
    return hits.select(id_col, F.col("pos").alias("span_start"), (F.col("pos") + 1).alias("span_end")).distinct()


def _compared(spans: DataFrame, own_key: Column, others: DataFrame, key: Column, value: Column, best: Callable) -> DataFrame:
    """Add ``best``, the aggregate of ``value`` over the document's other spans whose key is at most the span's own."""
    id_col = spans.columns[0]
    own = spans.select(id_col, "span_start", "span_end", own_key.alias("_key"), F.lit(None).alias("_value"))
    rows = others.select(id_col, F.lit(None).cast("int").alias("span_start"), F.lit(None).cast("int").alias("span_end"), key.alias("_key"), value.alias("_value"))
    w = Window.partitionBy(id_col).orderBy("_key").rangeBetween(Window.unboundedPreceding, 0)
    return rows.union(own).withColumn("best", best("_value").over(w)).filter(F.col("span_start").isNotNull()).drop("_key", "_value")


def minimal(spans: DataFrame) -> DataFrame:
    """The distinct spans that contain no other span of the frame."""
    id_col = spans.columns[0]
    later = Window.partitionBy(id_col).orderBy(F.col("span_start").desc(), F.col("span_end").asc()).rowsBetween(Window.unboundedPreceding, -1)
    inner = spans.distinct().withColumn("_end", F.min("span_end").over(later))
    return inner.filter(F.col("_end").isNull() | (F.col("_end") > F.col("span_end"))).drop("_end")


def ordered(first: DataFrame, second: DataFrame, gap: int) -> DataFrame:
    """From a span of ``first`` to a later one of ``second``, with at most ``gap`` positions between them."""
    pairs = _compared(second, F.col("span_start"), first, F.col("span_end"), F.struct("span_end", "span_start"), F.max)
    joined = pairs.filter(F.col("span_start") - F.col("best.span_end") <= gap).select(first.columns[0], F.col("best.span_start").alias("span_start"), "span_end")
    return minimal(joined)


def near(one: DataFrame, other: DataFrame, gap: int) -> DataFrame:
    """Spans of both frames joined in either order, with at most ``gap`` positions between them."""
    return either(ordered(one, other, gap), ordered(other, one, gap))


def either(*spans: DataFrame) -> DataFrame:
    """Spans of any of the frames."""
    return minimal(reduce(DataFrame.union, spans))


def containing(outer: DataFrame, inner: DataFrame) -> DataFrame:
    """The spans of ``outer`` that contain one of ``inner``."""
    return _compared(outer, -F.col("span_start"), inner, -F.col("span_start"), F.col("span_end"), F.min).filter(F.col("best") <= F.col("span_end")).drop("best")


def within(inner: DataFrame, outer: DataFrame) -> DataFrame:
    """The spans of ``inner`` that lie in one of ``outer``."""
    return _compared(inner, F.col("span_start"), outer, F.col("span_start"), F.col("span_end"), F.max).filter(F.col("best") >= F.col("span_end")).drop("best")


def avoiding(spans: DataFrame, excluded: DataFrame, before: int = 0, after: int = 0) -> DataFrame:
    """The spans that no excluded span overlaps, nor comes within ``before`` or ``after`` positions of."""
    free = _compared(spans, F.col("span_end") + after - 1, excluded, F.col("span_start"), F.col("span_end"), F.max)
    return free.filter(F.col("best").isNull() | (F.col("best") <= F.col("span_start") - before)).drop("best")


def ending_by(spans: DataFrame, end: int) -> DataFrame:
    """The spans that lie in the first ``end`` positions."""
    return spans.filter(F.col("span_end") <= end)
