"""Ranked lexical search: the best documents for each of many queries, by reading impact-sorted lists.

Documents are searched in shards, each by one task. A shard has a list for every term, its documents
sorted by what the term adds to their score. A search reads the lists of its terms from the top, all
to the same depth. What has been read bounds each document's score from below; the next unread values
bound it from above. Reading goes deeper until every document that can still be among the best has a
final score, so that ranks and ties are exact; documents that cannot reach them are never looked up.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.llm.words import distinct_per_text, word_hashes

BEST = 10
#: Terms of queries that are searched for at once; more queries take more passes over the documents.
BLOCK_TERMS = 500_000
#: Entries of each list that are read first, and how many times deeper each further reading goes.
FIRST_DEPTH, DEEPER = 32, 4
#: Texts whose words are counted at once.
_TEXTS = 512


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct term hashes of each query."""
    for batch in batches:
        terms, offsets = distinct_per_text(*word_hashes(batch.column("text"), pc.ascii_lower))
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(terms.view(np.int64)))
        yield pa.RecordBatch.from_pydict({"item_id": batch.column("item_id"), "terms": lists})


def _query_blocks(queries: DataFrame) -> Iterator[tuple[list, np.ndarray, list[np.ndarray]]]:
    """Blocks of queries: their ids, the sorted hashes of all their terms, and each query's places in these."""
    queries = queries.select(F.col("item_id").cast("long").alias("item_id"), "text")
    found = stored(queries.mapInArrow(_query_terms, "item_id long, terms array<long>").where("size(terms) > 0"), "search-queries")
    blocks = math.ceil((found.agg(F.sum(F.size("terms"))).first()[0] or 0) / BLOCK_TERMS)
    for block in range(blocks):
        terms = defaultdict(set)
        for row in found.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            terms[row.item_id].update(row.terms)
        if terms:
            vocabulary = np.unique(np.array([t for own in terms.values() for t in own], np.int64).view(np.uint64))
            places = [np.searchsorted(vocabulary, np.array(sorted(own), np.int64).view(np.uint64)) for own in terms.values()]
            yield list(terms), vocabulary, places


def _counted(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each document its number of terms, and how often it holds each term of the vocabulary."""
    for whole in batches:
        for at in range(0, whole.num_rows, _TEXTS):
            batch = whole.slice(at, _TEXTS)
            words, offsets = word_hashes(batch.column("text"), pc.ascii_lower)
            place = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
            known = vocabulary[place] == words
            text = np.repeat(np.arange(batch.num_rows), np.diff(offsets))[known]
            pairs, times = np.unique(text * len(vocabulary) + place[known], return_counts=True)
            ends = np.searchsorted(pairs, np.arange(batch.num_rows + 1) * len(vocabulary)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int32))) for x in (pairs % len(vocabulary), times)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(offsets)), *lists], ["doc_id", "n", "terms", "times"])


def _flat(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)


class _Shard:
    """Impact-sorted lists of some documents."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, documents: int, length: int):
        self.size = batch.num_rows
        terms, times, n = _flat(batch.column("terms")), _flat(batch.column("times")), batch.column("n").to_numpy()
        doc = np.repeat(np.arange(self.size), pc.list_value_length(batch.column("terms")).to_numpy())
        norm = 10 + np.array([90 * int(x) * documents // length for x in n], np.int64)
        impact = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * norm[doc]))
        order = np.lexsort((-impact, terms))
        self.doc, self.impact = doc[order], impact[order]
        self.starts = np.searchsorted(terms[order], np.arange(len(weights) + 1))

    def best(self, terms: np.ndarray, wanted: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """The documents that may be among the best ``wanted`` and reach ``least``, with their final scores."""
        starts, stops, depth = self.starts[terms], self.starts[terms + 1], FIRST_DEPTH
        while True:
            ends = np.minimum(starts + depth, stops)
            sizes = ends - starts
            read = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
            unread = np.where(ends < stops, self.impact[np.minimum(ends, len(self.impact) - 1)], 0)
            doc = self.doc[read]
            # Sums of whole numbers under 2**53 are exact.
            lower = np.bincount(doc, self.impact[read], self.size)
            missing = unread.sum() - np.bincount(doc, np.repeat(unread, sizes), self.size)
            if self.size > wanted:
                least = max(least, np.partition(lower, -wanted)[-wanted])
            chosen = np.flatnonzero((lower + missing >= least) & (lower + missing > 0))
            if not missing[chosen].any():
                return chosen, lower[chosen].astype(np.int64)
            depth *= DEEPER


def _searched(batches: Iterator[pa.RecordBatch], sent, documents: int, length: int, best: int) -> Iterator[pa.RecordBatch]:
    """The best documents of one task for each query of the block."""
    ids, queries, weights = sent.value
    scores, docs = [np.zeros(0, np.int64)] * len(ids), [pa.array([], pa.int64())] * len(ids)
    for batch in batches:
        shard = _Shard(batch, weights, documents, length) if batch.column("terms").flatten() else None
        for i, terms in enumerate(queries if shard else ()):
            least = scores[i][-1] if len(scores[i]) == best else 0
            found, score = shard.best(terms, best, least)
            if len(found):
                table = pa.table({"score": np.concatenate([scores[i], score]), "doc_id": pa.concat_arrays([docs[i], batch.column("doc_id").take(pa.array(found))])})
                table = table.sort_by([("score", "descending"), ("doc_id", "ascending")]).slice(0, best).combine_chunks()
                scores[i], docs[i] = table["score"].to_numpy(), table["doc_id"].combine_chunks()
    sizes = [len(x) for x in scores]
    item = pa.array(ids, pa.int64()).take(pa.array(np.repeat(np.arange(len(ids)), sizes)))
    yield pa.RecordBatch.from_arrays([item, pa.concat_arrays(docs), pa.array(np.concatenate(scores))], ["item_id", "doc_id", "score"])


def best_documents(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents (doc_id, text) for each query (item_id, text): item_id, rank, doc_id, score.

    A term is a run of ASCII letters, digits and non-ASCII characters; only A to Z are lower-cased. A
    score adds up, over the query's distinct terms, a weight that falls with the number of documents
    holding the term times a share that grows with its occurrences and falls with the document's length.
    It is a whole number, so ranks do not depend on the order of summing; equal scores rank by doc_id.

    Documents that score 0 are left out. Null and empty texts hold no terms: such documents are never
    found and such queries have no rows. Repeated rows of documents are documents of their own, null
    ids rank last among equals, and queries with the same id are one query with all their terms.
    """
    spark = docs.sparkSession
    schema = "item_id long, doc_id long, score long"
    found = spark.createDataFrame([], schema)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    for ids, vocabulary, places in _query_blocks(queries):
        terms = spark.sparkContext.broadcast(vocabulary)
        counted = docs.mapInArrow(lambda b, terms=terms: _counted(b, terms.value), "doc_id long, n long, terms array<int>, times array<int>")
        counted = stored(counted, "search-terms")
        documents, length = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        holders = np.zeros(len(vocabulary), np.int64)
        for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holders[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holders], np.int64)
        sent = spark.sparkContext.broadcast((ids, places, weights))
        hits = counted.where("n > 0").mapInArrow(lambda b, s=sent, d=documents, n=length: _searched(b, s, d, n, best), schema)
        found = found.union(hits)
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that match each item of the benchmark table best: item_id, rank, doc_id, score."""
    return best_documents(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/benchmark.parquet"))
