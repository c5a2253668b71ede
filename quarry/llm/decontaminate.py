"""Benchmark decontamination: find short test items inside long documents.

Containment (the share of an item's word n-grams that a document holds) is searched with MinHash
samples of the items. Items are partitioned by the size of their n-gram set; each partition keeps so
many of an item's least hashes that a document which holds the required share of the n-grams must
hold one of them. So no contained item is missed, however much longer the document is. Every
candidate is then verified on the full n-gram set.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.llm.words import NGRAM, distinct_per_text, mixed, ngram_hashes

THRESHOLD = 0.8
#: N-grams of test items that are searched for at once; larger benchmarks take more passes.
BLOCK_NGRAMS = 2_000_000
_FILTER_BITS = 22


def _item_sets(batches: Iterator[pa.RecordBatch], n: int, threshold: float) -> Iterator[pa.RecordBatch]:
    """The n-gram set of each item, with its MinHash sample in front."""
    for batch in batches:
        grams, offsets = distinct_per_text(*ngram_hashes(batch.column("text"), n))
        sizes, sets = np.diff(offsets), []
        for start, size in zip(offsets, sizes):
            own = grams[start : start + size]
            sets.append(own[np.argsort(mixed(own))].view(np.int64))
        largest = 2 ** np.ceil(np.log2(np.maximum(sizes, 1) + 1)) - 1  # of the item's size partition
        sample = np.minimum(sizes, np.floor((1 - threshold) * largest + 1e-9) + 1).astype(np.int64)
        yield pa.RecordBatch.from_pydict(
            {"item_id": batch.column("item_id"), "sample": pa.array(sample), "ngrams": pa.array(sets, pa.list_(pa.int64()))}
        )


def _item_blocks(items: DataFrame, n: int, threshold: float) -> Iterator[tuple]:
    """Blocks of items as arrays: ids, offsets of their n-gram sets, the sets, sampled hashes and their owners."""
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text")
    sets = items.mapInArrow(lambda batches: _item_sets(batches, n, threshold), "item_id long, sample long, ngrams array<long>")
    sets = stored(sets.where("sample > 0"), "test-items")
    blocks = math.ceil((sets.agg(F.sum(F.size("ngrams"))).first()[0] or 0) / BLOCK_NGRAMS)
    for block in range(blocks):
        rows = sets.where(F.pmod(F.xxhash64("item_id", "ngrams"), F.lit(blocks)) == block).collect()
        if not rows:
            continue
        offsets = np.cumsum([0, *(len(r.ngrams) for r in rows)])
        sampled = np.concatenate([r.ngrams[: r.sample] for r in rows]).astype(np.int64).view(np.uint64)
        owners = np.repeat(np.arange(len(rows)), [r.sample for r in rows])
        order = np.argsort(sampled, kind="stable")
        yield [r.item_id for r in rows], offsets, np.concatenate([r.ngrams for r in rows]).astype(np.int64).view(np.uint64), sampled[order], owners[order]


def _matches(texts: pa.Array, block: tuple, present: np.ndarray, n: int, threshold: float) -> Iterator[tuple[int, int, int, int]]:
    """(text, item, shared n-grams, n-grams of the item) for each item of the block that a text contains."""
    _, item_offsets, item_grams, sampled, owners = block
    grams, offsets = ngram_hashes(texts, n)
    hits = np.flatnonzero(present[grams >> np.uint64(64 - _FILTER_BITS)])
    first, last = np.searchsorted(sampled, grams[hits], "left"), np.searchsorted(sampled, grams[hits], "right")
    hits, first, times = hits[last > first], first[last > first], (last - first)[last > first]
    which = np.repeat(first, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    text = np.repeat(np.searchsorted(offsets, hits, "right") - 1, times)
    pairs = np.unique(np.stack([text, owners[which]]), axis=1).T if len(hits) else ()
    at, own = -1, None
    for text, item in pairs:
        if text != at:
            at, own = text, np.unique(grams[offsets[text] : offsets[text + 1]])
        wanted = item_grams[item_offsets[item] : item_offsets[item + 1]]
        spots = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
        shared = int((own[spots] == wanted).sum())
        if shared >= threshold * len(wanted) - 1e-9:
            yield int(text), int(item), shared, len(wanted)


def _searches(spark: SparkSession, items: DataFrame, n: int, threshold: float) -> Iterator[tuple[list, Callable]]:
    """For each block of items, their ids and the search of a batch of texts for them."""
    for block in _item_blocks(items, n, threshold):
        sent = spark.sparkContext.broadcast(block)

        def search(texts: pa.Array, sent=sent) -> list[tuple[int, int, int, int]]:
            present = np.zeros(1 << _FILTER_BITS, bool)
            present[sent.value[3] >> np.uint64(64 - _FILTER_BITS)] = True
            return list(_matches(texts, sent.value, present, n, threshold))

        yield block[0], search


def contained_items(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD, n: int = NGRAM) -> DataFrame:
    """Every pair of a document (doc_id, text) and a test item (item_id, text) that it contains.

    Returns doc_id, item_id, n_shared, n_item (distinct word n-grams shared and of the item) and
    containment (their ratio, at least the threshold). A row of either table that is repeated gives
    repeated pairs. Null texts and texts under n words have no n-grams and match nothing; null ids
    are reported as null.
    """
    schema = "doc_id long, item_id long, n_shared long, n_item long"
    found = docs.sparkSession.createDataFrame([], schema)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    for ids, search in _searches(docs.sparkSession, items, n, threshold):

        def pairs(batches: Iterator[pa.RecordBatch], ids=ids, search=search) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = search(batch.column("text"))
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column("doc_id").take(pa.array([r[0] for r in rows], pa.int64())),
                        "item_id": pa.array([ids[r[1]] for r in rows], pa.int64()),
                        "n_shared": pa.array([r[2] for r in rows], pa.int64()),
                        "n_item": pa.array([r[3] for r in rows], pa.int64()),
                    }
                )

        found = found.union(docs.mapInArrow(pairs, schema))
    return found.withColumn("containment", F.col("n_shared") / F.col("n_item"))


def without_contaminated(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD, n: int = NGRAM) -> DataFrame:
    """The documents that contain no test item, with all their columns; null and short texts stay."""
    for _, search in _searches(docs.sparkSession, items, n, threshold):

        def clean(batches: Iterator[pa.RecordBatch], search=search) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[r[0] for r in search(batch.column("text"))]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document that contains an item of the benchmark table, with the item."""
    return contained_items(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/benchmark.parquet"))
