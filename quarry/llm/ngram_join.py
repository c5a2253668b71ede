"""Similarity self-join of documents on the Jaccard similarity of their word n-gram sets.

MinHash values are cut into bands; documents that share a band are candidates, and every candidate
group is verified on the full n-gram sets. Texts with equal n-gram sets are joined as one class with
a count, so thousands of copies cost one row. A large group of different texts is verified in pairs
of blocks of bounded size, each task returning link counts and a spanning set of links instead of
pairs, so output stays linear in the number of documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.storage import stored
from quarry.llm.words import NGRAM, distinct_per_text, mixed, ngram_hashes

THRESHOLD = 0.8
RECALL = 0.999
#: Most MinHash values per document; more allow longer bands, which let fewer unlike pairs through.
HASHES = 128
#: Most texts of a group on either side of one verification task.
BLOCK_TEXTS = 1024
#: Most cells of the incidence matrix that verification holds at once.
_CELLS = 1 << 22


def choose_bands(threshold: float = THRESHOLD, recall: float = RECALL, hashes: int = HASHES) -> tuple[int, int]:
    """(bands, rows): the longest bands that find a pair at the threshold with at least the recall."""
    for rows in range(hashes, 1, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))
        if bands * rows <= hashes:
            return bands, rows
    return hashes, 1


def _band_hashes(grams: np.ndarray, offsets: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A row of band hashes for each text that has n-grams."""
    filled = np.flatnonzero(np.diff(offsets))
    starts, out = offsets[:-1][filled], np.zeros((len(filled), bands), np.uint64)
    keys = mixed(np.arange(1, bands * rows + 1, dtype=np.uint64))
    work = np.empty_like(grams)
    for i, key in enumerate(keys if len(filled) else ()):
        np.bitwise_xor(grams, key, out=work)
        work *= key | np.uint64(1)
        out[:, i // rows] = mixed(out[:, i // rows] + np.minimum.reduceat(work, starts))
    return out


def _signatures(batches: Iterator[pa.RecordBatch], n: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    """Key of the n-gram set and band hashes of each document."""
    for batch in batches:
        grams, offsets = distinct_per_text(*ngram_hashes(batch.column("text"), n, whole_short=True))
        filled = np.diff(offsets) > 0
        sums = np.zeros((2, len(grams) + 1), np.uint64)
        np.cumsum(grams, out=sums[0, 1:])
        np.cumsum(mixed(grams), out=sums[1, 1:])
        keys = np.ascontiguousarray((sums[:, offsets[1:]] - sums[:, offsets[:-1]]).T)
        hashes = _band_hashes(grams, offsets, bands, rows).view(np.int64)
        spots = np.concatenate([[0], np.cumsum(filled)]).astype(np.int32) * bands
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": batch.column("doc_id"),
                "text_key": batch.column("text_key"),
                "set_key": pa.array([k.tobytes() if f else None for k, f in zip(keys, filled)], pa.binary()),
                "bands": pa.ListArray.from_arrays(pa.array(spots), pa.array(hashes.ravel())),
            }
        )


def _similar(texts: pa.Array, n: int, threshold: float) -> np.ndarray:
    """Which texts have n-gram sets of at least the threshold's Jaccard similarity (a symmetric matrix).

    N-grams found in the same texts count as one weighted column: near copies share most of theirs,
    so the incidence matrix has few columns however long the texts are.
    """
    grams, offsets = distinct_per_text(*ngram_hashes(texts, n, whole_short=True))
    sizes, count = np.diff(offsets), len(texts)
    owner = np.repeat(np.arange(count), sizes)
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    holders = np.diff(np.append(first, len(grams)))
    marks = np.add.reduceat(mixed(np.arange(1, count + 1, dtype=np.uint64))[owner], first)
    _, example, weight = np.unique(marks, return_index=True, return_counts=True)
    shared = holders[example] > 1
    example, weight = example[shared], weight[shared]
    common = np.zeros((count, count), np.float64)
    step = max(1, _CELLS // count)
    for at in range(0, len(example), step):
        part = example[at : at + step]
        column = np.repeat(np.arange(len(part)), holders[part])
        within = np.arange(len(column)) - np.repeat(np.cumsum(holders[part]) - holders[part], holders[part])
        matrix = np.zeros((count, len(part)), np.float32)
        matrix[owner[first[part][column] + within], column] = 1
        common += (matrix * weight[at : at + step].astype(np.float32)) @ matrix.T
    similar = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-9
    np.fill_diagonal(similar, False)
    return similar


def _verify(group: pa.Table, n: int, threshold: float) -> pa.Table:
    """Link counts of the texts of one task, and for each text the least text that it is connected to.

    A task compares block ``one`` with block ``two``; pairs within a block belong to the task in
    which both are the same.
    """
    keys = group.column("set_key").to_pylist()
    spots = sorted({k: i for i, k in enumerate(keys)}.values())  # rows that the input repeats
    group = group.take(pa.array(spots))
    keys = [keys[i] for i in spots]
    copies, block = group.column("copies").to_numpy(), group.column("block").to_numpy()
    similar = _similar(group.column("text"), n, threshold)
    if group.column("one")[0] != group.column("two")[0]:
        similar &= block[:, None] != block[None, :]
    rank = np.empty(len(keys), np.int64)
    order = sorted(range(len(keys)), key=keys.__getitem__)
    rank[order] = np.arange(len(keys))
    while True:  # the least rank spreads along the links
        least = np.minimum(rank, np.where(similar, rank[None, :], len(keys)).min(axis=1))
        if (least == rank).all():
            break
        rank = least
    return pa.table(
        {
            "set_key": pa.array(keys, pa.binary()),
            "least": pa.array([keys[order[r]] for r in rank], pa.binary()),
            "links": pa.array((similar * copies[None, :]).sum(axis=1), pa.int64()),
            "text_links": pa.array(similar.sum(axis=1), pa.int64()),
        }
    )


def near_duplicate_classes(
    docs: DataFrame, threshold: float = THRESHOLD, n: int = NGRAM, recall: float = RECALL, hashes: int = HASHES
) -> DataFrame:
    """Near-duplicate class and number of links of every document (doc_id, text).

    Two documents are linked if the Jaccard similarity of their sets of word n-grams reaches the
    threshold; a class is a set of documents connected by links, named by its least doc_id.
    Returns one row per input row: doc_id, text_key (64-bit hash of the text), class_id, class_key
    (names the class also where ids are null or repeat), is_first (the one document of the class to
    keep; true for all its repeated rows), n_copies (documents with the same n-grams, itself
    included), n_links (documents linked, copies included), n_text_links (links to other n-gram sets).

    Texts of fewer than n words compare as one n-gram of all their words. Null, empty and wordless
    texts link to nothing and stay single. Null doc_ids are kept and order after all others.
    """
    bands, rows = choose_bands(threshold, recall, hashes)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    schema = "doc_id long, text_key long, set_key binary, bands array<long>"
    signed = stored(docs.mapInArrow(partial(_signatures, n=n, bands=bands, rows=rows), schema), "signatures")

    ids = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    sets = signed.where("set_key is not null").groupBy("set_key").agg(F.min(ids).alias("first"), F.count("*").alias("copies"), F.min("bands").alias("bands"))
    sets = stored(sets, "ngram-sets")
    spots = sets.select("set_key", F.posexplode("bands").alias("band", "hash"))
    met = spots.groupBy("band", "hash").agg(F.min("set_key").alias("b"), F.count("*").alias("n")).where("n > 1")
    groups = connected_components(spots.join(met, ["band", "hash"]).select(F.col("set_key").alias("a"), "b"))

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("blocks"))
    members = groups.join(sizes, "component").join(sets.drop("bands"), groups.node == sets.set_key)
    members = members.withColumn("block", F.pmod(F.xxhash64("set_key"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tasks = members.select("*", other.alias("other")).select(
        "component", "set_key", "copies", "block", F.col("first.doc_id").alias("doc_id"), F.col("first.text_key").alias("text_key"),
        F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"),
    )
    same = tasks.doc_id.eqNullSafe(docs.doc_id) & (tasks.text_key == docs.text_key)
    tasks = docs.join(tasks, same).select("component", "one", "two", "block", "set_key", "copies", "text")

    def verify(group: pa.Table) -> pa.Table:
        return _verify(group, n, threshold)

    schema = "set_key binary, least binary, links long, text_links long"
    verified = tasks.groupBy("component", "one", "two").applyInArrow(verify, schema)
    verified = stored(verified, "links")
    classes = connected_components(verified.select(F.col("set_key").alias("a"), F.col("least").alias("b")))

    counts = verified.groupBy("set_key").agg(F.sum("links").alias("links"), F.sum("text_links").alias("text_links"))
    named = sets.drop("bands").join(counts, "set_key", "left").join(classes.withColumnRenamed("node", "set_key"), "set_key", "left")
    named = named.withColumn("class_key", F.coalesce("component", "set_key"))
    firsts = named.groupBy("class_key").agg(F.min("first").alias("class_first"))
    named = named.join(firsts, "class_key").select("set_key", "class_key", "class_first", "copies", "links", "text_links")
    first = F.col("class_first")
    return signed.drop("bands").join(named, "set_key", "left").select(
        "doc_id", "text_key",
        F.when(first.isNull(), F.col("doc_id")).otherwise(first["doc_id"]).alias("class_id"),
        F.hex("class_key").alias("class_key"),
        (first.isNull() | (first["doc_id"].eqNullSafe(F.col("doc_id")) & (first["text_key"] == F.col("text_key")))).alias("is_first"),
        F.coalesce("copies", F.lit(1)).alias("n_copies"),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("text_links", F.lit(0)).alias("n_text_links"),
    )


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The documents with one of each near-duplicate class left, the one of least doc_id.

    All columns are kept. Repeated rows (same doc_id and text) leave one; documents without words all stay.
    """
    kept = near_duplicate_classes(docs, **options).where("is_first").groupBy("doc_id", "text_key").agg(F.first("class_key").alias("class_key"))
    kept = kept.select(F.col("doc_id").alias("_kept_id"), F.col("text_key").alias("_kept_text"), F.col("class_key").alias("_class"))
    packed = docs.select(F.struct("*").alias("document"), F.col("doc_id").cast("long").alias("_id"), F.xxhash64("text").alias("_text"))
    joined = packed.join(kept, F.col("_id").eqNullSafe(F.col("_kept_id")) & (F.col("_text") == F.col("_kept_text")))
    one = joined.where("_class is not null").dropDuplicates(["_kept_id", "_kept_text"])
    return one.union(joined.where("_class is null")).select("document.*")


def document_ngram_links(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate class and link counts of every document of the documents table."""
    return near_duplicate_classes(spark.read.parquet(f"{base}/documents.parquet"))
