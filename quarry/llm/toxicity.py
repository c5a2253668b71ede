"""Toxicity scores from a factorization machine over hashed terms.

The terms of a text are its words and the beginnings of its longer words, hashed into a table.
Each has a weight and a short vector; the product of two vectors is the weight of the pair, so that
combinations (an insult together with whom it addresses) count beyond what each term says alone.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import prefix_hashes

REJECTED = 0.7
#: The model is fitted on at most this many labelled documents, those with the least hashed ids.
TRAINING_ROWS = 10_000
SLOT_BITS = 20
FACTORS = 4
#: Bytes of a word's beginning that are terms of their own.
PREFIXES = (4, 6)
#: How many times the weight of all clean documents that of all toxic ones is.
TOXIC_WEIGHT = 2.0
#: The most that evidence can raise a term's value, and the standard deviations from which on it levels off.
_STRONGEST, _CLEAR = 3.0, 9.0
_EPOCHS, _BATCH, _RATE, _SHRINK, _CAUTION = 12, 64, 0.1, 5e-4, 1e-3
#: Texts whose terms are counted at once.
_TEXTS = 256


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct table slots of each text's terms, their values, and the offsets of each text.

    A value grows with the term's share of the text and levels off, so that neither a few chance
    hits in a long text nor one word repeated all over a short one decide the score.
    """
    hashes, offsets = prefix_hashes(texts, PREFIXES)
    sizes = np.diff(offsets)
    keys = np.repeat(np.arange(len(texts)) << SLOT_BITS, sizes)
    keys |= (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    keys, times = np.unique(keys, return_counts=True)
    text = keys >> SLOT_BITS
    share = 50.0 * times / (sizes[text] / (1 + len(PREFIXES)) + 30.0)
    return keys & ((1 << SLOT_BITS) - 1), share / (1 + share), np.searchsorted(text, np.arange(len(texts) + 1))


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of each text's rows."""
    out = np.zeros((len(offsets) - 1, *values.shape[1:]), np.float64)
    filled = np.diff(offsets) > 0
    if filled.any():
        out[filled] = np.add.reduceat(values, offsets[:-1][filled], axis=0, dtype=np.float64)
    return out


def _logits(bias: float, table: np.ndarray, slots: np.ndarray, values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The machine's output for each text, and the sums of its terms' vectors."""
    rows = table[slots] * values[:, None]
    rows[:, 1] *= values
    sums = _sums(rows, offsets)  # weight, squared length, vector
    return bias + sums[:, 0] + 0.5 * ((sums[:, 2:] ** 2).sum(axis=1) - sums[:, 1]), sums[:, 2:]


def _evidence(slots: np.ndarray, offsets: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Factor of each slot's values, from how far its toxic documents are off the number expected by chance.

    One more document in the variance restrains rare terms: a single find says little, and some that
    agree say much. No term is left out for being rare.
    """
    found = np.bincount(slots, minlength=1 << SLOT_BITS)
    marked = np.bincount(slots, np.repeat(toxic, np.diff(offsets)), 1 << SLOT_BITS)
    usual = toxic.mean() if len(toxic) else 0.0
    off = np.abs(marked - found * usual) / np.sqrt(found * usual * (1 - usual) + 1)
    return _STRONGEST * off / np.sqrt(off**2 + _CLEAR**2)


def _fit(slots: np.ndarray, values: np.ndarray, offsets: np.ndarray, toxic: np.ndarray) -> tuple[float, np.ndarray]:
    """Bias and table (weight, squared vector length, vector) by stochastic gradients with adaptive steps.

    The labels' total weights have a fixed ratio, however rare one of them is.
    """
    random = np.random.default_rng(7)
    known = np.bincount(slots, minlength=1 << SLOT_BITS) > 0
    evidence = _evidence(slots, offsets, toxic)
    values = values * evidence[slots]
    table = np.zeros((1 << SLOT_BITS, 2 + FACTORS))
    table[known, 2:] = random.normal(0, 0.02, (int(known.sum()), FACTORS))
    table[:, 1] = (table[:, 2:] ** 2).sum(axis=1)
    weight = np.where(toxic > 0, TOXIC_WEIGHT * len(toxic) / max(1, 2 * toxic.sum()), len(toxic) / max(1, 2 * (1 - toxic).sum()))
    bias, seen = 0.0, np.full((1 << SLOT_BITS, 1 + FACTORS), _CAUTION)
    for _ in range(_EPOCHS if 0 < toxic.sum() < len(toxic) else 0):
        order = random.permutation(len(toxic))
        for at in range(0, len(order), _BATCH):
            rows = order[at : at + _BATCH]
            sizes = offsets[rows + 1] - offsets[rows]
            own = np.concatenate([[0], np.cumsum(sizes)])
            spots = np.arange(own[-1]) + np.repeat(offsets[rows] - own[:-1], sizes)
            term, value, text = slots[spots], values[spots], np.repeat(np.arange(len(rows)), sizes)
            logits, vectors = _logits(bias, table, term, value, own)
            error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - toxic[rows]) * weight[rows] / len(rows)
            bias -= _RATE * float(error.sum())
            step = error[text] * value
            changes = [step, *(step[:, None] * (vectors[text] - table[term, 2:] * value[:, None])).T]
            distinct, place = np.unique(term, return_inverse=True)
            now = table[distinct][:, [0, *range(2, 2 + FACTORS)]]
            gradient = np.stack([np.bincount(place, c, len(distinct)) for c in changes], axis=1) + _SHRINK * now
            seen[distinct] += gradient**2
            now -= _RATE * gradient / np.sqrt(seen[distinct])
            table[distinct, 0], table[distinct, 1], table[distinct, 2:] = now[:, 0], (now[:, 1:] ** 2).sum(axis=1), now[:, 1:]
    return bias, table * np.stack([evidence, evidence**2, *[evidence] * FACTORS], axis=1)


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit the machine on all rows of one task."""
    slots, values, sizes, labels = [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0, np.int64)], [np.zeros(0)]
    for batch in batches:
        for at in range(0, batch.num_rows, _TEXTS):
            part = batch.slice(at, _TEXTS)
            slot, value, offsets = _terms(part.column("text"))
            slots.append(slot)
            values.append(value)
            sizes.append(np.diff(offsets))
            labels.append(part.column("toxic").to_numpy(zero_copy_only=False).astype(float))
    offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int64)
    bias, table = _fit(np.concatenate(slots), np.concatenate(values), offsets, np.concatenate(labels))
    file = io.BytesIO()
    np.savez_compressed(file, bias=bias, table=table.astype(np.float32))
    yield pa.RecordBatch.from_pydict({"model": pa.array([file.getvalue()], pa.binary())})


def toxicity_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> bytes:
    """Fit the machine on texts (doc_id, text) with labels (doc_id, toxic 0 or 1).

    At most ``rows`` labelled documents are used, in one task. They are chosen by their ids, so that
    no other texts are shuffled. Null labels and ids are ignored, and a document with several labels
    is toxic if one says so. Without labels of both kinds, every text scores about one half.
    """
    labels = labels.where("toxic is not null").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    least = F.xxhash64("doc_id", F.lit("toxicity"))
    ids = labels.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(least).limit(rows)
    chosen = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").orderBy(least, "text").limit(rows).select("text", "toxic")
    trained = chosen.repartition(1).mapInArrow(_train, "model binary").first()
    return trained["model"] if trained else next(_train(iter(()))).column("model")[0].as_py()


def toxicity_score(spark: SparkSession, model: bytes) -> Callable[[Column | str], Column]:
    """The model as a function of a text column: a score from 0 to 1 (null and empty texts have one too)."""
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        loaded = np.load(io.BytesIO(sent.value))
        bias, table = float(loaded["bias"]), loaded["table"]
        for column in texts:
            logits = []
            for at in range(0, len(column), _TEXTS):
                logits.append(_logits(bias, table, *_terms(column[at : at + _TEXTS]))[0])
            yield pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(logits), -30, 30))) if logits else [], pa.float64())

    return score


def _held_out() -> Column:
    """Whether a document is kept from training: a third of the ids, by their CRC-32."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def without_toxic(docs: DataFrame, labels: DataFrame, rejected: float = REJECTED) -> DataFrame:
    """The documents that score below ``rejected``, with all their columns."""
    score = toxicity_score(docs.sparkSession, toxicity_model(docs.where(~_held_out()), labels))
    return docs.where(score("text") < rejected)


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document: doc_id, held_out, score, predicted (1 from a score of 0.7)."""
    docs, labels = spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/labels.parquet")
    score = toxicity_score(spark, toxicity_model(docs.where(~_held_out()), labels))
    scored = docs.select("doc_id", _held_out().alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= REJECTED).cast("int"))
