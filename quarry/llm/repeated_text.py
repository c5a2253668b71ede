"""Remove long strings that occur more than once in the corpus, by sorting suffixes.

Only some suffixes have to be sorted: those at anchors, places chosen by the text around them so that
every string of the given length holds one, and equal strings hold theirs at the same place. Anchors
whose short block of text occurs once are dropped. Those whose whole surroundings occur twice are
repeated throughout. What is left lies near the ends of repeated passages: these suffixes are
range-partitioned by their leading bytes with splitters that Spark samples, and each partition sorts
them by multikey quicksort and compares neighbours, forwards and backwards. A block of text with very
many different surroundings is compared in pairs of pieces, so no task holds all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.llm.words import mixed, powers, text_bytes

LENGTH = 400
#: Suffixes with the same leading block that one task compares with as many others.
PIECE = 20_000


def _sliding(values: np.ndarray, width: int, pick: np.ufunc, fill: int) -> np.ndarray:
    """Least or greatest value of every window of the given width."""
    size = len(values)
    blocks = np.concatenate([values, np.full(-size % width, fill, np.uint64)]).reshape(-1, width)
    ahead = pick.accumulate(blocks, axis=1).ravel()
    behind = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(behind[: size - width + 1], ahead[width - 1 : size])


def _anchors(data: np.ndarray, table: np.ndarray, up: np.ndarray, down: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Position, bytes before and after, block hash and surroundings hash of the anchors of one text."""
    block, size = length // 4, len(data)
    reach = length - block
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(table[data] * up[:size], out=sums[1:])
    hashes = mixed((sums[block:] - sums[:-block]) * down[: size - block + 1])
    least = _sliding(hashes, reach + 1, np.minimum, 2**64 - 1)
    edge = np.zeros(reach, np.uint64)
    at = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), reach + 1, np.maximum, 0) == hashes)
    before, after = np.minimum(at, reach), np.minimum(size - block - at, reach)
    around = (sums[at + block + after] - sums[at - before]) * down[at - before]
    return at, before, after, hashes[at], mixed(around + (before * 2 * length + after + 1).astype(np.uint64) * up[1])


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs of bytes that the spans cover."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    first = np.concatenate([[True], starts[1:] > ends[:-1]])
    return starts[first], ends[np.concatenate([first[1:], [True]])]


def _find_anchors(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Anchors of all texts. Surroundings that one text repeats give a single anchor, and rows without hashes for the spans."""
    table = mixed(np.arange(1, 257, dtype=np.uint64))
    for batch in batches:
        keys = batch.column("text_key").to_numpy()
        for start in range(0, batch.num_rows, 256):
            data, offsets = text_bytes(batch.column("text").slice(start, 256))
            up, down = powers(int(np.diff(offsets).max(initial=0)) + 2)
            columns = [[] for _ in range(7)]
            for i in np.flatnonzero(np.diff(offsets) >= length):
                at, before, after, block, around = _anchors(data[offsets[i] : offsets[i + 1]], table, up, down, length)
                _, first, which, times = np.unique(around, return_index=True, return_inverse=True, return_counts=True)
                again = times[which] > 1
                low, high = _merged((at - before)[again], (at + length // 4 + after)[again])
                known, spans = np.ones(len(first), bool), np.zeros(len(low), bool)
                rows = (at[first], before[first], after[first], block[first], around[first], known)
                more = (low, spans * 0, high - low, spans.astype(np.uint64), spans.astype(np.uint64), spans)
                for column, a, b in zip(columns, rows, more):
                    column += [a, b]
                columns[6].append(np.full(len(first) + len(low), keys[start + i]))
            if columns[6]:
                at, before, after, block, around, known, text = map(np.concatenate, columns)
                yield pa.RecordBatch.from_pydict(
                    {
                        "text_key": text,
                        "at": at.astype(np.int32),
                        "before": before.astype(np.int32),
                        "after": after.astype(np.int32),
                        "block": pa.array(block.view(np.int64), mask=~known),
                        "around": pa.array(around.view(np.int64), mask=~known),
                    }
                )


def _cut_out(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The text before and from each anchor, for rows of a text and its anchors."""
    for batch in batches:
        for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):  # a whole batch takes much memory
            data, block = row["text"].encode(), length // 4
            picked = row["anchors"]
            yield pa.RecordBatch.from_pydict(
                {
                    **{k: pa.array([a[k] for a in picked], pa.int64()) for k in ("block", "one", "two", "piece")},
                    "text_key": pa.array([row["text_key"]] * len(picked), pa.int64()),
                    "at": pa.array([a["at"] for a in picked], pa.int32()),
                    "back": pa.array([data[a["at"] - a["before"] : a["at"]][::-1] for a in picked], pa.binary()),
                    "suffix": pa.array([data[a["at"] : a["at"] + block + a["after"]] for a in picked], pa.binary()),
                }
            )


def _padded(texts: pa.Array, sizes: np.ndarray, width: int) -> np.ndarray:
    """The bytes of each text in a row of its own, filled with zeros."""
    texts = texts.cast(pa.large_binary())
    rows = np.zeros((len(texts), width + -width % 8), np.uint8)
    first, last = np.frombuffer(texts.buffers()[1], np.int64)[[texts.offset, texts.offset + len(texts)]]
    if last > first:
        rows[np.arange(rows.shape[1]) < sizes[:, None]] = np.frombuffer(texts.buffers()[2], np.uint8)[first:last]
    return rows


def _sorted_prefixes(group: np.ndarray, padded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the texts within their groups, and how many bytes each shares with the one before it (-1: another group).

    Multikey quicksort with characters of eight bytes: rows that are still equal go on to the next character.
    """
    characters = padded.view(">u8")
    order = np.argsort(group, kind="stable")
    same = np.concatenate([[False], group[order][1:] == group[order][:-1]])  # as the row before
    for column in range(characters.shape[1]):
        tied = np.flatnonzero(same | np.append(same[1:], False))
        if not len(tied):
            break
        part = np.cumsum(~same[tied])
        values = characters[order[tied], column].astype(np.uint64)
        again = np.lexsort((values, part))
        order[tied] = order[tied][again]
        values = values[again]
        same[tied] &= np.concatenate([[False], values[1:] == values[:-1]])
    shared = np.full(len(order), -1)
    for at in range(1, len(order), 4096):
        rows = padded[order[at - 1 : at + 4096]]
        differ = rows[1:] != rows[:-1]
        shared[at : at + 4096] = np.where(differ.any(axis=1), differ.argmax(axis=1), padded.shape[1])
    shared[np.concatenate([[True], group[order][1:] != group[order][:-1]])] = -1
    return order, shared


def _repeated(rows: pa.Table, length: int) -> pa.Table:
    """Spans around the anchors that also occur around another anchor with the same block."""
    place = np.stack([rows.column(c).to_numpy() for c in ("block", "one", "two", "text_key", "at")])
    _, single = np.unique(place, axis=1, return_index=True)  # rows that the input repeats
    rows, place = rows.take(pa.array(single)), place[:, single]
    _, group = np.unique(place[:3], axis=1, return_inverse=True)
    piece, crossed = rows.column("piece").to_numpy(), place[1] != place[2]
    back, suffix = rows.column("back").combine_chunks(), rows.column("suffix").combine_chunks()
    reach, count = length - length // 4, len(group)
    before, after = (pc.binary_length(c).to_numpy().astype(np.int64) for c in (back, suffix))
    ahead_order, ahead_shared = _sorted_prefixes(group, _padded(suffix, after, length))
    back_order, back_shared = _sorted_prefixes(group, _padded(back, before, reach))
    found, ahead, behind = np.zeros((reach + 1, count), bool), np.empty(count, np.int64), np.empty(count, np.int64)
    for offset in range(reach + 1):  # the string begins so many bytes before the anchor
        fits = np.flatnonzero((before >= offset) & (after >= length - offset))
        if len(fits) < 2:
            continue
        ahead[ahead_order] = np.cumsum(ahead_shared < length - offset)
        behind[back_order] = np.cumsum(back_shared < offset)
        key = ahead[fits] * (count + 1) + behind[fits]
        _, which, times = np.unique(key, return_inverse=True, return_counts=True)
        found[offset, fits] = times[which] > 1
    runs = np.diff(np.pad(found, ((1, 1), (0, 0))).astype(np.int8), axis=0)
    anchor, first = np.nonzero(runs.T == 1)
    _, last = np.nonzero(runs.T == -1)
    at = place[4][anchor]
    return pa.table({"text_key": place[3][anchor], "low": (at - last + 1).astype(np.int32), "high": (at - first + length).astype(np.int32)})


def _compare(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Compare the suffixes of one sorted partition, some whole groups at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= PIECE:
            rows = pa.Table.from_batches(held)
            keys = np.stack([rows.column(c).to_numpy() for c in ("block", "one", "two")])
            cut = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0))
            if len(cut):
                yield from _repeated(rows.slice(0, int(cut[-1]) + 1), length).to_batches()
                rows = rows.slice(int(cut[-1]) + 1)
            held = rows.to_batches()
    if sum(b.num_rows for b in held):
        yield from _repeated(pa.Table.from_batches(held), length).to_batches()


def _without_spans(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """What is left of each text."""
    for batch in batches:
        out = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
        for text, spans, copies in zip(*(batch.column(c) for c in ("text", "spans", "copies"))):
            data = (text.as_py() or "").encode()
            found = [(0, len(data))] if copies.as_py() > 1 and len(data) >= length else [(s["low"], s["high"]) for s in spans.as_py() or ()]
            low, high = _merged(*np.array(found, np.int64).reshape(-1, 2).T)
            edges = [0, *(int(x) for pair in zip(low, high) for x in pair), len(data)]
            out["n_bytes"].append(len(data))
            out["n_removed"].append(int((high - low).sum()))
            out["n_spans"].append(len(low))
            out["kept"].append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **out})


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Byte spans (text_key, low, high) of the texts that are covered by strings found elsewhere too.

    Different texts are compared; text_key is the 64-bit hash of a text. Spans may overlap.
    """
    columns = "text_key long, at int, before int, after int, block long, around long"
    texts = docs.select("text", F.xxhash64("text").alias("text_key")).where(F.octet_length("text") >= length)
    anchors = stored(texts.mapInArrow(lambda batches: _find_anchors(batches, length), columns), "anchors")
    place = F.xxhash64("text_key", "at")
    twice = anchors.where("block is not null").groupBy("block").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a <> b")
    # joined from a table, not in the aggregate's own partitions, so that Spark can split the rows of a very common block
    shared = stored(anchors.join(stored(twice.select("block"), "repeated-blocks"), "block"), "shared-anchors")

    first = F.struct("text_key", "at", "before", "after")
    contexts = stored(shared.groupBy("block", "around").agg(F.min(first).alias("first"), F.max(first).alias("last")), "surroundings")
    low, high = (F.col("at") - F.col("before")).alias("low"), (F.col("at") + length // 4 + F.col("after")).alias("high")
    whole = shared.join(contexts.where("first <> last").select("block", "around"), ["block", "around"]).select("text_key", low, high)
    own = anchors.where("block is null").select("text_key", F.col("at").alias("low"), (F.col("at") + F.col("after")).alias("high"))

    pieces = contexts.groupBy("block").agg(F.count("*").alias("n")).where("n > 1").select("block", F.ceil(F.col("n") / PIECE).alias("pieces"))
    open_ = contexts.join(stored(pieces, "pieces"), "block").withColumn("piece", F.pmod(F.xxhash64("around"), "pieces"))
    open_ = open_.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)))
    anchor = F.struct("block", F.least("piece", "other").alias("one"), F.greatest("piece", "other").alias("two"), "piece", "first.at", "first.before", "first.after")
    wanted = open_.groupBy(F.col("first.text_key").alias("text_key")).agg(F.collect_list(anchor).alias("anchors"))
    least = docs.groupBy(F.xxhash64("text").alias("text_key")).agg(F.min("doc_id").alias("_id"))
    wanted = wanted.join(least, "text_key")  # one document speaks for all with its text
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    holders = keyed.join(wanted, "text_key").where(F.col("doc_id").eqNullSafe(F.col("_id"))).select("text_key", "text", "anchors")
    columns = "block long, one long, two long, piece long, text_key long, at int, back binary, suffix binary"
    suffixes = holders.mapInArrow(lambda batches: _cut_out(batches, length), columns)
    suffixes = stored(suffixes, "suffixes").withColumn("lead", F.substring("suffix", 1, length // 4))
    ranged = suffixes.repartitionByRange("lead", "one", "two").sortWithinPartitions("block", "one", "two").drop("lead")
    edges = ranged.mapInArrow(lambda batches: _compare(batches, length), "text_key long, low int, high int")
    return whole.union(own).union(edges).where(F.col("high") - F.col("low") >= length)


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every document (doc_id, text) without the bytes that a repeated string of ``length`` bytes covers.

    A string is repeated if it starts at another place too, in the same document or another one; all
    its places are removed, judged on the texts as they came. Returns one row per input row: doc_id,
    n_bytes, n_removed, n_spans (maximal removed runs) and kept (the remaining bytes, which may end
    amid a character). Null texts are empty; shorter texts are kept whole.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    spans = repeated_spans(docs, length).distinct().groupBy("text_key").agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    copies = docs.groupBy(F.xxhash64("text").alias("text_key")).agg(F.count("*").alias("copies"))
    found = copies.join(spans, "text_key", "left")
    joined = docs.withColumn("text_key", F.xxhash64("text")).join(found, "text_key").select("doc_id", "text", "spans", "copies")
    return joined.mapInArrow(lambda batches: _without_spans(batches, length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document is repeated text, with the SHA-256 of what is left."""
    kept = without_repeats(spark.read.parquet(f"{base}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
