"""Vector code compression: every part of a vector becomes the number of the nearest codebook entry.

Codebooks are learnt by Lloyd's iterations whose members stay where they are. All parts of all vectors
are dealt over the cluster once, by position, entry and salt (a share of an entry's members). In each
round the tasks that own an entry add up its resident members, which gives the new entry; then every
member looks for its nearest entry again, and only members that change entry move. Equal parts are one
member with a count, so that a vector that is repeated all over the table weighs no more than another.

Components are turned into whole numbers first. All sums and distances are exact, so that codes and
codebooks do not depend on how the rows are dealt.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.llm.words import mixed

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: A component x counts as the whole number floor(SCALE * x).
SCALE = 4096
#: Shares of an entry's members, by a hash of their numbers.
SALTS = 16
#: Members that a task should own at most, on average.
MEMBERS = 1_000_000
#: Columns of a member before its numbers: how many parts it stands for, position, entry.
_HEAD = 3

Codebooks = list[list[list[int]]]


def usable_vector(column: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x.cast("double") * SCALE) < float("inf"), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def _numbers(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors' whole numbers, one row each; vectors under ``width`` components end in zeros."""
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    numbers = np.zeros((len(vectors), width))
    numbers[np.arange(width) < sizes[:, None]] = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE)
    return numbers + 0.0  # no negative zeros


def _whole(numbers: np.ndarray, bound: int) -> np.ndarray:
    """Integers for sums up to ``bound``: of 64 bits where these suffice, else Python's own."""
    return numbers.astype(np.int64) if bound < 1 << 63 else np.frompyfunc(int, 1, 1)(numbers)


def _nearest(numbers: np.ndarray, entries: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest entry, the first of equals, and its squared distance."""
    top = max([int(np.abs(numbers).max(initial=0)), *(abs(x) for entry in entries for x in entry)])
    numbers = _whole(numbers, 4 * top**2 * max(1, numbers.shape[1]))
    index, least = np.zeros(len(numbers), np.int64), ((numbers - np.array(entries[0], numbers.dtype)) ** 2).sum(axis=1)
    for i, entry in enumerate(entries[1:], 1):
        distance = ((numbers - np.array(entry, numbers.dtype)) ** 2).sum(axis=1)
        nearer = (distance < least).astype(bool)
        index[nearer], least[nearer] = i, distance[nearer]
    return index, least


def _merged(members: Iterable[np.ndarray]) -> np.ndarray:
    """Members sorted by position, entry and numbers; equal ones are joined."""
    rows = np.concatenate(list(members))
    distinct, which = np.unique(rows[:, 1:], axis=0, return_inverse=True)
    return np.column_stack([np.bincount(which.ravel(), rows[:, 0], len(distinct)), distinct])


def _by_home(members: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Members grouped by the hash of position, entry and salt, which says where they live."""
    numbers = np.ascontiguousarray(members[:, _HEAD:]).view(np.uint64)
    salt = mixed((numbers * (mixed(np.arange(1, numbers.shape[1] + 1, dtype=np.uint64)) | np.uint64(1))).sum(axis=1, dtype=np.uint64)) % np.uint64(SALTS)
    cell = (members[:, 1] * (1 << 16) + members[:, 2]).astype(np.uint64) * np.uint64(SALTS) + salt
    homes, which = np.unique(mixed(cell) >> np.uint64(1), return_inverse=True)
    order = np.argsort(which, kind="stable")
    for home, own in zip(homes, np.split(order, np.cumsum(np.bincount(which, minlength=len(homes)))[:-1]) if len(homes) else ()):
        yield int(home), members[own].tobytes()


def _first_members(batches: Iterator[pa.RecordBatch], codebooks: Codebooks, width: int) -> Iterator[pa.RecordBatch]:
    """The parts of the vectors with their nearest entries, by where they shall live."""
    for batch in batches:
        numbers, rows = _numbers(batch.column(0), width), []
        for position, (part, entries) in enumerate(zip(np.split(numbers, len(codebooks), axis=1), codebooks)):
            rows.append(np.column_stack([np.ones(len(part)), np.full(len(part), position), _nearest(part, entries)[0], part]))
        dealt = list(_by_home(_merged(rows)))
        yield pa.RecordBatch.from_pydict({"home": pa.array([h for h, _ in dealt], pa.int64()), "members": pa.array([m for _, m in dealt], pa.binary())})


def _settled(dealt: RDD, partitions: int, columns: int) -> RDD:
    """Bring dealt members home; each partition becomes one array."""

    def gathered(pairs: Iterable[tuple[int, bytes]]) -> Iterator[np.ndarray]:
        yield _merged([np.zeros((0, columns)), *(np.frombuffer(rows).reshape(-1, columns) for _, rows in pairs)])

    return dealt.partitionBy(partitions, int).mapPartitions(gathered)


def _sums(members: np.ndarray) -> Iterator[tuple[tuple[int, int], list[int]]]:
    """For each entry with members here, their number and the sums of their numbers."""
    cells, starts = np.unique(members[:, 1:_HEAD], axis=0, return_index=True)
    for (position, entry), own in zip(cells, np.split(members, starts[1:])):
        total = int(own[:, 0].sum())
        bound = total * int(np.abs(own[:, _HEAD:]).max(initial=1))
        sums = (_whole(own[:, _HEAD:], bound) * _whole(own[:, :1], bound)).sum(axis=0)
        yield (int(position), int(entry)), [total, *map(int, sums)]


def _moved(members: RDD, codebooks: Codebooks, partitions: int, columns: int) -> RDD:
    """Members with their nearest entries, each where its entry lives; only those that change entry travel."""

    def split(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        entry = rows[:, 2].copy()
        for position, entries in enumerate(codebooks):
            own = rows[:, 1] == position
            if own.any():
                entry[own] = _nearest(rows[own, _HEAD:], entries)[0]
        moves = entry != rows[:, 2]
        return rows[~moves], np.column_stack([rows[:, :2], entry, rows[:, _HEAD:]])[moves]

    arriving = _settled(members.flatMap(lambda rows: _by_home(split(rows)[1])), partitions, columns)
    return members.map(lambda rows: split(rows)[0]).zip(arriving).map(_merged)


def trained_codebooks(
    vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> Codebooks:
    """Codebooks for each of ``parts`` equal parts of the vectors: lists of entries, which are lists of whole numbers.

    They start as the parts of the vectors with the smallest ids (null last, equal ids by vector). Each
    round assigns all parts to their nearest entries and replaces every entry by the floor of its
    members' mean; an entry without members stays. All vectors must be usable, see ``usable_vector``;
    shorter ones count as if zeros followed. With fewer vectors than ``entries``, codebooks are smaller,
    and without any they are empty.
    """
    spark = vectors.sparkSession
    rows, longest = vectors.agg(F.count("*"), F.max(F.size(column))).first()
    if not rows:
        return [[] for _ in range(parts)]
    width = -(-longest // parts) * parts
    smallest = vectors.orderBy(F.col(id_column).asc_nulls_last(), column).limit(entries).select(F.col(column).cast("array<double>")).collect()
    start = _numbers(pa.array([row[0] for row in smallest], pa.list_(pa.float64())), width)
    codebooks = [[[int(x) for x in row] for row in part] for part in np.split(start, parts, axis=1)]
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows * parts / MEMBERS))
    columns = _HEAD + width // parts
    dealt = vectors.select(column).mapInArrow(lambda batches, first=codebooks: _first_members(batches, first, width), "home long, members binary")
    members, before = _settled(dealt.rdd.map(tuple), partitions, columns), None
    for done in range(1, rounds + 1):
        members.persist(StorageLevel.MEMORY_AND_DISK)
        sums = members.flatMap(_sums).reduceByKey(lambda a, b: [x + y for x, y in zip(a, b)]).collectAsMap()
        if before is not None:
            before.unpersist()
        codebooks = [
            [[x // sums[p, e][0] for x in sums[p, e][1:]] if (p, e) in sums else entry for e, entry in enumerate(book)]
            for p, book in enumerate(codebooks)
        ]
        if done < rounds:
            before, members = members, _moved(members, codebooks, partitions, columns)
    members.unpersist()
    return codebooks


def vector_code(spark: SparkSession, codebooks: Codebooks) -> Callable[[Column | str], Column]:
    """The codebooks as a function of a column of usable vectors: a struct of code and error.

    A code has two hex digits for each part, the number of its nearest entry. The error adds up the
    squared distances to these entries; beyond 64 bits it is null.
    """
    sent = spark.sparkContext.broadcast(codebooks)

    @F.arrow_udf("struct<code: string, error: bigint>")
    def code(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        books = sent.value
        width = len(books) * len(books[0][0]) if books[0] else 0
        for vectors in columns:
            found = [_nearest(part, entries) for part, entries in zip(np.split(_numbers(vectors, width), len(books), axis=1), books)]
            digits = np.column_stack([index for index, _ in found]).astype(np.uint8).tobytes().hex()
            errors = [sum(map(int, own)) for own in zip(*(distance for _, distance in found))]
            codes = [digits[i : i + 2 * len(books)] for i in range(0, len(digits), 2 * len(books))]
            yield pa.StructArray.from_arrays(
                [pa.array(codes, pa.string()), pa.array([e if e < 1 << 63 else None for e in errors], pa.int64())], ["code", "error"]
            )

    return code


def decoded_vector(spark: SparkSession, codebooks: Codebooks) -> Callable[[Column | str], Column]:
    """The reverse of ``vector_code``: the vector that a code stands for, as an array of doubles."""
    sent = spark.sparkContext.broadcast(codebooks)

    @F.arrow_udf("array<double>")
    def vector(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for codes in columns:
            chosen = (None if c is None else [entries[i] for i, entries in zip(bytes.fromhex(c), sent.value)] for c in codes.to_pylist())
            yield pa.array([None if own is None else [(x + 0.5) / SCALE for entry in own for x in entry] for own in chosen], pa.list_(pa.float64()))

    return vector


def compressed_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Codes of all usable vectors of the embeddings table: vec_id, code, error, label_error, codebooks_sha256.

    ``label_error`` adds up the errors of all vectors with the same label, null being one of them.
    """
    vectors = spark.read.parquet(f"{base}/embeddings.parquet").where(usable_vector("embedding"))
    codebooks = trained_codebooks(vectors)
    listed = ",".join(str(x) for book in codebooks for entry in book for x in entry)
    coded = vectors.select("vec_id", "label", vector_code(spark, codebooks)("embedding").alias("found"))
    coded = stored(coded.select("vec_id", "label", "found.*"), "vector-codes")
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.try_sum("error").alias("label_error"))
    joined = coded.join(totals, F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(listed.encode()).hexdigest()).alias("codebooks_sha256"))
