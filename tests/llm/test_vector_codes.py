"""Vector codes against the same rounds in plain Python over all vectors."""

import hashlib
import math

from pyspark.sql import functions as F

from quarry.llm.vector_codes import compressed_embeddings, decoded_vector, trained_codebooks, usable_vector, vector_code


def expected(vectors, parts=8, entries=16, rounds=6):
    """Codebooks, and code and error of each vector, from (id, vector) rows."""
    rows = [[math.floor(4096 * x) for x in v] for _, v in sorted(vectors)]
    width = len(rows[0]) // parts
    cut = [[row[p * width : (p + 1) * width] for p in range(parts)] for row in rows]
    books = [[own[p] for own in cut[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min((distance(part, entry), i) for i, entry in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for own in cut:
                members[nearest(own[p], book)[1]].append(own[p])
            books[p] = [[sum(x) // len(m) for x in zip(*m)] if m else entry for m, entry in zip(members, book)]
    codes = []
    for own in cut:
        found = [nearest(part, book) for part, book in zip(own, books)]
        codes.append(("".join(f"{i:02x}" for _, i in found), sum(d for d, _ in found)))
    return books, codes


def test_whole_table(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    books, codes = expected([(r.vec_id, r.embedding) for r in table])
    labels = {r.vec_id: r.label for r in table}
    want = dict(zip(sorted(labels), codes))
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    rows = compressed_embeddings(spark, sf001).collect()
    assert {r.vec_id: (r.code, r.error) for r in rows} == want and len(rows) == len(table)
    assert {r.codebooks_sha256 for r in rows} == {digest}
    totals = {label: sum(want[i][1] for i, own in labels.items() if own == label) for label in set(labels.values())}
    assert all(r.label_error == totals[labels[r.vec_id]] for r in rows)


def test_odd_rows(spark):
    """Missing and infinite components, ties, repeated vectors, huge numbers, few vectors and none."""
    good = [(i, [float(i % 3), -0.0, i / 7, -i / 7]) for i in range(40)] + [(50 + i, [1.0, 2.0, 3.0, 4.0]) for i in range(300)] + [(400, [3e12, 0.0, -3e12, 1.0])]
    bad = [(1, None), (2, [1.0, None, 1.0, 1.0]), (3, [float("nan")] * 4), (4, [float("inf"), 0.0, 0.0, 0.0])]
    frame = spark.createDataFrame(good + bad, "vec_id long, embedding array<double>").withColumn("code", F.lit(1)).repartition(5)
    usable = frame.where(usable_vector("embedding"))
    assert usable.count() == len(good)
    books, codes = expected(good, parts=2, entries=5)
    found = trained_codebooks(usable, parts=2, entries=5)
    assert found == books
    rows = usable.select("vec_id", vector_code(spark, found)("embedding").alias("c")).orderBy("vec_id").collect()
    assert [(r.c.code, r.c.error) for r in rows] == [(c, e if e < 2**63 else None) for c, e in codes]
    few = trained_codebooks(usable.where("vec_id < 3"), parts=2)
    assert [len(book) for book in few] == [3, 3]
    back = usable.where("vec_id < 3").select("embedding", decoded_vector(spark, few)(vector_code(spark, few)("embedding")["code"]).alias("back"))
    assert all(abs(x - y) <= 1 / 4096 for r in back.collect() for x, y in zip(r.embedding, r.back))
    assert trained_codebooks(usable.limit(0)) == [[] for _ in range(8)]
    short = spark.createDataFrame([(1, [1.0, 1.0, 1.0]), (2, [1.0]), (3, [])], "vec_id long, embedding array<double>")
    assert trained_codebooks(short, parts=2, rounds=1) == [[[4096, 4096], [4096, 0], [0, 0]], [[4096, 0], [0, 0], [0, 0]]]
