"""Mixing keeps every source near its target, also with one very long document among short ones."""

from pyspark.sql import functions as F

from quarry.llm.mixing import mixed_copies


def test_long_document_among_short_ones(spark):
    texts = [(i, "ab"[i % 2], "word " * (20 + i % 90)) for i in range(2000)]
    texts += [(5000, "a", "w " * 20000), (5001, "b", "w " * 3000), (5002, "c", "w " * 9000), (5003, None, None)]
    docs = spark.createDataFrame(texts, "doc_id long, source string, text string")
    mixed = mixed_copies(docs)
    found = {r.source: r for r in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target")).collect()}
    assert all(abs(found[s].taken / found[s].target - 1) < 0.01 for s in "ab")
    assert mixed.where("taken > 3 * size").count() == 0 and mixed.count() == len(texts)
    assert sorted(map(tuple, mixed.collect()), key=str) == sorted(map(tuple, mixed_copies(docs.repartition(3)).collect()), key=str)
