"""The corpus pipeline on a small folder of tables made up for the test, with odd rows and more columns."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    words = lambda seed, n: " ".join(f"w{(seed * 7919 + i * i * 31 + i) % 5003}" for i in range(n))
    clean = [(i, words(i, 40 + i % 60), "ab"[i % 2]) for i in range(300)]
    insults = [(1000 + i, f"{words(i + 500, 30)} vile scum vile scum you vile scum", "a") for i in range(120)]
    copies = [(2000 + i, clean[i][1] + " more", "b") for i in range(10)]
    leaks = [(3000 + i, f"{words(i + 900, 50)} {words(7777, 20)} {words(i + 950, 50)}", "a") for i in range(5)]
    odd = [(4000, None, None), (4001, "", "a"), (4002, "long " * 20000, "b"), (4003, clean[0][1], "a")]
    docs = spark.createDataFrame(clean + insults + copies + leaks + odd, "doc_id long, text string, source string")
    docs = docs.withColumns({"lang": F.lit("en"), "n_chars": F.length("text"), "_text": F.lit("own"), "size": F.lit(None).cast("int")})
    base = str(tmp_path / "tables")
    docs.repartition(3).write.parquet(f"{base}/documents.parquet")
    labels = [(i, 0) for i, *_ in clean] + [(i, 1) for i, *_ in insults] + [(None, 1), (4001, None)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([(1, words(7777, 20)), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")

    kept, ids = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, base).persist()
        assert kept.columns == docs.columns, name
        ids[name] = {r.doc_id for r in kept.select("doc_id").collect()}
    harmless = {i for i, *_ in clean + copies + leaks + odd}
    assert len(ids["toxicity"] & harmless) >= 0.98 * len(harmless) and len(ids["toxicity"] - harmless) <= 6
    assert not ids["near duplicates"] & ({4003} | {i for i, *_ in copies})
    assert not ids["decontamination"] & {i for i, *_ in leaks} and ids["decontamination"] >= ids["near duplicates"] - {i for i, *_ in leaks}
    assert ids["mixing"] <= ids["decontamination"]
    written = corpus_pipeline.run(spark, base)
    assert {r.doc_id for r in written.collect()} == ids["mixing"] and written.count() == kept.count()
