"""Token files, mixing, toxicity and vector search on small made-up rows."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.mixing import mixed_copies, mixed_documents
from quarry.llm.neighbours import nearest_neighbours
from quarry.llm.token_files import TokenFile, token_file_documents, write_token_files
from quarry.llm.toxicity import toxicity_model, toxicity_score


def test_token_files_round_trip(spark, tmp_path):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["a<|endoftext|>b it's 'tis  x\n\n y \n z　　w\xa0 q\xa0  r ²³ 5² m² é. É'll \t\tq  ", None, "", "日本語 テキスト。 ok😀 😀x", "long word " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    path = str(tmp_path / "files")
    write_token_files(docs, path, tokenizer, end_id=2, frame_bytes=64)
    direct, start = Tokenizer.from_file(tokenizer), 0
    ids = [np.array([*direct.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for t in texts]
    for row, own in zip(token_file_documents(spark, path).orderBy("start").collect(), ids):
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(own), zlib.crc32(own.tobytes()))
        start += len(own)

    found = {}
    for name in sorted(os.listdir(path)):
        data = (tmp_path / "files" / name).read_bytes()
        if name.startswith("part-") and data:
            file = TokenFile(lambda at, size, data=data: data[at : at + size], len(data))
            found |= {int(d["doc_id"]): next(file.read([i])).tolist() for i, d in enumerate(file.documents)}
            damaged = data[:12] + bytes([data[12] ^ 255]) + data[13:]
            with pytest.raises(Exception):
                list(TokenFile(lambda at, size, data=damaged: data[at : at + size], len(data)).read([0]))
    assert found == {i: own.tolist() for i, own in enumerate(ids)}


def test_mix_meets_targets_and_reruns_agree(spark):
    rows = [(i, "w " * (1 + i % 9), f"s{i % 4}", i) for i in range(800)] + [(1, "w w", "s1", 0)] * 2 + [(None, None, None, 0), (900, "", "s0", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    mixed = mixed_copies(docs).toPandas()
    assert len(mixed) == len(rows) and (mixed.taken <= 3 * mixed["size"]).all()
    by = mixed.groupby("source").agg(own=("size", "sum"), size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (by.own == by["size"]).all() and abs(by.target.sum() - by["size"].sum()) < 1e-6
    assert np.allclose(by.target / by.target["s0"], [1, 2, 3, 1]) and ((by.taken - by.target).abs() < 9).all()
    again = mixed_copies(docs.repartition(3)).toPandas()
    order = ["doc_id", "source", "text_key", "copy_row"]
    assert again.sort_values(order).copies.tolist() == mixed.sort_values(order).copies.tolist()
    assert mixed_documents(docs).count() == mixed.copies.sum() and mixed_documents(docs).columns == docs.columns


def test_toxicity_on_held_out_texts(spark):
    random = np.random.default_rng(5)
    plain, marked = [f"word{i}" for i in range(60)], ["vilething", "nastyfool", "badperson"]  # made-up insults
    text = lambda toxic: " ".join(random.choice(plain + marked * 4 * toxic, 40))
    docs = spark.createDataFrame([(i, text(i % 5 == 0)) for i in range(600)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int")
    score = toxicity_score(spark, toxicity_model(docs, labels))
    held = docs.where("doc_id >= 400").select("doc_id", score("text").alias("score")).collect()
    assert np.mean([(r.score >= 0.7) == (r.doc_id % 5 == 0) for r in held]) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("x" * 99999,)], "text string").select(score("text").alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in odd)
    assert toxicity_model(docs, labels.limit(0))


def test_toxicity_of_rare_terms(spark):
    """Each made-up insult is in about seven of the labelled texts."""
    random = np.random.default_rng(8)
    plain, marked = [f"word{i}" for i in range(400)], [f"{a}{b}" for a in ("vile", "nasty", "bad", "mean", "rude") for b in ("thing", "fool")]
    text = lambda toxic: " ".join([*random.choice(plain, 60), *random.choice(marked, 2 * toxic, replace=False)])
    docs = spark.createDataFrame([(i, text(i % 8 == 0)) for i in range(560)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(280)], "doc_id long, toxic int")
    score = toxicity_score(spark, toxicity_model(docs, labels))
    held = docs.where("doc_id >= 280").select("doc_id", score("text").alias("score")).collect()
    found = [r.doc_id % 8 == 0 for r in held if r.score >= 0.7]
    assert sum(found) >= 28 and len(found) - sum(found) <= 5  # of 35 toxic and 245 clean ones


def test_nearest_neighbours(spark):
    random = np.random.default_rng(6)
    vectors = random.normal(size=(700, 16)).astype(np.float32)
    vectors[600:] = vectors[40]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [None] * 16), (1080, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_neighbours(frame, F.col("vec_id") % 20 == 0).toPandas()
    exact, hits = vectors.astype(float) @ vectors.astype(float).T, 0
    assert set(found.query_id) == set(range(0, 700, 20)) and (found.groupby("query_id").size() == 20).all()
    for query, own in found.groupby("query_id"):
        scores = np.round(exact[query], 9)
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(700), -scores))[:20]) & set(own.vec_id))
        assert np.allclose(own.score, exact[query][own.vec_id])
    assert hits / len(found) >= 0.9


def test_nearest_neighbours_beside_very_long_vectors(spark):
    random = np.random.default_rng(9)
    vectors = (random.normal(size=(40, 16))[np.arange(2000) % 40] + 0.3 * random.normal(size=(2000, 16))).astype(np.float32)
    vectors[[7, 501, 1203]] *= np.float32([[300], [1000], [5000]])
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = nearest_neighbours(frame, F.col("vec_id") % 20 == 0).toPandas()
    exact, hits = vectors.astype(float) @ vectors.astype(float).T, 0
    np.fill_diagonal(exact, -np.inf)
    for query, own in found.groupby("query_id"):
        hits += len(set(np.argsort(-exact[query])[:20]) & set(own.vec_id))
    assert len(found) == 2000 and hits / len(found) >= 0.9
