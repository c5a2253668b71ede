"""Near duplicates, repeated strings and benchmark items against direct computation on small texts."""

import collections
import hashlib
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa

from quarry.llm.decontaminate import contained_items, without_contaminated
from quarry.llm.ngram_join import choose_bands, near_duplicate_classes, without_near_duplicates
from quarry.llm.repeated_text import _cut_out, without_repeats

SCHEMA = "doc_id long, text string, n long"


def _words(text):
    return re.findall(r"(?:[a-z0-9]|[^\x00-\x7f])+", text.lower())


def _ngrams(text, n=5):
    words = _words(text or "")
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def _text(source, size):
    return " ".join(source.choice("abcdefgh") + source.choice("äxyz") + str(source.randrange(40)) for _ in range(size))


def test_bands_reach_the_recall():
    bands, rows = choose_bands(0.8, 0.999, 128)
    assert bands * rows <= 128 and 1 - (1 - 0.8**rows) ** bands >= 0.999


def test_links_and_classes_equal_all_pairs(spark):
    source = random.Random(1)
    base, other = _text(source, 200).split(), _text(source, 60)
    docs = [(i, " ".join(base[:i] + ["changed"] + base[i + 1 :]), 0) for i in range(0, 40, 4)]
    docs += [(100, other, 0), (101, other.upper(), 0), (101, other.upper(), 0), (102, "one two", 0), (103, "One, two!", 0), (104, "", 0), (105, None, 0), (None, other, 0)]
    found = near_duplicate_classes(spark.createDataFrame(docs, SCHEMA)).collect()
    assert len(found) == len(docs)
    sets = [_ngrams(t) for _, t, _ in docs]
    links = collections.Counter()
    for i, a in enumerate(sets):
        links[docs[i][0]] = max(links[docs[i][0]], sum(bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets) if j != i))
    assert {r.doc_id: r.n_links for r in found} == dict(links)
    assert {r.class_id for r in found if r.doc_id in (0, 36)} == {0} and {r.class_id for r in found if r.doc_id in (100, 101, None)} == {100}
    kept = sorted(without_near_duplicates(spark.createDataFrame(docs, SCHEMA)).toPandas()["doc_id"].tolist())
    assert kept == [0, 100, 102, 104, 105]
    assert near_duplicate_classes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_strings_equal_brute_force(spark):
    source = random.Random(2)
    text = lambda n: "".join(source.choice("abcdé ") for _ in range(n))
    a, b = text(900), text(500)
    texts = [a, a, text(50) + a[100:600] + text(70) + b, b[:399] + text(9), b[20:430] + "x" + b[20:430], "word " * 300, "xyz" + "word " * 150, None, "", a[:450] + text(3) + a[452:]]
    docs = [(i, t, 0) for i, t in enumerate(texts)]
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(d[p : p + 400] for d in data for p in range(len(d) - 399))
    expected = {}
    for i, d in enumerate(data):
        removed = np.zeros(len(d) + 1, bool)
        for p in range(len(d) - 399):
            if seen[d[p : p + 400]] > 1:
                removed[p : p + 400] = True
        expected[i] = (len(d), int(removed.sum()), bytes(c for c, r in zip(d, removed) if not r))
    found = without_repeats(spark.createDataFrame(docs, SCHEMA)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in found} == expected
    assert hashlib.sha256(expected[1][2]).hexdigest() == hashlib.sha256(b"").hexdigest()


def test_a_batch_is_cut_up_text_by_text():
    anchor = {"block": 1, "one": 0, "two": 0, "piece": 0, "at": 500, "before": 300, "after": 300}
    rows = [{"text_key": i, "text": "ab" * 1000, "anchors": [anchor] * 20} for i in range(2000)]
    batch = pa.RecordBatch.from_pylist(rows)
    del rows
    tracemalloc.start()
    cut = sum(found.num_rows for found in _cut_out(iter([batch]), 400))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert cut == 40_000 and peak < 2_000_000  # the texts alone take 4 MB


def test_items_inside_long_documents(spark):
    source = random.Random(3)
    item, long = _text(source, 30), _text(source, 5000)
    part = " ".join(item.split()[:27])  # 23 of 26 n-grams
    docs = [(1, long + " " + item + " " + long, 0), (2, long, 0), (3, part, 0), (4, " ".join(item.split()[:15]), 0), (5, None, 0), (6, "", 0), (None, item, 0)]
    items = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    frame = spark.createDataFrame(docs, SCHEMA)
    found = {(r.doc_id, r.item_id, r.n_shared) for r in contained_items(frame, items).collect()}
    assert found == {(1, 7, 26), (3, 7, 23), (None, 7, 26)}
    assert sorted(r.doc_id for r in without_contaminated(frame, items).collect()) == [2, 4, 5, 6]
    assert contained_items(frame, items.limit(0)).count() == 0
