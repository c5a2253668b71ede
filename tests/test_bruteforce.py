"""Pruned or approximate candidate searches checked against brute force on the small tables."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from quarry.operators import neighbours
from quarry.plans import catalog, geo, vectors
from quarry.sources.tables import read_table


def test_near_duplicates_match_all_pairs(spark, sf001):
    sets = catalog.shingle_sets(read_table(spark, sf001, "listings"))
    rows = {r["listing_id"]: set(r["shingles"]) for r in sets.collect()}
    truth = {}
    for a, b in itertools.combinations(sorted(rows), 2):
        inter = len(rows[a] & rows[b])
        j = inter / len(rows[a] | rows[b])
        if j >= 0.8:
            truth[(a, b)] = j
    got = {(r["listing_a"], r["listing_b"]): r["jaccard"] for r in catalog.near_duplicate_pairs(sets).collect()}
    assert set(got) <= set(truth)
    assert len(got) >= 0.95 * len(truth)
    for k, v in got.items():
        assert abs(v - truth[k]) < 1e-12


def test_knn_distances_are_exact(spark, sf001, monkeypatch):
    monkeypatch.setattr(neighbours, "CHUNK", 64)
    vec = vectors.usable_vectors(spark, sf001)
    rows = vec.collect()
    ids = np.array([r["listing_id"] for r in rows])
    m = np.array([r["v"] for r in rows])
    d = np.sqrt(((m[:, None, :] - m[None, :, :]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    truth = dict(zip(ids.tolist(), np.sort(d, axis=1)[:, :5].mean(axis=1)))
    got = {r["listing_id"]: r["knn_distance"] for r in vectors.knn_distances(vec, 5).collect()}
    assert set(got) == set(truth)
    assert max(abs(got[k] - truth[k]) for k in truth) < 1e-9


def test_vector_search_matches_brute_force(spark, sf001):
    vec = vectors.usable_vectors(spark, sf001)
    rows = vec.orderBy("listing_id").collect()
    ids = np.array([r["listing_id"] for r in rows])
    m = np.array([r["v"] for r in rows])
    q = [(int(ids[i]), list(m[i])) for i in range(3)]
    got = vectors.knn_search(vec, q, 10).orderBy("query_id", "rank").collect()
    for qi, qv in q:
        qv = np.array(qv)
        sims = m @ qv / (np.linalg.norm(m, axis=1) * np.linalg.norm(qv))
        order = [int(ids[i]) for i in np.lexsort((ids, -np.round(sims, 6))) if ids[i] != qi][:10]
        assert [r["listing_id"] for r in got if r["query_id"] == qi] == order


def test_zone_enrichment_matches_cross_join(spark, sf001):
    lst = geo.located_listings(spark, sf001).select("listing_id", "lat", "lon")
    zones = read_table(spark, sf001, "geo_zones")
    brute = lst.crossJoin(zones).filter(geo.zone_contains(F.col("lat"), F.col("lon")))
    truth = {}
    for r in brute.select("listing_id", "zone_id").collect():
        truth.setdefault(r[0], set()).add(r[1])
    got = {r["listing_id"]: set(r["zone_ids"]) for r in geo.enrich_listing_zones(spark, sf001).collect() if r["zone_count"] > 0}
    assert got == truth
