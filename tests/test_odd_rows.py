"""Rows at the edges of what the tables may hold, with results worked out by hand."""

from quarry.plans import catalog, geo, querylog, reviews, vectors


def table(spark, base, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{base}/{name}.parquet")


def test_reply_cycles_have_no_root(spark, tmp_path):
    replies = [(1, 7, None), (2, 7, 1), (3, 7, 2), (4, 8, 3), (5, 7, 6), (6, 7, 5), (8, 7, 5)]
    table(spark, tmp_path, "reviews", replies, "review_id long, listing_id long, reply_to long")
    got = {r.review_id: (r.root_id, r.depth, r.listing_matches) for r in reviews.review_thread_depth(spark, str(tmp_path)).collect()}
    nothing = (None, None, None)
    assert got == {1: (1, 1, True), 2: (1, 2, True), 3: (1, 3, True), 4: (1, 4, False), 5: nothing, 6: nothing, 8: nothing}


def test_listing_on_the_date_line_finds_its_zone(spark, tmp_path):
    table(spark, tmp_path, "listings", [(1, (10.0, 180.0)), (2, (10.0, -180.0)), (3, (10.0, 170.0))], "listing_id long, location struct<lat double, lon double>")
    zone = [(5, "across", "delivery", "envelope", [[179.0, 20.0], [-179.0, 0.0]], None)]
    table(spark, tmp_path, "geo_zones", zone, "zone_id long, name string, zone_type string, kind string, coords array<array<double>>, radius_m double")
    assert {r.listing_id: r.zone_ids for r in geo.enrich_listing_zones(spark, str(tmp_path)).collect()} == {1: [5], 2: [5], 3: []}


def test_all_zero_embeddings_are_scored(spark, tmp_path):
    rows = [(i, [float(i)] + [0.0] * 31) for i in range(8)] + [(100, [50.0] + [0.0] * 31), (101, None)]
    table(spark, tmp_path, "listings", rows, "listing_id long, embedding array<float>")
    got = {r.listing_id: r for r in vectors.listing_embedding_outliers(spark, str(tmp_path)).collect()}
    assert set(got) == {*range(8), 100}
    assert abs(got[0].knn_distance - 3.0) < 1e-6 and abs(got[100].knn_distance - 45.0) < 1e-6
    assert [i for i, r in got.items() if r.is_outlier] == [100]


def test_brand_report_orders_by_the_unrounded_average(spark, tmp_path):
    rows = [("a", "en", p, 4.0) for p in ("1.00", "1.00", "1.01")] + [("b", "en", "2.00", None)] * 3 + [("c", "en", None, 1.0)] * 3
    table(spark, tmp_path, "text", rows, "brand string, lang string, price string, rating float")
    spark.read.parquet(f"{tmp_path}/text.parquet").selectExpr("brand", "lang", "cast(price as decimal(10,2)) price", "rating").write.parquet(f"{tmp_path}/listings.parquet")
    got = {r.brand: (r.position, r.avg_price) for r in catalog.brand_sql_report(spark, str(tmp_path), 3).collect()}
    assert got == {"c": (1, None), "b": (2, 2.0), "a": (3, 3.01 / 3)}


def test_click_through_counts_views_not_clicks(spark, tmp_path):
    rows = [
        (1, 1, [10, None], [(1,), (1,), (None,), (9,)]), (1, 1, [10, None], [(1,), (1,), (None,), (9,)]),
        (2, 1, [10], []), (3, 2, [11], None), (4, 1, [], [(1,)]), (5, 1, None, None),
    ]
    table(spark, tmp_path, "result_views", rows, "view_id long, first_rank int, shown_ids array<long>, clicks array<struct<rank int>>")
    got = {r["rank"]: (r["views"], r["clicked_views"], r["ctr"]) for r in querylog.click_through_by_rank(spark, str(tmp_path)).collect()}
    assert got == {1: (2, 1, 0.5), 2: (2, 0, 0.0)}
