"""Relevance from clicks on result views made up for the test."""

import pytest

from quarry.plans.clicks import relevance_from_clicks


def test_clicks_against_ranks(spark):
    """A repeated view, double clicks, a null rank, a null place, a request without a view and a view without a request."""
    click = lambda *ranks: [(r,) for r in ranks]
    views = [
        (1, 10, 1, [7, 8], click(1, 1)), (1, 10, 1, [7, 8], click(1, 1)), (2, 11, 1, [8, None, 7], click(3, None)), (3, 12, 1, [7], click()),
        (4, 99, 1, [7], click(1)), (5, 13, 11, [9], click()), (6, 14, 1, [], click()), (7, 15, 1, [5], click(1)),
    ]
    views = spark.createDataFrame(views, "view_id long, request_id long, first_rank int, shown_ids array<long>, clicks array<struct<rank: int>>")
    requests = [(10, "Red  Lamp"), (11, "red lamp "), (12, "sofa"), (13, "red lamp"), (14, "sofa"), (15, "  "), (16, "sofa")]
    found = relevance_from_clicks(views, spark.createDataFrame(requests, "request_id long, query_text string"))
    first = 3 / 5  # views 1, 4 and 7 of five that showed rank 1
    assert {(r.query, r.listing_id): tuple(r)[2:] for r in found.collect()} == {
        ("red lamp", 7): (2, 2, pytest.approx(first + 1), pytest.approx(2 / (first + 1))),
        ("red lamp", 8): (2, 0, pytest.approx(first), 0.0),
        ("red lamp", 9): (1, 0, 0.0, None),
        ("sofa", 7): (1, 0, pytest.approx(first), 0.0),
    }
