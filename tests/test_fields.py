"""Projection by wildcard paths on nested rows, and the public catalogue against the stored rows."""

import pyarrow.parquet as pq

from quarry.operators.fields import select_fields
from quarry.plans.catalog import public_catalogue_export

SCHEMA = """
    id long, `a.b` string, name struct<first: string, last: struct<now: string, born: string>>,
    offers array<struct<seller: string, price: int, tags: array<string>>>, attributes map<string, string>, notes array<string>
"""
FULL = (1, "x", ("Ann", ("Lee", "Ray")), [("s1", 5, ["t"]), None, ("s2", None, None)], {"size": "L", "color": "red", "Shade": "dim"}, ["n"])
EMPTY = (2, None, None, [], {}, None)
NONE = (3, None, (None, None), None, None, [])


def chosen(spark, includes, excludes=()):
    found = select_fields(spark.createDataFrame([FULL, EMPTY, NONE], SCHEMA), includes, excludes)
    return found.columns, [r.asDict(recursive=True) for r in found.collect()]


def test_nested_parts(spark):
    columns, rows = chosen(spark, ["id", "offers.*", "attributes.*", "name"], ["*.seller", "attributes.s*", "name.last.born"])
    assert columns == ["id", "name", "offers", "attributes"]
    assert rows[0] == {
        "id": 1, "name": {"first": "Ann", "last": {"now": "Lee"}},
        "offers": [{"price": 5, "tags": ["t"]}, None, {"price": None, "tags": None}], "attributes": {"color": "red", "Shade": "dim"},
    }
    assert rows[1] == {"id": 2, "name": None, "offers": [], "attributes": {}}
    assert rows[2] == {"id": 3, "name": {"first": None, "last": None}, "offers": None, "attributes": None}


def test_patterns(spark):
    assert chosen(spark, ["*"], ["offers"])[0] == ["id", "a.b", "name", "attributes", "notes"]
    assert chosen(spark, ["*.now", "ID", "attr*.c*r", "nam"]) == (
        ["name", "attributes"],
        [{"name": {"last": {"now": "Lee"}}, "attributes": {"color": "red"}}, {"name": None, "attributes": {}}, {"name": {"last": None}, "attributes": None}],
    )
    assert chosen(spark, ["notes", "a.b", "offers.tags"], ["offers.tags"])[0] == ["a.b", "notes"]
    assert chosen(spark, ["attributes.size"])[1][0] == {"attributes": {"size": "L"}}


def test_public_catalogue(spark, sf001):
    found = public_catalogue_export(spark, sf001)
    assert found.schema["offers"].dataType.simpleString() == "array<struct<price:decimal(10,2),in_stock:boolean,ships_from:string>>"
    want = {}
    for r in pq.read_table(f"{sf001}/listings.parquet").to_pylist():
        offers = [{k: o[k] for k in ("price", "in_stock", "ships_from")} for o in r["offers"]]
        attributes = None if r["attributes"] is None else {k: v for k, v in r["attributes"] if not k.startswith("s")}
        want[r["listing_id"]] = {k: r[k] for k in ("listing_id", "title", "category_path")} | {"offers": offers, "attributes": attributes}
    assert {r.listing_id: r.asDict(recursive=True) for r in found.collect()} == want
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "seller" not in plan.split("ReadSchema")[1].splitlines()[0]
