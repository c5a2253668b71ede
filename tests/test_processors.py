"""Record-cleaning processors on rows built here (made-up log lines and key/value strings)."""

from pyspark.sql import functions as F

from quarry.operators import processors as p


def test_kv_pairs(spark):
    df = spark.createDataFrame([("goodbye=everybody hello=world",), ("a=1 a=2 junk",)], "foo string")
    rows = [r["m"] for r in df.transform(lambda d: p.kv(d, "foo", target="m")).collect()]
    assert rows[0] == {"goodbye": "everybody", "hello": "world"}
    assert rows[1] == {"a": "2"}
    inc = df.transform(lambda d: p.kv(d, "foo", include_keys=["hello"], target="m")).first()["m"]
    assert inc == {"hello": "world"}


def test_convert_date_bytes_and_errors(spark):
    df = spark.createDataFrame([("12", "2026-03-05", "2kb"), ("x", "05/03/2026", "1.5 MB"), (None, "nope", "z")], "n string, d string, b string")
    out = (
        df.transform(lambda d: p.convert(d, "n", "integer"))
        .transform(lambda d: p.date(d, "d", ["yyyy-MM-dd", "dd/MM/yyyy"]))
        .transform(lambda d: p.bytes_(d, "b"))
    )
    rows = out.orderBy(F.col("b").asc_nulls_last()).collect()
    assert [r["b"] for r in rows] == [2048, 1572864, None]
    errors = [r[p.ERROR] for r in out.collect()]
    assert errors.count(None) == 1 and any("convert n" in e for e in errors if e)


def test_csv_and_strings(spark):
    df = spark.createDataFrame([("x,,z", "  Hi  ")], "c string, s string")
    out = df.transform(lambda d: p.csv(d, "c", ["a", "b", "c2"])).transform(lambda d: p.trim(d, "s")).transform(lambda d: p.lowercase(d, "s"))
    r = out.first()
    assert (r["a"], r["b"], r["c2"]) == ("x", None, "z")
    assert r["s"] == "hi"
