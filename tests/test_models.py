"""The models reach the scores that make them useful, on rows kept from training."""

from pyspark.sql import functions as F

from quarry.plans import ml


def test_category_model(spark, sf001, tmp_path):
    paths = ml.run_category_model(spark, sf001, str(tmp_path / "run"))
    found = spark.read.parquet(paths["predictions"])
    listings = spark.read.parquet(f"{sf001}/listings.parquet")
    assert found.count() == listings.where("pmod(listing_id, 5) = 0").count()
    assert found.where("not confidence between 0 and 1 or misfiled is null").count() == 0
    trained = {r[0] for r in listings.where("pmod(listing_id, 5) <> 0").select("category_path").distinct().collect()}
    assert {r[0] for r in found.select("predicted").distinct().collect()} <= trained
    assert spark.read.parquet(paths["accuracy"]).first().accuracy >= 0.8
    assert spark.read.parquet(paths["confusion"]).agg(F.sum("count")).first()[0] == found.count()


def test_sentiment_model(spark, sf001):
    scores = ml.binary_metrics(ml.review_sentiment_classifier(spark, sf001)).first()
    assert scores.accuracy >= 0.8 and scores.auc >= 0.85


def test_price_model(spark, sf001):
    assert ml.regression_metrics(ml.listing_price_regression(spark, sf001)).first().r2 >= 0.5


def test_language_model(spark, sf001):
    assert ml.language_test_accuracy(spark, sf001) >= 0.95


def test_language_features_are_not_kept(spark, sf001):
    rows = ml.language_rows(spark, sf001)
    kept = rows._jdf.queryExecution().optimizedPlan().toString().split("InMemoryRelation")[1].split("]")[0]
    assert "words" in kept and "grams" not in kept
    assert rows.filter("size(grams) = 0").count() == 0
