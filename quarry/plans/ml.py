"""Supervised models on Spark ML: review sentiment, listing price and text language.

Splits are deterministic by id (``id mod 5 == 0`` is the test set, the modulo
taken non-negative), models are ``pyspark.ml`` pipelines trained on the training
rows only, and evaluation metrics are computed from the test predictions with
Spark aggregates.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.text import clean_key, terms
from quarry.operators.aggs import attach_totals
from quarry.session import fresh_dir
from quarry.sources.tables import read_table, text_partitions


def is_test(id_col: str):
    return F.pmod(F.col(id_col), F.lit(5)) == 0


def sentiment_rows(spark: SparkSession, base: str) -> DataFrame:
    r = read_table(spark, base, "reviews").filter((F.col("lang") == "en") & F.col("stars").isNotNull())
    text = F.concat_ws(" ", F.coalesce("title", F.lit("")), F.col("body"))
    # Analyzed once and cached: the optimiser passes over the features many times.
    return r.select("review_id", (F.col("stars") >= 4).cast("int").alias("label"), terms(text).alias("tokens")).cache()


def train_sentiment(train: DataFrame) -> PipelineModel:
    stages = [
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 18),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.1, elasticNetParam=0.0, maxIter=100),
    ]
    return Pipeline(stages=stages).fit(train)


def binary_metrics(pred: DataFrame) -> DataFrame:
    """Confusion matrix, precision, recall, accuracy and ROC AUC from (label, predicted, probability).

    AUC is the rank statistic: the share of (positive, negative) pairs ordered
    correctly, computed from per-score counts and running sums (ties count half).
    """
    by_score = pred.groupBy("probability").agg(F.count_if(F.col("label") == 1).alias("_p"), F.count_if(F.col("label") == 0).alias("_n"))
    # Running sums within narrow score ranges, plus the totals of the lower ranges (1,025 at most).
    by_score = by_score.withColumn("_range", F.floor(F.col("probability") * 1024))
    lower = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = by_score.groupBy("_range").agg(F.sum("_n").alias("_all")).withColumn("_before", F.coalesce(F.sum("_all").over(lower), F.lit(0)))
    within = Window.partitionBy("_range").orderBy("probability").rowsBetween(Window.unboundedPreceding, -1)
    ranked = by_score.join(totals, "_range").withColumn("_neg_below", F.col("_before") + F.coalesce(F.sum("_n").over(within), F.lit(0)))
    auc_num = ranked.agg(F.sum(F.col("_p") * (F.col("_neg_below") + F.col("_n") / 2.0)).alias("_num"))
    c = pred.agg(
        F.count_if((F.col("label") == 1) & (F.col("predicted") == 1)).alias("tp"),
        F.count_if((F.col("label") == 0) & (F.col("predicted") == 1)).alias("fp"),
        F.count_if((F.col("label") == 0) & (F.col("predicted") == 0)).alias("tn"),
        F.count_if((F.col("label") == 1) & (F.col("predicted") == 0)).alias("fn"),
    )
    m = attach_totals(c, auc_num)
    return m.select(
        "tp", "fp", "tn", "fn",
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        (F.col("tp") / (F.col("tp") + F.col("fn"))).alias("recall"),
        ((F.col("tp") + F.col("tn")) / (F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn"))).alias("accuracy"),
        (F.col("_num") / ((F.col("tp") + F.col("fn")) * (F.col("tn") + F.col("fp")))).alias("auc"),
    )


def review_sentiment_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Held-out predictions of a text classifier for four-or-more-star English reviews."""
    rows = sentiment_rows(spark, base)
    model = train_sentiment(rows.filter(~is_test("review_id")))
    pred = model.transform(rows.filter(is_test("review_id")))
    return pred.select(
        "review_id", "label", F.col("prediction").cast("int").alias("predicted"),
        vector_to_array("probability")[1].alias("probability"),
    )


def run_sentiment(spark: SparkSession, base: str, out_dir: str | None = None) -> dict[str, str]:
    """Train, save the fitted model and write the test predictions and metrics."""
    out_dir = out_dir or fresh_dir(spark, "sentiment")
    rows = sentiment_rows(spark, base)
    model = train_sentiment(rows.filter(~is_test("review_id")))
    model.write().save(os.path.join(out_dir, "model"))
    pred = PipelineModel.load(os.path.join(out_dir, "model")).transform(rows.filter(is_test("review_id"))).select(
        "review_id", "label", F.col("prediction").cast("int").alias("predicted"), vector_to_array("probability")[1].alias("probability")
    )
    pred.write.parquet(os.path.join(out_dir, "predictions"))
    binary_metrics(spark.read.parquet(os.path.join(out_dir, "predictions"))).write.parquet(os.path.join(out_dir, "metrics"))
    return {k: os.path.join(out_dir, k) for k in ("model", "predictions", "metrics")}


def price_rows(spark: SparkSession, base: str) -> DataFrame:
    lst = read_table(spark, base, "listings").filter(F.col("price").isNotNull() & (F.col("price") > 0))
    parts = F.split("category_path", "/")
    return lst.select(
        "listing_id",
        F.ln(F.col("price").cast("double")).alias("label"),
        F.col("category_path").alias("cat3"),
        F.concat_ws("/", parts[0], parts[1]).alias("cat2"),
        parts[0].alias("cat1"),
        F.coalesce(clean_key("brand"), F.lit("(none)")).alias("brand_key"),
        "lang",
        F.col("rating").cast("double").alias("rating"),
        F.col("rating").isNull().cast("double").alias("rating_missing"),
        F.log1p("popularity").alias("log_popularity"),
        F.coalesce(terms("title"), F.array().cast("array<string>")).alias("tokens"),
        F.coalesce(F.transform("tags", clean_key), F.array().cast("array<string>")).alias("tag_list"),
    )


def train_price(train: DataFrame) -> PipelineModel:
    cats = ["cat1", "cat2", "cat3", "brand_key", "lang"]
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in cats]
    stages.append(OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats], handleInvalid="keep"))
    stages.append(Imputer(inputCols=["rating"], outputCols=["rating_f"], strategy="mean"))
    stages.append(HashingTF(inputCol="tokens", outputCol="title_tf", numFeatures=1 << 14))
    stages.append(HashingTF(inputCol="tag_list", outputCol="tag_tf", numFeatures=1 << 10))
    stages.append(VectorAssembler(
        inputCols=[f"{c}_v" for c in cats] + ["rating_f", "rating_missing", "log_popularity", "title_tf", "tag_tf"], outputCol="features"
    ))
    stages.append(LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0, maxIter=100))
    return Pipeline(stages=stages).fit(train)


def regression_metrics(pred: DataFrame) -> DataFrame:
    """Mean squared error and R squared against the test mean."""
    mean = pred.agg(F.avg("actual").alias("_m"))
    return attach_totals(pred, mean).agg(
        F.avg(F.pow(F.col("actual") - F.col("predicted"), 2)).alias("mse"),
        (F.lit(1.0) - F.sum(F.pow(F.col("actual") - F.col("predicted"), 2)) / F.sum(F.pow(F.col("actual") - F.col("_m"), 2))).alias("r2"),
    )


def listing_price_regression(spark: SparkSession, base: str) -> DataFrame:
    """Held-out log-price predictions of a regression on catalogue fields."""
    rows = price_rows(spark, base)
    model = train_price(rows.filter(~is_test("listing_id")))
    pred = model.transform(rows.filter(is_test("listing_id")))
    return pred.select("listing_id", F.col("label").alias("actual"), F.col("prediction").alias("predicted"))


def run_price_regression(spark: SparkSession, base: str, out_dir: str | None = None) -> dict[str, str]:
    out_dir = out_dir or fresh_dir(spark, "price")
    pred = listing_price_regression(spark, base)
    pred.write.parquet(os.path.join(out_dir, "predictions"))
    regression_metrics(spark.read.parquet(os.path.join(out_dir, "predictions"))).write.parquet(os.path.join(out_dir, "metrics"))
    return {k: os.path.join(out_dir, k) for k in ("predictions", "metrics")}


EMBEDDING_DIMS = 32


def category_rows(listings: DataFrame) -> DataFrame:
    """Features of a listing's category: its embedding, title, tags and brand. The SKU, which names the category, is left out."""
    complete = F.coalesce((F.size("embedding") == EMBEDDING_DIMS) & F.forall("embedding", lambda x: x.isNotNull()), F.lit(False))
    none = F.array_repeat(F.lit(0.0), EMBEDDING_DIMS)
    words = F.coalesce(terms("title"), F.array().cast("array<string>"))
    tags = F.coalesce(F.array_compact(F.transform("tags", lambda t: F.concat(F.lit("tag:"), clean_key(t)))), F.array().cast("array<string>"))
    return listings.select(
        "listing_id", F.col("category_path").alias("label"),
        array_to_vector(F.when(complete, F.transform("embedding", lambda x: x.cast("double"))).otherwise(none)).alias("place"),
        F.concat(words, tags, F.array(F.concat(F.lit("brand:"), F.coalesce(clean_key("brand"), F.lit(""))))).alias("tokens"),
    )


def train_category(train: DataFrame) -> PipelineModel:
    """A pipeline from category rows to one of all categories seen in training."""
    stages = [
        StringIndexer(inputCol="label", outputCol="category", handleInvalid="keep"),
        StandardScaler(inputCol="place", outputCol="scaled"),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 12, binary=True),
        VectorAssembler(inputCols=["scaled", "tf"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="category", regParam=0.01, standardization=False, maxIter=60),
    ]
    return Pipeline(stages=stages).fit(train)


def category_predictions(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """The category in which the model would file each row, and whether it is filed elsewhere."""
    labels = F.array(*map(F.lit, model.stages[0].labels))
    # The indexer keeps one more class for unknown labels; it is never predicted.
    known = F.slice(vector_to_array("probability"), 1, F.size(labels))
    found = model.transform(rows).withColumn("_known", known).withColumn("confidence", F.array_max("_known"))
    found = found.withColumn("predicted", F.element_at(labels, F.array_position("_known", F.col("confidence")).cast("int")))
    return found.select("listing_id", "label", "predicted", "confidence", (F.col("predicted") != F.col("label")).alias("misfiled"))


def run_category_model(spark: SparkSession, base: str, out_dir: str) -> dict[str, str]:
    """Train on four fifths of the listings, save the model, and write predictions, accuracy and confusion matrix of the others.

    The predictions come from the saved model, loaded again as a later job would.
    """
    rows = category_rows(read_table(spark, base, "listings"))
    paths = {k: os.path.join(out_dir, k) for k in ("model", "predictions", "accuracy", "confusion")}
    train_category(rows.filter(~is_test("listing_id"))).write().save(paths["model"])
    category_predictions(PipelineModel.load(paths["model"]), rows.filter(is_test("listing_id"))).write.parquet(paths["predictions"])
    found = spark.read.parquet(paths["predictions"])
    found.agg(F.avg((~F.col("misfiled")).cast("int")).alias("accuracy"), F.count(F.lit(1)).alias("listings")).write.parquet(paths["accuracy"])
    found.groupBy("label", "predicted").count().write.parquet(paths["confusion"])
    return paths


def listing_category_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Category that a model trained on the other listings gives each held-out listing, to find misfiled ones."""
    return spark.read.parquet(run_category_model(spark, base, fresh_dir(spark, "categories"))["predictions"])


LANGS = ["de", "en", "es", "fr"]
#: Characters of reviews that one task turns into features, about.
REVIEW_CHARACTERS = 1_000_000


def _word_grams(word):
    """Character 1- to 3-grams of a word padded with spaces (so edges are marked)."""
    w = F.concat(F.lit(" "), word, F.lit(" "))
    n = F.length(w)

    def grams(k: int):
        return F.transform(F.sequence(F.lit(1), n - k + 1), lambda i: F.substring(w, i, k))

    return F.concat(grams(1), grams(2), grams(3))


def language_features(df: DataFrame, text_col: str) -> DataFrame:
    """Word terms of the whole text, and character grams of each of its distinct words."""
    return _with_grams(_with_words(df, text_col))


def _with_words(df: DataFrame, text_col: str) -> DataFrame:
    return df.withColumn("words", F.coalesce(terms(F.col(text_col)), F.array().cast("array<string>")))


def _with_grams(df: DataFrame) -> DataFrame:
    return df.withColumn("grams", F.flatten(F.transform(F.array_distinct("words"), _word_grams)))


def train_language(train: DataFrame) -> PipelineModel:
    stages = [
        StringIndexer(inputCol="lang", outputCol="label", stringOrderType="alphabetAsc"),
        HashingTF(inputCol="words", outputCol="w_tf", numFeatures=1 << 16),
        HashingTF(inputCol="grams", outputCol="g_tf", numFeatures=1 << 16),
        VectorAssembler(inputCols=["w_tf", "g_tf"], outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=0.5),
    ]
    return Pipeline(stages=stages).fit(train)


def language_rows(spark: SparkSession, base: str) -> DataFrame:
    """Labelled reviews with their features. Only words are kept between uses: the grams take many times their room."""
    r = read_table(spark, base, "reviews").filter(F.col("lang").isin(*LANGS)).select("review_id", "lang", "body")
    r = _with_words(r.repartition(text_partitions(r, "body", REVIEW_CHARACTERS)), "body").filter(F.size("words") >= 5)
    return _with_grams(r.select("review_id", "lang", "words").cache())


def _predict_language(model: PipelineModel, df: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    lab = F.array(*[F.lit(x) for x in labels])
    p = model.transform(df)
    return p.withColumns({
        "predicted_lang": F.element_at(lab, F.col("prediction").cast("int") + 1),
        "confidence": F.array_max(vector_to_array("probability")),
    })


def language_test_accuracy(spark: SparkSession, base: str) -> float:
    rows = language_rows(spark, base)
    model = train_language(rows.filter(~is_test("review_id")))
    pred = _predict_language(model, rows.filter(is_test("review_id")))
    return float(pred.agg(F.avg((F.col("predicted_lang") == F.col("lang")).cast("double"))).first()[0])


def review_language_identification(spark: SparkSession, base: str) -> DataFrame:
    """Language of listing titles from a model trained on labelled review texts."""
    rows = language_rows(spark, base)
    model = train_language(rows.filter(~is_test("review_id")))
    lst = read_table(spark, base, "listings").select("listing_id", "title", F.col("lang").alias("_listed"))
    lst = language_features(lst, "title").filter(F.size("words") >= 2)
    pred = _predict_language(model, lst)
    return pred.select("listing_id", "predicted_lang", "confidence", (F.col("predicted_lang") != F.col("_listed")).alias("mismatch"))


def run_language_identification(spark: SparkSession, base: str, out_dir: str | None = None) -> dict[str, str]:
    """Train on reviews, save the model, record test accuracy, apply the saved model to titles."""
    out_dir = out_dir or fresh_dir(spark, "language")
    rows = language_rows(spark, base)
    model = train_language(rows.filter(~is_test("review_id")))
    model.write().save(os.path.join(out_dir, "model"))
    saved = PipelineModel.load(os.path.join(out_dir, "model"))
    acc = _predict_language(saved, rows.filter(is_test("review_id"))).agg(
        F.avg((F.col("predicted_lang") == F.col("lang")).cast("double")).alias("accuracy")
    )
    acc.write.parquet(os.path.join(out_dir, "metrics"))
    lst = read_table(spark, base, "listings").select("listing_id", "title", F.col("lang").alias("_listed"))
    lst = language_features(lst, "title").filter(F.size("words") >= 2)
    _predict_language(saved, lst).select(
        "listing_id", "predicted_lang", "confidence", (F.col("predicted_lang") != F.col("_listed")).alias("mismatch")
    ).write.parquet(os.path.join(out_dir, "titles"))
    return {k: os.path.join(out_dir, k) for k in ("model", "metrics", "titles")}
