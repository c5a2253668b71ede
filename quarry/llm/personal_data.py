"""Find personal data in documents: exact formats, and more spans chosen by boosted trees.

Generous patterns propose spans that may overlap, such as telephone numbers without a country code or
addresses with "(at)". Gradient-boosted trees judge them by their format and the words around them.
They learn from the proposals that the exact formats decide: the accepted ones are examples for the
kind, those that fail its checks or are of another kind are counter-examples. Accepted addresses are
examples in a spelled-out form as well, since the exact formats never show one. The threshold is set on
examples kept from training, so that the chosen share of the accepted ones is right.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import stored

_LOCAL = r"A-Za-z0-9._%+-"
#: Exact formats. The first look-behind keeps the search linear: an address begins where its characters begin.
EXACT = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]+){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Generous formats of the same kinds.
PROPOSED = {
    "email": r"[A-Za-z0-9_%+-][A-Za-z0-9._%+-]{0,63}\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]{1,63}(?:(?:\.|\x20?\(dot\)\x20?|\x20?\[dot\]\x20?)[A-Za-z0-9-]{1,63}){1,8}",
    "ip": r"(?<![0-9.])[0-9]{1,4}(?:\.[0-9]{1,4}){3}(?![0-9.])",
    "card": r"(?<![0-9])[0-9](?:[\x20.-]?[0-9]){12,22}(?![0-9])",
    "phone": r"(?<![0-9])[+(]?[0-9](?:[\x20()./-]{0,2}[0-9]){6,16}(?![0-9])",
}
#: A text without a match of these holds neither.
_HINT = {"email": r"@|[(\[]at[)\]]", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][0-9\x20.-]{12}", "phone": r"[0-9][\x20()./0-9-]{5}"}
KINDS = list(EXACT)
PRECISION = 0.95
_AROUND = 24
_FEATURES = ["kind_at", "size", "digits", "digit_share", "marks", "plus", "brackets", "groups", "longest_group", "before_digit", "after_digit", "word_before", "own_line"]


def _spans(text: Column | str, pattern: str) -> Column:
    """Start, end (exclusive) and text of all matches of a pattern, in code points."""
    text = F.col(text) if isinstance(text, str) else text
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("spans"))

    def placed(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["match"])
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(F.struct(begin.alias("start"), end.alias("end"), pair["match"].alias("value")))).alias("spans"))

    pairs = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    return F.aggregate(pairs, start, placed)["spans"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    """Whether a match passes the checks of its kind."""
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: (F.length(F.ltrim(part, F.lit("0"))) <= 3) & (F.coalesce(part.try_cast("int"), F.lit(999)) <= 255))
    if kind == "card":
        return F.length(_digits(value)).between(14, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _all_spans(text: str, patterns: dict[str, str], checked: bool) -> Column:
    """Spans of all kinds of a text; texts without a hint of a kind are not searched for it."""
    lists = []
    for i, kind in enumerate(KINDS):
        spans = _spans(text, patterns[kind])
        if checked:
            spans = F.filter(spans, lambda s: _valid(kind, s["value"]))
        named = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(i).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["value"].alias("value")))
        lists.append(F.when(F.col(text).rlike(_HINT[kind]), named).otherwise(F.array().cast("array<struct<start:int,order:int,end:int,kind:string,value:string>>")))
    return F.array_sort(F.concat(*lists))


def _described(spans: DataFrame) -> DataFrame:
    """Format and context features of proposed spans (order, value, before, after)."""
    value, digits = F.col("value"), F.length(_digits(F.col("value")))
    size = F.length(value)
    groups = F.filter(F.split(value, "[^0-9A-Za-z]+"), lambda g: g != "")
    described = {
        "kind_at": F.col("order"), "size": size, "digits": digits, "digit_share": digits / size,
        "marks": F.length(F.regexp_replace(value, r"[0-9A-Za-z]", "")), "plus": value.startswith("+"), "brackets": value.rlike(r"[()\[\]]"),
        "groups": F.size(groups), "longest_group": F.array_max(F.transform(groups, F.length)),
        "before_digit": F.col("before").rlike(r"[0-9][^A-Za-z]{0,2}$"), "after_digit": F.col("after").rlike(r"^[^A-Za-z]{0,2}[0-9]"),
        "word_before": F.lower("before").rlike(r"(mail|contact|phone|tel|call|fax|mobile|card|visa|iban|account|host|server|ip|addr)\W*(\w+\W+)?$"),
        "own_line": F.col("before").rlike(r"(^|\n)\s*$"),
    }
    return spans.select("*", *[F.coalesce(c.cast("double"), F.lit(0.0)).alias(k) for k, c in described.items()])


def _judged(proposals: DataFrame, precision: float) -> DataFrame:
    """The proposals (order, value, before, after, exact) that the trees accept and the exact formats do not hold."""
    described = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(_described(proposals))
    spelled = F.regexp_replace(F.regexp_replace("value", "@", " (at) "), r"\.", " (dot) ")
    spelled = _described(proposals.where("exact and kind = 'email'").withColumn("value", spelled))
    taught = described.where("exact or checked").union(VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(spelled))
    known = taught.select("features", F.col("exact").cast("double").alias("label"), F.xxhash64("value", "before").alias("key"))
    known = stored(known, "known-spans")
    counts = {r["label"]: r["count"] for r in known.where("key % 4 <> 0").groupBy("label").count().collect()}
    if len(counts) < 2:
        return proposals.where("false")
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=7).fit(known.where("key % 4 <> 0"))
    score = vector_to_array("probability")[1]
    # accepted is what scores above all kept-back examples from which on too few are right
    above = Window.orderBy(F.col("score").desc()).rangeBetween(Window.unboundedPreceding, 0)
    kept = model.transform(known.where("key % 4 = 0")).select(score.alias("score"), "label")
    right = kept.groupBy((F.ceil(F.col("score") * 1000) / 1000).alias("score")).agg(F.sum("label").alias("good"), F.count("*").alias("all"))
    right = right.select("score", (F.sum("good").over(above) / F.sum("all").over(above)).alias("right"))
    wrong = right.where(F.col("right") < precision).agg(F.coalesce(F.max("score"), F.lit(0.0))).first()[0]
    return model.transform(described.where("not exact and not checked")).where(score >= max(0.5, wrong))


def personal_data(docs: DataFrame, precision: float = PRECISION) -> DataFrame:
    """Spans of personal data in every document (doc_id, text).

    Returns one row per input row: doc_id, exact (spans of the exact formats) and spans (these and
    the ones that the trees add; they may overlap), each an array of (start, order, end, kind, value) by
    start. Positions count code points. Null and empty texts have none. The trees learn from all
    proposals that the exact formats decide.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    found = docs.select("doc_id", F.xxhash64("text").alias("text_key"), _all_spans("text", EXACT, True).alias("exact"), _all_spans("text", PROPOSED, False).alias("proposed"), "text")
    around = F.transform(
        F.col("proposed"),
        lambda s: s.withField("before", F.substring(F.col("text"), F.greatest(s["start"] - _AROUND, F.lit(0)) + 1, F.least(s["start"], F.lit(_AROUND))))
        .withField("after", F.substring(F.col("text"), s["end"] + 1, F.lit(_AROUND))),
    )
    found = stored(found.select("doc_id", "text_key", "exact", around.alias("proposed")), "spans")

    meets = lambda e: (e["start"] < F.col("s.end")) & (e["end"] > F.col("s.start"))
    same = F.exists("exact", lambda e: (e["order"] == F.col("s.order")) & meets(e)).alias("exact")
    other = F.exists("exact", lambda e: (e["order"] != F.col("s.order")) & meets(e)).alias("other")
    each = found.where(F.size("proposed") > 0).select("*", F.explode("proposed").alias("s")).select("doc_id", "text_key", "s.*", same, other)
    fails = reduce(lambda rest, k: F.when((F.col("kind") == k) & F.col("value").rlike(f"^(?:{EXACT[k]})$"), ~_valid(k, F.col("value"))).otherwise(rest), KINDS, F.lit(False))
    added = _judged(each.withColumn("checked", fails | F.col("other")), precision)
    added = added.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "order", "end", "kind", "value")).alias("added"))
    added = added.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_text"), "added")
    joined = found.join(added, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_text")), "left")
    return joined.select("doc_id", "exact", F.when(F.col("added").isNull(), F.col("exact")).otherwise(F.array_sort(F.concat("exact", "added"))).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; of overlapping spans the first one counts."""
    def step(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.when(span["start"] < state["at"], state).otherwise(
            F.struct(span["end"].alias("at"), F.concat(state["out"], before, F.lit("<"), span["kind"], F.lit(">")).alias("out"))
        )

    end = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step)
    return F.concat(end["out"], F.substring(text, end["at"] + 1, F.length(text)))


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Counts, a checksum and the places of personal data in every document of the documents table."""
    found = personal_data(spark.read.parquet(f"{base}/documents.parquet"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("exact").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))
