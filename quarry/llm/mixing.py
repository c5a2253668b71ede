"""Mix sources to target weights by choosing whole numbers of copies of each document.

Each source gets a share of the corpus's words by its weight. A document should then appear a
fractional number of times; pivotal rounding makes the numbers whole: two documents trade words until
one of them has a whole number, at odds that keep every document's expected number. What is left
of a group is one fractional document, and these meet again in the next, smaller level, until each
source has one, which is rounded by chance.

In a trade the shorter document is settled first, so the last one tends to be long and would put its
source off by all its length. Documents are therefore rounded from long to short in a few classes, and
what one class leaves over or short is shared out among all shorter documents. So a source's words miss
their target by less than one short document, if it has enough of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import stored

WEIGHTS = (1.0, 2.0, 3.0)
#: Most copies of a document, and of a source's words.
MOST_COPIES = 3
#: Expected number of documents that are rounded together in one group.
FANOUT = 64
#: Classes of length, as the least share of their source's target that documents have; longer ones are rounded first.
CLASSES = (0.05, 0.005, 0.0)
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """Target words of each source (source, source_size), whose sum is that of all sizes.

    Sources in code point order, null last, take the weights in turn. No target exceeds ``most``
    times the source's size; what is over goes to the others by their weights. The windows order one
    row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sizes = sizes.withColumn("place", place).withColumn("weight", F.array(*map(F.lit, weights))[F.col("place") % len(weights)])
    sizes = sizes.withColumn("bound", F.col("source_size") * F.lit(float(most))).withColumn("level", F.col("bound") / F.col("weight"))
    ascending = Window.orderBy("level", "place")
    fuller = F.coalesce(F.sum("bound").over(ascending.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(ascending.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything)
    sizes = sizes.withColumn("total", total).withColumn("full", fuller + F.col("level") * rest <= F.col("total"))
    taken = F.coalesce(F.sum(F.when(F.col("full"), F.col("bound"))).over(everything), F.lit(0.0))
    share = (F.col("total") - taken) / F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return sizes.select("source", "source_size", F.when(F.col("full"), F.col("bound")).otherwise(share * F.col("weight")).alias("target"))


def _chance(*values: Column | str) -> Column:
    """A number from 0 to 1 that depends on the values alone."""
    return F.pmod(F.xxhash64(*values), F.lit(1 << 52)) / float(1 << 52)


def _traded(state: Column, other: Column) -> Column:
    """One trade of words between the open document and another; the one with a whole number is done."""
    one = state["open"]
    up = F.least((1 - one["part"]) * one["size"], other["part"] * other["size"])  # words that one can gain from other
    down = F.least(one["part"] * one["size"], (1 - other["part"]) * other["size"])
    gains = _chance(one["key"], other["key"]) * (up + down) < down
    one_done = F.when(gains, (1 - one["part"]) * one["size"] <= other["part"] * other["size"]).otherwise(
        one["part"] * one["size"] <= (1 - other["part"]) * other["size"]
    )
    moved = F.when(gains, up).otherwise(-down)
    ends = F.when(gains == one_done, 1.0).otherwise(0.0)  # what the finished one has: it gained all, or lost all
    left = F.when(one_done, other["part"] - moved / other["size"]).otherwise(one["part"] + moved / one["size"])
    done, still = F.when(one_done, one).otherwise(other), F.when(one_done, other).otherwise(one)
    return F.struct(
        still.withField("part", F.least(F.greatest(left, F.lit(0.0)), F.lit(1.0))).alias("open"),
        F.concat(state["done"], F.array(done.withField("part", ends))).alias("done"),
    )


def _rounded(units: DataFrame) -> DataFrame:
    """Round the fractional parts of documents by a reduction tree; gives them as items with part 0 or 1."""
    item = F.struct(F.col("size").cast("double").alias("size"), "key", "doc_id", "text_key", "part", "source").alias("item")
    rows = stored(units.groupBy(F.col("source").alias("_source")).agg(F.count("*").alias("rows")), "mix-rows")
    most_rows = rows.agg(F.max("rows")).first()[0] or 0
    parts = units.join(rows, F.col("source").eqNullSafe(F.col("_source"))).select("source", "rows", item)
    finished, level = [], 0
    kind = parts.schema["item"].dataType.simpleString()
    while True:
        groups = F.ceil(F.col("rows") / FANOUT).cast("long")
        parts = parts.withColumn("groups", groups).withColumn("group", F.pmod(F.xxhash64("item.key", F.lit(level)), "groups"))
        items = parts.groupBy("source", "groups", "group").agg(F.sort_array(F.collect_list("item"), asc=False).alias("items"))
        start = F.struct(F.col("items")[0].alias("open"), F.array().cast(f"array<{kind}>").alias("done"))
        folded = F.aggregate(F.slice("items", F.lit(2), F.size("items")), start, _traded)
        folded = stored(items.select("source", F.col("groups").alias("rows"), folded.alias("state")), "mixing")
        finished.append(folded.select(F.explode("state.done").alias("item")))
        parts, most_rows, level = folded.select("source", "rows", F.col("state.open").alias("item")), -(-most_rows // FANOUT), level + 1
        if most_rows <= 1:
            last = F.when(_chance("item.key") < F.col("item.part"), 1.0).otherwise(0.0)
            finished.append(parts.select(F.col("item").withField("part", last).alias("item")))
            return reduce(DataFrame.union, finished)


def _shared_out(before: DataFrame, rounded: DataFrame, others: DataFrame) -> DataFrame:
    """The other documents with their parts raised or lowered by the words that rounding took from their source or added to it."""
    words = lambda part: F.sum(part * F.col("size"))
    owed = before.select("source", "size", "part").union(rounded.select("item.source", "item.size", -F.col("item.part")))
    owed = owed.groupBy(F.col("source").alias("_source")).agg(words(F.col("part")).alias("owed"))
    room = others.groupBy(F.col("source").alias("_same")).agg(words(F.col("part")).alias("less"), words(1 - F.col("part")).alias("more"))
    owed = owed.join(room, F.col("_source").eqNullSafe(F.col("_same"))).drop("_same")
    gained = F.least(F.try_divide("owed", "more"), F.lit(1.0)) * (1 - F.col("part"))
    lost = F.greatest(F.try_divide("owed", "less"), F.lit(-1.0)) * F.col("part")
    change = F.when(F.col("owed") > 0, gained).when(F.col("owed") < 0, lost).otherwise(0.0)
    joined = others.join(owed, others.source.eqNullSafe(F.col("_source")), "left")
    return joined.withColumn("part", F.col("part") + change).select(*others.columns)


def mixed_copies(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """How often the mix takes each document (doc_id, source, text).

    Returns one row per input row: doc_id, source, text_key (64-bit hash of the text), copy_row
    (numbers repeated rows from 1), size (words), source_size, target (words of its source, see
    ``source_targets``), copies and taken (copies times size). Choices depend on ids and texts alone,
    so reruns agree. Null texts have no words; documents without words are copied at the odds of
    their source. A null source is a source of its own.
    """
    units = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "source", F.xxhash64("text").alias("text_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    units = stored(units.groupBy("doc_id", "source", "text_key", "size").agg(F.count("*").alias("n")), "mix-units")
    sizes = units.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    sizes = stored(sizes, "mix-sources")
    targets = source_targets(sizes.select("source", "source_size"), weights, most).withColumnRenamed("source", "_source")
    units = units.join(targets, units.source.eqNullSafe(F.col("_source"))).drop("_source")
    expected = F.when(F.col("source_size") > 0, F.col("n") * F.col("target") / F.col("source_size")).otherwise(F.col("n") * 1.0)
    units = units.withColumn("expected", expected).withColumn("whole", F.floor("expected"))
    units = units.withColumn("part", F.col("expected") - F.col("whole")).withColumn("key", F.xxhash64("doc_id", "source", "text_key", "size"))

    left, finished = units.where("size > 0").select("source", "target", "size", "key", "doc_id", "text_key", "part"), []
    for share in CLASSES:
        left = stored(left, "mix-parts")
        longest = F.col("size") > share * F.col("target")
        finished.append(_rounded(left.where(longest)))
        left = _shared_out(left.where(longest), finished[-1], left.where(~longest))
    rounded = reduce(DataFrame.union, finished).select(
        F.col("item.key").alias("_key"), F.col("item.doc_id").alias("_id"), F.col("item.text_key").alias("_text"), F.col("item.part").alias("more")
    )
    same = (F.col("key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_text"))
    more = F.coalesce("more", F.when(_chance("key") < F.col("part"), 1).otherwise(0))
    units = units.join(rounded, same, "left").withColumn("all_copies", F.col("whole") + more.cast("long"))
    share = lambda row: F.floor(F.col("all_copies") * row / F.col("n"))
    rows = units.withColumn("copy_row", F.explode(F.sequence(F.lit(1).cast("long"), "n")))
    rows = rows.withColumn("copies", share(F.col("copy_row")) - share(F.col("copy_row") - 1))
    return rows.select(
        "doc_id", "source", "text_key", "copy_row", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents as often as the mix takes them, with all their columns."""
    key = ["doc_id", "source", "text_key", "copy_row"]
    copies = mixed_copies(docs, **options).where("copies > 0").select(*[F.col(c).alias(f"_{c}") for c in key], F.col("copies").alias("_copies"))
    named = docs.select(F.struct("*").alias("document"), F.col("doc_id").cast("long").alias("doc_id"), "source", F.xxhash64("text").alias("text_key"))
    numbered = named.withColumn("copy_row", F.row_number().over(Window.partitionBy("doc_id", "source", "text_key").orderBy(F.lit(1))))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key])
    return numbered.join(copies, same).select("document", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).select("document.*")


def mixed_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Words that the mix takes of every document: doc_id, size, source_size, target, taken."""
    mixed = mixed_copies(spark.read.parquet(f"{base}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
