"""Reading the input tables and writing snapshots.

Tables are single Parquet datasets named ``<base>/<name>.parquet``. Readers
return lazy DataFrames, so column pruning and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def stream_path(base: str, name: str) -> str:
    """The path by which a table is read as a file stream.

    A table is one Parquet file or a folder of them. File streams take a plain path for a folder;
    a pattern, here one that only the table's own name matches, may be either.
    """
    return f"{base.rstrip('/')}/{name}.parque[t]"


def scan(spark: SparkSession, base: str, names: list[str], index_col: str = "_index") -> DataFrame:
    """Read several tables as one (an index pattern or alias), tagging each row's source."""
    frames = [read_table(spark, base, n).withColumn(index_col, F.lit(n)) for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def drop_copies(df: DataFrame, key: str) -> DataFrame:
    """Rows equal in ``key`` are repeated shipments of one row: keep one.

    ``dropDuplicates`` on the key is a partial-then-final aggregate, so a key
    repeated many times is combined map-side before the shuffle.
    """
    return df.dropDuplicates([key])


def text_partitions(df: DataFrame, column: str, characters: int) -> int:
    """How many partitions hold about ``characters`` characters of a text column each.

    For steps that make much more of a text than it takes up in a file or shuffle, by whose bytes Spark sizes tasks.
    """
    return 1 + (df.agg(F.sum(F.length(column))).first()[0] or 0) // characters


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> str:
    """Write a new snapshot folder; never overwrites an existing one by default."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def bulk_load(spark: SparkSession, path: str, schema: str) -> tuple[DataFrame, DataFrame]:
    """Load JSON documents with a declared schema: (documents, rejects with the raw line).

    Malformed lines never fail the load; they land in the rejects frame.
    """
    from pyspark.sql.types import StringType, StructField, StructType, _parse_datatype_string

    st = _parse_datatype_string(schema) if isinstance(schema, str) else schema
    full = StructType(list(st.fields) + [StructField("_corrupt", StringType())])
    df = spark.read.schema(full).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt").json(path)
    df = df.cache()
    good = df.filter(F.col("_corrupt").isNull()).drop("_corrupt")
    bad = df.filter(F.col("_corrupt").isNotNull()).select(F.col("_corrupt").alias("raw"))
    return good, bad
