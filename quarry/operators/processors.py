"""Record-cleaning processors as DataFrame transforms (usable on batches and streams).

Each processor takes and returns a DataFrame, so a sequence of steps is
``df.transform(step1).transform(step2)``. Failures never stop a job: a failing
value sets the ``_error`` column (first error wins) and the row can be routed to
a rejects table with :func:`split_errors`.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERROR = "_error"


def _fail(df: DataFrame, cond: Column, message: str) -> DataFrame:
    current = F.col(ERROR) if ERROR in df.columns else F.lit(None).cast("string")
    return df.withColumn(ERROR, F.coalesce(current, F.when(F.coalesce(cond, F.lit(False)), F.lit(message))))


def set_field(df: DataFrame, field: str, value: Column, override: bool = True) -> DataFrame:
    if field in df.columns and not override:
        return df.withColumn(field, F.coalesce(F.col(field), value))
    return df.withColumn(field, value)


def remove(df: DataFrame, fields: list[str], ignore_missing: bool = False) -> DataFrame:
    missing = [f for f in fields if f not in df.columns]
    if missing and not ignore_missing:
        raise ValueError(f"fields not present: {missing}")
    return df.drop(*fields)


def rename(df: DataFrame, field: str, target: str) -> DataFrame:
    if field not in df.columns or target in df.columns:
        raise ValueError(f"cannot rename {field} to {target}")
    return df.withColumnRenamed(field, target)


def append(df: DataFrame, field: str, values: list) -> DataFrame:
    c = F.col(field)
    kind = dict(df.dtypes)[field]
    arr = F.coalesce(c, F.array().cast(kind)) if kind.startswith("array") else F.when(c.isNull(), F.array()).otherwise(F.array(c))
    return df.withColumn(field, F.concat(arr, F.array(*[F.lit(v) for v in values])))


def convert(df: DataFrame, field: str, to: str, target: str | None = None) -> DataFrame:
    """Cast to integer, long, float, double, boolean or string; a failed cast sets the error."""
    types = {"integer": "int", "long": "bigint", "float": "float", "double": "double", "string": "string"}
    c = F.col(field)
    if to == "boolean":
        low = F.lower(F.trim(c.cast("string")))
        out = F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    else:
        out = c.try_cast(types[to])
    df = _fail(df, c.isNotNull() & out.isNull(), f"cannot convert {field} to {to}")
    return df.withColumn(target or field, out)


def lowercase(df: DataFrame, field: str, ignore_missing: bool = False) -> DataFrame:
    df = df if ignore_missing else _fail(df, F.col(field).isNull(), f"{field} is null")
    return df.withColumn(field, F.lower(field))


def uppercase(df: DataFrame, field: str, ignore_missing: bool = False) -> DataFrame:
    df = df if ignore_missing else _fail(df, F.col(field).isNull(), f"{field} is null")
    return df.withColumn(field, F.upper(field))


def trim(df: DataFrame, field: str, ignore_missing: bool = False) -> DataFrame:
    df = df if ignore_missing else _fail(df, F.col(field).isNull(), f"{field} is null")
    return df.withColumn(field, F.regexp_replace(field, r"(?U)^\s+|\s+$", ""))


def gsub(df: DataFrame, field: str, pattern: str, replacement: str) -> DataFrame:
    return df.withColumn(field, F.regexp_replace(field, pattern, replacement))


def split(df: DataFrame, field: str, separator: str, preserve_trailing: bool = False) -> DataFrame:
    parts = F.split(F.col(field), separator, -1)
    if not preserve_trailing:
        filled = F.array_max(F.transform(parts, lambda part, i: F.when(part != "", i + 1).otherwise(0)))
        parts = F.slice(parts, F.lit(1), filled)
    return df.withColumn(field, parts)


def join(df: DataFrame, field: str, separator: str) -> DataFrame:
    return df.withColumn(field, F.array_join(field, separator))


def sort(df: DataFrame, field: str, order: str = "asc") -> DataFrame:
    return df.withColumn(field, F.sort_array(field, asc=(order == "asc")))


def date(df: DataFrame, field: str, formats: list[str], target: str = "@timestamp") -> DataFrame:
    """The first format that parses wins (UNIX_MS and UNIX accepted); no format parsing sets the error."""
    c = F.col(field)
    tries = []
    for f in formats:
        if f == "UNIX_MS":
            tries.append(F.timestamp_millis(c.try_cast("bigint")))
        elif f == "UNIX":
            tries.append(F.timestamp_seconds(c.try_cast("double")))
        else:
            tries.append(F.try_to_timestamp(c.cast("string"), F.lit(f)))
    out = F.coalesce(*tries)
    return _fail(df, c.isNotNull() & out.isNull(), f"cannot parse date {field}").withColumn(target, out)


_UNITS = {"b": 0, "kb": 1, "mb": 2, "gb": 3, "tb": 4, "pb": 5}


def bytes_(df: DataFrame, field: str, target: str | None = None) -> DataFrame:
    """Sizes like '1kb' or '2.5 MB' to a number of bytes (powers of 1024)."""
    c = F.lower(F.trim(F.col(field)))
    num = F.regexp_extract(c, r"^([0-9.]+)\s*([kmgtp]?b)$", 1)
    unit = F.regexp_extract(c, r"^([0-9.]+)\s*([kmgtp]?b)$", 2)
    power = F.create_map(*[x for k, v in _UNITS.items() for x in (F.lit(k), F.lit(v))])[unit]
    out = F.when(num != "", (num.try_cast("double") * F.pow(F.lit(1024.0), power)).cast("bigint"))
    return _fail(df, F.col(field).isNotNull() & out.isNull(), f"cannot parse bytes {field}").withColumn(target or field, out)


def urldecode(df: DataFrame, field: str) -> DataFrame:
    out = F.try_url_decode(field)
    return _fail(df, F.col(field).isNotNull() & out.isNull(), f"cannot decode {field}").withColumn(field, out)


def json(df: DataFrame, field: str, schema: str, target: str | None = None) -> DataFrame:
    out = F.from_json(F.col(field), schema)
    return _fail(df, F.col(field).isNotNull() & out.isNull(), f"invalid json in {field}").withColumn(target or field, out)


def csv(df: DataFrame, field: str, target_fields: list[str], separator: str = ",", quote: str = '"') -> DataFrame:
    schema = ", ".join(f"`{t}` string" for t in target_fields)
    parsed = F.from_csv(F.col(field), schema, {"sep": separator, "quote": quote})
    df = df.withColumn("_csv", parsed)
    return df.withColumns({t: F.when(F.col(f"_csv.{t}") != "", F.col(f"_csv.{t}")) for t in target_fields}).drop("_csv")


def kv(df: DataFrame, field: str, field_split: str = " ", value_split: str = "=", include_keys: list[str] | None = None,
       exclude_keys: list[str] | None = None, prefix: str = "", target: str | None = None) -> DataFrame:
    """Key/value pairs to a map; pairs without the separator are skipped, later keys win."""
    pairs = F.filter(F.split(F.col(field), re.escape(field_split)), lambda p: F.instr(p, value_split) > 0)
    entries = F.transform(pairs, lambda p: F.struct(
        F.concat(F.lit(prefix), F.substring_index(p, value_split, 1)).alias("k"),
        F.substring(p, F.instr(p, value_split) + len(value_split), 1 << 30).alias("v"),
    ))
    # Keep the last entry per key, then build the map.
    rev = F.reverse(entries)
    firsts = F.filter(
        F.transform(F.sequence(F.lit(1), F.greatest(F.size(rev), F.lit(1))), lambda i: F.struct(i.alias("i"), F.element_at(rev, i).alias("e"))),
        lambda x: x["e"].isNotNull() & ~F.exists(F.slice(rev, 1, x["i"] - 1), lambda y: y["k"] == x["e"]["k"]),
    )
    m = F.map_from_entries(F.transform(firsts, lambda x: x["e"]))
    if include_keys:
        m = F.map_filter(m, lambda k, v: k.isin(*[prefix + x for x in include_keys]))
    if exclude_keys:
        m = F.map_filter(m, lambda k, v: ~k.isin(*[prefix + x for x in exclude_keys]))
    return df.withColumn(target or field, F.when(F.size(pairs) > 0, m))


def drop_if(df: DataFrame, cond: Column) -> DataFrame:
    """Discard matching rows silently."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def fail_if(df: DataFrame, cond: Column, message: str) -> DataFrame:
    return _fail(df, cond, message)


def split_errors(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows, rejected rows with their error)."""
    if ERROR not in df.columns:
        return df, df.limit(0).withColumn(ERROR, F.lit(None).cast("string"))
    return df.filter(F.col(ERROR).isNull()).drop(ERROR), df.filter(F.col(ERROR).isNotNull())
