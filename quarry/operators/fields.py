"""Projection by field paths: keep the parts of nested rows whose names match patterns."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _regex(pattern: str) -> str:
    """A path pattern as a regular expression, which also matches everything below a matching field."""
    return "(?s)^" + ".*".join(re.escape(part) for part in pattern.split("*")) + r"(\..*)?$"


class _Choice:
    """Which paths are exported: those that match an include and no exclude."""

    def __init__(self, includes: list[str], excludes: list[str]):
        self.includes, self.excludes = includes, excludes

    def field(self, path: str) -> bool:
        found = lambda patterns: any(re.search(_regex(p), path) for p in patterns)
        return found(self.includes) and not found(self.excludes)

    def keys(self, path: str) -> bool:
        """Whether some key of a map can be exported: an include begins like the path or covers it."""
        starts = [p[:i] for p in self.includes for i in range(len(p) + 1)]
        return self.field(path) or any(re.search(_regex(s).replace(r"(\..*)?$", "$"), f"{path}.") for s in starts)

    def key(self, path: Column) -> Column:
        return path.rlike("|".join(map(_regex, self.includes))) & ~path.rlike("|".join(map(_regex, self.excludes)) or r"(?!)")


def _kept(value: Column, path: str, kind: T.DataType, choice: _Choice) -> Column | None:
    """The exported part of a value, or None if it has none."""
    if isinstance(kind, T.StructType):
        fields = [(f.name, _kept(value[f.name], f"{path}.{f.name}", f.dataType, choice)) for f in kind]
        fields = [own.alias(name) for name, own in fields if own is not None]
        return F.when(value.isNotNull(), F.struct(*fields)) if fields else None
    if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, (T.StructType, T.ArrayType, T.MapType)):
        if _kept(F.lit(None), path, kind.elementType, choice) is None:
            return None
        return F.transform(value, lambda element: _kept(element, path, kind.elementType, choice))
    if isinstance(kind, T.MapType):
        if not choice.keys(path):
            return None
        return F.map_filter(value, lambda key, _: choice.key(F.concat(F.lit(f"{path}."), key.cast("string"))))
    return value if choice.field(path) else None


def select_fields(df: DataFrame, includes: list[str], excludes: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """The fields whose dotted path matches a pattern of ``includes`` and none of ``excludes``.

    "*" stands for any characters, dots included; a pattern that matches a field takes all that is below
    it. Arrays keep their order and length, with the same choice made in each element. Keys of maps are
    names as well (``attributes.color``); what a key holds stays whole. Values do not change: null stays
    null, and a list or map that loses everything is empty. Fields without any exported part are left out.

    The schema is rebuilt from column expressions, so Parquet scans read the exported leaves only.
    """
    choice = _Choice(list(includes), list(excludes))
    columns = [(f.name, _kept(F.col(f"`{f.name}`"), f.name, f.dataType, choice)) for f in df.schema]
    return df.select(*[own.alias(name) for name, own in columns if own is not None])
