"""Query clauses as Spark Columns: term-level predicates, bool combination and scoring.

A structured query is a predicate ``Column`` (filter context) or a score
``Column`` (query context). Predicates on array fields mean "any element".
Negation treats a null field as "no value": ``must_not`` keeps such rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.net import ipv4_number


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def match_all() -> Column:
    return F.lit(True)


def match_none() -> Column:
    return F.lit(False)


def term(field, value, is_array: bool = False) -> Column:
    """Exact value (not analyzed); on an array field any element may match."""
    return F.array_contains(_c(field), F.lit(value)) if is_array else _c(field) == F.lit(value)


def terms(field, values: list, is_array: bool = False) -> Column:
    if is_array:
        return F.arrays_overlap(_c(field), F.array(*[F.lit(v) for v in values]))
    return _c(field).isin(*values)


def terms_set(field, values: list, minimum) -> Column:
    """At least ``minimum`` (a number or a Column) of ``values`` are in the array field."""
    hit = F.size(F.array_intersect(F.array_distinct(_c(field)), F.array(*[F.lit(v) for v in values])))
    return hit >= (minimum if isinstance(minimum, Column) else F.lit(minimum))


def ids(field, values: list) -> Column:
    return _c(field).isin(*values)


def range_(field, gt=None, gte=None, lt=None, lte=None) -> Column:
    c, cond = _c(field), F.lit(True)
    if gt is not None:
        cond = cond & (c > F.lit(gt))
    if gte is not None:
        cond = cond & (c >= F.lit(gte))
    if lt is not None:
        cond = cond & (c < F.lit(lt))
    if lte is not None:
        cond = cond & (c <= F.lit(lte))
    return cond


def range_overlap(lo, hi, q_lo, q_hi, relation: str = "intersects") -> Column:
    """Relation of a range-typed field [lo, hi] to the query range [q_lo, q_hi]."""
    lo, hi = _c(lo), _c(hi)
    if relation == "within":
        return (lo >= F.lit(q_lo)) & (hi <= F.lit(q_hi))
    if relation == "contains":
        return (lo <= F.lit(q_lo)) & (hi >= F.lit(q_hi))
    return (lo <= F.lit(q_hi)) & (hi >= F.lit(q_lo))


def cidr_match(field, block: str) -> Column:
    """IPv4 addresses inside a CIDR block."""
    addr, bits = block.split("/")
    a, b, c, d = (int(x) for x in addr.split("."))
    start = ((a << 24) | (b << 16) | (c << 8) | d) >> (32 - int(bits)) << (32 - int(bits))
    num = ipv4_number(_c(field))
    return num.between(start, start + (1 << (32 - int(bits))) - 1)


def exists(field, is_array: bool = False) -> Column:
    """Has a value: "" and [null, "x"] count, null and [] (or only nulls) do not."""
    c = _c(field)
    return (c.isNotNull() & (F.size(F.array_compact(c)) > 0)) if is_array else c.isNotNull()


def prefix(field, value: str) -> Column:
    return _c(field).startswith(value)


def wildcard(field, pattern: str) -> Column:
    """``?`` is one character, ``*`` any run; other characters are literal."""
    out = []
    for ch in pattern:
        out.append("_" if ch == "?" else "%" if ch == "*" else ("\\" + ch if ch in "%_\\" else ch))
    return _c(field).like("".join(out))


def regexp(field, pattern: str) -> Column:
    """The whole term matches the regular expression."""
    return _c(field).rlike(rf"^(?:{pattern})\z")


def must_not(cond: Column) -> Column:
    """Negation that keeps rows whose field is null."""
    return ~F.coalesce(cond, F.lit(False))


def bool_query(must=(), filter=(), should=(), must_not_=(), minimum_should_match=None) -> tuple[Column, Column]:
    """(predicate, score): must and should scores add; filter and must_not only filter.

    Clauses are (predicate, score) pairs or bare predicates (score 0).
    ``minimum_should_match`` takes n, -n, "p%" or "-p%" (rounded down), or conditions such as "2<75%".
    """
    def pair(x):
        return x if isinstance(x, tuple) else (x, F.lit(0.0))

    must, should = [pair(x) for x in must], [pair(x) for x in should]
    pred = F.lit(True)
    score = F.lit(0.0)
    for p, s in must:
        pred = pred & F.coalesce(p, F.lit(False))
        score = score + F.when(F.coalesce(p, F.lit(False)), s).otherwise(F.lit(0.0))
    for p in filter:
        pred = pred & F.coalesce(p, F.lit(False))
    for p in must_not_:
        pred = pred & must_not(p)
    if should:
        n = len(should)
        hits = sum((F.coalesce(p, F.lit(False)).cast("int") for p, _ in should), F.lit(0))
        need = _min_should(minimum_should_match, n, has_must=bool(must) or bool(filter))
        pred = pred & (hits >= F.lit(need))
        for p, s in should:
            score = score + F.when(F.coalesce(p, F.lit(False)), s).otherwise(F.lit(0.0))
    return pred, score


def _min_should(spec, n: int, has_must: bool) -> int:
    if spec is None:
        return 0 if has_must else 1
    if isinstance(spec, int):
        return spec if spec >= 0 else max(0, n + spec)
    s = str(spec).strip()
    if "<" in s:
        rules = [(int(above), rule) for above, rule in (part.split("<") for part in s.split()) if n > int(above)]
        return max(1, min(n, _min_should(max(rules)[1], n, has_must))) if rules else n
    if s.endswith("%"):
        p = int(s[:-1])
        k = int(n * abs(p) / 100)
        return k if p >= 0 else n - k
    return _min_should(int(s), n, has_must)


def required_matches(spec: str | int, total: Column) -> Column:
    """How many of ``total`` optional clauses must match, from 1 to all of them.

    ``spec`` is n, -n (all but n), "p%" or "-p%" (rounded down), or conditions such as "2<75% 9<-3": up to 2
    clauses are all required, from 3 on 75 % of them, and from 10 on all but 3.
    """
    def simple(rule: str) -> Column:
        if not rule.endswith("%"):
            return F.lit(int(rule)) if int(rule) >= 0 else total + int(rule)
        share = F.floor(total * abs(int(rule[:-1])) / 100)
        return total - share if rule.startswith("-") else share

    need = total
    for part in str(spec).split():
        above, _, rule = part.rpartition("<")
        need = F.when(total > int(above or 0), simple(rule)).otherwise(need)
    return F.least(F.greatest(need, F.lit(1)), total).cast("int")


def constant_score(pred: Column, boost: float = 1.0) -> Column:
    return F.when(F.coalesce(pred, F.lit(False)), F.lit(boost)).otherwise(F.lit(0.0))


def dis_max(scores: list[Column], tie_breaker: float = 0.0) -> Column:
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    total = sum(scores[1:], scores[0])
    return best + F.lit(tie_breaker) * (total - best)


def boosting(score: Column, negative: Column, negative_boost: float) -> Column:
    return F.when(F.coalesce(negative, F.lit(False)), score * F.lit(negative_boost)).otherwise(score)


def decay(kind: str, distance: Column, scale: float, offset: float = 0.0, decay_: float = 0.5) -> Column:
    """Gauss, linear or exponential decay of a non-negative distance (reduced by ``offset``)."""
    d = F.greatest(F.lit(0.0), distance - F.lit(offset))
    if kind == "gauss":
        return F.pow(F.lit(decay_), F.pow(d / F.lit(scale), 2))
    if kind == "linear":
        return F.greatest(F.lit(0.0), F.lit(1.0) - d * F.lit(1 - decay_) / F.lit(scale))
    return F.pow(F.lit(decay_), d / F.lit(scale))


def rank_feature(value: Column, fn: str = "saturation", pivot: float = 1.0, exponent: float = 1.0, factor: float = 1.0) -> Column:
    """S/(S+pivot), ln(factor + S) or S^a/(S^a + pivot^a)."""
    if fn == "log":
        return F.ln(F.lit(factor) + value)
    if fn == "sigmoid":
        return F.pow(value, exponent) / (F.pow(value, exponent) + F.lit(pivot ** exponent))
    return value / (value + F.lit(pivot))


def distance_feature(distance: Column, pivot: float) -> Column:
    """pivot / (pivot + d): nearer dates or points score higher."""
    return F.lit(pivot) / (F.lit(pivot) + F.abs(distance))


def named_queries(clauses: list[tuple[str, Column]]) -> Column:
    """Names of the clauses a row matched, in the order given."""
    return F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in clauses]))


def sort_mode(field, mode: str) -> Column:
    """Sort value of an array field: min, max, sum, avg or median."""
    c = F.filter(_c(field), lambda x: x.isNotNull())
    if mode == "min":
        return F.array_min(c)
    if mode == "max":
        return F.array_max(c)
    total = F.aggregate(c, F.lit(0.0), lambda a, x: a + x.cast("double"))
    if mode == "sum":
        return total
    if mode == "avg":
        return F.when(F.size(c) > 0, total / F.size(c))
    s = F.array_sort(c)
    n = F.size(s)
    half = F.floor(n / 2).cast("int")
    mid = F.when(n % 2 == 1, F.element_at(s, half + 1).cast("double")).otherwise(
        (F.element_at(s, F.greatest(half, F.lit(1))).cast("double") + F.element_at(s, half + 1).cast("double")) / 2
    )
    return F.when(n > 0, mid)
