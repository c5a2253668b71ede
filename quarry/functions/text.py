"""Text analysis as Column expressions.

The standard analyzer of this library: NFKC normalisation, lower-casing, and
terms as maximal runs of Unicode letters or digits, positions counted from 0.
Spark has no Unicode normalisation function, so that single step runs in an
Arrow-batched pandas UDF; tokenizing, filtering and counting stay in the JVM.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TERM_REGEX = r"([\p{L}\p{N}]+)"


@F.pandas_udf(T.StringType())
def nfkc_lower(s: pd.Series) -> pd.Series:
    """NFKC-normalise then lower-case (null stays null)."""
    return s.map(lambda v: unicodedata.normalize("NFKC", v).lower() if isinstance(v, str) else None)


@F.pandas_udf(T.StringType())
def nfkc(s: pd.Series) -> pd.Series:
    """NFKC-normalise, keeping case."""
    return s.map(lambda v: unicodedata.normalize("NFKC", v) if isinstance(v, str) else None)


def _fold(v: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFKD", v) if not unicodedata.combining(c))


@F.pandas_udf(T.StringType())
def fold_accents(s: pd.Series) -> pd.Series:
    """NFKD with combining marks removed (ASCII folding of accents)."""
    return s.map(lambda v: _fold(v) if isinstance(v, str) else None)


@F.pandas_udf(T.StringType())
def fold_lower(s: pd.Series) -> pd.Series:
    """Fold accents, then lower-case."""
    return s.map(lambda v: _fold(v).lower() if isinstance(v, str) else None)


def extract_terms(normalised: Column) -> Column:
    """Maximal letter-or-digit runs of an already normalised string."""
    return F.regexp_extract_all(normalised, F.lit(TERM_REGEX), 1)


def terms(col: Column | str) -> Column:
    """The standard analyzer: array of terms (empty for term-less text, null for null)."""
    c = F.col(col) if isinstance(col, str) else col
    return extract_terms(nfkc_lower(c))


def strip(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (no-break spaces included)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def squash_spaces(col: Column | str) -> Column:
    """Trim and collapse runs of Unicode white space to one space."""
    return F.regexp_replace(strip(col), r"(?U)\s+", " ")


def clean_key(col: Column | str) -> Column:
    """Trimmed, lower-cased value, as keyword fields are normalised for grouping."""
    return F.lower(strip(col))


def normalise_query(col: Column | str) -> Column:
    """Normalised query key: NFKC, lower-case, trimmed, inner white space as one space."""
    c = F.col(col) if isinstance(col, str) else col
    return squash_spaces(nfkc_lower(c))


def char_entropy_parts(text: Column) -> Column:
    """Code points of a string as an array (for entropy and length statistics)."""
    return F.regexp_extract_all(text, F.lit(r"(?s)(.)"), 1)


def pattern_tokens(col: Column | str, pattern: str) -> Column:
    """Array of all matches of a pattern, in order: the tokens of a text that no language analyzer fits."""
    return F.regexp_extract_all(F.col(col) if isinstance(col, str) else col, F.lit(f"({pattern})"), 1)


def token_variants(token: Column, longest: int) -> Column:
    """Terms that share one position: the whole token and each word or number in it, lower-cased and cut to ``longest`` characters."""
    whole = F.concat(F.array(token), extract_terms(token))
    return F.array_distinct(F.transform(whole, lambda term: F.substring(F.lower(term), 1, longest)))
