"""Text column expressions: type tokens, price codes, slugs and name keys.

All are built-in Spark expressions (higher-order array functions and regular
expressions), so they run inside whole-stage codegen on every row of a table.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from .keywords import GENERIC_TYPE_TOKENS, PRICE_LEVELS

_WS_TRIM = r"^\s+|\s+$"


def strip_ws(c: Column) -> Column:
    """Trim all leading and trailing whitespace (not only blanks)."""
    return F.regexp_replace(c, _WS_TRIM, "")


def type_pieces(types: Column) -> Column:
    """Pipe-separated pieces, trimmed and lower-cased, empty ones skipped."""
    pieces = F.transform(F.split(F.coalesce(types, F.lit("")), r"\|"), lambda p: F.lower(strip_ws(p)))
    return F.filter(pieces, lambda p: p != F.lit(""))


def tokens_all(types: Column) -> Column:
    """Sorted distinct tokens: each whole piece plus its ``_``/``-`` separated parts."""
    expanded = F.transform(
        type_pieces(types),
        lambda p: F.concat(F.array(p), F.filter(F.split(F.regexp_replace(p, "-", "_"), "_"),
                                                lambda q: q != F.lit(""))))
    return F.array_sort(F.array_distinct(F.flatten(expanded)))


def drop_generic(tokens: Column, generic: tuple[str, ...] = GENERIC_TYPE_TOKENS) -> Column:
    """Tokens without the generic ones, still sorted."""
    return F.array_sort(F.array_except(tokens, F.array(*[F.lit(t) for t in generic])))


def price_level_code(price_level: Column) -> Column:
    """1-4 for the four known price labels (any case, untrimmed), else 0."""
    mapping = F.create_map(*[x for k, v in PRICE_LEVELS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, F.upper(price_level)), F.lit(0)).cast("int")


def feature_slug(value: Column) -> Column:
    """ASCII slug used in feature column names; NULL, blank or empty gives ``unknown``."""
    s = F.regexp_replace(F.lower(strip_ws(value)), "[^a-z0-9]+", "_")
    s = F.regexp_replace(s, "^_+|_+$", "")
    return F.when(value.isNull() | (s == F.lit("")), F.lit("unknown")).otherwise(s)


def training_slug(value: Column) -> Column:
    """Unicode-aware slug used to look cities up in training; NULL stays NULL."""
    s = F.regexp_replace(F.lower(value), r"[^\p{L}\p{N}]", "_")
    s = F.regexp_replace(s, "_{2,}", "_")
    return F.regexp_replace(s, "^_+|_+$", "")


def file_slug(value: Column) -> Column:
    """Slug used in file names: lower case with blanks as ``_``."""
    return F.regexp_replace(F.lower(value), " ", "_")


def title_words(value: Column) -> Column:
    """Title case per blank-separated word: first letter upper, the rest lower."""
    return F.initcap(value)


def _accent_table() -> tuple[str, str]:
    """Latin letters with diacritics (U+00C0-U+024F, U+1E00-U+1EFF) and the base letter each folds to."""
    src, dst = [], []
    for cp in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)):
        ch = chr(cp)
        base = "".join(b for b in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(b))
        if len(base) == 1 and base.isascii() and base.isalpha() and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENT_SRC, _ACCENT_DST = _accent_table()


def fold_accents(value: Column) -> Column:
    return F.translate(F.regexp_replace(value, r"\p{M}+", ""), _ACCENT_SRC, _ACCENT_DST)


def name_key(value: Column) -> Column:
    """Normalised name for matching: lower case, accents dropped, other runs of
    non-alphanumerics as one blank, trimmed."""
    s = F.regexp_replace(fold_accents(F.lower(value)), r"[^\p{L}\p{N}]+", " ")
    return F.regexp_replace(s, "^ +| +$", "")
