"""Text cleaning rules as Spark column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space at either end (tabs and no-break spaces included).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip(c: Column) -> Column:
    """Remove leading and trailing white space of any kind; ``trim`` only drops spaces."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def strip_upper(c: Column) -> Column:
    return strip(F.upper(c))


def upper_strip(c: Column, blank_as_null: bool = False) -> Column:
    """Upper-case, then strip; optionally turn the empty result into null."""
    out = strip(F.upper(c))
    return F.nullif(out, F.lit("")) if blank_as_null else out


def canonicalize(c: Column, aliases: Mapping[str, Sequence[str]]) -> Column:
    """Strip and upper-case, then map whole values through an alias table.

    ``aliases`` maps a canonical name to its spellings.  Values that match no spelling
    pass through cleaned.  The table is a literal map, so the lookup stays in codegen.
    """
    cleaned = strip_upper(c)
    pairs = []
    for canonical, spellings in aliases.items():
        for s in spellings:
            pairs += [F.lit(s), F.lit(canonical)]
    if not pairs:
        return cleaned
    return F.coalesce(F.try_element_at(F.create_map(*pairs), cleaned), cleaned)


def remove_tokens(c: Column, tokens: Sequence[str]) -> Column:
    """Delete every occurrence of each literal token, applying the tokens in order."""
    out = c
    for t in tokens:
        out = F.replace(out, F.lit(t), F.lit(""))
    return out


def rewrite_series_prefix(c: Column, series: Sequence[str]) -> Column:
    """Turn a leading ``B-<series>-`` or ``B<series>-`` into ``<series>-``, series by series."""
    out = c
    for s in series:
        out = F.regexp_replace(out, f"^B-?{s}-", f"{s}-")
    return out


def split_field(c: Column, index: int, sep: str = ",") -> Column:
    """Field ``index`` (0-based) of a delimited string; null past the end."""
    return F.get(F.split(c, sep), index)


# An optional sign, digits with an optional fraction (or a bare fraction), an optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def to_number(c: Column) -> Column:
    """Strip, then read a plain decimal number; anything else (``1d``, ``6.5.1``, ``?``) is null."""
    s = strip(c)
    return F.when(s.rlike(PLAIN_NUMBER), s.try_cast("double"))
