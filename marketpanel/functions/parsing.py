"""Lenient parsing of the feed's text fields, as JVM-side column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketpanel.schema import COMPANY_ALIASES, HEADER_RENAMES, MISSING_TOKENS

# A finite decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent, optional white space around it.
NUMBER_PATTERN = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"

# A calendar date written exactly as yyyy-MM-dd.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def is_missing(c: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """True when a raw field is null or exactly one of the missing-value tokens.

    The test is exact: case and white space matter, so ``' NA'`` is a value.
    The result is never null.
    """
    return c.isNull() | c.isin(list(tokens))


def parse_number(c: Column) -> Column:
    """Parse a text field as a finite double; anything else becomes null.

    Missing tokens, ``NaN``, infinities, junk such as ``'-'`` or ``'#VALUE!'``
    and numbers too large for a double all give null, never NaN, so later
    comparisons are plain. ``'100'`` and ``'100.0'`` give the same value.
    """
    digits = F.regexp_extract(c, NUMBER_PATTERN, 1)
    value = digits.try_cast("double")
    return F.when(F.isnan(value) | (F.abs(value) == F.lit(float("inf"))), F.lit(None)).otherwise(value)


def parse_iso_date(c: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse text that is exactly a valid date in ``fmt``; otherwise null.

    Surrounding spaces, other layouts (``dd-mm-yyyy``) and impossible dates
    (``2021-02-30``) give null.
    """
    strict = c.rlike(ISO_DATE_PATTERN) if fmt == "yyyy-MM-dd" else F.lit(True)
    return F.when(strict, F.try_to_date(c, fmt))


def company_from_file_name(
    file_name: Column, aliases: Mapping[str, str] = COMPANY_ALIASES, extension: str = ".csv"
) -> Column:
    """A company's identity is its file name with every ``.csv`` removed.

    Some stems are listed under another symbol in the metadata (``MM`` is
    ``M&M``); ``aliases`` maps those stems to the listed symbol.
    """
    stem = F.replace(file_name, F.lit(extension), F.lit(""))
    out = stem
    for raw, listed in aliases.items():
        out = F.when(stem == F.lit(raw), F.lit(listed)).otherwise(out)
    return out


def header_column_name(name: Column, renames: Mapping[str, str] = HEADER_RENAMES) -> Column:
    """Map a header field to its table column: spaces become ``_``, except renames."""
    out = F.replace(name, F.lit(" "), F.lit("_"))
    for raw, col_name in renames.items():
        out = F.when(name == F.lit(raw), F.lit(col_name)).otherwise(out)
    return out
