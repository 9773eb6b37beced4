"""Text expressions: tokens, characters and patterns shared by the plans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A year suffix: an opening parenthesis, four digits and a closing parenthesis
# as the very last characters of the text.
YEAR_SUFFIX = r"\([0-9]{4}\)\z"
# The first parenthesised four-digit group anywhere in the text.
YEAR_GROUP = r"\(([0-9]{4})\)"
# A non-white-space code point, white space taken in the Unicode sense.
NON_SPACE_CHAR = r"(?U)\S"
# A maximal run of non-white-space code points.
WORD = r"(?U)\S+"
# A whole number written with optional sign and decimal digits only.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"


def split_keep_empty(text: Column, separator_regex: str) -> Column:
    """Split on a regex, keeping leading, inner and trailing empty tokens."""
    return F.split(text, separator_regex, -1)


def split_drop_trailing_empty(text: Column, separator_regex: str) -> Column:
    """Split, then drop empty tokens at the end (leading and inner ones stay)."""
    trimmed = F.regexp_replace(text, f"(?:{separator_regex})+\\z", "")
    return F.when(text.isNull(), F.lit(None)).otherwise(
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
            F.split(trimmed, separator_regex, -1)))


def whole_number(text: Column, cast_to: str = "bigint") -> Column:
    """The text, with surrounding spaces removed, as an integer when it is a whole
    number in range; null otherwise."""
    t = F.trim(text)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast(cast_to))


def has_year_suffix(title: Column) -> Column:
    return title.rlike(YEAR_SUFFIX)


def first_year(title: Column, fallback: Column | None = None) -> Column:
    """Integer year of the first '(dddd)' group in the title; otherwise
    ``fallback`` (null when none is given)."""
    year = F.nullif(F.regexp_extract(title, YEAR_GROUP, 1), F.lit("")).cast("int")
    return year if fallback is None else F.coalesce(year, fallback.cast("int"))
