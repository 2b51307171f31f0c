"""Cleaning and parsing of titles, names and numeric strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring,
    trim,
    when,
    zip_with,
)

_SPACE = r"\p{IsWhite_Space}"
# Cased letters, plus the combining dot produced by lowercasing a Turkish dotted capital I.
_CASED = r"\p{IsUppercase}\p{IsLowercase}\u0307"
_NUMBER = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"


def strip_space(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and line breaks."""
    return regexp_replace(text, rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z", "")


def fold_text(text: Column) -> Column:
    """Normalize text for comparison: lowercase, collapse whitespace and trim."""
    return trim(regexp_replace(lower(text), f"{_SPACE}+", " "))


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def normalize_title(title: Column) -> Column:
    """Convert all-uppercase titles to title case, leaving other titles unchanged.

    Any non-letter is a word boundary, so ``SALT-MARSH`` becomes ``Salt-Marsh``. ``initcap`` alone
    would only split on spaces.
    """
    is_uppercase = title.rlike(r"\p{IsUppercase}") & ~title.rlike(
        r"[\p{IsLowercase}\p{Lt}]"
    )
    token_pattern = lit(f"[{_CASED}]+|[^{_CASED}]+")

    def capitalize(original: Column, lowercased: Column) -> Column:
        first_char = substring(original, 1, 1)
        return concat(first_char, substr(lowercased, length(lower(first_char)) + 1))

    tokens = [
        regexp_extract_all(text, token_pattern, 0) for text in (title, lower(title))
    ]
    title_cased = array_join(zip_with(*tokens, capitalize), "")
    return when(is_uppercase, title_cased).otherwise(title)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent, returning null if invalid.

    A plain cast would also accept ``NaN``, ``Infinity`` and suffixed forms such as ``3d``.
    """
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER) & (F.abs(number) < float("inf")), number)
