"""Feature and label extraction from free text.

Keywords are matched as literal, case-insensitive substrings, including within words. No other
normalisation is applied, so a non-breaking hyphen does not match a regular hyphen.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabforge.functions.columns import ColumnOrName, any_of, col, flag


def text_length(text: ColumnOrName) -> Column:
    """Return the length in Unicode code points, preserving nulls."""
    return F.length(col(text))


def has_digit(text: ColumnOrName) -> Column:
    """Return 1 if the text contains any Unicode decimal digit, else 0."""
    return flag(col(text).rlike(r"\p{Nd}"))


def contains_any_keyword(text: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any keyword, preserving nulls."""
    lowered = F.lower(col(text))
    return any_of(lowered.contains(keyword.lower()) for keyword in keywords)


def any_keyword_flag(text: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Return 1 if the text contains any keyword, else 0."""
    return flag(contains_any_keyword(text, keywords))


def keyword_flags(
    text: ColumnOrName, keywords: Iterable[str], prefix: str
) -> dict[str, Column]:
    """Build one 0/1 indicator column per keyword for ``withColumns``."""
    return {prefix + keyword: any_keyword_flag(text, [keyword]) for keyword in keywords}


def keyword_tier(
    text: ColumnOrName, tiers: Mapping[int, Iterable[str]], default: int = 0
) -> Column:
    """Return the code of the first tier, in the order given, with a matching keyword."""
    matches = [
        F.when(contains_any_keyword(text, keywords), code)
        for code, keywords in tiers.items()
    ]
    return F.coalesce(*matches, F.lit(default))


def rule_label(
    text: ColumnOrName, keywords: Iterable[str], value: ColumnOrName, threshold: float
) -> Column:
    """Return 1 if a keyword matches and the value exceeds ``threshold``, else 0; nulls yield 0."""
    return flag(contains_any_keyword(text, keywords) & (col(value) > threshold))
