"""The category search used by the product API.

A row matches when its category contains the search text, ignoring letter case.
In the search text ``%`` matches any run of characters and ``_`` exactly one;
every other character, backslash included, stands for itself. An empty text
matches everything.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def like_pattern(text: str) -> str:
    """The ILIKE pattern for a search text: wrapped in ``%``, backslashes made literal."""
    return "%" + text.replace("\\", "\\\\") + "%"


def like_pattern_col(text: Column) -> Column:
    """``like_pattern`` for a column of search texts."""
    return F.concat(F.lit("%"), F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("%"))


def category_matches(text: str, column: str = "category") -> Column:
    return F.col(column).ilike(like_pattern(text))


def category_matches_col(text: Column, column: Column) -> Column:
    """Row-wise match of a category column against a column of search texts."""
    return F.ilike(column, like_pattern_col(text))
