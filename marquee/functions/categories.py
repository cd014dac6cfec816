"""Viewing-category increments.

A view counts towards ``start_only``, ``half`` or ``full`` only when its
category equals that word exactly: case and surrounding spaces matter, and any
other text gives zeros everywhere (the record still exists and still joins).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.schemas import CATEGORIES


def category_flags(category: str | Column = "view_category") -> dict[str, Column]:
    """One 0/1 int column per counted category, keyed by category name."""
    c = F.col(category) if isinstance(category, str) else category
    return {name: F.coalesce((c == F.lit(name)).cast("int"), F.lit(0)) for name in CATEGORIES}


def counted_flag(category: str | Column = "view_category") -> Column:
    """1 when the category is one of the counted ones, else 0."""
    c = F.col(category) if isinstance(category, str) else category
    return F.coalesce(c.isin(*CATEGORIES).cast("int"), F.lit(0))
