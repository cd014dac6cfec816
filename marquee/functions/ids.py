"""Movie ids typed as text in a request path.

An id is an optional ``+`` or ``-`` followed by decimal digits -- any Unicode
decimal digit, so full-width digits count -- with no spaces, whose value fits a
signed 64-bit integer. Leading zeros do not matter.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

_ID_PATTERN = re.compile(r"[+-]?\d+")  # \d is any Unicode decimal digit in Python
_SPARK_ID_PATTERN = r"^[+-]?\p{Nd}+\z"
_INT64_MIN, _INT64_MAX = -(2**63), 2**63 - 1


def parse_movie_id(id_text: str) -> int:
    """The movie id for a request path segment; raises ValueError otherwise."""
    if id_text is None or not _ID_PATTERN.fullmatch(id_text):
        raise ValueError(f"not a movie id: {id_text!r}")
    value = int(id_text)
    if not _INT64_MIN <= value <= _INT64_MAX:
        raise ValueError(f"movie id out of range: {id_text!r}")
    return value


@lru_cache(maxsize=1)
def _non_ascii_digits() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit and its ASCII equivalent."""
    src, dst = [], []
    for code in range(0x80, sys.maxunicode + 1):
        ch = chr(code)
        value = unicodedata.decimal(ch, None)
        if value is not None:
            src.append(ch)
            dst.append(str(value))
    return "".join(src), "".join(dst)


def movie_id_from_text(text: str | Column) -> Column:
    """Column form of ``parse_movie_id``: the id, or null when the text is not one."""
    c = F.col(text) if isinstance(text, str) else text
    src, dst = _non_ascii_digits()
    ascii_text = F.translate(c, src, dst)
    return F.when(c.rlike(_SPARK_ID_PATTERN), ascii_text.try_cast("bigint"))
