"""Texts reduced to what tells them apart for people: letters without case and diacritic marks, single spaces."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=1)
def marked_letters() -> tuple[str, str]:
    """All characters that Unicode splits into one character and diacritic marks, and these characters without marks."""
    marked, plain = [], []
    for code in range(0x80, sys.maxunicode + 1):
        letter = chr(code)
        first, *rest = unicodedata.normalize("NFD", letter)
        if rest and all(unicodedata.category(c).startswith("M") for c in rest) and not unicodedata.category(first).startswith("M"):
            marked.append(letter)
            plain.append(first)
    return "".join(marked), "".join(plain)


def without_marks(text: Column) -> Column:
    """``text`` in lower case without diacritic marks, whether they are part of a letter or follow it."""
    return F.regexp_replace(F.translate(F.lower(text), *marked_letters()), r"\p{M}+", "")


def plain_text(text: Column) -> Column:
    """``text`` without case, diacritic marks, outer white space and repeated white space."""
    return F.trim(F.regexp_replace(without_marks(text), r"(?U)\s+", " "))
