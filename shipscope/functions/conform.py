"""Text and number conforming expressions."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F



def _base_letters() -> dict[str, str]:
    """Latin letters with marks or strokes and the letter that their Unicode name builds on."""
    found = {}
    for code in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00)):
        base, marked, _ = unicodedata.name(chr(code), "").partition(" WITH ")
        if marked and base.startswith("LATIN SMALL LETTER ") and len(base) == len("LATIN SMALL LETTER X"):
            found[chr(code)] = unicodedata.lookup(base)
    return found


BASE_LETTERS = _base_letters()


def whole_number(col: str | Column) -> Column:
    """An integer equal to a whole-number double such as 40.0; NULL stays NULL.

    Casting through DECIMAL keeps ANSI mode from rejecting the fractional text form.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("decimal(20,0)").cast("int")


def standardize_city(col: str | Column) -> Column:
    """Lower case, diacritics replaced by base letters, outer blanks trimmed, inner runs of white
    space collapsed to one space. Idempotent: applying it twice changes nothing."""
    c = F.col(col) if isinstance(col, str) else col
    plain = F.translate(F.lower(c), "".join(BASE_LETTERS), "".join(BASE_LETTERS.values()))
    return F.trim(F.regexp_replace(F.regexp_replace(plain, r"\p{M}+", ""), r"[\s\p{Z}\x{85}]+", " "))
