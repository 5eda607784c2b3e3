"""Typing of numeric text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# `\z`, not `$`: the latter also matches before a final line break.
DIGITS_PATTERN = r"\A[0-9]+\z"


def parse_count(text: Column | str) -> Column:
    """The 32-bit integer of a text made only of ASCII digits, else NULL.

    Blanks, words, signs, inner or surrounding spaces or line breaks and values
    beyond the int range are NULL; leading zeros are accepted.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(DIGITS_PATTERN), t.try_cast("int"))
