"""Equal-width bin assignment, exact for values that are integers over a fixed scale.

A value ``x = numerator / scale`` (for example seconds over 60 for minutes)
falls in bin ``floor((x - lo) * bins / (hi - lo))``. With integer ``lo`` and
``hi`` this equals ``floor((numerator - lo*scale) * bins / ((hi - lo) * scale))``,
an integer division with no rounding, so values on bin edges land exactly
where the definition puts them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLOSURES = ("left", "right")


def check_bin_args(lo: float, hi: float, bins: int, closed: str = "left") -> None:
    if not bins >= 1:
        raise ValueError(f"bins must be at least 1, got {bins}")
    if not lo < hi:
        raise ValueError(f"lo must be below hi, got lo={lo}, hi={hi}")
    if closed not in CLOSURES:
        raise ValueError(f"closed must be one of {CLOSURES}, got {closed!r}")


def _int_div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def bucketize(
    numerator: Column | str,
    lo: int,
    hi: int,
    bins: int,
    closed: str = "left",
    scale: int = 1,
) -> Column:
    """Zero-based bin of ``numerator / scale`` over ``[lo, hi]`` in ``bins`` equal bins.

    ``closed="left"``: bins are ``[a, b)`` and the last one ``[a, b]``; values
    with ``lo <= x <= hi`` get ``floor(p)`` (``hi`` itself the last bin).
    ``closed="right"``: bins are ``(a, b]``; values with ``lo < x <= hi`` get
    ``ceil(p) - 1``, so ``lo`` itself is not binned. NULL, NaN and values out of
    range give NULL.
    """
    check_bin_args(lo, hi, bins, closed)
    if int(lo) != lo or int(hi) != hi or int(scale) != scale or scale < 1:
        raise ValueError("exact binning needs integer lo, hi and scale")
    x = (F.col(numerator) if isinstance(numerator, str) else numerator).cast("long")
    lo_s = F.lit(int(lo) * int(scale)).cast("long")
    hi_s = F.lit(int(hi) * int(scale)).cast("long")
    width = F.lit((int(hi) - int(lo)) * int(scale)).cast("long")
    offset = (x - lo_s) * F.lit(bins).cast("long")
    if closed == "left":
        b = F.least(_int_div(offset, width), F.lit(bins - 1).cast("long"))
        return F.when((x >= lo_s) & (x <= hi_s), b.cast("int"))
    b = _int_div(offset + width - F.lit(1).cast("long"), width) - F.lit(1).cast("long")
    return F.when((x > lo_s) & (x <= hi_s), b.cast("int"))


def bin_lower_edge(bin_col: Column | str, lo: float, hi: float, bins: int) -> Column:
    """``lo + bin * (hi - lo) / bins`` as a double."""
    b = F.col(bin_col) if isinstance(bin_col, str) else bin_col
    return F.lit(lo) + b * F.lit(hi - lo) / F.lit(bins)


def bin_upper_edge(bin_col: Column | str, lo: float, hi: float, bins: int) -> Column:
    """``lo + (bin + 1) * (hi - lo) / bins`` as a double."""
    b = F.col(bin_col) if isinstance(bin_col, str) else bin_col
    return F.lit(lo) + (b + F.lit(1)) * F.lit(hi - lo) / F.lit(bins)
