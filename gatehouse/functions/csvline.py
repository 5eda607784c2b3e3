"""Splitting raw CSV lines of the monthly files into fields, as Spark expressions.

A raw line may start with a byte-order mark and end with a carriage return.
Fields are separated by commas outside double quotes; a quoted field loses its
outer quotes and a doubled quote inside it stands for one quote. An unclosed
quote runs to the end of the line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatehouse.schema import HEADER_TITLE, HEADER_UPPER

BYTE_ORDER_MARK = "\ufeff"
# Marks separating commas while a line is re-split. Where a line holds this
# character or the escape itself, they are escaped until the line is split.
FIELD_MARK = "\u001f"
ESCAPE = "\u001e"


def clean_line(text: Column | str) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return."""
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.regexp_replace(t, "^" + BYTE_ORDER_MARK, ""), r"\r\z", "")


def quote_count(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))


def has_unclosed_quote(line: Column) -> Column:
    """True when the line holds an odd number of double quotes."""
    return F.pmod(quote_count(line), F.lit(2)) == 1


def is_header(line: Column) -> Column:
    """True for a header line in either spelling."""
    return line.isin(HEADER_UPPER, HEADER_TITLE)


def header_spelling(line: Column) -> Column:
    """``upper`` or ``title`` for a header line, else NULL."""
    return F.when(line == F.lit(HEADER_UPPER), F.lit("upper")).when(line == F.lit(HEADER_TITLE), F.lit("title"))


def raw_fields(line: Column) -> Column:
    """Split a cleaned line on commas outside quotes; fields keep their quotes.

    Splitting on the quote character leaves the text outside quotes in the
    even-numbered pieces; their commas are marked, the pieces rejoined and the
    line split on the mark. Linear in the line length (a look-ahead pattern
    would rescan the rest of the line at every comma). An unclosed quote is
    closed at the end of the line first, so the rest of the line after it
    stays one field.
    """
    closed = F.when(has_unclosed_quote(line), F.concat(line, F.lit('"'))).otherwise(line)
    escaped = F.replace(F.replace(closed, F.lit(ESCAPE), F.lit(ESCAPE + "0")), F.lit(FIELD_MARK), F.lit(ESCAPE + "1"))
    pieces = F.split(escaped, '"', -1)
    marked = F.transform(
        pieces, lambda x, i: F.when(i % 2 == 0, F.replace(x, F.lit(","), F.lit(FIELD_MARK))).otherwise(x)
    )
    return F.transform(
        F.split(F.array_join(marked, '"'), FIELD_MARK, -1),
        lambda x: F.replace(F.replace(x, F.lit(ESCAPE + "1"), F.lit(FIELD_MARK)), F.lit(ESCAPE + "0"), F.lit(ESCAPE)),
    )


def unquote(field: Column) -> Column:
    """Strip the outer quotes of a quoted field and undouble its inner quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - F.lit(2))
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(line: Column) -> Column:
    """Field values of a cleaned line, quotes resolved; empty fields stay empty text.

    Lines without a quote character (nearly all) take a plain split; only
    quoted lines go through the quote-aware path, whose array lambdas are
    evaluated without code generation.
    """
    has_quote = F.instr(line, '"') > 0
    return F.when(has_quote, F.transform(raw_fields(line), unquote)).otherwise(F.split(line, ",", -1))


def field_value(fields: Column, position: int) -> Column:
    """The 1-based field, NULL when missing or empty."""
    v = F.get(fields, position - 1)
    return F.when(v != F.lit(""), v)
