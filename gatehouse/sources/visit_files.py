"""Loading monthly visitor-record files into the typed visit table.

Two inputs are supported:

* records already split into the 27 text fields (``visit_log``), which only
  need their types (:func:`type_visits`);
* raw CSV lines with their file name and position (``visit_lines``), which are
  cleaned, split and bound to the 27 fields by position before typing
  (:func:`parse_visit_lines`), whatever the header spelling of the file.

Typing never fails: text that does not fit its type becomes NULL and the row
is kept. Binding by position absorbs renamed headers but would silently
misread a file whose columns were reordered.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gatehouse.functions import csvline
from gatehouse.functions.numbers import parse_count
from gatehouse.functions.times import with_parsed_times
from gatehouse.schema import (
    APPOINTMENT_TIME_COLUMNS,
    ARRIVAL_TIME_COLUMN,
    HEADER_TITLE,
    PARTY_SIZE_COLUMN,
    VISIT_FIELDS,
    VISIT_LOG_COLUMNS,
)

N_FIELDS = len(VISIT_FIELDS)


def type_visits(df: DataFrame) -> DataFrame:
    """Give split visit records their types, keeping every row and column order.

    The five appointment columns and ``toa`` become ``timestamp_ntz`` and
    ``total_people`` an ``int``; other columns are copied unchanged. Unused
    typed columns cost nothing: Catalyst prunes their expressions. Columns
    that are no longer text are left alone, so a table typed once and
    written can be passed to any job directly.
    """
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    appointment = [c for c in APPOINTMENT_TIME_COLUMNS if c in text]
    arrival = [c for c in (ARRIVAL_TIME_COLUMN,) if c in text]
    out = with_parsed_times(df, appointment, arrival)
    if PARTY_SIZE_COLUMN in text:
        out = out.withColumn(PARTY_SIZE_COLUMN, parse_count(F.col(PARTY_SIZE_COLUMN)))
    return out


TYPED_SUFFIX = "__typed"


def with_typed_copies(df: DataFrame) -> DataFrame:
    """Keep the text columns and add ``<name>__typed`` for each typed column present."""
    present = [c for c in APPOINTMENT_TIME_COLUMNS + (ARRIVAL_TIME_COLUMN, PARTY_SIZE_COLUMN) if c in df.columns]
    copies = df.withColumns({c + TYPED_SUFFIX: F.col(c) for c in present})
    appointment = [c + TYPED_SUFFIX for c in APPOINTMENT_TIME_COLUMNS if c in present]
    arrival = [c + TYPED_SUFFIX for c in (ARRIVAL_TIME_COLUMN,) if c in present]
    out = with_parsed_times(copies, appointment, arrival)
    if PARTY_SIZE_COLUMN in present:
        name = PARTY_SIZE_COLUMN + TYPED_SUFFIX
        out = out.withColumn(name, parse_count(F.col(name)))
    return out


def replace_null_tokens(df: DataFrame, tokens: tuple[str, ...] | list[str], columns: list[str] | None = None) -> DataFrame:
    """Turn values equal to any of ``tokens`` (exact, case-sensitive) into NULL.

    Applies to the given text columns, by default every string column.
    """
    if not tokens:
        return df
    cols = columns if columns is not None else [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    token_list = [F.lit(t) for t in tokens]
    return df.withColumns({c: F.when(~F.col(c).isin(*token_list) | F.col(c).isNull(), F.col(c)) for c in cols})


def classify_lines(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``line`` (cleaned text), ``is_empty``, ``is_header``, ``unclosed`` and ``fields``."""
    line = csvline.clean_line(F.col(text_col))
    return (
        lines.withColumn("line", line)
        .withColumn("is_empty", F.col("line") == F.lit(""))
        .withColumn("is_header", csvline.is_header(F.col("line")))
        .withColumn("unclosed", csvline.has_unclosed_quote(F.col("line")))
        .withColumn("fields", csvline.split_fields(F.col("line")))
    )


def record_lines(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """Lines that carry a record: not empty and not a header, with their ``fields``."""
    c = classify_lines(lines, text_col)
    return c.where(~F.col("is_empty") & ~F.col("is_header"))


def bind_fields(records: DataFrame, keep: list[str]) -> DataFrame:
    """Bind fields 1-27 by position to the visit column names; missing or empty fields are NULL."""
    fields = F.col("fields")
    return records.select(
        *keep, *[csvline.field_value(fields, i + 1).alias(name) for i, name in enumerate(VISIT_FIELDS)]
    )


def parse_visit_lines(lines: DataFrame) -> DataFrame:
    """Typed visit rows from raw lines ``(file_name, line_no, text)``.

    One row per line that is neither empty nor a header (after removing a
    byte-order mark and a trailing carriage return), repeats kept; extra fields
    are dropped and missing ones are NULL.
    """
    return type_visits(bind_fields(record_lines(lines), ["file_name", "line_no"]))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what a previous run wrote."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def load_visit_lines(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Parse raw lines, write the typed visit table at ``path`` and return it as written.

    A rerun overwrites the table; it never appends.
    """
    write_table(parse_visit_lines(lines), path)
    return spark.read.parquet(path)


def visit_csv_schema(header: str = HEADER_TITLE) -> StructType:
    """A 27-string schema named as in the header; only the positions matter."""
    return StructType([StructField(name, StringType(), True) for name in header.split(",")])


def read_visit_csv(
    spark: SparkSession, paths: str | list[str], null_tokens: tuple[str, ...] = (), folders: tuple[str, ...] = ()
) -> DataFrame:
    """Read headed visitor-record CSV files into the typed 27-column table.

    Fields are bound by position (``enforceSchema``), so both header spellings
    load into the same columns. Short rows are padded with NULL, extra fields
    dropped, and an empty field is NULL. ``null_tokens`` adds the alternative
    reading in which placeholder words are missing values too. ``folders``
    names the levels of ``name=value`` folders that the files lie in; their values become columns.
    """
    schema = StructType(visit_csv_schema().fields + [StructField(name, StringType(), True) for name in folders])
    raw = (
        spark.read.option("header", True)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .option("quote", '"')
        .option("escape", '"')
        .schema(schema)
        .csv(paths)
    )
    named = raw.toDF(*VISIT_FIELDS, *folders)
    return type_visits(replace_null_tokens(named, null_tokens))


def load_visits(
    spark: SparkSession, paths: str | list[str], cache: bool = False, null_tokens: tuple[str, ...] = ()
) -> DataFrame:
    """The typed visit table from headed CSV files; ``cache=True`` keeps it in
    memory (spilling to disk) for repeated queries. Call ``unpersist()`` when done."""
    df = read_visit_csv(spark, paths, null_tokens)
    return df.persist() if cache else df


def union_positional(frames: list[DataFrame]) -> DataFrame:
    """Append frames by position, keeping duplicates and the first frame's names."""
    if not frames:
        raise ValueError("union_positional needs at least one frame")
    return reduce(DataFrame.union, frames)


__all__ = [
    "N_FIELDS",
    "TYPED_SUFFIX",
    "with_typed_copies",
    "VISIT_LOG_COLUMNS",
    "bind_fields",
    "classify_lines",
    "load_visit_lines",
    "load_visits",
    "parse_visit_lines",
    "read_visit_csv",
    "record_lines",
    "replace_null_tokens",
    "type_visits",
    "union_positional",
    "visit_csv_schema",
    "write_table",
]
