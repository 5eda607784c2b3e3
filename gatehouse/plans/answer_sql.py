"""DuckDB SQL that states what the visit-log jobs return, used to test them.

Each job module keeps its own statement as a top-level ``*_SQL`` constant; the
pieces here are the shared parts: the typing rules of the visit log written in
DuckDB's dialect, and builders for the ranking and histogram shapes. The
statements read tables registered as views under their own names.
"""

from __future__ import annotations

from gatehouse.schema import HEADER_TITLE, HEADER_UPPER, VISIT_FIELDS, VISIT_LOG_COLUMNS

# M/d/yyyy H:mm, whole text, then DuckDB's strict parser rejects impossible dates and hours.
APPOINTMENT_TEXT_RE = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}"
# MMM d yyyy h:mm plus AM/PM after trimming and collapsing spaces.
ARRIVAL_TEXT_RE = "[A-Za-z]{3} [0-9]{1,2} [0-9]{4} [0-9]{1,2}:[0-9]{2}[AaPp][Mm]"


def appointment_sql(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, '{APPOINTMENT_TEXT_RE}') THEN try_strptime({col}, '%m/%d/%Y %H:%M') END)"


def arrival_sql(col: str) -> str:
    n = f"regexp_replace(trim({col}), ' +', ' ', 'g')"
    return (
        f"(CASE WHEN regexp_full_match({n}, '{ARRIVAL_TEXT_RE}') "
        f"AND TRY_CAST(split_part(split_part({n}, ' ', 4), ':', 1) AS INTEGER) BETWEEN 1 AND 12 "
        f"THEN try_strptime({n}, '%b %d %Y %I:%M%p') END)"
    )


def count_text_sql(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, '[0-9]+') THEN TRY_CAST({col} AS INTEGER) END)"


def _typed_select(table: str, leading: tuple[str, ...] = (), columns: tuple[str, ...] = VISIT_LOG_COLUMNS) -> str:
    exprs = list(leading)
    for c in columns:
        if c in ("appt_made", "appt_start", "appt_end", "appt_cancel", "last_entry"):
            exprs.append(f"{appointment_sql(c)} AS {c}")
        elif c == "toa":
            exprs.append(f"{arrival_sql(c)} AS {c}")
        elif c == "total_people":
            exprs.append(f"{count_text_sql(c)} AS {c}")
        else:
            exprs.append(c)
    return "SELECT " + ", ".join(exprs) + f" FROM {table}"


# The visit log with its seven typed columns (the typing job's answer).
TYPED_VISIT_LOG_SQL = _typed_select("visit_log")


def with_typed(body: str) -> str:
    """``body`` reading the typed log as ``v``."""
    return f"WITH v AS ({TYPED_VISIT_LOG_SQL}) {body}"


def order_keys_sql(keys: tuple[str, ...] | list[str]) -> str:
    return ", ".join(f"{k} ASC NULLS LAST" for k in keys)


def ranking_sql(keys, where: str = "", k: int = 10, rowcount: bool = False) -> str:
    cols = ", ".join(keys)
    counter = "count(*)" if rowcount else "count(last_name)"
    conds = [f"{c} IS NOT NULL" for c in keys] if rowcount else []
    if where:
        conds.append(where)
    w = (" WHERE " + " AND ".join(conds)) if conds else ""
    return (
        f"SELECT {cols}, {counter} AS n FROM visit_log{w} GROUP BY {cols} "
        f"ORDER BY n DESC, {order_keys_sql(keys)} LIMIT {k}"
    )


def histogram_sql(value_sql: str, lo: int, hi: int, bins: int, closed: str = "left", scale: int = 1) -> str:
    """Histogram of ``value_sql / scale`` over the typed log ``v``, exact integer binning."""
    lo_s, hi_s, width = lo * scale, hi * scale, (hi - lo) * scale
    if closed == "left":
        b = f"CASE WHEN x >= {lo_s} AND x <= {hi_s} THEN least((x - {lo_s}) * {bins} // {width}, {bins - 1}) END"
    else:
        b = f"CASE WHEN x > {lo_s} AND x <= {hi_s} THEN ((x - {lo_s}) * {bins} + {width} - 1) // {width} - 1 END"
    return with_typed(
        f", x AS (SELECT CAST({value_sql} AS BIGINT) AS x FROM v), "
        f"b AS (SELECT CAST({b} AS INTEGER) AS bin FROM x), "
        f"allbins AS (SELECT CAST(range AS INTEGER) AS bin FROM range({bins})) "
        f"SELECT a.bin, {lo} + a.bin * {hi - lo} / {bins} AS bin_lo, {lo} + (a.bin + 1) * {hi - lo} / {bins} AS bin_hi, "
        f"count(b.bin) AS n FROM allbins a LEFT JOIN b ON a.bin = b.bin GROUP BY a.bin"
    )


LATENESS_SECONDS_SQL = "date_diff('second', appt_start, toa)"
DURATION_SECONDS_SQL = "date_diff('second', appt_start, appt_end)"


def wrapped_sql(seconds_sql: str) -> str:
    return f"((({seconds_sql}) % 86400 + 86400) % 86400)"


# ---------------------------------------------------------------- raw CSV lines

HEADER_UPPER_SQL = "'" + HEADER_UPPER + "'"
HEADER_TITLE_SQL = "'" + HEADER_TITLE + "'"


def clean_line_sql(col: str) -> str:
    """Drop a leading byte-order mark and a trailing carriage return."""
    return f"regexp_replace(regexp_replace({col}, '^' || chr(65279), ''), '\\r$', '')"


def quote_count_sql(line: str) -> str:
    return f"(length({line}) - length(replace({line}, '\"', '')))"


def fields_sql(line: str) -> str:
    """The field list of a cleaned line: commas outside quotes split, quotes resolved.

    Splitting on the quote character leaves the text outside quotes in the odd
    pieces; their commas become a separator that cannot occur in the data.
    """
    closed = f"(CASE WHEN {quote_count_sql(line)} % 2 = 1 THEN {line} || '\"' ELSE {line} END)"
    marked = (
        f"array_to_string(list_transform(string_split({closed}, '\"'), "
        f"lambda x, i: CASE WHEN i % 2 = 1 THEN replace(x, ',', chr(31)) ELSE x END), '\"')"
    )
    return (
        f"list_transform(string_split({marked}, chr(31)), lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '\"') "
        f"AND ends_with(f, '\"') THEN replace(substring(f, 2, length(f) - 2), '\"\"', '\"') ELSE f END)"
    )


# Raw lines with their cleaned text, flags and field lists.
CLASSIFIED_LINES_SQL = (
    f"SELECT file_name, line_no, text, line, line = '' AS is_empty, line IN ({HEADER_UPPER_SQL}, {HEADER_TITLE_SQL}) AS is_header, "
    f"{quote_count_sql('line')} % 2 = 1 AS unclosed, {fields_sql('line')} AS f "
    f"FROM (SELECT *, {clean_line_sql('text')} AS line FROM visit_lines)"
)

# Record lines bound by position to the 27 text fields.
BOUND_LINES_SQL = (
    "SELECT file_name, line_no, "
    + ", ".join(f"NULLIF(f[{i + 1}], '') AS {c}" for i, c in enumerate(VISIT_FIELDS))
    + f" FROM ({CLASSIFIED_LINES_SQL}) WHERE NOT is_empty AND NOT is_header"
)

# The typed visit table loaded from raw lines.
LOADED_VISITS_SQL = _typed_select(f"({BOUND_LINES_SQL})", leading=("file_name", "line_no"), columns=VISIT_FIELDS)
