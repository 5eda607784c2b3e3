"""Zone-free parsing, arithmetic and formatting of the visitor-log time columns.

The files write wall-clock times without a zone. Parsing appends an explicit
``+0000`` offset to the text and lets Spark's datetime parser read it as an
instant, so the result never depends on the session time zone and a
wall-clock time that a daylight-saving change skips is kept as written. The
instant's epoch seconds are then added to the zone-free epoch to give a
``timestamp_ntz``. Spark's parser resolves dates strictly (2/30 and hour 24
are invalid) under its default parser policy; the ``try_`` form turns bad text
into NULL whatever the ANSI setting is, and a whole-text pattern check rejects
shapes the parser would accept loosely (two-digit years, extra text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Month abbreviations as written in the arrival column (English, any case in the data).
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Source formats: appointment-style times and the 12-hour arrival time.
APPOINTMENT_FORMAT = "M/d/yyyy H:mm"
ARRIVAL_FORMAT = "MMM d yyyy h:mma"
# Whole text of an appointment-format time: M/d/yyyy H:mm.
APPOINTMENT_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$"
# Arrival text after trimming and collapsing spaces: MMM d yyyy h:mm followed by AM or PM.
ARRIVAL_PATTERN = r"^[A-Za-z]{3} [0-9]{1,2} [0-9]{4} [0-9]{1,2}:[0-9]{2}[AaPp][Mm]$"

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _utc_epoch_seconds(text: Column, fmt: str) -> Column:
    """Epoch seconds of ``text`` read in ``fmt`` as a UTC wall-clock time; NULL if it does not parse."""
    return F.unix_seconds(F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(fmt + " Z")))


def epoch_ntz() -> Column:
    """1970-01-01 00:00 as a zone-free timestamp (cast from text, so no zone is applied)."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz_from_epoch_seconds(seconds: Column) -> Column:
    """The zone-free timestamp ``seconds`` after 1970-01-01 00:00."""
    return epoch_ntz() + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)"))


def parse_appointment_time(text: Column | str) -> Column:
    """Parse ``M/d/yyyy H:mm`` (one- or two-digit month, day and hour, four-digit
    year, two-digit minute) into ``timestamp_ntz``; anything else is NULL.

    Impossible dates (2/30), hour 24, seconds, two-digit years, bare dates and
    surrounding spaces all give NULL.
    """
    t = _col(text)
    return F.when(t.rlike(APPOINTMENT_PATTERN), ntz_from_epoch_seconds(_utc_epoch_seconds(t, APPOINTMENT_FORMAT)))


def normalize_arrival_text(text: Column | str) -> Column:
    """Trim the arrival text and collapse each run of spaces to one space."""
    return F.regexp_replace(F.trim(_col(text)), " +", " ")


def parse_arrival_time(text: Column | str) -> Column:
    """Parse the 12-hour arrival text (``Jul  4 2030  9:05AM``) into ``timestamp_ntz``.

    The text is trimmed and space runs collapsed; it must then be a three-letter
    English month (any case), day, four-digit year, hour 1-12, two-digit minute
    and AM/PM (any case). 12AM is midnight and 12PM noon; everything else,
    including 13PM and the appointment format, is NULL.
    """
    n = normalize_arrival_text(text)
    return F.when(n.rlike(ARRIVAL_PATTERN), ntz_from_epoch_seconds(_utc_epoch_seconds(n, ARRIVAL_FORMAT)))


def with_parsed_times(df: DataFrame, appointment_cols, arrival_cols) -> DataFrame:
    """Replace text columns by their parsed timestamps, in place."""
    parsed = {c: parse_appointment_time(F.col(c)) for c in appointment_cols}
    parsed.update({c: parse_arrival_time(F.col(c)) for c in arrival_cols})
    return df.withColumns(parsed) if parsed else df


def interval_seconds(interval: Column) -> Column:
    """Whole seconds of a day-time interval."""
    return interval.cast("interval second").cast("long")


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00 of a zone-free timestamp.

    Subtracting two ``timestamp_ntz`` values is wall-clock arithmetic, so no
    session time zone is involved (``timestamp_diff`` would convert to the
    session zone first and shift times inside a daylight-saving gap).
    """
    return interval_seconds(_col(ts) - epoch_ntz())


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Signed whole seconds from ``start`` to ``end``; NULL if either is NULL."""
    return interval_seconds(_col(end) - _col(start))


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """:func:`seconds_between` for zone-free times without fractions of a second, such as parsed ones.

    Plain subtraction of epoch seconds (``unix_timestamp`` applies no zone to
    ``timestamp_ntz``), several times as fast as intervals where rows are many.
    """
    return F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))


def minutes_from_seconds(seconds: Column | str) -> Column:
    """Fractional minutes of a whole-second difference."""
    return _col(seconds) / F.lit(60.0)


def wrap_day(seconds: Column | str) -> Column:
    """The within-day part of a difference: seconds modulo 86400 in 0..86399."""
    return F.pmod(_col(seconds), F.lit(SECONDS_PER_DAY).cast("long"))


def month_text(ts: Column | str) -> Column:
    """``yyyy-MM`` of a zone-free timestamp."""
    t = _col(ts)
    return F.when(t.isNotNull(), F.format_string("%04d-%02d", F.year(t), F.month(t)))


def calendar_date(ts: Column | str) -> Column:
    """The calendar date of a zone-free timestamp."""
    return _col(ts).cast("date")


def format_appointment_time(ts: Column | str) -> Column:
    """Write a timestamp back as ``M/d/yyyy H:mm``, built from its wall-clock parts."""
    t = _col(ts)
    return F.when(
        t.isNotNull(), F.format_string("%d/%d/%04d %d:%02d", F.month(t), F.dayofmonth(t), F.year(t), F.hour(t), F.minute(t))
    )


def format_arrival_time(ts: Column | str) -> Column:
    """Write a timestamp back as ``MMM dd yyyy hh:mmAM`` with space-padded day and hour."""
    t = _col(ts)
    months = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    h = F.hour(t)
    hour12 = F.when(F.pmod(h, F.lit(12)) == 0, F.lit(12)).otherwise(F.pmod(h, F.lit(12)))
    half = F.when(h < 12, F.lit("AM")).otherwise(F.lit("PM"))
    return F.when(
        t.isNotNull(),
        F.format_string(
            "%s %2d %04d %2d:%02d%s",
            F.try_element_at(months, F.month(t)),
            F.dayofmonth(t),
            F.year(t),
            hour12,
            F.minute(t),
            half,
        ),
    )


def truncate_to_hour(ts: Column | str) -> Column:
    """The zone-free timestamp cut down to its hour (``date_trunc`` would return a
    session-zone timestamp and move times inside a daylight-saving gap)."""
    t = _col(ts)
    return t - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(t), F.second(t).cast("decimal(18,6)"))


def as_instant(ts: Column | str) -> Column:
    """The zone-free wall-clock time read as a UTC instant (``timestamp``), for
    streaming watermarks and windows, which need instants; the mapping is
    epoch arithmetic, so it is the same in every session time zone."""
    return F.timestamp_seconds(epoch_seconds(ts))


def ntz_from_instant(ts: Column | str) -> Column:
    """Back from :func:`as_instant`: the UTC wall clock of an instant as ``timestamp_ntz``."""
    return ntz_from_epoch_seconds(F.unix_seconds(_col(ts)))


def strict(text: Column | str, parsed: Column, column_name: str) -> Column:
    """``parsed``, but fail the query where ``text`` is present and did not parse."""
    t = _col(text)
    message = F.concat(F.lit(f"unparseable {column_name}: "), t)
    return F.when(t.isNotNull() & parsed.isNull(), F.raise_error(message).cast("timestamp_ntz")).otherwise(parsed)


def parse_times(df: DataFrame, appointment_cols=(), arrival_cols=(), strict_mode: bool = False) -> DataFrame:
    """Parse the given columns in place; with ``strict_mode`` a present but
    unparseable text fails the job instead of becoming NULL."""
    out = {}
    for c in appointment_cols:
        p = parse_appointment_time(F.col(c))
        out[c] = strict(F.col(c), p, c) if strict_mode else p
    for c in arrival_cols:
        p = parse_arrival_time(F.col(c))
        out[c] = strict(F.col(c), p, c) if strict_mode else p
    return df.withColumns(out) if out else df
