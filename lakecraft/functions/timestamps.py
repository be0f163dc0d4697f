"""Parsing of event-time text into dates and timestamps.

Raw feeds write wall-clock text without a zone; every instant is read as UTC whatever the
session time zone is, by appending an explicit ``+0000`` offset before parsing. Text that does
not match a layout in full, or names an impossible date, becomes NULL (``try_`` functions), so
one bad value never fails a job under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ad-server timestamp layouts, tried in this order: (whole-text regex, Spark datetime pattern).
AD_TIMESTAMP_LAYOUTS: tuple[tuple[str, str], ...] = (
    (r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}\z", "MM/dd/yyyy HH:mm"),
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z", "yyyy-MM-dd'T'HH:mm:ss'Z'"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z", "yyyy-MM-dd HH:mm:ss"),
)

# Sales dates: month/day/four-digit year, one or two digit month and day.
SALES_DATE_REGEX = r"^\d{1,2}/\d{1,2}/\d{4}\z"
SALES_DATE_PATTERN = "M/d/yyyy"

# Web-log request time.
LOG_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"

# Social post time: seconds followed by a dot and one to three fraction digits.
POST_TIME_REGEX = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})\.(\d{1,3})\z"


def to_utc_timestamp_strict(text: Column, pattern: str) -> Column:
    """Parse ``text`` with ``pattern`` as a UTC wall clock; NULL when it does not parse."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z"))


def parse_mixed_timestamps(col: Column | str, layouts: Sequence[tuple[str, str]] = AD_TIMESTAMP_LAYOUTS) -> Column:
    """Read text in any of several whole-text layouts as a UTC timestamp, else NULL.

    The first layout whose regex matches the whole text decides the pattern; the layouts
    cannot match the same text, so the order only matters for speed.
    """
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for regex, pattern in layouts:
        branch = to_utc_timestamp_strict(c, pattern)
        expr = F.when(c.rlike(regex), branch) if expr is None else expr.when(c.rlike(regex), branch)
    return expr


def parse_temporal(col: Column | str, pattern: str, kind: str = "timestamp", regex: str | None = None) -> Column:
    """Parse one fixed layout as a date or UTC timestamp, NULL on failure.

    ``regex`` optionally restricts the accepted text first (for instance to four-digit years).
    """
    c = F.col(col) if isinstance(col, str) else col
    if kind == "date":
        parsed = _date_utc(c, pattern)
    elif kind == "timestamp":
        parsed = to_utc_timestamp_strict(c, pattern)
    else:
        raise ValueError(f"kind must be 'date' or 'timestamp', not {kind!r}")
    return F.when(c.rlike(regex), parsed) if regex else parsed


def _date_utc(c: Column, pattern: str) -> Column:
    # A date has no zone; parse the text at midnight UTC and keep the UTC calendar day.
    ts = F.try_to_timestamp(F.concat(c, F.lit(" 00:00:00 +0000")), F.lit(pattern + " HH:mm:ss Z"))
    return utc_date(ts)


def parse_sales_date(col: Column | str) -> Column:
    """Sales date text ``M/d/yyyy`` (one or two digit month and day) that names a real date."""
    return parse_temporal(col, SALES_DATE_PATTERN, kind="date", regex=SALES_DATE_REGEX)


def parse_post_timestamp(col: Column | str) -> Column:
    """Post time ``yyyy-MM-ddTHH:mm:ss.f`` with one to three fraction digits, as UTC; else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    whole = F.regexp_extract(c, POST_TIME_REGEX, 1)
    frac = F.rpad(F.regexp_extract(c, POST_TIME_REGEX, 2), 3, "0")
    text = F.concat(whole, F.lit("."), frac)
    return F.when(c.rlike(POST_TIME_REGEX), to_utc_timestamp_strict(text, "yyyy-MM-dd'T'HH:mm:ss.SSS"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    # From the epoch, because a wall clock in between would be ambiguous when clocks go back.
    return F.date_from_unix_date(F.floor(F.unix_timestamp(c) / 86_400).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day of an instant in UTC, 0 to 23, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.pmod(F.floor(F.unix_timestamp(c) / 3600), F.lit(24)).cast("int")


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def utc_hour_start(ts: Column | str) -> Column:
    """The instant truncated to the whole UTC hour (hours are whole in every zone offset used here)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_timestamp(c) / 3600) * 3600)


def floor_to_minutes(ts: Column | str, minutes: int) -> Column:
    """The instant rounded down to a multiple of ``minutes`` since the epoch."""
    c = F.col(ts) if isinstance(ts, str) else ts
    step = minutes * 60
    return F.timestamp_seconds(F.floor(F.unix_timestamp(c) / step) * step)


def time_parts(text: Column | str, ts: Column | str) -> dict[str, Column]:
    """String ``date`` (yyyy-MM-dd) and zero-padded ``hour`` (HH) of a parsed log time, NULL with it.

    The log text is a UTC wall clock, so the parts are cut from the text once it parsed.
    """
    t = F.col(text) if isinstance(text, str) else text
    parsed = F.col(ts) if isinstance(ts, str) else ts
    return {
        "date": F.when(parsed.isNotNull(), F.substring(t, 1, 10)),
        "hour": F.when(parsed.isNotNull(), F.substring(t, 12, 2)),
    }
