"""Column expressions over raw access-log lines.

Every function here returns a ``Column`` built from Spark's built-in
functions, so it runs inside whole-stage code generation and never leaves
the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.functions import patterns


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def client_ip(line: str | Column = "line") -> Column:
    """The text before the first space; NULL for a blank line or a leading space."""
    return F.nullif(F.regexp_extract(_col(line), patterns.CLIENT, 1), F.lit(""))


def request_path(line: str | Column = "line") -> Column:
    """The positional request path, or NULL when the line has none."""
    return F.nullif(F.regexp_extract(_col(line), patterns.REQUEST_PATH, 1), F.lit(""))


def is_access_line(line: str | Column = "line") -> Column:
    """True when the line fits the Common Log Format, False otherwise (never NULL)."""
    return F.coalesce(_col(line).rlike(patterns.CLF), F.lit(False))


def clf_group(line: str | Column, index: int) -> Column:
    """Group ``index`` (1-9) of the Common Log Format match, '' when absent."""
    return F.regexp_extract(_col(line), patterns.CLF, index)


# CLF groups that are never empty on a matching line (all but the protocol),
# so a non-empty value also shows that the line fits the format.
NON_EMPTY_GROUPS = frozenset({1, 2, 3, 4, 5, 6, 8, 9})


def accepted_group(line: str | Column, index: int) -> Column:
    """Group ``index`` of an accepted line, NULL for a rejected one.

    One regex evaluation answers both questions: for the groups in
    ``NON_EMPTY_GROUPS`` an empty result means the line did not match.
    """
    if index not in NON_EMPTY_GROUPS:
        raise ValueError(f"group {index} may be empty on an accepted line")
    return F.nullif(clf_group(line, index), F.lit(""))


def _dash_is_null(c: Column) -> Column:
    return F.nullif(c, F.lit("-"))


# The order in which one match lists its groups.  The time may hold a line
# break but no "]", so it comes last and ends at the first break followed by one.
_LISTED = (1, 2, 3, 5, 6, 7, 8, 9, 4)


def request_match(line: str | Column = "line") -> Column:
    """The texts of all nine groups of an accepted line, from one match."""
    listed = "\n".join(f"${group}" for group in _LISTED) + "\n]"
    return F.split(F.regexp_replace(_col(line), patterns.CLF, listed), "\n", len(_LISTED))


def fields_of_match(match: str | Column) -> list[Column]:
    """The nine typed request columns, from what :func:`request_match` gives."""
    found = _col(match)
    g = {patterns.CLF_FIELDS[group - 1]: found[at] for at, group in enumerate(_LISTED)}
    g["time"] = F.substring_index(g["time"], "\n]", 1)
    return [
        g["ip"].alias("ip"),
        _dash_is_null(g["identity"]).alias("identity"),
        _dash_is_null(g["username"]).alias("username"),
        g["time"].alias("time"),
        g["method"].alias("method"),
        g["url"].alias("url"),
        g["protocol"].alias("protocol"),
        g["status"].try_cast("int").alias("status"),
        _dash_is_null(g["size"]).try_cast("bigint").alias("size"),
    ]


def request_fields(line: str | Column = "line") -> list[Column]:
    """The nine typed request columns of an accepted line.

    ``identity``, ``username`` and ``size`` are NULL when written as '-';
    ``protocol`` is '' when the request has none; ``time`` stays text.
    Only meaningful on lines for which :func:`is_access_line` holds.
    """
    return fields_of_match(request_match(line))


def utc_time(time: str | Column = "time") -> Column:
    """The CLF time text as a zone-less UTC timestamp, NULL when unreadable.

    The text must be ``dd/MMM/yyyy:HH:mm:ss +hhmm`` (English month
    abbreviation); one parse turns it into an instant with its offset
    applied, and the instant is written back as UTC wall-clock time, so the
    session time zone plays no part.
    """
    return utc_wall_clock(event_instant(time))


def utc_hour(utc: str | Column = "utc") -> Column:
    """A zone-less UTC time cut down to its hour.

    ``date_trunc`` would pass it through the session time zone, where two
    hours merge or one is missing when clocks change.
    """
    t = _col(utc)
    seconds = F.second(t).cast("decimal(18,6)")
    return t - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(t), seconds)


def event_instant(time: str | Column = "time") -> Column:
    """The CLF time text as a ``TIMESTAMP`` instant (offset applied), NULL when unreadable.

    For event-time windows and watermarks, which need an instant.
    """
    t = _col(time)
    return F.when(
        t.rlike(patterns.CLF_TIME), F.try_to_timestamp(t, F.lit("dd/MMM/yyyy:HH:mm:ss Z"))
    )


def utc_wall_clock(instant: str | Column) -> Column:
    """A ``TIMESTAMP`` instant as a zone-less UTC time, whatever the session zone."""
    micros = F.unix_micros(_col(instant))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), (micros / F.lit(1_000_000)).cast("decimal(18,6)")
    )
