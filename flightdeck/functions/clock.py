"""Clock times without a date, and the delays derived from them.

Times arrive as text such as ``08:05:00``.  Parsing is deliberately lenient,
so that sloppy but readable feed values still count: a time is valid when
it *begins* with ``H:M:S`` where each part is one or two ASCII digits, and any
later text is ignored.  So ``7:05:00`` is 25500 s, ``24:00:00`` is 86400 s,
``19:45:00.000`` and ``9:30:00 PM`` read as their leading ``H:M:S``, while
``NA``, ``12:3`` and ``--:--:--`` do not parse.  A match is at least five
characters long, so "longer than three characters" holds for every parsed
time.

No date is involved: a flight scheduled at 23:50 that leaves at 00:10 has a
delay of -1420 minutes.  ``plans.delays.midnight_wrap_suspects`` lists such
rows instead of silently correcting them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading H:M:S with one or two ASCII digits per part.
CLOCK_PREFIX = r"^[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clock_valid(time: str | Column) -> Column:
    """True when the time begins with ``H:M:S`` (1-2 ASCII digits per part).

    An anchored ``rlike`` is much cheaper than extracting the parts, so
    filters test validity with this and compute seconds only for rows that
    pass.
    """
    return _col(time).rlike(CLOCK_PREFIX)


def _clock_head(time: str | Column) -> Column:
    """The leading ``H:M:S`` of a time, or null when it does not begin with one."""
    return F.regexp_substr(_col(time), F.lit(CLOCK_PREFIX))


def clock_seconds(time: str | Column) -> Column:
    """Seconds after midnight (``H*3600 + M*60 + S``) as bigint, or null.

    The parts are cut from the validated prefix with ``substring_index``;
    they are digits only, so a plain cast never fails, and a time that does
    not parse yields a null prefix and a null result without any exception
    being raised per row.
    """
    head = _clock_head(time)
    hours = F.substring_index(head, ":", 1)
    minutes = F.substring_index(F.substring_index(head, ":", 2), ":", -1)
    seconds = F.substring_index(head, ":", -1)
    return hours.cast("bigint") * 3600 + minutes.cast("bigint") * 60 + seconds.cast("bigint")


def clock_hour(time: str | Column) -> Column:
    """The ``H`` of a parseable clock time as int (24 and above kept), or null."""
    return F.substring_index(_clock_head(time), ":", 1).cast("int")


def minutes_between(start_s: Column, end_s: Column) -> Column:
    """Whole minutes from ``start_s`` to ``end_s``, truncated toward zero.

    The quotient of two integers is exact in double precision whenever it is
    whole, and otherwise at least 1/60 away from the next integer, so the cast
    truncates exactly like integer division.
    """
    return ((end_s - start_s) / F.lit(60)).cast("bigint")


def delay_minutes(scheduled: str | Column, actual: str | Column) -> Column:
    """Actual minus scheduled time in whole minutes; null if either fails to parse."""
    return minutes_between(clock_seconds(scheduled), clock_seconds(actual))


def delay_or_sentinel(scheduled: str | Column, actual: str | Column) -> Column:
    """Delay in minutes, with ``-1`` when either time is the empty string.

    ``-1`` marks a cancelled flight (empty actual time) in per-flight
    listings.  Note that ``-1`` is also the value of a departure 60 to 119
    seconds early.  A non-empty
    time that does not parse gives null.
    """
    s, a = _col(scheduled), _col(actual)
    return F.when((s == "") | (a == ""), F.lit(-1).cast("bigint")).otherwise(
        delay_minutes(s, a)
    )
