"""Column expressions for event time text and UTC instants.

Every expression here is independent of ``spark.sql.session.timeZone``: event
texts without a zone are read as UTC, and UTC calendar fields are computed from
epoch microseconds rather than through the session zone.  All of them are
built-in Catalyst expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# An ISO 8601 date or date-time as events write it:
# yyyy[-mm[-dd[(T| )hh:mm[:ss[.fraction]][Z|+hh:mm|-hh:mm]]]]
ISO_EVENT_TIME = (
    r"^\d{4}(?:-\d{2}(?:-\d{2}"
    r"(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?(?:Z|[+-]\d{2}:\d{2})?)?)?)?\z"
)
# The zone suffix of a date-time text.
ZONE_SUFFIX = r"(?:Z|[+-]\d{2}:\d{2})\z"

# The calendar date that starts a timestamp text: yyyy-mm-dd, yyyy-mm or yyyy,
# followed by the end of the text, a T or a space.
LEADING_DATE = r"^\d{4}(?:-\d{2}(?:-\d{2})?)?(?=\z|[T ])"

_DATE_ONLY_MAX_LENGTH = len("yyyy-mm-dd")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_instant(text: Column | str) -> Column:
    """The UTC instant an ISO 8601 event time text denotes, or null.

    Missing month/day default to 1, missing time to midnight and a missing zone
    to UTC.  Impossible values (2025-02-30, hour 24) and any other shape give
    null instead of failing the query.  One regular expression checks the
    shape; Spark's own cast reads the values, so the session time zone never
    applies: zoned texts carry their offset, zoneless ones get ``Z``, and
    dates become UTC midnight by arithmetic.
    """
    t = _col(text)
    date_only = F.length(t) <= _DATE_ONLY_MAX_LENGTH
    midnight = F.timestamp_seconds(F.unix_date(t.try_cast("date")).cast("bigint") * F.lit(86_400))
    # Spark's cast needs seconds before a zone: "yyyy-mm-ddThh:mm" gains ":00".
    has_seconds = F.substring(t, 17, 1) == F.lit(":")
    full = F.when(has_seconds, t).otherwise(F.concat(F.substring(t, 1, 16), F.lit(":00"), F.substring(t, 17, 64)))
    zoned = F.when(full.rlike(ZONE_SUFFIX), full).otherwise(F.concat(full, F.lit("Z")))
    return F.when(t.rlike(ISO_EVENT_TIME), F.when(date_only, midnight).otherwise(zoned.try_cast("timestamp")))


def text_date(text: Column | str) -> Column:
    """The calendar date written at the start of a timestamp text, without any zone shift.

    ``2025-03-05T23:30:00-05:00`` gives 2025-03-05 (its UTC date is the 6th);
    ``2025-03`` gives 2025-03-01; impossible dates and other shapes give null.
    """
    head = F.regexp_extract(_col(text), LEADING_DATE, 0)
    return F.when(F.length(head) > 0, head.try_cast("date"))


def _micros(ts: Column | str) -> Column:
    return F.unix_micros(_col(ts))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    us = _micros(ts)
    day = (us - F.pmod(us, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(day.cast("int"))


def utc_floor(ts: Column | str, seconds: int) -> Column:
    """Truncate an instant to a multiple of ``seconds`` since the epoch (UTC hours, minutes...)."""
    us = _micros(ts)
    step = F.lit(seconds * MICROS_PER_SECOND)
    return F.timestamp_micros(us - F.pmod(us, step))


def iso_week_monday(d: Column | str) -> Column:
    """The Monday of the ISO week containing a date."""
    return F.trunc(_col(d), "week")


def format_event_time(ts: Column | str) -> Column:
    """Render an instant as the producer does: ``yyyy-mm-ddThh:mm:ss[.ffffff]+00:00`` in UTC.

    The six fraction digits are written only when the microseconds are not zero.
    A null instant gives null.
    """
    us = _micros(ts)
    rem = F.pmod(us, F.lit(MICROS_PER_DAY))
    day = ((us - rem) / F.lit(MICROS_PER_DAY)).cast("int")

    def two(v: Column) -> Column:
        return F.lpad(v.cast("string"), 2, "0")

    hh = F.floor(rem / F.lit(3_600 * MICROS_PER_SECOND))
    mm = F.pmod(F.floor(rem / F.lit(60 * MICROS_PER_SECOND)), F.lit(60))
    ss = F.pmod(F.floor(rem / F.lit(MICROS_PER_SECOND)), F.lit(60))
    frac = F.pmod(rem, F.lit(MICROS_PER_SECOND))
    fraction = F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.concat(
        F.date_from_unix_date(day).cast("string"), F.lit("T"),
        two(hh), F.lit(":"), two(mm), F.lit(":"), two(ss), fraction, F.lit("+00:00"),
    )


def whole_seconds(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in whole seconds, truncated toward zero."""
    diff = _micros(later) - _micros(earlier)
    return F.when(diff >= 0, F.floor(diff / F.lit(MICROS_PER_SECOND))).otherwise(
        -F.floor(-diff / F.lit(MICROS_PER_SECOND))
    ).cast("bigint")
