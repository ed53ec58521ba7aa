"""Parsing and formatting of the time texts found in API bodies and feeds.

All results are UTC instants; the session time zone must be UTC
(``stratus.session.ensure_utc``) for zone-less text and for formatting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time as the weather feed carries it: date, 'T' (or a space),
# hours and minutes, optional seconds and fraction, optional zone.
ISO_DATETIME = (r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?"
                r"(Z|[+-]\d{2}(:?\d{2})?)?$")
# Airport-board time: minute precision with a literal Z, e.g. 2026-07-01 10:05Z.
BOARD_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}Z$"
# ISO-8601 with seconds and a zone, as fetch times are written.
ISO_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_timestamp(text: Column | str) -> Column:
    """Weather time text to a UTC timestamp.

    Absent seconds (as in hourly archive entries) count as 0; any ISO-8601
    date-time is read, converted to UTC when it carries a zone and taken as UTC
    when it does not. Text of any other
    shape, or an impossible date such as month 13, gives null.
    """
    t = _col(text)
    completed = F.regexp_replace(t, r"^(.{10}[T ]\d{2}:\d{2})(?!:)", "$1:00")
    return F.when(t.rlike(ISO_DATETIME), completed.try_cast("timestamp"))


def board_or_iso_timestamp(text: Column | str) -> Column:
    """Flight time text to a UTC timestamp.

    Board text ``YYYY-MM-DD HH:MMZ`` is that minute in UTC; ISO-8601 with
    seconds and a zone is converted to UTC; anything else (``TBD``, a bare
    date, a zone-less time) gives null.
    """
    t = _col(text)
    board = F.concat(F.substring(t, 1, 16), F.lit(":00Z"))
    return (F.when(t.rlike(BOARD_TIME), board.try_cast("timestamp"))
            .when(t.rlike(ISO_WITH_ZONE), t.try_cast("timestamp")))


def pg_timestamptz_text(ts: Column | str) -> Column:
    """A timestamp as SQL ``timestamptz::text`` renders it in UTC:
    ``yyyy-MM-dd HH:mm:ss+00``, with ``.`` and the fraction of a second
    (trailing zeros removed) only when the fraction is nonzero."""
    t = _col(ts)
    micros = F.unix_micros(t) - F.unix_seconds(t) * 1_000_000
    micros = F.pmod(micros, F.lit(1_000_000))
    fraction = F.when(micros != 0, F.concat(
        F.lit("."), F.regexp_replace(F.lpad(micros.cast("string"), 6, "0"), "0+$", "")))
    return F.concat(F.date_format(t, "yyyy-MM-dd HH:mm:ss"),
                    F.coalesce(fraction, F.lit("")), F.lit("+00"))


def iso_utc_text(ts: Column | str) -> Column:
    """A timestamp as ISO-8601 UTC text with microseconds and ``+00:00``,
    the form live readings and fetch times are published in."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")
