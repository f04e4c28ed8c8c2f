"""Post time parsing that never fails the job.

A post's time is its ``timestamp_ms`` text when that is made only of decimal
digits, else its ``created_at`` text in either the feed's classic form
(``Wed Aug 26 13:08:45 +0000 2015``) or ISO form (``2015-08-26T13:08:45Z``),
both UTC; anything else is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS_ONLY = r"^[0-9]+\z"
CLASSIC_FORM = (
    r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
    r"[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}\z"
)
ISO_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"

# Largest epoch-millisecond value whose microseconds still fit in 64 bits.
MAX_EPOCH_MILLIS = 9_223_372_036_854_775


def is_digits(text: Column) -> Column:
    """True when ``text`` is one or more ASCII digits and nothing else."""
    return F.coalesce(text.rlike(DIGITS_ONLY), F.lit(False))


def epoch_millis_text(text: Column) -> Column:
    """Digits-only text as a 64-bit integer; null otherwise or beyond 64 bits."""
    return F.when(is_digits(text), text.try_cast("bigint"))


def created_at_millis(created_at: Column) -> Column:
    """Epoch milliseconds of a classic or ISO ``created_at`` text, else null."""
    classic = F.when(
        created_at.rlike(CLASSIC_FORM),
        F.unix_millis(
            F.try_to_timestamp(F.substring(created_at, 5, 100), F.lit("MMM dd HH:mm:ss Z yyyy"))
        ),
    )
    iso = F.when(
        created_at.rlike(ISO_FORM),
        F.unix_millis(F.try_to_timestamp(created_at, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))),
    )
    return F.coalesce(classic, iso)


def post_time_millis(timestamp_ms: Column, created_at: Column) -> Column:
    """The post time in epoch milliseconds, or null when neither field parses."""
    return F.coalesce(epoch_millis_text(timestamp_ms), created_at_millis(created_at))


def _in_range(ms: Column) -> Column:
    """``ms`` where a timestamp can hold it, else null."""
    return F.when(ms <= F.lit(MAX_EPOCH_MILLIS), ms)


def millis_to_timestamp(ms: Column) -> Column:
    """The instant of an epoch-millisecond value; null beyond what a timestamp can hold."""
    return F.timestamp_millis(_in_range(ms))


def utc_date(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond value, whatever the session zone."""
    return F.date_from_unix_date(F.floor(_in_range(ms) / F.lit(86_400_000)).try_cast("int"))


def utc_hour(ts: Column) -> Column:
    """A timestamp truncated to its UTC hour, whatever the session zone."""
    hours = F.floor(F.unix_millis(ts) / F.lit(3_600_000))
    return F.timestamp_millis(hours * F.lit(3_600_000))
