"""Typing of raw text values: counts, rates, instants, run dates and names.

Every parser is total: text that does not convert gives NULL instead of failing
the job, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal numeral: optional sign, digits, optional fraction.
PLAIN_NUMERAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# ISO-8601 date-time with an explicit offset, with or without a fraction.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"
# A calendar date written year-month-day with a four-digit year.
YMD_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# The run date segment of a bronze path: the digits and hyphens after 'run_date='.
RUN_DATE_IN_PATH = r"run_date=([0-9-]*)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_count(text: Column | str) -> Column:
    """Count from text: a plain numeral truncated toward zero, in the int64 range, else NULL."""
    t = _col(text).cast("string")
    whole = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.when(t.rlike(PLAIN_NUMERAL), whole.try_cast("bigint"))


def parse_decimal(text: Column | str) -> Column:
    """Rate or amount from text: the nearest double of a plain numeral, else NULL."""
    t = _col(text).cast("string")
    return F.when(t.rlike(PLAIN_NUMERAL), t.try_cast("double"))


def parse_status(value: Column | str) -> Column:
    """HTTP status as int; numeric columns pass through, text is parsed."""
    v = _col(value).cast("string")
    return F.when(v.rlike(r"^[+-]?[0-9]+\z"), v.try_cast("int"))


def parse_instant(text: Column | str) -> Column:
    """Instant named by ISO-8601 text with an offset (fraction optional), else NULL."""
    t = _col(text)
    return F.when(t.rlike(ISO_INSTANT), t.try_cast("timestamp"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant (the session time zone is UTC)."""
    return F.to_date(_col(ts))


def run_date_text(path: Column | str) -> Column:
    """Digits and hyphens right after the first 'run_date=' of a path; '' when absent."""
    return F.regexp_extract(_col(path), RUN_DATE_IN_PATH, 1)


def run_date_from_text(text: Column | str) -> Column:
    """A real calendar date written yyyy-M-d, else NULL ('2024-02-30' and '20240305' give NULL)."""
    t = _col(text)
    return F.when(t.rlike(YMD_DATE), F.try_to_date(t, "yyyy-M-d"))


def media_name(media_id: Column | str, prefix: str = "Media ") -> Column:
    """Display name: the fixed prefix followed by the id unchanged; NULL for a NULL id."""
    return F.concat(F.lit(prefix), _col(media_id))
