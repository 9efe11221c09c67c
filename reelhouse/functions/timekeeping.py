"""Uniform UTC time texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_utc_text(ts: Column | str) -> Column:
    """An instant as YYYY-MM-DDTHH:MM:SS.ffffff+00:00 (session time zone UTC)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")
