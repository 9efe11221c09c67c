"""Column expressions shared by every layer.  All run JVM-side inside codegen."""

from reelhouse.functions.values import (
    media_name,
    parse_count,
    parse_decimal,
    parse_instant,
    parse_status,
    run_date_from_text,
    run_date_text,
    utc_date,
)
from reelhouse.functions.json_text import body_measures, envelope_json
from reelhouse.functions.timekeeping import iso_utc_text

__all__ = [
    "body_measures",
    "envelope_json",
    "iso_utc_text",
    "media_name",
    "parse_count",
    "parse_decimal",
    "parse_instant",
    "parse_status",
    "run_date_from_text",
    "run_date_text",
    "utc_date",
]
