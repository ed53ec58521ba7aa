"""Column expressions shared by the plans; all built-in Spark functions."""

from stratus.functions.numeric import pct2, round2
from stratus.functions.timestamps import (
    board_or_iso_timestamp, iso_timestamp, iso_utc_text, pg_timestamptz_text)
from stratus.functions.calendar import date_attributes

__all__ = ["pct2", "round2", "board_or_iso_timestamp", "iso_timestamp",
           "iso_utc_text", "pg_timestamptz_text", "date_attributes"]
