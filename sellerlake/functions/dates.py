"""Marketplace-local calendar days and strict ISO 8601 time parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed offsets from UTC, in hours, by marketplace code; no daylight saving.
MARKETPLACE_UTC_OFFSET_HOURS = {
    "US": -8, "CA": -8,
    "MX": -6,
    "BR": -3,
    "UK": 0,
    "DE": 1, "FR": 1, "IT": 1, "ES": 1, "NL": 1, "PL": 1, "SE": 1,
    "SA": 3, "TR": 3,
    "AE": 4,
    "IN": 5.5,
    "SG": 8,
    "JP": 9,
    "AU": 10,
}
# Offset used when the code is NULL or empty (the US one), and for unknown codes.
MISSING_CODE_OFFSET_HOURS = -8
UNKNOWN_CODE_OFFSET_HOURS = 0

# YYYY-MM-DDTHH:MM:SS, optional fraction, optional Z or +HH:MM / -HH:MM.
ISO_INSTANT = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d+)?)(Z|[+-]\d{2}:\d{2})?$"


def _offset_minutes_map() -> Column:
    pairs = []
    for code, hours in MARKETPLACE_UTC_OFFSET_HOURS.items():
        pairs += [F.lit(code), F.lit(int(round(hours * 60)))]
    return F.create_map(*pairs)


def marketplace_offset_minutes(code: Column) -> Column:
    """Minutes to add to a UTC instant to reach the marketplace's local time.

    Lookup is case-sensitive: ``'us'`` is an unknown code.
    """
    return (
        F.when(code.isNull() | (code == ""), F.lit(MISSING_CODE_OFFSET_HOURS * 60))
        .otherwise(F.coalesce(F.try_element_at(_offset_minutes_map(), code),
                              F.lit(UNKNOWN_CODE_OFFSET_HOURS * 60)))
    )


def parse_iso_instant(text: Column) -> Column:
    """UTC instant (``timestamp_ntz``) of strict ISO 8601 text, else NULL.

    Zoneless text means UTC.  Impossible calendar values (month 13, 30
    February, hour 24) give NULL.  The result does not depend on the session
    time zone: the wall-clock part is read as ``timestamp_ntz`` and the offset
    is subtracted explicitly.  One regular-expression test validates the
    shape; the zone suffix is then cut off by position, which is cheaper than
    extracting groups.
    """
    n = F.length(text)
    has_z = text.endswith("Z")
    sign_char = F.substring(text, -6, 1)
    has_offset = ~has_z & ((sign_char == "+") | (sign_char == "-"))
    wall = F.when(has_z, text.substr(F.lit(1), n - 1)).when(has_offset, text.substr(F.lit(1), n - 6)) \
        .otherwise(text)
    zone_hours = F.substring(text, -5, 2).cast("int")
    zone_mins = F.substring(text, -2, 2).cast("int")
    sign = F.when(sign_char == "-", F.lit(-1)).otherwise(F.lit(1))
    zone_minutes = F.when(has_offset, sign * (zone_hours * 60 + zone_mins)).otherwise(F.lit(0))
    valid_zone = ~has_offset | ((zone_hours <= 23) & (zone_mins <= 59))
    utc = F.timestamp_add("MINUTE", -zone_minutes, wall.try_cast("timestamp_ntz"))
    return F.when(text.rlike(ISO_INSTANT) & valid_zone, utc)


def is_invalid_time_text(text: Column) -> Column:
    """True for non-empty time text that is not a valid ISO 8601 instant."""
    return text.isNotNull() & (text != "") & parse_iso_instant(text).isNull()


def local_day(utc: Column, code: Column) -> Column:
    """Calendar day of a UTC instant shifted by the marketplace's fixed offset."""
    return F.to_date(F.timestamp_add("MINUTE", marketplace_offset_minutes(code), utc))
