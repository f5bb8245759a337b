"""Column-level helpers built only from Spark's built-in functions (no Python UDFs)."""

from pitwall.functions.keys import surrogate_key, NULL_KEY_TEXT
from pitwall.functions.casts import iso_date, to_int, utc_timestamp, minute_of, full_name, utc_instant

__all__ = ["surrogate_key", "NULL_KEY_TEXT", "iso_date", "to_int", "utc_timestamp", "minute_of",
           "full_name", "utc_instant"]
