"""Hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Text that stands in for a NULL part of a key, so that keys stay stable and comparable with
# warehouses built by the dbt_utils generate_surrogate_key macro.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the parts written as text and joined with '-'.

    Each part is cast to string (integers in decimal, timestamps as 'yyyy-MM-dd HH:mm:ss' in the
    session zone, which jobs pin to UTC); a NULL part is written as ``NULL_KEY_TEXT``.
    """
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"),
                        F.lit(NULL_KEY_TEXT)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
