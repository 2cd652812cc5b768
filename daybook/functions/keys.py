"""Join keys.

References compare as exact text: case and blanks matter.  The deployed and
item-led profiles read a null key as the empty string; the matched profile
treats null and the empty string as one *missing* value that still matches
another missing value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_key(c: Column | str) -> Column:
    """A key where null reads as ''."""
    return F.coalesce(_col(c), F.lit(""))


def is_missing(c: Column | str) -> Column:
    """Null or ''."""
    c = _col(c)
    return c.isNull() | (c == "")


def present_key(c: Column | str) -> Column:
    """The key when it is neither null nor '', else null."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def is_blank_key(c: Column | str) -> Column:
    """Null, or empty after trimming spaces: a key that identifies nothing."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")
