"""Price text parsing.

Item prices arrive as text.  Two readings exist:

* strict: the whole text, after trimming blanks, is one decimal number with
  an optional sign and exponent (``.5``, ``1e3``, ``-4.10``).  Anything else,
  including blank, null, ``NaN`` and ``Infinity``, is invalid.  The deployed
  summary uses this reading and aborts a day when an invalid price reaches a
  spend sum.
* lenient: the longest numeric prefix after leading blanks (sign, digits,
  point, exponent, or ``Infinity``), else 0.  ``12abc`` reads 12, ``1,5``
  reads 1 and ``-3x`` reads -3.  The item-led summary uses this reading.

Both are plain regular expressions evaluated inside Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blank characters trimmed around a price: ASCII white space plus the Unicode
# spaces, line separators and the byte-order mark.
BLANK = "[\\s\\x1c-\\x1f\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000\\ufeff]"

# A decimal number: digits with an optional point, or a point and digits,
# then an optional exponent.
_NUMBER = "(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

STRICT_PATTERN = f"^{BLANK}*([+-]?{_NUMBER}){BLANK}*$"
LENIENT_PATTERN = f"^{BLANK}*([+-]?(?:Infinity|{_NUMBER}))"
BLANK_PATTERN = f"^{BLANK}*$"

# Working precision for exact decimal prices before rounding to cents.
EXACT_DECIMAL = "decimal(38,18)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_text(text: Column | str) -> Column:
    """The number inside a strictly valid price text, else null.

    One regular-expression evaluation per row: the number group is never
    empty when the text matches, so an empty extract means invalid.
    """
    return F.nullif(F.regexp_extract(_col(text), STRICT_PATTERN, 1), F.lit(""))


def strict_valid(text: Column | str) -> Column:
    """Whether the text is a strictly valid price (false for null)."""
    return F.coalesce(strict_text(text).isNotNull(), F.lit(False))


def strict_price(text: Column | str) -> Column:
    """Strict price as a double, null when invalid."""
    return strict_text(text).try_cast("double")


def strict_cents(text: Column | str, scale: int = 2) -> Column:
    """Strict price rounded half away from zero to ``scale`` places, as a decimal."""
    number = strict_text(text)
    exact = F.coalesce(number.try_cast(EXACT_DECIMAL), number.try_cast("double").try_cast(EXACT_DECIMAL))
    return F.round(exact, scale).cast(f"decimal(38,{scale})")


def lenient_price(text: Column | str) -> Column:
    """Lenient price as a double: the leading number, else 0."""
    prefix = F.regexp_extract(_col(text), LENIENT_PATTERN, 1)
    return F.coalesce(F.nullif(prefix, F.lit("")).try_cast("double"), F.lit(0.0))


def is_blank(text: Column | str) -> Column:
    """Whether the text is empty after trimming blanks (false for null)."""
    return F.coalesce(_col(text).rlike(BLANK_PATTERN), F.lit(False))


def price_class(text: Column | str) -> Column:
    """Class of a price text: null, blank, plain, negative, partial or junk."""
    text = _col(text)
    value = strict_price(text)
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(is_blank(text), F.lit("blank"))
        .when(strict_valid(text) & (value < 0), F.lit("negative"))
        .when(strict_valid(text), F.lit("plain"))
        .when(text.rlike(LENIENT_PATTERN), F.lit("partial"))
        .otherwise(F.lit("junk"))
    )
