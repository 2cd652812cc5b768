"""Dated batch file names: ``<entity>_DDMMYYYY.csv``.

A batch file is named exactly after its entity, an underscore, the batch day
as eight digits (day, month, year) and ``.csv``, all lower case and at the
top level of the intake folder.  Anything else that lands (exports, copies,
other date layouts, impossible dates such as 31 April) is not a batch file.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three entities of a batch day, in ascending order.
ENTITIES: tuple[str, ...] = ("customers", "items", "orders")

# Entity name, underscore, eight digits, ".csv"; nothing before or after.
NAME_PATTERN = r"^(customers|orders|items)_([0-9]{8})\.csv$"

# Layout of the date inside a file name.
DATE_LAYOUT = "ddMMyyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_entity(name: Column | str) -> Column:
    """Entity of a valid batch file name, else null."""
    name = _col(name)
    return F.when(name_date(name).isNotNull(), F.regexp_extract(name, NAME_PATTERN, 1))


def name_date(name: Column | str, entity: str | None = None) -> Column:
    """Batch day of a valid batch file name, else null.

    With ``entity`` only names of that entity count.  The date must be a real
    calendar date: the digits are parsed and must print back unchanged.
    """
    name = _col(name)
    pattern = NAME_PATTERN if entity is None else rf"^({entity})_([0-9]{{8}})\.csv$"
    digits = F.regexp_extract(name, pattern, 2)
    day = F.try_to_date(digits, DATE_LAYOUT)
    return F.when(
        (digits != "") & (F.date_format(day, DATE_LAYOUT) == digits), day
    )


def batch_file_name(entity: Column | str, batch_date: Column | str) -> Column:
    """Rebuild the batch file name of an entity and a day."""
    return F.concat(_col(entity), F.lit("_"), F.date_format(_col(batch_date), DATE_LAYOUT), F.lit(".csv"))


def file_name_for(entity: str, day) -> str:
    """Batch file name for a Python date, used to build read paths."""
    return f"{entity}_{day.strftime('%d%m%Y')}.csv"
