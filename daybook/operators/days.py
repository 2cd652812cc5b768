"""Batch days: which days have which files.

A batch day is complete when all three entities have rows for it.  Day sets
are derived from the distinct file names of each table: the scan reads only
the ``file_name`` column, partial aggregation leaves one row per file and
task, and the names are parsed after that tiny shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.names import ENTITIES
from daybook.sources.tables import MAX_BROADCAST_DAYS, DailyTables


def entity_days(tables: DailyTables, entity: str) -> list[dt.date]:
    """Sorted valid batch days of one entity's rows."""
    return tables.all_days()[entity]


def day_presence(tables: DailyTables) -> DataFrame:
    """One row per batch day with rows in any table.

    Columns: ``batch_date``, ``present`` and ``missing`` (entities, ascending)
    and ``complete``.  Built from the distinct file names, one row per day.
    """
    per = tables.all_days()
    rows = sorted({(d, e) for e in ENTITIES for d in per[e]})
    spark = tables.orders.sparkSession
    tagged = spark.createDataFrame(rows, "batch_date date, entity string")
    everything = F.array(*[F.lit(e) for e in ENTITIES])
    return (
        tagged.groupBy("batch_date")
        .agg(F.array_sort(F.collect_set("entity")).alias("present"))
        .withColumn("missing", F.array_sort(F.array_except(everything, F.col("present"))))
        .withColumn("complete", F.size("missing") == 0)
    )


def complete_days(tables: DailyTables) -> list[dt.date]:
    """The complete batch days, as a driver-side list."""
    return tables.complete_days()


def join_day_table(df: DataFrame, day_table: DataFrame, how: str, n_days: int | None) -> DataFrame:
    """Join rows to a table keyed by ``batch_date`` alone.

    Joining on the day alone would send a whole day to one task, so a day
    table is broadcast whenever its row count is known to be small: it has at
    most one row per day of the restricted input (``n_days``).  Beyond the
    bound the join is left to the planner and adaptive execution.
    """
    if n_days is not None and n_days <= MAX_BROADCAST_DAYS:
        day_table = F.broadcast(day_table)
    return df.join(day_table, "batch_date", how)
