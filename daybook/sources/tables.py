"""Landed daily tables.

The intake keeps one row per line of every batch file, with the file's name
and upload time: ``daily_customers``, ``daily_orders`` and ``daily_items``,
stored as Parquet under one root (``<root>/daily_<entity>.parquet``).  Rows of
files read straight from CSV (see :mod:`daybook.sources.csv_files`) have the
same columns and go through the same plans.

:class:`DailyTables` bundles the three entities with their batch day taken
from ``file_name``.  Rows whose file name is not a valid batch file name of
their own entity carry a null ``batch_date`` and are left out by every
day-based plan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.names import ENTITIES
from daybook.session import bounded_tasks

# Data columns of each entity, in file order.
COLUMNS: dict[str, tuple[str, ...]] = {
    "customers": ("id", "first_name", "last_name", "customer_reference", "status"),
    "orders": ("id", "customer_reference", "order_status", "order_reference", "order_timestamp"),
    "items": ("id", "order_reference", "item_name", "quantity", "total_price"),
}

# Spark types of the data columns; every other column is text.
TYPES: dict[str, dict[str, str]] = {
    "customers": {"id": "bigint"},
    "orders": {"id": "bigint", "order_timestamp": "bigint"},
    "items": {"id": "bigint", "quantity": "int", "total_price": "string"},
}

# Upper bound on the number of batch days a day-level table may hold before
# plans stop broadcasting it and fall back to a shuffled join.
MAX_BROADCAST_DAYS = 100_000


def table_name(entity: str) -> str:
    return f"daily_{entity}"


def ddl(entity: str) -> str:
    """Spark DDL of an entity's data columns."""
    types = TYPES[entity]
    return ", ".join(f"{c} {types.get(c, 'string')}" for c in COLUMNS[entity])



def parse_file_name(name: str | None) -> tuple[str, dt.date] | None:
    """``(entity, day)`` of a valid batch file name, else None (driver side)."""
    if not name:
        return None
    for entity in ENTITIES:
        prefix = f"{entity}_"
        if name.startswith(prefix) and name.endswith(".csv"):
            digits = name[len(prefix) : -4]
            if len(digits) == 8 and digits.isdigit():
                try:
                    day = dt.datetime.strptime(digits, "%d%m%Y").date()
                except ValueError:
                    return None
                return (entity, day) if day.strftime("%d%m%Y") == digits else None
    return None


@dataclass(frozen=True)
class DailyTables:
    """Customers, orders and items rows of chosen batch days.

    ``names`` maps each entity to ``{file_name: batch_day}`` for the valid
    batch files it holds.  Frames are selected with ``file_name IN (...)``
    -- a predicate Parquet can push down to row groups -- and get
    ``batch_date`` from a literal map of those names, so no row is parsed.
    ``days`` is the set of days the frames were restricted to (None when
    they hold every valid day).
    """

    customers: DataFrame
    orders: DataFrame
    items: DataFrame
    names: dict = field(default=None)
    days: tuple = field(default=None)

    def entity(self, name: str) -> DataFrame:
        return {"customers": self.customers, "orders": self.orders, "items": self.items}[name]

    @classmethod
    def of(cls, customers: DataFrame, orders: DataFrame, items: DataFrame, names: dict | None = None) -> "DailyTables":
        """Wrap raw daily frames that carry ``file_name``.

        ``names`` (entity to list of file names) may come from a file
        listing; otherwise the distinct file names are read from the frames
        in one small job.
        """
        raw = cls(customers, orders, items)
        if names is None:
            names = raw._distinct_names()
        parsed = {e: {} for e in ENTITIES}
        for entity, found in names.items():
            for name in found:
                p = parse_file_name(name)
                if p is not None and p[0] == entity:
                    parsed[entity][name] = p[1]
        return cls(customers, orders, items, parsed, None)

    def _distinct_names(self) -> dict:
        parts = [self.entity(e).select(F.lit(e).alias("entity"), "file_name").distinct() for e in ENTITIES]
        union = parts[0].unionByName(parts[1]).unionByName(parts[2])
        names = {e: [] for e in ENTITIES}
        for r in union.collect():
            names[r.entity].append(r.file_name)
        return names

    def all_days(self) -> dict:
        """Entity to the sorted valid days it has rows for."""
        return {e: sorted(set(self.names[e].values())) for e in ENTITIES}

    def complete_days(self) -> list[dt.date]:
        per = self.all_days()
        return sorted(set(per[ENTITIES[0]]) & set(per[ENTITIES[1]]) & set(per[ENTITIES[2]]))

    def _select(self, entity: str, keep_day) -> DataFrame:
        chosen = {n: d for n, d in self.names[entity].items() if keep_day(d)}
        df = self.entity(entity)
        if not chosen:
            return df.where(F.lit(False)).withColumn("batch_date", F.lit(None).cast("date"))
        lookup = F.create_map(*[x for n, d in sorted(chosen.items()) for x in (F.lit(n), F.lit(d))])
        return df.where(F.col("file_name").isin(sorted(chosen))).withColumn("batch_date", F.element_at(lookup, F.col("file_name")))

    def restrict(self, days) -> "DailyTables":
        """Rows of the given batch days only."""
        wanted = frozenset(days)
        frames = [self._select(e, lambda d: d in wanted) for e in ("customers", "orders", "items")]
        names = {e: {n: d for n, d in found.items() if d in wanted} for e, found in self.names.items()}
        return DailyTables(*frames, names, tuple(sorted(wanted)))

    def valid(self) -> "DailyTables":
        """Rows of valid batch file names of their own entity, every day."""
        frames = [self._select(e, lambda d: True) for e in ("customers", "orders", "items")]
        return DailyTables(*frames, self.names, None)

    def complete(self) -> "DailyTables":
        """Rows of complete days: days with rows in all three tables."""
        return self.restrict(self.complete_days())


def read_daily_tables(spark: SparkSession, root: str) -> DailyTables:
    """Read the landed Parquet tables under ``root``."""
    frames = [read_table(spark, root, table_name(e)) for e in ("customers", "orders", "items")]
    return DailyTables.of(*frames)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed Parquet table by name (e.g. ``landing_events``)."""
    bounded_tasks(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def read_table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one landed table under ``root``, a file or a folder of files, as a stream."""
    path = f"{root}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # as a pattern the path may name a single file, which a plain stream path may not
    return reader.parquet(f"{root}/{name}[.]parquet")


__all__ = ["COLUMNS", "DailyTables", "ENTITIES", "MAX_BROADCAST_DAYS", "ddl", "read_daily_tables", "read_table", "read_table_stream", "table_name"]
