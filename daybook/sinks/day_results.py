"""Results of batch days, replaced day by day.

Tables that belong together are written by a :class:`DayRun`.  Each goes to a
folder of the run, ``<root>/<table>/run=<run>``, with a partition per day; at
the end one small file under ``<root>/commits`` says which days the run
replaces.  :func:`read_days` takes every day from the newest run that committed
it, so readers see all tables of the old day or all of the new one, and a run
that fails halfway leaves nothing they can see.  Folders of older runs are kept
for as long as the storage's own retention rules say.

One writer at a time may commit under a root.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.sinks.fs import parquet_exists

DAY = "batch_date"
COMMIT = f"{DAY} date, number bigint, run string, inputs string, schemas string"


@dataclass(frozen=True)
class Commit:
    """Newest run of a day, what it was computed from, and the schemas of its tables."""

    number: int
    run: str
    inputs: str | None
    schemas: str


def newest_commits(spark: SparkSession, root: str) -> dict[dt.date, Commit]:
    """The newest commit of each day under ``root``."""
    if not parquet_exists(spark, f"{root}/commits"):
        return {}
    found = spark.read.schema(COMMIT).parquet(f"{root}/commits")
    newest = found.groupBy(DAY).agg(F.max_by(F.struct("number", "run", "inputs", "schemas"), F.struct("number", "run")).alias("c"))
    return {r[DAY]: Commit(*r.c) for r in newest.collect()}  # one row per day


class DayRun:
    """One run's tables; nothing is visible before :meth:`commit`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.id = spark, root, uuid.uuid4().hex[:12]
        self.schemas: dict[str, dict] = {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write one table, which has a ``batch_date`` column, and read it back."""
        path = f"{self.root}/{name}/run={self.id}"
        df.write.partitionBy(DAY).parquet(path)
        self.schemas[name] = df.schema.jsonValue()
        return self.spark.read.schema(df.schema).parquet(path)

    def commit(self, days: Mapping[dt.date, str | None]) -> None:
        """Replace ``days`` by this run's rows, also by none; the values say what they were computed from."""
        number = 1 + max((c.number for c in newest_commits(self.spark, self.root).values()), default=0)
        rows = [(day, number, self.id, inputs, json.dumps(self.schemas)) for day, inputs in days.items()]
        if rows:
            self.spark.createDataFrame(rows, COMMIT).coalesce(1).write.mode("append").parquet(f"{self.root}/commits")


def read_days(spark: SparkSession, root: str, name: str, days: Iterable[dt.date] | None = None, schema: str | None = None) -> DataFrame:
    """Table ``name`` of the given days (by default all), each from its newest run.

    ``schema`` is that of the result when no day has the table yet.
    """
    commits = {d: c for d, c in newest_commits(spark, root).items() if name in json.loads(c.schemas)}
    if not commits:
        if schema is None:
            raise ValueError(f"no results {name!r} under {root}")
        return spark.createDataFrame([], schema)
    last = max(commits.values(), key=lambda c: c.number)
    columns = StructType.fromJson(json.loads(last.schemas)[name])
    wanted = set(commits) if days is None else set(days) & set(commits)
    by_run: dict[str, list[dt.date]] = {}
    for day in sorted(wanted):
        by_run.setdefault(commits[day].run, []).append(day)
    if not by_run:
        return spark.createDataFrame([], columns)
    rows = spark.read.schema(StructType(columns.fields).add("run", "string")).option("basePath", f"{root}/{name}").parquet(*[f"{root}/{name}/run={run}" for run in by_run])
    current = F.lit(False)
    for run, ours in by_run.items():
        current = current | ((F.col("run") == run) & F.col(DAY).isin(ours))
    return rows.where(current).select(columns.names)


def write_day_partitions(df: DataFrame, path: str, days: Iterable[dt.date], format: str = "parquet") -> None:
    """Write one table partitioned by day, replacing each of ``days`` in place.

    Dynamic overwrite leaves a partition alone when no new row falls into it,
    so a day without rows is overwritten on its own with an empty partition.
    """
    seen = Observation()
    observed = df.observe(seen, F.collect_set(DAY).alias("days"))
    observed.write.format(format).mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).save(path)
    empty = df.sparkSession.createDataFrame([], df.drop(DAY).schema)
    for day in sorted(set(days) - set(seen.get["days"])):
        empty.write.format(format).mode("overwrite").save(f"{path}/{DAY}={day.isoformat()}")
