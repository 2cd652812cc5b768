"""A stored index of the days and files in the landed tables.

The landed tables grow by data files, each with the lines of some batch files.
:class:`DayIndex` remembers for every data file which batch files it has lines
of, so that a report on a few days opens only the data files of those days, and
tells from the index alone which days are complete and which have changed.
Updating the index reads the file names of new data files only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.names import ENTITIES, name_date, name_entity
from daybook.sinks.fs import parquet_exists
from daybook.sources.tables import DailyTables, ddl, table_name

ENTRY = "entity string, path string, version string, file_name string, lines bigint, landed_at timestamp"


def data_files(spark: SparkSession, root: str) -> DataFrame:
    """Every data file of the landed tables: entity, path and a version that changes when it is replaced."""
    version = F.concat_ws("/", F.unix_micros("_metadata.file_modification_time"), "_metadata.file_size")
    found = None
    for entity in ENTITIES:
        listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(f"{root}/{table_name(entity)}.parquet")
        rows = listed.select(F.lit(entity).alias("entity"), F.col("_metadata.file_path").alias("path"), version.alias("version"))
        found = rows if found is None else found.unionByName(rows)
    return found


@dataclass(frozen=True)
class DayIndex:
    """The index kept in ``folder`` for the landed tables under ``root``."""

    spark: SparkSession
    root: str
    folder: str

    def _entries(self) -> DataFrame:
        """Entries of the data files as they are now; files since replaced or removed have none."""
        if not parquet_exists(self.spark, self.folder):
            return self.spark.createDataFrame([], ENTRY)
        return self.spark.read.schema(ENTRY).parquet(self.folder).join(data_files(self.spark, self.root), ["entity", "path", "version"], "left_semi")

    def update(self) -> int:
        """Add the data files that the index lacks; return how many there were."""
        new = data_files(self.spark, self.root).join(self._entries(), ["entity", "path", "version"], "left_anti").collect()  # a row per new file
        files = self.spark.createDataFrame(new, "entity string, path string, version string")
        for entity in sorted({r.entity for r in new}):
            lines = self.spark.read.schema("file_name string, landed_at timestamp").parquet(*[r.path for r in new if r.entity == entity])
            found = lines.groupBy(F.col("_metadata.file_path").alias("path"), "file_name").agg(F.count("*").alias("lines"), F.max("landed_at").alias("landed_at"))
            ours = files.where(F.col("entity") == entity).join(found, "path", "left")
            ours.select("entity", "path", "version", "file_name", "lines", "landed_at").write.mode("append").parquet(self.folder)
        return len(new)

    def _batch_files(self) -> DataFrame:
        """Entries of valid batch files of their own entity, with their day."""
        dated = self._entries().withColumn("batch_date", name_date("file_name"))
        return dated.where(F.col("batch_date").isNotNull() & (name_entity("file_name") == F.col("entity")))

    def complete_days(self) -> dict[dt.date, str]:
        """Days with lines in all three tables, each with a text that changes with the lines or the time of an upload."""
        of_file = self._batch_files().groupBy("batch_date", "entity").agg(F.sum("lines").alias("lines"), F.max("landed_at").alias("landed_at"))
        text = F.concat_ws("/", "entity", "lines", F.unix_micros("landed_at"))
        days = of_file.groupBy("batch_date").agg(F.array_join(F.array_sort(F.collect_list(text)), " ").alias("version"), F.count("*").alias("n"))
        return {r.batch_date: r.version for r in days.where(F.col("n") == len(ENTITIES)).orderBy("batch_date").collect()}

    def tables(self, days: Iterable[dt.date]) -> DailyTables:
        """The given days' lines, read from their own data files."""
        days = sorted(set(days))
        found = self._batch_files().where(F.col("batch_date").isin(days)).select("entity", "path", "file_name").collect()
        frames = []
        for entity in ("customers", "orders", "items"):
            paths = sorted({r.path for r in found if r.entity == entity})
            schema = f"{ddl(entity)}, file_name string, landed_at timestamp"
            frames.append(self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema))
        names = {e: sorted({r.file_name for r in found if r.entity == e}) for e in ENTITIES}
        return DailyTables.of(*frames, names=names).restrict(days)
