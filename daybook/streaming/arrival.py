"""Streaming daily job: process each batch day once its three files are there.

There are two ways to learn of files:

* :func:`start_arrival_stream` watches the intake folder itself with Spark's
  file stream source, in ``binaryFile`` format and selecting only the path, so
  the watcher never reads contents.  That source takes every path once, so a
  file that is replaced under its name goes unnoticed.
* :func:`start_notification_stream` follows the store's object notifications.
  State per batch day holds the newest sequencer of each of its files, so a
  file that is uploaded again runs its day again, while notifications that come
  twice or late change nothing.

Either way a micro-batch gives days to process.  Their CSV files are read with
declared columns, the deployed job runs
(:func:`daybook.plans.daily_job.deployed_results`), and summary, errors and the
day's outcome (``done`` or ``failed`` with the first bad item id) are replaced
together (:mod:`daybook.sinks.day_results`).

Files with other names are ignored, a late day is processed under its own
date, and a day whose files never all arrive produces nothing.  Restarting
from the checkpoint without new files changes no output.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from daybook.functions.names import ENTITIES
from daybook.operators.days import join_day_table
from daybook.operators.landing import is_created, with_batch_file
from daybook.plans.daily_job import deployed_results
from daybook.session import state_on_disk
from daybook.sinks.day_results import DayRun, read_days
from daybook.sources.csv_files import parse_name, read_batch_tables

DAY = "batch_date"

# Fixed columns of Spark's binaryFile source; only ``path`` is selected.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _run_days(spark: SparkSession, landing: str, out: str, days: list[dt.date]) -> None:
    """Replace the results of complete days; a day that aborts only gets its outcome."""
    results = deployed_results(read_batch_tables(spark, landing, days))
    status = F.when(F.col("aborts"), F.lit("failed")).otherwise(F.lit("done"))
    run = DayRun(spark, out)
    outcomes = run.write("outcomes", results.outcomes.select(DAY, status.alias("status"), "first_bad_id"))
    done = outcomes.where("status = 'done'").select(DAY)
    run.write("summary", join_day_table(results.summary, done, "left_semi", len(days)))
    run.write("errors", join_day_table(results.errors, done, "left_semi", len(days)))
    run.commit(dict.fromkeys(days))


def _process(spark: SparkSession, landing: str, out: str, batch: DataFrame, epoch: int) -> None:
    names = [r.path.rsplit("/", 1)[-1] for r in batch.select("path").collect()]
    arrived = [(e, d) for e, d in (p for p in map(parse_name, names) if p is not None)]
    if not arrived:
        return
    spark.createDataFrame([(e, d) for e, d in arrived], f"entity string, {DAY} date").write.mode("overwrite").parquet(
        f"{out}/_arrivals/epoch={epoch}"
    )
    seen = spark.read.parquet(f"{out}/_arrivals").where(F.col("epoch") <= epoch)
    touched = sorted({d for _, d in arrived})
    complete = [
        r[DAY]
        for r in seen.where(F.col(DAY).isin(touched))
        .groupBy(DAY)
        .agg(F.count_distinct("entity").alias("n"))
        .where(F.col("n") == len(ENTITIES))
        .collect()
    ]
    if complete:
        _run_days(spark, landing, out, complete)


def start_arrival_stream(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the watcher over ``landing``; results go under ``out``."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", "*.csv")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    paths = reader.load(landing).select("path")
    writer = paths.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, epoch: _process(spark, landing, out, batch, epoch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


#: State of a batch day: for each file the newest sequencer, and whether that event left the file in place.
FILES = ", ".join(f"{e} string, has_{e} boolean" for e in ENTITIES)


def _changed_day(key: tuple, events: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The day, if its files are now all there and one of them is new."""
    newest = list(state.get) if state.exists else ["", False] * len(ENTITIES)
    before = list(newest)
    for frame in events:
        for entity, sequencer, created in zip(frame["entity"], frame["sequencer"], frame["created"], strict=True):
            k = 2 * ENTITIES.index(entity)
            width = max(len(sequencer), len(newest[k]))
            if sequencer.ljust(width, "0") > newest[k].ljust(width, "0"):
                newest[k : k + 2] = sequencer, bool(created)
    state.update(tuple(newest))
    if newest != before and all(newest[1::2]):
        yield pd.DataFrame({DAY: [key[0]]})


def start_notification_stream(events: DataFrame, landing: str, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run the days of the batch files that ``events`` announce; results go under ``out``.

    ``events`` is a stream of object notifications: object_key, event_name and
    sequencer.  The sequencers of one key grow as hexadecimal text, a shorter
    one read as if zeros followed.  State is three sequencers per batch day.
    """
    spark = events.sparkSession
    state_on_disk(spark)
    files = with_batch_file(events).where(F.col(DAY).isNotNull() & F.col("sequencer").isNotNull())
    files = files.select(DAY, "entity", "sequencer", is_created().alias("created"))
    days = files.groupBy(DAY).applyInPandasWithState(_changed_day, f"{DAY} date", FILES, "update", GroupStateTimeout.NoTimeout)

    def process(batch: DataFrame, epoch: int) -> None:
        changed = [r[DAY] for r in batch.collect()]  # at most one row per day
        if changed:
            _run_days(spark, landing, out, changed)

    writer = days.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(process)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_summary(spark: SparkSession, out: str) -> DataFrame:
    """The summary written so far (empty when no day is done yet)."""
    columns = f"{DAY} date, customer_reference string, orders bigint, total_price double"
    return read_days(spark, out, "summary", schema=columns).select(DAY, "customer_reference", "orders", "total_price")


def read_errors(spark: SparkSession, out: str) -> DataFrame:
    """The error table written alongside the summary."""
    columns = (DAY, "type", "customer_reference", "order_reference", "message")
    schema = ", ".join(f"{c} {'date' if c == DAY else 'string'}" for c in columns)
    return read_days(spark, out, "errors", schema=schema).select(*columns)
