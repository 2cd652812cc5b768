"""Streaming readiness of batch days from object notifications.

Notifications are filtered to creations of valid batch file keys and
aggregated by batch day with one minimum creation time per entity -- a
single streaming aggregation, so redelivered notifications (later copies of
the same event) never change a minimum.  The aggregate is written in
complete mode each trigger; the day count is small (one row per day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook.functions.names import ENTITIES
from daybook.operators.landing import is_created, readiness_columns, with_batch_file


def readiness_stream(events: DataFrame) -> DataFrame:
    """Per batch day: first creation time of each entity (streaming-safe)."""
    created = with_batch_file(events).where(F.col("batch_date").isNotNull() & is_created())
    times = [F.min(F.when(F.col("entity") == e, F.col("event_time"))).alias(e) for e in ENTITIES]
    return created.groupBy("batch_date").agg(*times)


def start_readiness(events: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write the readiness table under ``out/epoch=N`` after every trigger.

    Complete mode gives the whole table each trigger; :func:`read_readiness`
    reads the newest epoch.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        readiness_columns(batch).write.mode("overwrite").parquet(f"{out}/epoch={epoch}")

    writer = (
        readiness_stream(events)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_readiness(spark, out: str) -> DataFrame:
    """The readiness table of the newest trigger."""
    df = spark.read.parquet(out)
    newest = df.agg(F.max("epoch")).first()[0]
    return df.where(F.col("epoch") == newest).drop("epoch")
