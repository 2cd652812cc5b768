"""Streaming consumers of the result queues.

The received-message table is read as a stream (any streaming source with
the ``queue_messages`` columns works).  The stream's checkpoint replaces the
broker's delete: a message is consumed once its micro-batch commits.

* :func:`start_decoder` -- every received row whose body decodes, as record
  columns, plus a quarantine of bodies that do not decode.  Each micro-batch
  writes ``epoch=N`` partitions, rewritten if the batch is replayed.
* :func:`start_dedupe` -- one row per message id, from its receipt with the
  smallest receive count.  A streaming aggregation keyed by message id keeps
  that receipt in the state store, which survives restarts; updated keys are
  appended per epoch and the reader keeps the smallest receive count.
* :func:`start_error_counts` -- running count of distinct error messages per
  text, from a stream deduplicated on message id.

Both keep a message id only for as long as the queue may deliver the message
again.  Queues delete messages that are ``RETAINED`` old, so state covers that
window behind the newest message and stays as large as the traffic of one
window, however long the stream runs.  Receipts from before it are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook.functions.records import RECORD_COLUMNS, decode_body
from daybook.operators.queue import error_counts
from daybook.session import state_on_disk

#: The longest time that a queue keeps a message.
RETAINED = "14 days"

DECODED = ("message_id", "received_at", *RECORD_COLUMNS)


def _epoch_write(df: DataFrame, path: str, epoch: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/epoch={epoch}")


def _decode_batch(batch: DataFrame, epoch: int, out: str) -> None:
    decoded = batch.withColumn("d", decode_body("body")).persist()
    try:
        records = decoded.where("d.decoded").select(
            "message_id", "received_at", *[F.col(f"d.{c}").alias(c) for c in RECORD_COLUMNS]
        )
        quarantine = decoded.where("NOT d.decoded").select(
            "message_id", "receive_count", "queue_name", F.col("d.reason").alias("reason")
        )
        _epoch_write(records, f"{out}/records", epoch)
        _epoch_write(quarantine, f"{out}/quarantine", epoch)
    finally:
        decoded.unpersist()


def start_decoder(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Decode every received message; results under ``out/records``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, epoch: _decode_batch(batch, epoch, out)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_records(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/records").select(*DECODED)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/quarantine").select("message_id", "receive_count", "queue_name", "reason")


def first_receipt_stream(stream: DataFrame, retained: str = RETAINED) -> DataFrame:
    """Streaming aggregation: per message id, the receipt with the smallest count.

    All receipts of a message have its ``sent_at``, by which state expires.
    """
    first = F.min_by(F.struct("receive_count", "received_at", "body"), F.struct("receive_count", "received_at"))
    return stream.withWatermark("sent_at", retained).groupBy("message_id", "sent_at").agg(first.alias("r")).select(
        "message_id", "r.receive_count", "r.received_at", "r.body"
    )


def start_dedupe(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True, retained: str = RETAINED) -> StreamingQuery:
    """Keep each message once; updated keys appended per epoch under ``out``."""
    state_on_disk(stream.sparkSession)
    firsts = first_receipt_stream(stream, retained)
    writer = (
        firsts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, epoch: _epoch_write(batch, f"{out}/firsts", epoch))
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_deduped(spark: SparkSession, out: str) -> DataFrame:
    """One decoded row per message id from the dedupe stream's output."""
    firsts = spark.read.parquet(f"{out}/firsts")
    best = F.min_by(F.struct("receive_count", "received_at", "body"), F.struct("receive_count", "epoch"))
    once = firsts.groupBy("message_id").agg(best.alias("r")).select("message_id", "r.receive_count", "r.received_at", "r.body")
    decoded = once.withColumn("d", decode_body("body")).where("d.decoded")
    return decoded.select("message_id", "received_at", *[F.col(f"d.{c}").alias(c) for c in RECORD_COLUMNS])


def start_error_counts(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True, retained: str = RETAINED) -> StreamingQuery:
    """Running error counts per text, written under ``out/epoch=N`` per trigger.

    Messages are deduplicated on message id (all receipts of one id carry
    the same body) before decoding and counting; the state store keeps the
    ids seen within ``retained`` and the counts across restarts.
    """
    state_on_disk(stream.sparkSession)
    once = stream.withWatermark("sent_at", retained).dropDuplicates(["message_id", "sent_at"])
    decoded = once.withColumn("d", decode_body("body")).where("d.decoded").select(
        *[F.col(f"d.{c}").alias(c) for c in RECORD_COLUMNS]
    )
    writer = (
        error_counts(decoded)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, epoch: _epoch_write(batch, out, epoch))
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_newest_epoch(spark: SparkSession, out: str) -> DataFrame:
    """The table written by the newest trigger of a complete-mode stream."""
    df = spark.read.parquet(out)
    newest = df.agg(F.max("epoch")).first()[0]
    return df.where(F.col("epoch") == newest).drop("epoch")
