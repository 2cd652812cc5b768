"""Alarms for messages that were sent but not received in time.

The sender's log and the received messages are read as one stream.  Each
micro-batch judges the attempts that are still open against all receipts that
can still matter, and writes both for the next one:

* an attempt confirmed in time is forgotten at once;
* an unconfirmed one raises an alarm when a later receipt shows that its
  deadline has passed, and stays open for as long as its own receipt may
  still be read late;
* after that, its alarm is final and only the alarm is kept.

Rows may be read in any order, as long as none is read more than ``LATE``
behind the newest receipt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook.session import materialize

#: Seconds that a row may be read behind the newest receipt: the time a queue keeps a message.
LATE = 14 * 24 * 3600
ATTEMPT = "send_id bigint, outbox_id bigint, run_id string, queue_name string, message_id string, sent_at timestamp, deadline timestamp"
RECEIPT = "message_id string, received_at timestamp"
COLUMNS = [c.split()[0] for c in ATTEMPT.split(", ")]


def _after(time: str, seconds: int):
    return F.timestamp_add("SECOND", F.lit(seconds), F.col(time))


def unconfirmed(attempts: DataFrame, receipts: DataFrame) -> DataFrame:
    """Attempts without a receipt of their message between sending and deadline."""
    a, r = attempts.alias("a"), receipts.where("message_id IS NOT NULL").alias("r")
    in_time = F.col("r.received_at").between(F.col("a.sent_at"), F.col("a.deadline"))
    return a.join(r, (F.col("a.message_id") == F.col("r.message_id")) & in_time, "left_anti")


def _judge(batch: DataFrame, epoch: int, out: str, late: int) -> None:
    spark = batch.sparkSession
    attempts, receipts = batch.where("send_id IS NOT NULL").select(COLUMNS), batch.where("send_id IS NULL").select("message_id", "received_at")
    if epoch:
        attempts = attempts.unionByName(spark.read.schema(ATTEMPT).parquet(f"{out}/open/epoch={epoch - 1}"))
        receipts = receipts.unionByName(spark.read.schema(RECEIPT).parquet(f"{out}/receipts/epoch={epoch - 1}"))
    receipts = materialize(receipts.distinct())
    horizon = receipts.agg(F.max("received_at").alias("latest")).select(_after("latest", -late)).first()[0]
    left = materialize(unconfirmed(attempts, receipts))
    final = F.coalesce(F.col("deadline") < F.lit(horizon), F.lit(False))
    for name, rows in {
        "receipts": receipts.where(F.col("received_at") >= F.lit(horizon)),
        "final": left.where(final),
        "open": left.where(~final),  # last, since readers go by its newest epoch
    }.items():
        rows.write.mode("overwrite").parquet(f"{out}/{name}/epoch={epoch}")


def start_alarms(
    sends: DataFrame, messages: DataFrame, out: str, checkpoint: str, allowed: int = 300, late: int = LATE, available_now: bool = True
) -> StreamingQuery:
    """Watch both streams; a message is in time within ``allowed`` seconds of sending."""
    attempts = sends.withColumn("deadline", _after("sent_at", allowed)).select(COLUMNS)
    both = attempts.unionByName(messages.select("message_id", "received_at"), allowMissingColumns=True)
    writer = both.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda batch, epoch: _judge(batch, epoch, out, late))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_alarms(spark: SparkSession, out: str) -> DataFrame:
    """All alarms raised so far: attempts unconfirmed at their deadline, which has passed."""
    read = lambda name, schema: spark.read.schema(f"{schema}, epoch int").parquet(f"{out}/{name}")
    newest = read("open", ATTEMPT).select("epoch")
    epoch = max(int(f.rsplit("epoch=", 1)[1].split("/")[0]) for f in newest.inputFiles())
    latest = read("receipts", RECEIPT).where(F.col("epoch") == epoch).agg(F.max("received_at")).first()[0]
    due = read("open", ATTEMPT).where((F.col("epoch") == epoch) & (F.col("deadline") < F.lit(latest)))
    return due.unionByName(read("final", ATTEMPT).where(F.col("epoch") <= epoch)).select(COLUMNS)
