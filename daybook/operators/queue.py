"""Messages received from the result queues.

A received row carries the broker's ``message_id``, the queue, send and
receive times, the ``receive_count`` (2 when a message came back after a
failed delete) and the body.  Bodies are bare records or envelopes; some are
cut off or are not records at all.  Decoding happens in generated code via
Spark's JSON variant parser (see :func:`daybook.functions.records.decode_body`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.records import CUSTOMER_MESSAGE, ERROR_MESSAGE, RECORD_COLUMNS, decode_body, envelope

DECODED_COLUMNS = ("message_id", "received_at", *RECORD_COLUMNS)


def with_decoded(received: DataFrame) -> DataFrame:
    """Add the decoded struct ``d`` to received rows."""
    return received.withColumn("d", decode_body("body"))



def decode_errors(received: DataFrame) -> DataFrame:
    """Received rows whose body does not decode, with the reason."""
    return (
        with_decoded(received)
        .where("NOT d.decoded")
        .select("message_id", "receive_count", "queue_name", F.col("d.reason").alias("reason"))
    )


def first_receipts(received: DataFrame) -> DataFrame:
    """One received row per message id: the one with the smallest receive count.

    ``min_by`` aggregates map-side, so a message received many times never
    gathers its receipts in one task.
    """
    cols = [c for c in received.columns if c != "message_id"]
    first = F.min_by(F.struct(*cols), F.struct("receive_count", "received_at"))
    return received.groupBy("message_id").agg(first.alias("r")).select("message_id", "r.*")


def envelopes_of_bare(received: DataFrame) -> DataFrame:
    """Wrap each bare record body in the queue envelope the sender uses."""
    decoded = with_decoded(received).where("d.decoded AND NOT d.enveloped")
    key = F.when(F.col("d.type") == CUSTOMER_MESSAGE, F.col("d.customer_reference")).otherwise(F.col("d.order_reference"))
    return decoded.select("message_id", "receive_count", envelope(key, F.col("body")).alias("envelope"))



def latest_per_customer(records: DataFrame) -> DataFrame:
    """Reduce customer records (one per message id) to the latest per customer."""
    latest = F.max_by(F.struct("sent_at", "message_id", "orders", "total_price"), F.struct("sent_at", "message_id"))
    return records.groupBy("customer_reference").agg(
        latest.alias("r"), F.count(F.lit(1)).cast("bigint").alias("messages")
    ).select(
        "customer_reference",
        F.col("r.sent_at").alias("sent_at"),
        F.col("r.message_id").alias("message_id"),
        F.col("r.orders").cast("bigint").alias("orders"),
        F.col("r.total_price").cast("double").alias("total_price"),
        "messages",
    )


def error_counts(records: DataFrame) -> DataFrame:
    """Distinct messages per error text, and how many name a customer."""
    errors = records.where(F.col("type") == ERROR_MESSAGE)
    return errors.groupBy("message").agg(
        F.count(F.lit(1)).cast("bigint").alias("messages"),
        F.count("customer_reference").cast("bigint").alias("with_customer"),
    )


def undelivered(sends: DataFrame, received: DataFrame) -> DataFrame:
    """Outbox messages none of whose send attempts arrived intact.

    ``sends`` is the sender's log, ``received`` the queue's messages.  An
    attempt arrived if a message with its id was received with exactly its
    payload.  Returns the latest attempt of each missing outbox row, the
    number of ``attempts`` and the ``reason``: ``damaged`` if a message of
    one of them was received at all, else ``lost``.
    """
    bodies = received.where("message_id IS NOT NULL").groupBy("message_id").agg(F.collect_set("body").alias("bodies"))
    latest = F.max_by(F.struct("run_id", "queue_name", "payload"), F.struct("sent_at", "send_id"))
    return (
        sends.join(bodies, "message_id", "left")
        .groupBy("outbox_id")
        .agg(
            latest.alias("last"),
            F.count("*").alias("attempts"),
            F.max(F.coalesce(F.array_contains("bodies", F.col("payload")), F.lit(False))).alias("arrived"),
            F.max(F.col("bodies").isNotNull()).alias("seen"),
        )
        .where("NOT arrived")
        .select("outbox_id", "last.*", "attempts", F.when(F.col("seen"), "damaged").otherwise("lost").alias("reason"))
    )
