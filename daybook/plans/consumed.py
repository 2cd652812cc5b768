"""Consumed customer summaries merged into a keyed table.

Two keyed tables live under one root (see :mod:`daybook.sinks.keyed_table`):

* ``records`` -- one row per consumed customer message id, so that replayed
  messages are recognised and change nothing;
* ``customers`` -- one row per customer reference with its most recently
  sent summary and the number of distinct messages seen for it.

The customer rows are made from all records by the latest ``(sent_at,
message_id)``; an older message never replaces a newer one, whatever order
batches arrive in.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.records import CUSTOMER_MESSAGE
from daybook.operators.queue import first_receipts, latest_per_customer, with_decoded
from daybook.sinks.keyed_table import merge


def customer_records(received: DataFrame) -> DataFrame:
    """Decoded customer messages, one per message id."""
    return (
        with_decoded(first_receipts(received))
        .where(F.col("d.decoded") & (F.col("d.type") == CUSTOMER_MESSAGE))
        .select(
            "message_id",
            F.col("d.customer_reference").alias("customer_reference"),
            "sent_at",
            F.col("d.orders").cast("bigint").alias("orders"),
            F.col("d.total_price").cast("double").alias("total_price"),
        )
    )


def merge_consumed_summaries(spark: SparkSession, root: str, received: DataFrame) -> DataFrame:
    """Merge received messages into the keyed customer table; return it.

    The records are committed once, by message id; the customer table is made
    from all of them.  If the second write fails, nothing is lost: the next
    merge, of the same messages or others, makes it again.
    """

    def add_unseen(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
        return incoming if current is None else current.unionByName(incoming.join(current, "message_id", "left_anti"))

    records = merge(spark, f"{root}/records", customer_records(received), add_unseen)
    return merge(spark, f"{root}/customers", latest_per_customer(records), lambda current, latest: latest)


def delivery_reconciliation(summary: DataFrame, errors: DataFrame, received: DataFrame) -> DataFrame:
    """Records sent by the daily job against records consumed from the queues.

    ``summary`` and ``errors`` are the rows of done days (what the outbox
    carries); ``received`` the consumed messages.  Records are compared by
    content -- type, references, count, spend rounded to cents and error
    text -- as multisets: ``sent`` counts outbox records, ``received``
    distinct consumed message ids.  Only records whose counts differ are
    returned.
    """
    from daybook.functions.records import CUSTOMER_MESSAGE, ERROR_MESSAGE

    key_cols = ["type", "customer_reference", "order_reference", "orders", "total_price", "message"]
    sent = summary.select(
        F.lit(CUSTOMER_MESSAGE).alias("type"),
        "customer_reference",
        F.lit(None).cast("string").alias("order_reference"),
        F.col("orders").cast("bigint").alias("orders"),
        F.round("total_price", 2).alias("total_price"),
        F.lit(None).cast("string").alias("message"),
    ).unionByName(
        errors.select(
            F.lit(ERROR_MESSAGE).alias("type"),
            "customer_reference",
            "order_reference",
            F.lit(None).cast("bigint").alias("orders"),
            F.lit(None).cast("double").alias("total_price"),
            "message",
        )
    )
    got = (
        with_decoded(first_receipts(received))
        .where("d.decoded")
        .select(
            F.col("d.type").alias("type"),
            F.col("d.customer_reference").alias("customer_reference"),
            F.when(F.col("d.type") == ERROR_MESSAGE, F.col("d.order_reference")).alias("order_reference"),
            F.when(F.col("d.type") == CUSTOMER_MESSAGE, F.col("d.orders")).alias("orders"),
            F.when(F.col("d.type") == CUSTOMER_MESSAGE, F.round(F.col("d.total_price"), 2)).alias("total_price"),
            F.when(F.col("d.type") == ERROR_MESSAGE, F.col("d.message")).alias("message"),
        )
    )
    s = sent.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("sent"))
    r = got.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("received"))
    joined = s.join(r, [s[c].eqNullSafe(r[c]) for c in key_cols], "full")
    return joined.select(
        *[F.coalesce(s[c], r[c]).alias(c) for c in key_cols],
        F.coalesce(s["sent"], F.lit(0)).cast("bigint").alias("sent"),
        F.coalesce(r["received"], F.lit(0)).cast("bigint").alias("received"),
    ).where(F.col("sent") != F.col("received"))
