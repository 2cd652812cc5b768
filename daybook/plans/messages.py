"""Message shapes and the outbox.

The daily job publishes one customer message per summary row and one error
message per error row.  :func:`outbox` lays both out as rows
``batch_date, transport, destination, kind, key, payload`` -- the table that
is written before anything is sent, so that delivery can be retried from it.

Transports differ in destinations and framing:

========  ========================  =====================  ==========
name      customer messages         error messages         framing
========  ========================  =====================  ==========
sqs       one configured queue      the same queue         envelope
amqp      ``data_queue``            ``data_queue_error``   bare JSON
mqtt      ``customer_messages``     ``error_messages``     bare JSON
========  ========================  =====================  ==========
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.records import (
    CUSTOMER_MESSAGE,
    customer_record,
    envelope,
    error_record,
    to_json_keep_nulls,
)

DAY = "batch_date"

# Queue that receives both kinds of messages from the queue transport.
DEFAULT_QUEUE = "order-results"


@dataclass(frozen=True)
class Transport:
    name: str
    customer_destination: str
    error_destination: str
    enveloped: bool

    @property
    def queues(self) -> tuple[str, ...]:
        """The distinct destinations."""
        return tuple(dict.fromkeys((self.customer_destination, self.error_destination)))


def transport(name: str, queue: str = DEFAULT_QUEUE, destinations: tuple[str, str] | None = None) -> Transport:
    """The named transport; unknown names are rejected.

    ``destinations`` names the queues or topics of customer and error
    messages where the transport has two.
    """
    known = {
        "sqs": Transport("sqs", queue, queue, True),
        "amqp": Transport("amqp", *(destinations or ("data_queue", "data_queue_error")), False),
        "mqtt": Transport("mqtt", *(destinations or ("customer_messages", "error_messages")), False),
    }
    if name not in known:
        raise ValueError(f"unknown transport {name!r}; expected one of {sorted(known)}")
    return known[name]


def customer_messages(summary: DataFrame) -> DataFrame:
    """Summary rows with their message type and JSON payload."""
    record = customer_record(F.col("customer_reference"), F.col("orders"), F.col("total_price"))
    return summary.select(
        DAY,
        F.lit(CUSTOMER_MESSAGE).alias("type"),
        "customer_reference",
        "orders",
        "total_price",
        to_json_keep_nulls(record).alias("payload"),
    )


def error_messages(errors: DataFrame) -> DataFrame:
    """Error rows as JSON payloads, null fields kept."""
    record = error_record(F.col("customer_reference"), F.col("order_reference"), F.col("message"))
    return errors.select(DAY, "order_reference", to_json_keep_nulls(record).alias("payload"))


def documented_messages(summary: DataFrame, errors: DataFrame) -> DataFrame:
    """Summary and error rows in the shapes the project documentation describes."""
    s = summary.select(
        DAY,
        F.lit("summary").alias("kind"),
        "customer_reference",
        F.col("total_price").cast("double").alias("total_amount_spent"),
        F.col("orders").cast("bigint").alias("number_of_orders"),
        F.lit(None).cast("string").alias("error_message"),
    )
    e = errors.select(
        DAY,
        F.lit("error").alias("kind"),
        "customer_reference",
        F.lit(None).cast("double").alias("total_amount_spent"),
        F.lit(None).cast("bigint").alias("number_of_orders"),
        F.col("message").alias("error_message"),
    )
    return s.unionByName(e)


def outbox(summary: DataFrame, errors: DataFrame, via: Transport) -> DataFrame:
    """Outbox rows for one transport: one message per summary and error row."""
    c_record = to_json_keep_nulls(customer_record(F.col("customer_reference"), F.col("orders"), F.col("total_price")))
    e_record = to_json_keep_nulls(error_record(F.col("customer_reference"), F.col("order_reference"), F.col("message")))
    c_key, e_key = F.col("customer_reference"), F.col("order_reference")
    c_payload = envelope(c_key, c_record) if via.enveloped else c_record
    e_payload = envelope(e_key, e_record) if via.enveloped else e_record
    customers = summary.select(
        DAY,
        F.lit(via.name).alias("transport"),
        F.lit(via.customer_destination).alias("destination"),
        F.lit("customer").alias("kind"),
        c_key.cast("string").alias("key"),
        c_payload.alias("payload"),
    )
    failures = errors.select(
        DAY,
        F.lit(via.name).alias("transport"),
        F.lit(via.error_destination).alias("destination"),
        F.lit("error").alias("kind"),
        e_key.cast("string").alias("key"),
        e_payload.alias("payload"),
    )
    return customers.unionByName(failures)


def outbox_receipt(outbox_rows: DataFrame) -> DataFrame:
    """Messages per day and kind."""
    return outbox_rows.groupBy(DAY, "kind").agg(F.count(F.lit(1)).cast("bigint").alias("messages"))


def destination_receipt(outbox_rows: DataFrame) -> DataFrame:
    """Messages per day, transport and destination."""
    return outbox_rows.groupBy(DAY, "transport", "destination").agg(F.count(F.lit(1)).cast("bigint").alias("messages"))
