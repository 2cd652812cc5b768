"""Daily runs of the matched and the item-led profile.

Both summarise every complete day, check its references or prices, write the
two results, and send them as bare JSON records to broker queues.  What is
sent is read from the written outbox, so a failed delivery can be repeated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.records import CUSTOMER_MESSAGE, error_record, to_json_keep_nulls
from daybook.operators.ranking import within_group_position, within_group_text_position
from daybook.plans import errors, summaries
from daybook.session import materialize
from daybook.sinks.day_results import DayRun, read_days
from daybook.sinks.publish import publish_outbox
from daybook.sources.tables import DailyTables

DAY = "batch_date"
OUTBOX = "destination string, position long, payload string, message_id string, batch_date date"
RECEIVED = "type string, customer_reference string, order_count long, total_price double, order_reference string, message string"


@dataclass(frozen=True)
class ProfileResults:
    """Summary (with ``position``) and errors of ``days``; ``failed`` days have neither."""

    summary: DataFrame
    errors: DataFrame
    days: tuple[dt.date, ...]
    failed: tuple[dt.date, ...]
    count_field: str


def matched_results(tables: DailyTables) -> ProfileResults:
    """Matched profile, customers in the order of their reference; a day with an invalid price fails."""
    tables = tables.complete()
    per_customer = materialize(summaries.matched_per_customer(tables))
    failed = {r[DAY] for r in summaries.day_outcomes(per_customer).where("aborts").select(DAY).collect()}  # at most one row per day
    summary = within_group_text_position(summaries.matched_summary_from(per_customer, tables), [DAY], "customer_reference", "position")
    done = [d for d in tables.days if d not in failed]
    return ProfileResults(summary, errors.integrity_errors_matched(tables.restrict(done)), tuple(done), tuple(sorted(failed)), "order_reference")


def item_led_results(tables: DailyTables) -> ProfileResults:
    """Item-led profile, customers in the order of their first item; prices never fail a day."""
    tables = tables.complete()
    per_customer = materialize(summaries.item_led_per_customer(tables))
    summary = within_group_position(per_customer, [DAY], "first_item", "position").drop("first_item")
    price = F.col("total_price")
    finite = F.when(~F.isnan(price) & (F.abs(price) != float("inf")), price)
    return ProfileResults(summary.withColumn("total_price", finite), errors.item_errors(tables), tables.days, (), "order_count")


def _outbox(results: ProfileResults, summary: DataFrame, failures: DataFrame, customer_queue: str, error_queue: str) -> DataFrame:
    count = F.col(results.count_field).cast("long").alias(results.count_field)
    customer = F.struct(F.lit(CUSTOMER_MESSAGE).alias("type"), "customer_reference", count, "total_price")

    def rows(df: DataFrame, queue: str, position: Column, record: Column) -> DataFrame:
        return df.select(DAY, F.lit(queue).alias("destination"), position.cast("long").alias("position"), to_json_keep_nulls(record).alias("payload"))

    error = error_record(F.col("customer_reference"), F.col("order_reference"), F.col("message"))
    return rows(summary, customer_queue, F.col("position"), customer).unionByName(rows(failures, error_queue, F.lit(None), error))


def run_profile(results: ProfileResults, out: str, client_factory, customer_queue: str, error_queue: str) -> dict[str, int]:
    """Write the results under ``out``, then send them; return the messages sent per queue.

    Each day's ``summary``, ``errors`` and ``outbox`` are replaced together,
    also by nothing.  Failed days are neither written nor sent.  After a failed
    delivery, :func:`send_rest` sends what is missing.
    """
    run = DayRun(results.summary.sparkSession, out)
    summary, failures = run.write("summary", results.summary), run.write("errors", results.errors)
    outbox = _outbox(results, summary, failures, customer_queue, error_queue)
    run.write("outbox", outbox.withColumn("message_id", F.concat_ws("/", F.lit(run.id), F.monotonically_increasing_id())))
    run.commit(dict.fromkeys(results.days))
    return send_rest(run.spark, out, client_factory, customer_queue, error_queue, results.days)


def send_rest(spark: SparkSession, out: str, client_factory, customer_queue: str, error_queue: str, days: Iterable[dt.date] | None = None) -> dict[str, int]:
    """Send the messages of the written outbox that no broker has accepted yet."""
    queues = tuple(dict.fromkeys((customer_queue, error_queue)))
    return publish_outbox(read_outbox(spark, out, days), client_factory, queues=queues, log=f"{out}/accepted")


def read_outbox(spark: SparkSession, out: str, days: Iterable[dt.date] | None = None) -> DataFrame:
    """The outbox that :func:`run_profile` wrote under ``out``."""
    return read_days(spark, out, "outbox", days, OUTBOX)


def received_records(delivered: DataFrame, outbox: DataFrame) -> DataFrame:
    """Delivered messages parsed back, each once, with the day and position of their outbox row."""
    record = F.from_json("body", RECEIVED)
    rows = delivered.dropDuplicates(["message_id"]).join(outbox.select("message_id", DAY, "position"), "message_id").withColumn("r", record)
    is_customer = F.col("r.type") == CUSTOMER_MESSAGE
    count = F.coalesce("r.order_count", F.col("r.order_reference").try_cast("long"))
    return rows.select(
        DAY,
        "destination",
        "r.type",
        "position",
        "r.customer_reference",
        F.when(is_customer, count).alias("order_count"),
        "r.total_price",
        F.when(~is_customer, F.col("r.order_reference")).alias("order_reference"),
        "r.message",
    )
