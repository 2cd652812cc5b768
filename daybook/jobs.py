"""Job entry points: one function per report, taking ``(spark, root)``.

``root`` is the folder of the landed tables (``daily_customers.parquet``,
``daily_orders.parquet``, ``daily_items.parquet``, ``landing_events.parquet``
and ``queue_messages.parquet``).  Each function reads what it needs, builds
the plan with the DataFrame operations of :mod:`daybook.plans` and
:mod:`daybook.operators`, and returns the result DataFrame without
collecting it.

Reports that work per batch day only consider rows whose file name is a
valid batch file name of their own entity; reports that compare entities
only consider complete days (all three files present).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.prices import lenient_price, strict_price, strict_valid
from daybook.operators import aggregates, approx, days, landing, quality, relations
from daybook.plans import errors, messages, summaries
from daybook.sources.tables import DailyTables, read_daily_tables, read_table

DAY = "batch_date"


def _complete(spark: SparkSession, root: str) -> DailyTables:
    return read_daily_tables(spark, root).complete()


def _valid(spark: SparkSession, root: str) -> DailyTables:
    return read_daily_tables(spark, root).valid()


# --- summaries -------------------------------------------------------------


def summary_all_orders(spark: SparkSession, root: str) -> DataFrame:
    """Deployed daily summary per complete day and known customer."""
    return summaries.summary_all_orders(_complete(spark, root))


def summary_all_orders_decimal(spark: SparkSession, root: str) -> DataFrame:
    """Deployed daily summary with exact cents."""
    return summaries.summary_all_orders_decimal(_complete(spark, root))


def summary_matched(spark: SparkSession, root: str) -> DataFrame:
    """Summary over fully matched order-item-customer rows."""
    return summaries.summary_matched(_complete(spark, root))


def summary_item_led(spark: SparkSession, root: str) -> DataFrame:
    """Item-led summary: every item under its first order's customer."""
    return summaries.summary_item_led(_complete(spark, root))


def strict_price_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Per complete day, whether the deployed summary aborts on a bad price."""
    tables = _complete(spark, root)
    day_rows = spark.createDataFrame([(d,) for d in tables.days], f"{DAY} date")
    return summaries.strict_price_outcome(tables, day_rows)


def ordered_output(spark: SparkSession, root: str) -> DataFrame:
    """Deployed summary ranked by first appearance in the orders file."""
    return summaries.ordered_output(_complete(spark, root))


def top_spenders_per_day(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest deployed spends of each day."""
    return summaries.top_spenders_per_day(_complete(spark, root), 10)


def profile_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The three profiles side by side per day and customer."""
    return summaries.profile_comparison(_complete(spark, root))


def customer_lifetime_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's deployed summaries summed over all days."""
    return summaries.customer_lifetime_summary(summaries.summary_all_orders(_complete(spark, root)))


# --- errors ----------------------------------------------------------------


def integrity_errors(spark: SparkSession, root: str) -> DataFrame:
    """Deployed reference checks: unknown customers, then unknown orders."""
    return errors.integrity_errors(_complete(spark, root))


def integrity_errors_matched(spark: SparkSession, root: str) -> DataFrame:
    """Reference checks with null and '' as one missing value."""
    return errors.integrity_errors_matched(_complete(spark, root))


def item_errors(spark: SparkSession, root: str) -> DataFrame:
    """Item-led checks: negative prices and undefined customers."""
    return errors.item_errors(_complete(spark, root))


def error_counts_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Error counts per complete day, profile and rule."""
    return errors.error_counts_by_day(_complete(spark, root))


# --- relations -------------------------------------------------------------


def orders_without_customer(spark: SparkSession, root: str) -> DataFrame:
    """Order rows of complete days whose customer is not in that day's customers file."""
    t = _complete(spark, root)
    return relations.orders_without_customer(t.orders, t.customers)


def orders_with_customer(spark: SparkSession, root: str) -> DataFrame:
    """Order rows of complete days whose customer is listed that day, each kept once."""
    t = _complete(spark, root)
    return relations.orders_with_customer(t.orders, t.customers)


def items_without_order(spark: SparkSession, root: str) -> DataFrame:
    """Item rows of complete days whose order reference is on none of the day's order rows."""
    t = _complete(spark, root)
    return relations.items_without_order(t.items, t.orders)


def order_item_totals(spark: SparkSession, root: str) -> DataFrame:
    """Every order row with the count, strict total and invalid prices of its items."""
    t = _complete(spark, root)
    return relations.order_item_totals(t.orders, t.items)


def orders_inner_items(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of order and item rows sharing a non-missing order reference."""
    t = _complete(spark, root)
    return relations.orders_inner_items(t.orders, t.items)


def lines_inner_customers(spark: SparkSession, root: str) -> DataFrame:
    """Order-item pairs matched to every customer row of their customer."""
    t = _complete(spark, root)
    return relations.lines_inner_customers(t.orders, t.items, t.customers)


def lookup_first_order(spark: SparkSession, root: str) -> DataFrame:
    """Each item row with the first order row (smallest id) of its reference."""
    t = _complete(spark, root)
    return relations.lookup_first_order(t.items, t.orders)


def lookup_first_customer(spark: SparkSession, root: str) -> DataFrame:
    """Each order row with the first customer row (smallest id) of its reference."""
    t = _complete(spark, root)
    return relations.lookup_first_customer(t.orders, t.customers)


def merge_records(spark: SparkSession, root: str) -> DataFrame:
    """Each item row combined with its first order row, item fields winning."""
    t = _complete(spark, root)
    return relations.merge_records(t.items, t.orders)


def split_by_customer_presence(spark: SparkSession, root: str) -> DataFrame:
    """Merged item records flagged by whether they carry a customer reference."""
    t = _complete(spark, root)
    return relations.split_by_customer_presence(t.items, t.orders)


def itemless_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order rows without items on their day, flagged by whether the customer is known."""
    t = _complete(spark, root)
    return relations.itemless_orders(t.orders, t.items, t.customers)


def last_row_per_key(spark: SparkSession, root: str) -> DataFrame:
    """One customer row per valid day and reference, the last in file order."""
    return relations.last_row_per_key(_valid(spark, root).customers)


def items_per_order(spark: SparkSession, root: str) -> DataFrame:
    """Each valid day's item rows gathered per order reference, in id order."""
    return relations.items_per_order(_valid(spark, root).items)


# --- per-table counts ------------------------------------------------------


def count_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order rows per valid day and customer reference, known or not."""
    return aggregates.count_orders(_valid(spark, root).orders)


def count_distinct_orders(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct order references per valid day and customer reference."""
    return aggregates.count_distinct_orders(_valid(spark, root).orders)


def filter_negative_price(spark: SparkSession, root: str) -> DataFrame:
    """Item rows whose lenient price is below zero."""
    items = _valid(spark, root).items
    return items.select(DAY, "id", "order_reference", "total_price", lenient_price("total_price").alias("price")).where(
        "price < 0"
    )


def price_strict(spark: SparkSession, root: str) -> DataFrame:
    """Strict reading of each distinct price text."""
    texts = read_daily_tables(spark, root).items.select("total_price").distinct()
    return texts.select("total_price", strict_price("total_price").alias("value"), strict_valid("total_price").alias("valid"))


def price_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Lenient reading of each distinct price text."""
    texts = read_daily_tables(spark, root).items.select("total_price").distinct()
    value = lenient_price("total_price")
    return texts.select("total_price", value.alias("value"), (value < 0).alias("negative"))


def price_text_classes(spark: SparkSession, root: str) -> DataFrame:
    """Item rows per valid day and price text class (plain, negative, blank, ...)."""
    return quality.price_text_classes(_valid(spark, root).items)


def batch_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Which entities have rows for each batch day."""
    return days.day_presence(read_daily_tables(spark, root)).select(DAY, "present", "missing", "complete")


def batch_file_name(spark: SparkSession, root: str) -> DataFrame:
    """Parse and rebuild every distinct file name and object key that landed."""
    from daybook.functions.names import batch_file_name as rebuild
    from daybook.functions.names import name_date, name_entity

    t = read_daily_tables(spark, root)
    names = (
        t.customers.select(F.col("file_name").alias("name"))
        .unionByName(t.orders.select(F.col("file_name").alias("name")))
        .unionByName(t.items.select(F.col("file_name").alias("name")))
        .unionByName(read_table(spark, root, "landing_events").select(F.col("object_key").alias("name")))
        .distinct()
    )
    entity = name_entity("name")
    day = name_date("name")
    return names.select("name", entity.alias("entity"), day.alias("batch_date"), F.when(day.isNotNull(), rebuild(entity, day)).alias("canonical"))


# --- quality ---------------------------------------------------------------


def duplicate_order_references(spark: SparkSession, root: str) -> DataFrame:
    """Order references held by two or more distinct lines of one day."""
    return quality.duplicate_order_references(_valid(spark, root).orders)


def duplicate_customer_rows(spark: SparkSession, root: str) -> DataFrame:
    """Customer references listed more than once in a day, and whether copies disagree."""
    return quality.duplicate_customer_rows(_valid(spark, root).customers)


def exact_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per table and file, the lines and the surplus copies of identical lines."""
    frames = {f"daily_{e}": read_table(spark, root, f"daily_{e}") for e in ("customers", "orders", "items")}
    return quality.exact_repeated_lines(frames)


def orders_across_days(spark: SparkSession, root: str) -> DataFrame:
    """Order references present on two or more batch days, which a backfill counts again."""
    return quality.orders_across_days(_valid(spark, root).orders)


def late_item_lines(spark: SparkSession, root: str) -> DataFrame:
    """Orphan item rows whose order appeared in an earlier day's orders file."""
    t = _valid(spark, root)
    return quality.late_item_lines(t.items, t.orders)


def order_timestamp_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Order rows whose timestamp is missing, mis-scaled, stale or in the future."""
    return quality.order_timestamp_anomalies(_valid(spark, root).orders)


def daily_batch_stats(spark: SparkSession, root: str) -> DataFrame:
    """Volume figures per batch day: lines, distinct keys, item spend and arrival."""
    t = read_daily_tables(spark, root)
    day_rows = days.day_presence(t).select(DAY)
    v = t.valid()
    return quality.daily_batch_stats(v.customers, v.orders, v.items, day_rows)


def quarantine_invalid_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the rows that pass validation as clean tables and return those set aside.

    ``out`` (a new folder by default) receives ``daily_customers``,
    ``daily_orders``, ``daily_items`` and ``quarantine``, which gives each
    row's table, id, file and reason.
    """
    from daybook.session import run_folder

    out = out or run_folder(spark, "validated")
    for e in ("customers", "orders", "items"):
        clean, rejected = quality.quarantine(read_table(spark, root, f"daily_{e}"), e)
        clean.write.parquet(f"{out}/daily_{e}.parquet")
        rejected.write.mode("append").parquet(f"{out}/quarantine.parquet")
    return read_table(spark, out, "quarantine")


# --- approximate dashboards ------------------------------------------------


def approx_distinct_customers_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimate of distinct ordering customers per valid day."""
    return approx.distinct_customers_per_day(_valid(spark, root).orders)


def approx_item_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimates of the median, 90th and 99th percentile price per day."""
    return approx.item_price_quantiles(_valid(spark, root).items)


def approx_top_item_names(spark: SparkSession, root: str) -> DataFrame:
    """Item names holding at least one percent of a day's item rows."""
    tables = _valid(spark, root)
    return approx.top_item_names(tables.items, 0.01, len(days.entity_days(tables, "items")))


# --- landing notifications -------------------------------------------------


def late_files(spark: SparkSession, root: str) -> DataFrame:
    """Batch files first created on or after the second midnight after their day."""
    return landing.late_files(read_table(spark, root, "landing_events"))


def reuploaded_files(spark: SparkSession, root: str) -> DataFrame:
    """Batch files uploaded more than once, whose day must be processed again."""
    return landing.reuploaded_files(read_table(spark, root, "landing_events"))


def ignored_objects(spark: SparkSession, root: str) -> DataFrame:
    """Objects in the intake bucket that are not batch files."""
    return landing.ignored_objects(read_table(spark, root, "landing_events"))


def landing_notification_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """One row per upload or removal, redelivered notifications folded in."""
    return landing.dedupe_notifications(read_table(spark, root, "landing_events"))


# --- messages --------------------------------------------------------------


def customer_messages(spark: SparkSession, root: str) -> DataFrame:
    """Deployed summary rows shaped as customer messages with their JSON text."""
    return messages.customer_messages(summaries.summary_all_orders(_complete(spark, root)))


def message_json(spark: SparkSession, root: str) -> DataFrame:
    """Integrity errors serialised as JSON records with null fields kept."""
    return messages.error_messages(errors.integrity_errors(_complete(spark, root)))


def documented_messages(spark: SparkSession, root: str) -> DataFrame:
    """Summary and error rows in the alternative documented shapes."""
    t = _complete(spark, root)
    return messages.documented_messages(summaries.summary_all_orders(t), errors.integrity_errors(t))


def route_messages(spark: SparkSession, root: str) -> DataFrame:
    """The queue outbox: one enveloped message per summary and error row of done days."""
    from daybook.plans.daily_job import deployed_results

    return deployed_results(_complete(spark, root)).outbox("sqs")


def outbox_receipt(spark: SparkSession, root: str) -> DataFrame:
    """Outbox messages per day and kind."""
    from daybook.plans.daily_job import deployed_results

    return messages.outbox_receipt(deployed_results(_complete(spark, root)).outbox("sqs"))


# --- history ---------------------------------------------------------------


def customer_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Status versions per customer over the listed days."""
    from daybook.operators.history import status_history

    last = relations.last_row_per_key(_valid(spark, root).customers.where(F.col("customer_reference") != ""))
    return status_history(last)


def customer_latest_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Keyed customer table holding each reference's newest known record.

    The valid days are merged into a keyed table under the session's shared
    checkpoint folder; the merged version is returned.
    """
    from daybook.operators.history import merge_latest_customers
    from daybook.session import run_folder
    from daybook.sinks.keyed_table import merge

    last = relations.last_row_per_key(_valid(spark, root).customers.where(F.col("customer_reference") != ""))
    return merge(spark, run_folder(spark, "customers"), last, merge_latest_customers)


# --- consumed messages -----------------------------------------------------


def message_decode_errors(spark: SparkSession, root: str) -> DataFrame:
    """Received queue messages whose body is not a readable record, with the reason."""
    from daybook.operators.queue import decode_errors

    return decode_errors(read_table(spark, root, "queue_messages"))


def sqs_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Bare received records wrapped in the queue envelope the sender uses."""
    from daybook.operators.queue import envelopes_of_bare

    return envelopes_of_bare(read_table(spark, root, "queue_messages"))


def consumed_latest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Latest consumed summary per customer, merged into a keyed table."""
    from daybook.plans.consumed import merge_consumed_summaries
    from daybook.session import run_folder

    return merge_consumed_summaries(spark, run_folder(spark, "consumed"), read_table(spark, root, "queue_messages"))


# --- writing and delivery --------------------------------------------------


def backfill_all_days(spark: SparkSession, root: str) -> DataFrame:
    """Run the deployed job for every batch day at once; one status row per day."""
    from daybook.plans.daily_job import backfill
    from daybook.session import run_folder

    out = run_folder(spark, "backfill")
    status = backfill(read_daily_tables(spark, root), out)
    status.write.parquet(f"{out}/status")
    return spark.read.parquet(f"{out}/status")


def write_json_records(spark: SparkSession, root: str) -> DataFrame:
    """Write done days' records as JSON lines per day and read them back."""
    from daybook.plans.daily_job import deployed_results
    from daybook.session import run_folder
    from daybook.sinks.json_files import read_json_records
    from daybook.sinks.json_files import write_json_records as write

    results = deployed_results(_complete(spark, root))
    path = f"{run_folder(spark, 'records')}/records"
    write(results.summary, results.done_errors(), path, results.tables.days)
    return read_json_records(spark, path)


def _publish(
    spark: SparkSession, root: str, transport: str, per_second: float | None, connections: int = 1
) -> DataFrame:
    from daybook.plans.daily_job import deployed_results
    from daybook.session import run_folder
    from daybook.sinks.publish import FolderClientFactory, publish_outbox, read_delivered

    folder = run_folder(spark, f"publish-{transport}")
    outbox = deployed_results(_complete(spark, root)).outbox(transport)
    outbox.withColumn("message_id", F.monotonically_increasing_id().cast("string")).write.parquet(f"{folder}/outbox")
    written = spark.read.parquet(f"{folder}/outbox")
    queues = messages.transport(transport).queues
    publish_outbox(written, FolderClientFactory(f"{folder}/sent"), 10, per_second, connections, queues, f"{folder}/accepted")
    return read_delivered(spark, f"{folder}/sent").select("destination", "body")


def publish_sqs(spark: SparkSession, root: str) -> DataFrame:
    """Deliver the queue outbox (enveloped) through a dry-run folder client."""
    return _publish(spark, root, "sqs", None)


def publish_amqp(spark: SparkSession, root: str) -> DataFrame:
    """Deliver bare records to the two broker queues through a dry-run client."""
    return _publish(spark, root, "amqp", None)


def publish_mqtt(spark: SparkSession, root: str) -> DataFrame:
    """Deliver bare records to the two topics, rate limited per connection."""
    from daybook.sinks.publish import MQTT_CONNECTIONS, MQTT_RATE

    return _publish(spark, root, "mqtt", MQTT_RATE, MQTT_CONNECTIONS)


# --- streams ---------------------------------------------------------------


def _run_stream(spark: SparkSession, name: str, start) -> str:
    """Run a stream to the end of its input, then once more from its checkpoint."""
    from daybook.session import run_folder

    folder = run_folder(spark, name)
    for _ in range(2):
        start(f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
    return f"{folder}/out"


def stream_consume_messages(spark: SparkSession, root: str) -> DataFrame:
    """Decode the received queue messages as a stream."""
    from daybook.sources.tables import read_table_stream
    from daybook.streaming.consumer import read_records, start_decoder

    out = _run_stream(
        spark, "consume", lambda o, c: start_decoder(read_table_stream(spark, root, "queue_messages"), o, c)
    )
    return read_records(spark, out)


def stream_dedupe_messages(spark: SparkSession, root: str) -> DataFrame:
    """Keep each queue message once, as a stream with keyed state."""
    from daybook.sources.tables import read_table_stream
    from daybook.streaming.consumer import read_deduped, start_dedupe

    out = _run_stream(spark, "dedupe", lambda o, c: start_dedupe(read_table_stream(spark, root, "queue_messages"), o, c))
    return read_deduped(spark, out)


def stream_error_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running distinct error message counts per text, as a stream."""
    from daybook.sources.tables import read_table_stream
    from daybook.streaming.consumer import read_newest_epoch, start_error_counts

    out = _run_stream(
        spark, "error-counts", lambda o, c: start_error_counts(read_table_stream(spark, root, "queue_messages"), o, c)
    )
    return read_newest_epoch(spark, out)


def stream_batch_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Readiness of batch days from object notifications, as a stream."""
    from daybook.sources.tables import read_table_stream
    from daybook.streaming.readiness import read_readiness, start_readiness

    out = _run_stream(spark, "readiness", lambda o, c: start_readiness(read_table_stream(spark, root, "landing_events"), o, c))
    return read_readiness(spark, out)


# --- further reports --------------------------------------------------------


def summary_day_over_day(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day change of each customer's deployed count and spend."""
    return summaries.summary_day_over_day(summaries.summary_all_orders(_complete(spark, root)))


def spend_by_order_status(spark: SparkSession, root: str) -> DataFrame:
    """Deployed counts and spend split by order status."""
    return summaries.spend_by_order_status(_complete(spark, root))


def orphan_item_spend_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Item lines and spend per complete day whose order is missing."""
    return errors.orphan_item_spend(_complete(spark, root))


def delivery_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Records of done days sent by the daily job against records consumed from the queues."""
    from daybook.plans.consumed import delivery_reconciliation as reconcile
    from daybook.plans.daily_job import deployed_results

    results = deployed_results(_complete(spark, root))
    return reconcile(results.summary, results.done_errors(), read_table(spark, root, "queue_messages"))


def integrity_error_causes(spark: SparkSession, root: str) -> DataFrame:
    """Each integrity error with its likely cause and, for a misspelling, the right reference."""
    from daybook.plans.causes import integrity_error_causes as causes

    return causes(read_daily_tables(spark, root))


def items_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products in at least one of a thousand orders, over all days."""
    from daybook.operators.baskets import items_bought_together as pairs

    return pairs(_valid(spark, root).items)


def restated_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Deployed summary with replayed orders dropped and late items on their order's day."""
    return summaries.restated_summary(read_daily_tables(spark, root))


def stored_summaries(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The three profiles' summaries from a store that computes only new and changed days.

    ``store`` keeps the summaries and the index of the tables between runs; by
    default it is a new folder, so that every day is computed.
    """
    from daybook.plans.stored_summaries import read_summaries, refresh
    from daybook.session import run_folder
    from daybook.sources.day_index import DayIndex

    store = store or run_folder(spark, "summaries")
    refresh(DayIndex(spark, root, f"{store}/index"), f"{store}/days")
    return read_summaries(spark, f"{store}/days")


def resend_undelivered_messages(spark: SparkSession, root: str) -> DataFrame:
    """Send again what never reached its queue intact, through a dry-run folder client."""
    from daybook.operators.queue import undelivered
    from daybook.session import run_folder
    from daybook.sinks.publish import FolderClientFactory, publish_outbox

    folder = run_folder(spark, "resend")
    undelivered(read_table(spark, root, "outbox_sends"), read_table(spark, root, "queue_messages")).write.parquet(f"{folder}/outbox")
    missing = spark.read.parquet(f"{folder}/outbox")
    rows = missing.select(F.col("queue_name").alias("destination"), "payload", F.col("outbox_id").cast("string").alias("message_id"))
    publish_outbox(rows, FolderClientFactory(f"{folder}/sent"), log=f"{folder}/accepted")
    return missing


def _run_profile(spark: SparkSession, results, customer_queue: str, error_queue: str) -> DataFrame:
    from daybook.plans.profile_runs import read_outbox, received_records, run_profile
    from daybook.session import run_folder
    from daybook.sinks.publish import FolderClientFactory, read_delivered

    folder = run_folder(spark, "profile-run")
    run_profile(results, folder, FolderClientFactory(f"{folder}/sent"), customer_queue, error_queue)
    return received_records(read_delivered(spark, f"{folder}/sent"), read_outbox(spark, folder))


def run_matched_batch(spark: SparkSession, root: str, queue: str = "data_queue") -> DataFrame:
    """Run the matched profile for every complete day and return what its queue received."""
    from daybook.plans.profile_runs import matched_results

    return _run_profile(spark, matched_results(read_daily_tables(spark, root)), queue, queue)


def run_item_led_batch(
    spark: SparkSession, root: str, customer_queue: str = "data_queue", error_queue: str = "data_queue_error"
) -> DataFrame:
    """Run the item-led profile for every complete day and return what its two queues received."""
    from daybook.plans.profile_runs import item_led_results

    return _run_profile(spark, item_led_results(read_daily_tables(spark, root)), customer_queue, error_queue)


# --- products and orders over the whole history ------------------------------


def item_price_outliers(spark: SparkSession, root: str, factor: float = 10) -> DataFrame:
    """Item lines priced at least ``factor`` times above or below what their product usually costs."""
    from daybook.operators.products import item_price_outliers as outliers

    return outliers(_valid(spark, root).items, factor)


def forecast_item_demand(spark: SparkSession, root: str, cutoff: dt.date | None = None) -> DataFrame:
    """Units of each product expected on each of the seven days after ``cutoff``.

    By default that is seven days before the last batch day, so that the
    forecast can be compared with what was ordered.
    """
    from daybook.operators.products import forecast_item_demand as forecast

    return forecast(_valid(spark, root).items, cutoff)


def recommend_items(spark: SparkSession, root: str) -> DataFrame:
    """Up to ten products per customer that go with what they have bought."""
    from daybook.operators.baskets import recommend_items as recommend

    t = _valid(spark, root)
    return recommend(t.customers, t.orders, t.items)


def order_ledger(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """One current record per order, in a table under ``store`` (by default a new folder)."""
    from daybook.plans.order_ledger import update_ledger
    from daybook.session import run_folder

    return update_ledger(spark, _valid(spark, root), store or run_folder(spark, "ledger"))


def erase_customers(spark: SparkSession, root: str, references: DataFrame | None = None, out: str | None = None) -> DataFrame:
    """Write all tables without the given customers, and list the erased rows.

    ``references`` has a ``customer_reference`` column; by default it holds the
    customers whose newest status is ``Inactive`` or ``Closed``.
    """
    from daybook.plans.erasure import erase_customers as erase
    from daybook.session import run_folder

    if references is None:
        references = customer_latest_upsert(spark, root).where(F.col("status").isin("Inactive", "Closed"))
    names = ("daily_customers", "daily_orders", "daily_items", "queue_messages", "outbox_sends")
    return erase({name: read_table(spark, root, name) for name in names}, references, out or run_folder(spark, "erased"))


def stream_delivery_alarms(spark: SparkSession, root: str, allowed: int = 300) -> DataFrame:
    """Sends that were not received within ``allowed`` seconds, from both logs as streams."""
    from daybook.sources.tables import read_table_stream
    from daybook.streaming.alarms import read_alarms, start_alarms

    def start(out: str, checkpoint: str):
        sends, received = (read_table_stream(spark, root, name) for name in ("outbox_sends", "queue_messages"))
        return start_alarms(sends, received, out, checkpoint, allowed)

    return read_alarms(spark, _run_stream(spark, "alarms", start))
