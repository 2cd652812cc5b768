"""The deployed daily job: read, validate, summarise, write, publish.

:func:`deployed_results` builds the day's results lazily from complete-day
tables: the summary (aborting days removed), the integrity errors, and the
outcome of each day.  :func:`backfill` runs it for every batch day found at
once and writes done days; :func:`run_daily_batch` is the single-day entry
point over dated CSV files, with the failure rules of the deployed job:

* a missing file of the day fails the run, naming the file;
* an invalid price reaching a spend sum fails the run, naming the first bad
  item id;
* in both cases nothing is written or sent.

The summary, errors and outbox of a day are replaced together (see
:mod:`daybook.sinks.day_results`), so readers never see a mixture of two runs.
A daily run over files that have not changed since computes nothing, and sends
only what an earlier delivery did not get through.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.names import ENTITIES
from daybook.operators.days import day_presence, join_day_table
from daybook.operators.landing import reuploaded_files
from daybook.plans import errors as error_plans
from daybook.plans import messages, summaries
from daybook.session import materialize
from daybook.sinks.day_results import DayRun, newest_commits, read_days
from daybook.sources.tables import DailyTables

DAY = "batch_date"



class BatchFailed(RuntimeError):
    """A daily run that must not write or send anything."""


@dataclass(frozen=True)
class DeployedResults:
    tables: DailyTables
    summary: DataFrame
    errors: DataFrame
    outcomes: DataFrame

    @property
    def n_days(self) -> int | None:
        return None if self.tables.days is None else len(self.tables.days)

    def of_days(self, days: Iterable[dt.date]) -> DeployedResults:
        """The same results with the outcomes of ``days`` only, so that others are not written."""
        return replace(self, outcomes=self.outcomes.where(F.col(DAY).isin(list(days))))

    def done_errors(self) -> DataFrame:
        """Integrity errors of days whose summary does not abort."""
        done = self.outcomes.where(~F.col("aborts")).select(DAY)
        return join_day_table(self.errors, done, "left_semi", self.n_days)

    def outbox(self, transport: str = "sqs", queue: str = messages.DEFAULT_QUEUE) -> DataFrame:
        return messages.outbox(self.summary, self.done_errors(), messages.transport(transport, queue))


def deployed_results(tables: DailyTables) -> DeployedResults:
    """Summary, errors and per-day outcomes of complete-day tables.

    Customers and items are read once, and orders once more for those of
    unknown customers.
    """
    if tables.days is None:
        tables = tables.complete()
    spark = tables.orders.sparkSession
    day_rows = spark.createDataFrame([(d,) for d in tables.days], f"{DAY} date")
    found = materialize(summaries.customers_and_lost_items(tables))
    customers, lost = found.where("lost_items IS NULL"), found.where("lost_items IS NOT NULL")
    per_customer = customers.where("known").select(DAY, "customer_reference", "orders", "total_price", "bad", "first_bad_id")
    outcomes = join_day_table(day_rows, summaries.day_outcomes(per_customer), "left", len(tables.days)).select(
        DAY, F.coalesce("aborts", F.lit(False)).alias("aborts"), "first_bad_id"
    )
    return DeployedResults(
        tables=tables,
        summary=summaries.summary_from(per_customer, tables),
        errors=error_plans.integrity_errors_of(tables.orders, customers.where("NOT known"), lost),
        outcomes=outcomes,
    )


def write_results(
    results: DeployedResults, out: str, via: messages.Transport, inputs: Mapping[dt.date, str | None]
) -> tuple[DataFrame, DataFrame]:
    """Replace the results of the days in ``inputs``; return their summary and errors.

    ``summary``, ``errors`` and ``outbox`` become visible together.  A day that
    aborts has rows in none of them.
    """
    run = DayRun(results.summary.sparkSession, out)
    done = results.outcomes.where(~F.col("aborts")).select(DAY)
    summary = run.write("summary", join_day_table(results.summary, done, "left_semi", results.n_days))
    errs = run.write("errors", results.done_errors())
    message_id = F.concat_ws("/", F.lit(run.id), F.monotonically_increasing_id())
    run.write("outbox", messages.outbox(summary, errs, via).withColumn("message_id", message_id))
    run.commit(inputs)
    return summary, errs


def backfill(
    tables: DailyTables, out: str | None, transport: str = "sqs", queue: str = messages.DEFAULT_QUEUE
) -> DataFrame:
    """Run the deployed job for every batch day found; write done days.

    Returns one row per batch day with rows in any table: ``status``
    (``incomplete``, ``failed`` or ``done``), ``missing`` entities and the
    summary and error row counts of done days.  With ``out`` the done days
    are written as the daily run writes them: ``out/summary``,
    ``out/errors`` and the outbox ``out/outbox`` (nothing is sent).
    """
    presence = day_presence(tables).select(DAY, "missing", "complete")
    results = deployed_results(tables.complete())
    done_days = results.outcomes.where(~F.col("aborts")).select(DAY)
    n = results.n_days
    summary = join_day_table(results.summary, done_days, "left_semi", n)
    errs = join_day_table(results.errors, done_days, "left_semi", n)
    if out is not None:
        summary, errs = write_results(results, out, messages.transport(transport, queue), dict.fromkeys(results.tables.days))
    s_counts = summary.groupBy(DAY).agg(F.count(F.lit(1)).alias("summary_rows"))
    e_counts = errs.groupBy(DAY).agg(F.count(F.lit(1)).alias("error_rows"))
    status = (
        presence.join(results.outcomes.select(DAY, "aborts"), DAY, "left")
        .join(s_counts, DAY, "left")
        .join(e_counts, DAY, "left")
    )
    state = F.when(~F.col("complete"), F.lit("incomplete")).when(F.col("aborts"), F.lit("failed")).otherwise(F.lit("done"))
    is_done = state == "done"
    return status.select(
        DAY,
        state.alias("status"),
        "missing",
        F.when(is_done, F.coalesce("summary_rows", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("summary_rows"),
        F.when(is_done, F.coalesce("error_rows", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("error_rows"),
    )


def rerun_reuploaded(tables: DailyTables, events: DataFrame, out: str) -> DataFrame:
    """Run the days of files that were uploaded again, replacing their results under ``out``.

    ``events`` are the landing notifications.  Returns one row per such file:
    the day's outcome and its summary and error rows before and after.
    """
    spark = tables.orders.sparkSession
    again = reuploaded_files(events)
    days = [r[DAY] for r in again.select(DAY).distinct().collect()]  # at most one row per batch day

    def counts(name: str) -> DataFrame:
        rows = read_days(spark, out, name, days, schema=f"{DAY} date")
        return materialize(rows.groupBy(DAY).agg(F.count("*").alias(f"{name}_rows_before")))

    before = counts("summary").join(counts("errors"), DAY, "full")
    status = materialize(backfill(tables.restrict(days), out))
    return (
        again.join(status, DAY, "left")
        .join(before, DAY, "left")
        .select(
            DAY,
            "object_key",
            "uploads",
            "last_upload",
            "status",
            F.coalesce("summary_rows_before", F.lit(0)).alias("summary_rows_before"),
            "summary_rows",
            F.coalesce("errors_rows_before", F.lit(0)).alias("error_rows_before"),
            "error_rows",
        )
    )


def run_daily_batch(
    spark: SparkSession,
    landing: str,
    out: str,
    days: Iterable[dt.date],
    transport: str = "sqs",
    client_factory: Callable | None = None,
    queue: str = messages.DEFAULT_QUEUE,
    results: DeployedResults | None = None,
) -> DataFrame:
    """Run the deployed job for the given days from dated CSV files.

    Reads ``customers_DDMMYYYY.csv``, ``orders_...`` and ``items_...`` of each
    day under ``landing``, validates, replaces the days' summary, errors and
    outbox under ``out``, then delivers the outbox with ``client_factory`` (see
    :mod:`daybook.sinks.publish`).  Days whose files and transport are those of
    their last run are not computed again, and messages that were accepted are
    not sent again, so a run that failed halfway is finished by repeating it.
    ``results`` may hold what :func:`deployed_results` gave for the same files,
    as when it was asked which days abort; it covers at least the given days.

    Returns the receipt: messages accepted per day, transport and destination.
    """
    from daybook.sinks.publish import publish_outbox, read_accepted
    from daybook.sources.csv_files import existing_batch_files, read_batch_tables

    via = messages.transport(transport, queue)
    days = sorted(set(days))
    present = existing_batch_files(spark, landing)
    for day in days:
        for entity in ENTITIES:
            if (entity, day) not in present:
                raise BatchFailed(f"missing batch file {present.name(entity, day)} under {landing}")
    commits = newest_commits(spark, out)
    inputs = {day: f"{present.version(day)} {via}" for day in days}
    changed = {day: text for day, text in inputs.items() if day not in commits or commits[day].inputs != text}
    if changed:
        results = results or deployed_results(read_batch_tables(spark, landing, changed))
        results = results.of_days(changed)
        failing = results.outcomes.where("aborts").orderBy(DAY).first()
        if failing:
            raise BatchFailed(f"batch {failing.batch_date.isoformat()} aborts: invalid price on item id {failing.first_bad_id}")
        write_results(results, out, via, changed)
    outbox, log = read_days(spark, out, "outbox", days), f"{out}/accepted"
    if client_factory is not None:
        publish_outbox(outbox, client_factory, queues=via.queues, log=log)
    return messages.destination_receipt(outbox.join(read_accepted(spark, log), "message_id", "left_semi"))
