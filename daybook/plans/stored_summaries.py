"""Daily summaries that are stored and computed again only where a day has changed."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.plans import summaries
from daybook.sinks.day_results import DAY, DayRun, newest_commits, read_days
from daybook.sources.day_index import DayIndex

#: The summary of each counting profile, and the name of its order count.
PROFILES = {
    "all_orders": (summaries.summary_all_orders, "orders"),
    "matched": (summaries.summary_matched, "order_reference"),
    "item_led": (summaries.summary_item_led, "order_count"),
}
SUMMARY = f"{DAY} date, customer_reference string, orders bigint, total_price double"


def refresh(index: DayIndex, store: str) -> list[dt.date]:
    """Bring the summaries under ``store`` up to date with the indexed tables.

    Only days with new, changed or missing files are computed, from their own
    data files; days that are no longer complete lose their rows.  Returns the
    days that were replaced.
    """
    index.update()
    versions, known = index.complete_days(), newest_commits(index.spark, store)
    changed = [day for day, version in versions.items() if day not in known or known[day].inputs != version]
    gone = [day for day, commit in known.items() if day not in versions and commit.inputs is not None]
    if changed or gone:
        tables, run = index.tables(changed), DayRun(index.spark, store)
        for profile, (summary, count) in PROFILES.items():
            run.write(profile, summary(tables).withColumnRenamed(count, "orders"))
        run.commit({day: versions.get(day) for day in changed + gone})
    return sorted(changed + gone)


def read_summaries(spark: SparkSession, store: str, days: Iterable[dt.date] | None = None) -> DataFrame:
    """The stored summaries of all profiles: batch_date, profile, customer_reference, orders and total_price."""
    found = None
    for profile in PROFILES:
        rows = read_days(spark, store, profile, days, SUMMARY).select(DAY, F.lit(profile).alias("profile"), "customer_reference", "orders", "total_price")
        found = rows if found is None else found.unionByName(rows)
    return found
