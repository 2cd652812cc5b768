"""JSON-lines file sink for customer and error records.

Records are written one folder per batch day (``batch_date=YYYY-MM-DD``),
one JSON object per line with every field of the record's kind present and
nulls written as ``null``.  A rerun replaces only the days it is about.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.records import customer_record, error_record, to_json_keep_nulls
from daybook.sinks.day_results import DAY, write_day_partitions

READ_SCHEMA = (
    "type string, customer_reference string, orders bigint, total_price double, order_reference string, message string"
)


def record_lines(summary: DataFrame, errors: DataFrame) -> DataFrame:
    """``(batch_date, value)`` rows: each record's JSON text."""
    c = summary.select(
        DAY, to_json_keep_nulls(customer_record(F.col("customer_reference"), F.col("orders"), F.col("total_price"))).alias("value")
    )
    e = errors.select(
        DAY, to_json_keep_nulls(error_record(F.col("customer_reference"), F.col("order_reference"), F.col("message"))).alias("value")
    )
    return c.unionByName(e)


def write_json_records(summary: DataFrame, errors: DataFrame, path: str, days: Iterable[dt.date] = ()) -> None:
    """Write the records as JSON lines, one folder per batch day.

    Days with records are replaced, and so are those of ``days`` without any:
    their folder is left empty.
    """
    write_day_partitions(record_lines(summary, errors), path, days, "text")


def read_json_records(spark: SparkSession, path: str) -> DataFrame:
    """Read written records back, with ``batch_date`` from the folder."""
    df = spark.read.schema(f"{READ_SCHEMA}, {DAY} date").json(path)
    return df.select(DAY, "type", "customer_reference", "orders", "total_price", "order_reference", "message")
