"""Erase customers from the landed tables and the message logs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.keys import is_missing
from daybook.session import materialize

KEY = "customer_reference"


def rows_naming(rows: DataFrame, text: str, keys: list[str], references: DataFrame) -> DataFrame:
    """Keys of the rows whose text holds a reference between two double quotes.

    The closing quote may be escaped by backslashes, as in a record inside an
    envelope; the text need not be JSON.  Only quoted pieces as long as some
    reference are compared, so that field names, which every row repeats, are
    not shuffled.  References with a quote in them, or a backslash at the end,
    are not found in texts.
    """
    lengths = [r.n for r in references.select(F.length(KEY).alias("n")).distinct().collect()]  # a few numbers
    pieces = F.split(text, '"')
    inner = F.slice(pieces, 2, F.greatest(F.size(pieces) - 2, F.lit(0)))
    quoted = F.transform(inner, lambda p: F.regexp_replace(p, r"\\+\z", ""))
    likely = F.array_distinct(F.filter(quoted, lambda p: F.length(p).isin(lengths)))
    return rows.select(*keys, F.explode(likely).alias(KEY)).join(references, KEY, "left_semi").select(keys).distinct()


def erase_customers(tables: Mapping[str, DataFrame], references: DataFrame, out: str) -> DataFrame:
    """Write all tables under ``out`` without the given customers and return the erased rows.

    Erased are the customers' own rows and orders, items whose order reference
    is left on no other customer's order, and messages and sends that name
    them.  The result, also kept in ``out/erased``, has the table and id of
    each erased row.
    """
    references = materialize(references.where(~is_missing(KEY)).select(KEY).distinct())
    orders = tables["daily_orders"]
    remaining = orders.join(references, KEY, "left_anti").select("order_reference")
    lost = orders.join(references, KEY, "left_semi").where(~is_missing("order_reference")).select("order_reference").distinct()
    message, send = ["message_id", "receive_count"], ["send_id"]
    erased = {
        "daily_customers": ("id", [KEY], references),
        "daily_orders": ("id", [KEY], references),
        "daily_items": ("id", ["order_reference"], materialize(lost.join(remaining, "order_reference", "left_anti"))),
        "queue_messages": ("message_id", message, materialize(rows_naming(tables["queue_messages"], "body", message, references))),
        "outbox_sends": ("send_id", send, materialize(rows_naming(tables["outbox_sends"], "payload", send, references))),
    }
    listed = []
    for name, (row_id, keys, gone) in erased.items():
        rows = tables[name]
        rows.join(gone, keys, "left_anti").select(rows.columns).write.parquet(f"{out}/{name}.parquet")
        listed.append(rows.join(gone, keys, "left_semi").select(F.lit(name).alias("table"), F.col(row_id).cast("string").alias("row_id")))
    reduce(DataFrame.unionByName, listed).write.parquet(f"{out}/erased")
    return references.sparkSession.read.parquet(f"{out}/erased")
