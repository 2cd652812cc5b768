"""Small invented batches for golden tests.

The golden day (15 April 2023) covers a duplicate customer (C2), a customer
without orders (C4), orders without items (O2, O4), an unknown customer
(CX), a blank customer (O6), a duplicated order reference (O7), orphan items
(OX) and negative prices.  Names and statuses are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from daybook.sources.tables import DailyTables

DAY = dt.date(2023, 4, 15)
LANDED = dt.datetime(2023, 4, 16, 1, 0, 0)

CUSTOMER_SCHEMA = "id bigint, first_name string, last_name string, customer_reference string, status string, file_name string, landed_at timestamp"
ORDER_SCHEMA = "id bigint, customer_reference string, order_status string, order_reference string, order_timestamp bigint, file_name string, landed_at timestamp"
ITEM_SCHEMA = "id bigint, order_reference string, item_name string, quantity int, total_price string, file_name string, landed_at timestamp"


def golden_rows(day: dt.date = DAY):
    tag = day.strftime("%d%m%Y")
    cf, of, itf = f"customers_{tag}.csv", f"orders_{tag}.csv", f"items_{tag}.csv"
    customers = [
        (1, "Ann", "Example", "C1", "Active", cf, LANDED),
        (2, "Bo", "Example", "C2", "Active", cf, LANDED),
        (3, "Bo", "Example", "C2", "Inactive", cf, LANDED),
        (4, "Cy", "Example", "C3", "Active", cf, LANDED),
        (5, "Di", "Example", "C4", "Closed", cf, LANDED),
    ]
    orders = [
        (1, "C1", "Delivered", "O1", 1681500000, of, LANDED),
        (2, "C1", "Cancelled", "O2", 1681500000, of, LANDED),
        (3, "C2", "Delivered", "O3", 1681500000, of, LANDED),
        (4, "C3", "Delivered", "O4", 1681500000, of, LANDED),
        (5, "CX", "Delivered", "O5", 1681500000, of, LANDED),
        (6, None, "Delivered", "O6", 1681500000, of, LANDED),
        (7, "C1", "Delivered", "O7", 1681500000, of, LANDED),
        (8, "C2", "Shipped", "O7", 1681500000, of, LANDED),
    ]
    items = [
        (1, "O1", "thing", 1, "10", itf, LANDED),
        (2, "O1", "thing", 1, "-4", itf, LANDED),
        (3, "O3", "thing", 1, "7.5", itf, LANDED),
        (4, "O5", "thing", 1, "3", itf, LANDED),
        (5, "O6", "thing", 1, "2", itf, LANDED),
        (6, "O7", "thing", 1, "100", itf, LANDED),
        (7, "OX", "thing", 1, "5", itf, LANDED),
        (8, "OX", "thing", 1, "-1", itf, LANDED),
    ]
    return customers, orders, items


def frames(spark: SparkSession, customers, orders, items) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        spark.createDataFrame(customers, CUSTOMER_SCHEMA),
        spark.createDataFrame(orders, ORDER_SCHEMA),
        spark.createDataFrame(items, ITEM_SCHEMA),
    )


def golden_tables(spark: SparkSession) -> DailyTables:
    return DailyTables.of(*frames(spark, *golden_rows()))
