"""daybook: daily order-batch reconciliation and summaries on Spark.

Each batch day lands three CSV files (customers, orders and items). daybook
derives the batch day from the file names, checks references between the
three entities, summarises each customer's orders and spend under three
counting profiles, shapes the results as JSON messages and delivers them to
tables, JSON folders or message queues, either as a batch job over any number
of days or as a Structured Streaming job that reacts to arriving files.

Everything is expressed with DataFrame operations so that one small day and a
multi-year backfill run through the same plans.
"""

__version__ = "0.1.0"
