"""Intermediate tables on storage that every executor shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from daybook.session import bounded_batches, run_folder


def saved(df: DataFrame, name: str, codec: str = "snappy") -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    The result no longer depends on shuffle files or executors, so losing an
    executor costs at most the running tasks.
    """
    spark = df.sparkSession
    bounded_batches(spark)
    path = run_folder(spark, name)
    df.write.option("compression", codec).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
