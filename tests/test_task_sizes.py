"""Larger tables give more tasks, not larger ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from daybook.llm.storage import saved
from daybook.sources.tables import read_table


def test_no_task_reads_much_of_a_large_table(spark, scratch):
    lines = spark.range(0, 800_000, 1, 8).select(F.sha2(F.col("id").cast("string"), 256).alias("line"))
    lines.write.parquet(f"{scratch}/lines.parquet")
    spark.conf.set("spark.sql.files.minPartitionNum", "1")  # as if the table were large for the number of cores
    try:
        table = read_table(spark, scratch, "lines")
        assert table.count() == 800_000 and table.rdd.getNumPartitions() >= 3
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_long_texts_reach_python_in_small_batches(spark):
    docs = saved(spark.range(0, 2000, 1, 1).select(F.repeat(F.lit("word "), 1000).alias("text")), "texts")

    def sizes(batches):
        for batch in batches:
            yield batch.from_pydict({"size": [batch.nbytes]})

    found = [r.size for r in docs.mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 10_000_000 and max(found) < 2_500_000


def test_a_task_reads_few_files_of_a_large_table(spark, scratch):
    spark.range(0, 800_000, 1, 8).select(F.sha2(F.col("id").cast("string"), 256).alias("line")).write.parquet(f"{scratch}/lines.parquet")
    spark.conf.set("spark.sql.files.minPartitionNum", "1")  # as if the table were large for the number of cores
    try:
        assert read_table(spark, scratch, "lines").rdd.getNumPartitions() >= 6
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_a_join_splits_a_key_with_most_of_the_lines(spark, scratch):
    text = F.concat(*[F.sha2(F.concat("id", F.lit(x)), 256) for x in "ab"])
    spark.range(0, 800_000, 1, 8).select(F.when(F.col("id") % 5 == 0, F.col("id")).otherwise(1).alias("key"), text.alias("line")).write.parquet(f"{scratch}/hot.parquet")
    lines = read_table(spark, scratch, "hot")
    keys = spark.range(800_000).withColumnRenamed("id", "key").hint("merge")
    rows = lines.join(keys, "key", "left_semi").groupBy(F.spark_partition_id()).agg(F.count("*").alias("rows"), F.max("line")).collect()
    assert sum(r.rows for r in rows) == 800_000 and max(r.rows for r in rows) < 300_000
