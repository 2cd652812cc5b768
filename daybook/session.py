"""Spark session settings the jobs are designed for.

The plans rely on adaptive query execution: small day-level tables become
broadcasts at run time, shuffle partitions coalesce to their real size, and
skewed join partitions (a hot order reference or customer) are split across
tasks.  Times are UTC so that batch-day midnights and epoch seconds agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Settings every daybook job expects.
JOB_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def configure(builder: SparkSession.Builder, conf: dict[str, str] | None = None) -> SparkSession.Builder:
    """Apply :data:`JOB_CONF` (and extra settings) to a session builder."""
    for key, value in {**JOB_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "daybook", driver_memory: str = "8g"
) -> SparkSession:
    """A local session with the job settings, for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    builder = configure(builder, {"spark.sql.shuffle.partitions": str(shuffle_partitions), "spark.driver.memory": driver_memory})
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    try:
        folder = spark.sparkContext.getCheckpointDir()
    except Exception:
        folder = None
    return folder or spark.conf.get("spark.checkpoint.dir", None)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's outputs under the shared checkpoint folder.

    Jobs that must write intermediate tables (outboxes, keyed tables, stream
    checkpoints) place them here so that every executor sees them.
    """
    import uuid

    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return f"{root.rstrip('/')}/daybook/{name}-{uuid.uuid4().hex[:12]}"


def state_on_disk(spark: SparkSession) -> None:
    """Keep the state of streams started from now on in RocksDB on the executors' disks, not in their heap.

    A stream that restarts keeps the store that its checkpoint was made with.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)


#: Most bytes of files that a task reads, partitions of a shuffle before small ones are merged, and bytes up to which they are.
READ_BYTES, SHUFFLE_PARTITIONS, MERGED_BYTES = 16 << 20, 200, 16 << 20
#: Bytes from which a join splits the partition of a hot key.
HOT_BYTES = 32 << 20


def bounded_tasks(spark: SparkSession) -> None:
    """Let larger tables give more tasks, not larger ones, in the queries run from now on.

    Lines of batch files compress to about ten bytes each, so Spark's usual 128 MB
    are over ten million lines, and a task that groups them keeps most of them in
    memory.  Adaptive execution merges the partitions that small tables leave small,
    and splits that of an order or customer with a large share of the lines.
    """
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(READ_BYTES))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(SHUFFLE_PARTITIONS))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(MERGED_BYTES))
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", str(HOT_BYTES))


#: Most bytes of rows that pass between Spark and a Python worker at once.
BATCH_BYTES = 1 << 20


def bounded_batches(spark: SparkSession) -> None:
    """Pass long texts to Python in batches of bounded size, in the queries run from now on.

    Spark's usual 10,000 rows a batch are tens of megabytes of documents, of which the
    executor and each of its Python workers hold several copies at once.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def materialize(df: DataFrame) -> DataFrame:
    """Compute an intermediate result once that is read more than once.

    The rows go to the reliable checkpoint folder (shared by all executors),
    so a lost executor does not recompute the inputs.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        root = checkpoint_root(spark)
        if not root:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)
