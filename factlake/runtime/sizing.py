"""Size-based tuning of broadcast joins, partition counts and task sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factlake.errors import ConfigurationError
from factlake.runtime.scratch import materialize

MAX_BROADCAST_BYTES = 8 << 20

# Inputs up to this size per core are repartitioned, with at least MIN_PARTITION_BYTES per partition.
SMALL_INPUT_BYTES_PER_CORE = 32 << 20
MIN_PARTITION_BYTES = 64 << 10

# On-disk bytes of facts per task. The rows are roughly 30 times larger in memory during a sort.
TASK_BYTES_SETTING = "spark.factlake.taskBytes"
DEFAULT_TASK_BYTES = 8 << 20

MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def estimate_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a table is based on its file sizes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def limit_task_size(facts: DataFrame) -> None:
    """Cap the session's task size so that each partition of a large table sorts in memory.

    Spark sizes tasks by compressed bytes, and facts compress so well that each sort would spill.
    The settings are not restored, because plans execute lazily. They are only ever tightened,
    and are left unchanged if the table is small relative to the number of cores.
    """
    spark = facts.sparkSession
    setting = spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES))
    if not setting.isdecimal() or not (task_bytes := int(setting)):
        raise ConfigurationError(
            f"{TASK_BYTES_SETTING} must be a positive number of bytes"
        )
    num_tasks = estimate_bytes(facts) // task_bytes
    if num_tasks <= spark.sparkContext.defaultParallelism:
        return
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for name, limit in (
        (MAX_PARTITION_BYTES_SETTING, task_bytes),
        (ADVISORY_PARTITION_BYTES_SETTING, 2 * task_bytes),
    ):
        spark.conf.set(name, min(limit, parse_bytes(spark.conf.get(name))))
    initial_partitions = spark.conf.get(
        INITIAL_PARTITIONS_SETTING, spark.conf.get("spark.sql.shuffle.partitions")
    )
    if num_tasks > int(initial_partitions):
        spark.conf.set(INITIAL_PARTITIONS_SETTING, num_tasks)


def broadcast_if_small(
    lookup_df: DataFrame, threshold_multiplier: int = 1
) -> DataFrame:
    """Broadcast a stored lookup table if its files are small; otherwise allow a shuffle join.

    ``threshold_multiplier`` scales the limit for joins whose other side is expensive to shuffle.
    """
    can_broadcast = (
        estimate_bytes(lookup_df) <= threshold_multiplier * MAX_BROADCAST_BYTES
    )
    return F.broadcast(lookup_df) if can_broadcast else lookup_df


def broadcast_aggregate_if_small(aggregate_df: DataFrame) -> DataFrame:
    """Broadcast an aggregate if it is small, materializing it first if its estimate is too large.

    The optimizer estimates an aggregate to be about as large as its input, so it would otherwise
    shuffle the other side of the join before the actual size is known.
    """
    if estimate_bytes(aggregate_df) <= MAX_BROADCAST_BYTES:
        return F.broadcast(aggregate_df)
    return broadcast_if_small(materialize(aggregate_df))


def spread_if_small(
    rows: DataFrame, *keys: str, bytes_per_core: int = SMALL_INPUT_BYTES_PER_CORE
) -> DataFrame:
    """Repartition a small file-based input across the cores before expensive per-row work.

    A large input already has enough splits and is not shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_bytes(rows)
    num_partitions = min(cores, size_bytes // MIN_PARTITION_BYTES)
    if num_partitions < 2 or size_bytes > cores * bytes_per_core:
        return rows
    return rows.repartition(num_partitions, *keys)
