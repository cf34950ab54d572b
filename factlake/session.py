"""SparkSession setup, tuned for the factlake jobs. None of the settings affect results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A payload body can be several megabytes, and the reader holds a whole batch in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # The jobs have many steps in common, so cache generated code and share it across JVM threads.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Batch jobs favor throughput over short GC pauses, and load many generated classes.
LOCAL_JVM_OPTIONS = (
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-XX:MetaspaceSize=512m",
)


def local_settings(cores: int) -> dict[str, str]:
    """Return Spark settings for local mode, where inputs are a few small files."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "1m",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
        # Skip checksum sidecar files, since writing each one spawns a subprocess.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.buffer.pageSize": "2m",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": " ".join(LOCAL_JVM_OPTIONS),
    }


def create_session(
    local_cores: int | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session in local mode if ``local_cores`` is set, else on the ``spark-submit`` master."""
    local_conf = local_settings(local_cores) if local_cores else {}
    conf = {**SETTINGS, **local_conf, **(overrides or {})}
    return SparkSession.builder.appName("factlake").config(map=conf).getOrCreate()
