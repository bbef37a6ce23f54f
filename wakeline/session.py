"""SparkSession factories for the CLI, tests and notebooks. Any other session also works."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The JIT skips longer methods, which then run slower than without whole-stage code generation.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_cluster_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session using the master and resources set by ``spark-submit``."""
    config = _DEFAULT_SPARK_CONF | dict(options or {})
    return SparkSession.builder.appName("wakeline").config(map=config).getOrCreate()


def create_local_session(
    cores: int | None = None,
    memory: str = "8g",
    options: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a local session with one shuffle partition per core."""
    cores = cores or os.cpu_count()
    local_config = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
    }
    return create_cluster_session(local_config | dict(options or {}))
