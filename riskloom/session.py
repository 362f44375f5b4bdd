"""SparkSession factories for the CLI and tests. The library itself works with any session."""

import os
import tempfile
from collections.abc import Mapping

from pyspark.sql import SparkSession


def create_local_session(
    cores: int = 8, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local session with its shared directory and warehouse under a new temporary directory."""
    temp_dir = tempfile.mkdtemp(prefix="riskloom-")
    defaults = {
        "spark.driver.memory": memory,
        "spark.checkpoint.dir": f"{temp_dir}/shared",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.warehouse.dir": f"{temp_dir}/warehouse",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.parquet.columnarReaderBatchSize": "500",
        "spark.sql.session.timeZone": "UTC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("riskloom")
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def get_or_create_session() -> SparkSession:
    """Return the active session or the one configured by ``spark-submit``, falling back to a local session."""
    if SparkSession.getActiveSession() or "PYSPARK_GATEWAY_PORT" in os.environ:
        return SparkSession.builder.getOrCreate()
    return create_local_session(os.cpu_count() or 1)
