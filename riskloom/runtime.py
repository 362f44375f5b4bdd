"""Spark runtime helpers for the shared working directory, checkpointing and parallelism."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from typing import TypeVar
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.files import Folder

log = logging.getLogger(__name__)

K = TypeVar("K")
T = TypeVar("T")

INPUT_TASKS = "spark.riskloom.inputTasks"


def _get_default_shared_dir(spark: SparkSession) -> str:
    if spark.sparkContext.master.startswith("local"):
        return tempfile.mkdtemp(prefix="riskloom-")
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if urlparse(warehouse_dir).scheme in ("", "file"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return f"{warehouse_dir}/_riskloom"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every machine can reach, as named by ``spark.checkpoint.dir``.

    Without that setting, a session on one machine gets a temporary folder and a cluster uses its
    warehouse. Local disks cannot serve a cluster, so a warehouse on them is an error.
    """
    sc = spark.sparkContext
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
        or _get_default_shared_dir(spark)
    )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    path = f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    log.info("Writing to %s", path)
    return path


def scratch_dir(spark: SparkSession, prefix: str) -> AbstractContextManager[str]:
    """Provide a temporary directory under the shared directory for tables needed only within a ``with`` block."""
    return Folder(spark, get_shared_dir(spark)).scratch(prefix)


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def broadcast_if_small(rows: DataFrame, max_rows: int) -> DataFrame:
    """Checkpoint ``rows`` and hint a broadcast join for up to ``max_rows`` rows, or a sort-merge join otherwise.

    Only the row count is checked, so the row width must be bounded.
    """
    checkpointed_df = checkpoint_dataframe(rows)
    return checkpointed_df.hint(
        "broadcast" if checkpointed_df.count() <= max_rows else "merge"
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` into ``spark.riskloom.inputTasks`` partitions, if configured.

    This only helps tables with a single row group, where Spark would decode millions of values in one task.
    """
    num_partitions = rows.sparkSession.conf.get(INPUT_TASKS, None)
    return rows.repartition(int(num_partitions)) if num_partitions else rows


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session configuration for the duration of a ``with`` block."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[K], T], keys: Iterable[K]
) -> dict[K, T]:
    """Call ``func`` on each key using :func:`run_concurrently` and return the results by key."""
    keys = list(keys)
    return dict(
        zip(keys, run_concurrently(spark, [partial(func, key) for key in keys]))
    )
