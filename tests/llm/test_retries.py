"""Test task retries by failing each Python task once, after it has processed its input and written its files."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from unittest.mock import patch

from pyspark import TaskContext

from riskloom.llm import queries
from riskloom.session import create_local_session

# Queries whose tasks write files directly or must re-read the same data that other tasks have read.
_QUERIES = (
    queries.bpe_round_trip,
    queries.warc_round_trip,
    queries.token_file_round_trip,
)


def _run_queries(spark, folder: str) -> list[list[tuple]]:
    return [sorted(map(tuple, query(spark, folder).collect())) for query in _QUERIES]


def _run_queries_with_task_failures(folder: str, shared: str) -> list[list[tuple]]:
    spark = create_local_session(
        4, "2g", {"spark.master": "local[4,2]", "spark.checkpoint.dir": shared}
    )
    spark.sparkContext.setLogLevel("OFF")
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def map_with_failures(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("A failure made up for the test.")

        return map_in_arrow(df, fail_first_attempt, schema)

    with spark, patch.object(dataframe_cls, "mapInArrow", map_with_failures):
        return _run_queries(spark, folder)


def test_task_retries_do_not_change_results(spark, tiny_dir, tmp_path):
    # Retries are configured in the master URL, so this session needs a separate process.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        retry_future = pool.submit(
            _run_queries_with_task_failures, tiny_dir, str(tmp_path)
        )
        assert _run_queries(spark, tiny_dir) == retry_future.result()

    manifests = list(tmp_path.glob("*/manifest.parquet"))
    assert len(manifests) == 2
    for manifest in manifests:
        data_files = [
            path for path in manifest.parent.iterdir() if path.suffix in (".gz", ".zst")
        ]
        assert len(data_files) == 2 * spark.read.parquet(str(manifest)).count() > 0
