"""Test helpers for comparing results and building small inputs."""

import io
import math
import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from itertools import pairwise
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from riskloom.model.encoder import Encoder, Feature
from riskloom.model.fraud_model import FraudModel
from riskloom.model.trees import Ensemble, Node

NAN, INF = math.nan, math.inf

_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "DOUBLE[]": "array<double>",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect(
        config={"temp_directory": tempfile.mkdtemp(prefix="duckdb-")}
    )
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with non-float values first, so floating-point error cannot change the row order."""
    values = [
        element
        for value in row
        for element in (value if isinstance(value, list) else [value])
    ]
    exact_values = [repr(value) for value in values if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.7e}" if isinstance(value, float) else "" for value in values
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicate counts, within floating-point tolerance."""
    actual_rows = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:5]}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(row, expected_row), f"{row} instead of {expected_row}"


def assert_matches_sql(
    result_df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    relation = connection.sql(sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
    ]
    assert result_df.dtypes == list(zip(relation.columns, expected_types))
    assert_rows_equal(result_df, relation.fetchall())


def brute_force_pr_auc(samples: Iterable[tuple[float, float]]) -> float | None:
    """Compute the trapezoidal PR AUC of ``(score, label)`` pairs by evaluating every threshold."""
    samples = list(samples)
    n_positives = sum(label for _, label in samples)
    if not n_positives:
        return None
    points = []
    for threshold in sorted({score for score, _ in samples}, reverse=True):
        flagged_labels = [label for score, label in samples if score >= threshold]
        points.append(
            (
                sum(flagged_labels) / n_positives,
                sum(flagged_labels) / len(flagged_labels),
            )
        )
    curve = [(0.0, points[0][1]), *points]
    return sum(
        (right[0] - left[0]) * (left[1] + right[1]) / 2
        for left, right in pairwise(curve)
    )


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plans of all queries run in the block, including writes and micro-batches.

    The yielded list is populated when the block exits.
    """

    def get_recent_executions(count: int):
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        return store.executionsList(max(0, store.executionsCount() - count), count)

    def get_last_execution_id() -> int:
        return (
            -1
            if get_recent_executions(1).isEmpty()
            else get_recent_executions(1).head().executionId()
        )

    plans, baseline_id = [], get_last_execution_id()
    yield plans
    new_executions = get_recent_executions(get_last_execution_id() - baseline_id)
    plans += [
        new_executions.apply(i).physicalPlanDescription()
        for i in range(new_executions.size())
    ]


def build_toy_model() -> FraudModel:
    """Build a model that scores large amounts and non-phone devices as riskier. No tree splits on ``card1``."""
    features = (
        Feature("transactionamt", "double", 50.0),
        Feature("card1", "bigint", 7.0),
        Feature("deviceinfo", "string", categories=("phone", "UNKNOWN")),
    )
    nodes = [
        Node("0:", 0, 1.0, "numeric", "transactionamt", threshold=100.0),
        Node("0:L", 0, 1.0, node_value=-1.0),
        Node("0:R", 0, 1.0, node_value=1.0),
        Node("1:", 1, 0.1, "category", "deviceinfo", left_codes=(0,)),
        Node("1:L", 1, 0.1, node_value=-2.0),
        Node("1:R", 1, 0.1, node_value=3.0),
    ]
    return FraudModel(Encoder(features), Ensemble(nodes))


def p_fraud(margin: float) -> float:
    return 1 / (1 + math.exp(-2 * margin))
