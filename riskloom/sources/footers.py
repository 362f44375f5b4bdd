"""Null counts of a Parquet or ORC table from its footers, without reading its rows."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import quote
from riskloom.runtime import session_settings
from riskloom.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

# DataSource V2 readers push counts down to footer statistics. That leaves one row per file, so
# neither adaptive query execution nor codegen for hundreds of sums is worth the overhead.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.orc.aggregatePushdown": "true",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
}


def stored_null_counts(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Return ``column_no``, ``column_name``, ``row_count`` and ``null_count`` per column of the table at ``path``.

    Falls back to a full scan if the files were written without statistics.
    """

    def count_nulls(session: SparkSession) -> DataFrame:
        df = session.read.load(path, file_format)
        row_count, *non_null_counts = df.selectExpr(
            "count(*)", *[f"count({quote(name)})" for name in df.columns]
        ).first()
        counts = [
            (i, name, row_count, row_count - non_null_counts[i])
            for i, name in enumerate(df.columns)
        ]
        return create_small_dataframe(
            spark,
            counts,
            "column_no int, column_name string, row_count bigint, null_count bigint",
        )

    footer_session = spark.newSession()
    try:
        with session_settings(footer_session, _AGGREGATE_PUSHDOWN_CONF):
            return count_nulls(footer_session)
    except (Py4JJavaError, PySparkException):
        log.warning(
            "The footers of %s give no null counts; scanning its rows instead.", path
        )
        return count_nulls(spark)
