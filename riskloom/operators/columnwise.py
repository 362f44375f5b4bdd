"""Two strategies for computing per-column aggregates on tables with hundreds of columns.

A single aggregation over all columns is too wide for whole-stage code generation and takes longer
to compile than to run. Both strategies keep the aggregation narrow, read each column once and
shuffle only partial aggregates.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    posexplode,
    posexplode_outer,
    spark_partition_id,
)

from riskloom.functions.sql import array_sql
from riskloom.schema import SchemaDict
from riskloom.sources.tables import create_small_dataframe

_BAND_WIDTH = 40
_SHARDS = 1024


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns, using a balanced tree to keep query planning cheap."""
    dfs = list(dfs)
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).union(union_all(dfs[mid:])) if mid else dfs[0]


def cells(df: DataFrame, exprs: Sequence[str], data_type: str) -> DataFrame:
    """Unpivot SQL expressions in a single pass, with one ``(column_no, value)`` row per input row and expression."""
    array_df = df.selectExpr(
        f"CAST({array_sql(exprs)} AS array<{data_type}>) AS packed"
    )
    # posexplode_outer avoids an inferred size filter, which would evaluate the array twice.
    explode_fn = posexplode_outer if exprs else posexplode
    return array_df.select(explode_fn("packed").alias("column_no", "value"))


def compute_partial_sketches(
    df: DataFrame, exprs: Sequence[str], **agg_templates: str
) -> DataFrame:
    """Compute partial aggregates from SQL templates such as ``"count({})"``, in up to 1024 shards per ``column_no``.

    Spark falls back to sort-based aggregation once a task holds sketches for many groups, so
    :func:`cells` is a poor fit. Instead, bands of columns are scanned in parallel, as columnar formats
    allow, with one band per task. Sharding keeps any single task from merging all sketches of a band.
    """
    slot_names = [f"lane_{index}" for index in range(min(_BAND_WIDTH, len(exprs)))]
    padded_exprs = [*exprs, *["NULL"] * len(slot_names)]
    bands_df = union_all(
        df.selectExpr(
            f"{start} AS band",
            *[
                f"{expr} AS {slot}"
                for expr, slot in zip(padded_exprs[start:], slot_names)
            ],
        )
        for start in range(0, len(exprs), len(slot_names))
    )
    by_shard = bands_df.withColumn("part", spark_partition_id() % _SHARDS).groupBy(
        "band", "part"
    )
    sketches_df = by_shard.agg(
        *[
            F.expr(array_sql(map(sql.format, slot_names))).alias(name)
            for name, sql in agg_templates.items()
        ]
    )
    exploded_df = sketches_df.select(
        "band", posexplode_outer(arrays_zip(*agg_templates)).alias("lane", "results")
    )
    return exploded_df.selectExpr("band + lane AS column_no", "results.*")


def aggregate_per_column(
    unpivoted_df: DataFrame, schema: SchemaDict, *agg_exprs: Column
) -> DataFrame:
    """Aggregate by ``column_no`` into one row per column of ``schema``. Columns with no rows get null aggregates."""
    entries = [(index, *column) for index, column in enumerate(schema.items())]
    columns_df = create_small_dataframe(
        unpivoted_df.sparkSession,
        entries,
        "column_no int, column_name string, data_type string",
    )
    return columns_df.join(
        unpivoted_df.groupBy("column_no").agg(*agg_exprs), "column_no", "left"
    )
