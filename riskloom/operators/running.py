"""Running totals and ranks within groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct, zeroifnull

from riskloom.runtime import checkpoint_dataframe


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    **value_cols: Column
) -> DataFrame:
    """Add a per-group running total, including the current row, under each name in ``value_cols``.

    A plain window would sort an entire group in one task. Instead, rows are range-partitioned evenly,
    and each partition is summed independently and offset by the group's total in preceding partitions.
    ``order_cols`` must have no ties within a group.
    """
    partition_key = struct(*group_cols, spark_partition_id().alias("_number"))
    # Range boundaries are sampled, so checkpoint to keep them consistent across both reads below.
    partitioned_df = checkpoint_dataframe(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_slice", partition_key
        )
    )

    group_window = Window.partitionBy(*[col("_slice")[name] for name in group_cols])
    offset_window = group_window.orderBy("_slice._number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_totals = partitioned_df.groupBy("_slice").agg(
        *[F.sum(value).alias(name) for name, value in value_cols.items()]
    )
    offsets = struct(
        *[
            zeroifnull(F.sum(name).over(offset_window)).alias(name)
            for name in value_cols
        ]
    )

    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned_df.join(
            partition_totals.select("_slice", offsets.alias("_carried")), "_slice"
        )
        .withColumns(
            {
                name: col("_carried")[name] + F.sum(value).over(running_window)
                for name, value in value_cols.items()
            }
        )
        .drop("_slice", "_carried")
    )
