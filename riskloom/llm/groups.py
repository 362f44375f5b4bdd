"""Skew-aware joins of group aggregates back to their rows, for when one group may dominate the corpus.

``groups`` has one row per join key ``on``, with that key's row count in ``count``. Hot keys are
identified from these counts, without probing the data or relying on adaptive query execution.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from riskloom.llm.corpus import MAX_BROADCAST_ROWS
from riskloom.operators.skew import (
    HotKeys,
    balanced_lookup,
    compute_hot_key_threshold,
    allocate_salt_buckets,
)
from riskloom.runtime import checkpoint_dataframe, get_shuffle_partitions


def find_hot_keys(groups: DataFrame, key: str) -> HotKeys:
    """Find keys whose row count exceeds half the average partition size and allocate their salt buckets.

    ``groups`` should already be materialized. There are at most twice as many hot keys as partitions.
    """
    threshold = compute_hot_key_threshold(
        groups.agg(F.sum("count")).first()[0] or 0,
        get_shuffle_partitions(groups.sparkSession),
    )
    return allocate_salt_buckets(
        dict(
            sorted(
                groups.filter(col("count") > threshold).select(key, "count").collect()
            )
        ),
        threshold,
    )


def join_groups(
    rows: DataFrame,
    groups: DataFrame,
    on: Sequence[str],
    dealt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast join ``groups`` if its row count is small; otherwise shuffle join, salting hot keys by ``dealt_by``."""
    groups = checkpoint_dataframe(groups)
    if groups.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(groups), list(on), how)
    return balanced_lookup(
        rows, groups.hint("merge"), on, dealt_by, how, find_hot_keys(groups, on[0])
    )
