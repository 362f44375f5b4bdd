from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm import shared_keys
from riskloom.llm.shared_keys import Entries, plan_shuffle_stages, find_shared_entries


@given(st.integers(1, 10**9), st.integers(2, 4096))
def test_shuffle_plan_reaches_min_shards_within_max_fan_out(min_shards, max_fan_out):
    stages = plan_shuffle_stages(min_shards, max_fan_out)
    assert stages[0].shards == stages[0].fan_out * stages[0].stride >= min_shards
    assert stages[0].fan_out <= max_fan_out and stages[-1].stride == 1
    assert len(stages) == 1 or max_fan_out ** (len(stages) - 1) < min_shards


@pytest.mark.parametrize("max_fan_out", [3, 6, shared_keys.MAX_FAN_OUT])
def test_shared_entries_are_independent_of_shuffle_stage_count(spark, max_fan_out):
    def extract_entries(batches):
        for batch in batches:
            yield Entries(
                *(batch[name].to_numpy() for name in ("key", "doc_id", "key"))
            )

    docs_df = spark.range(6000, numPartitions=7).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, -1, id % 4001) AS key"
    )
    rows = docs_df.collect()
    key_counts = Counter(key for _, key in rows)
    shared_df = find_shared_entries(
        docs_df, extract_entries, 27 * shared_keys.ENTRIES_PER_SHARD, max_fan_out
    )
    assert sorted(shared_df.select("doc_id", "slot").collect()) == [
        row for row in rows if key_counts[row.key] > 1
    ]


def test_hot_key_does_not_skew_shards_regardless_of_input_order():
    first_stage, second_stage = plan_shuffle_stages(64, 8)
    ids = np.arange(256_000).reshape(256, -1)
    tasks = [
        [Entries(np.where(task_ids % 3, task_ids, -1), task_ids, task_ids)]
        for task_ids in ids
    ]
    partitioned = pa.Table.from_batches(
        [
            batch
            for task in tasks
            for batch in shared_keys._partition_batches(iter, first_stage, task)
        ]
    )

    def split_by_shard(table: pa.Table) -> list[pa.Table]:
        indices_by_shard = defaultdict(list)
        for index, shard in enumerate(table["shard"].to_pylist()):
            indices_by_shard[shard].append(index)
        return [table.take(indices) for indices in indices_by_shard.values()]

    repartition = shared_keys._make_repartitioner(second_stage)
    intermediate = split_by_shard(partitioned)
    assert all(
        repartition(shard) == repartition(shard[::-1]) and len(repartition(shard)) <= 8
        for shard in intermediate
    )
    for shards in (
        intermediate,
        split_by_shard(pa.concat_tables(map(repartition, intermediate))),
    ):
        sizes = [len(shared_keys._unpack_shard(shard)) for shard in shards]
        assert sum(sizes) == ids.size and max(sizes) < 2 * ids.size / 64
