import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm import arrays, shared_keys
from riskloom.llm.components import connected_components
from riskloom.llm.corpus import documents
from riskloom.llm.tasks import scratch_tables
from riskloom.runtime import get_shared_dir
from riskloom.sources.files import Folder
from tests.support import assert_rows_equal, get_physical_plan


def test_documents_are_deduplicated_by_id(odd_rows, odd_texts):
    assert_rows_equal(documents(odd_rows), odd_texts.items())


def test_input_with_unique_ids_is_not_shuffled(table):
    assert "Exchange" not in get_physical_plan(
        documents(table("doc_id int, text string", (1, "a"), (2, None)))
    )


def test_missing_column_error_includes_column_name(table):
    with pytest.raises(ValueError, match="text"):
        documents(table("doc_id long, body string"))


@given(st.binary(max_size=60), st.integers(1, 20))
def test_rolling_hashes_depend_only_on_window_contents(content, width):
    data = np.frombuffer(content, np.uint8)
    expected = [
        arrays.rolling_byte_hashes(data[pos : pos + width], width)[0]
        for pos in range(len(data) - width + 1)
    ]
    assert arrays.rolling_byte_hashes(data, width).tolist() == expected


@given(st.lists(st.lists(st.integers(0, 2), max_size=4), max_size=6))
def test_batch_alignment_preserves_rows_without_splitting_key_runs(key_batches):
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())}) for keys in key_batches
    ]
    aligned = [
        batch["key"].to_pylist()
        for batch in arrays.align_batches_by_key(batches, "key")
    ]
    assert sum(aligned, []) == sum(key_batches, [])
    assert all(
        previous[-1] != current[0] for previous, current in zip(aligned, aligned[1:])
    )


def test_find_shared_entries_returns_exactly_the_duplicate_keys(spark):
    def extract_entries(batches):
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            yield shared_keys.Entries(batch["own_key"].to_numpy(), doc_ids, doc_ids + 1)

    docs = spark.range(3000, numPartitions=5).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 7, id % 2500) AS own_key"
    )
    keys = dict(docs.collect())
    counts = Counter(keys.values())
    shared = shared_keys.find_shared_entries(docs, extract_entries, 3000).collect()
    assert_rows_equal(
        [row[:2] for row in shared],
        [(doc_id, doc_id + 1) for doc_id, key in keys.items() if counts[key] > 1],
    )
    assert len({(keys[row.doc_id], row.key) for row in shared}) == len(
        {keys[row.doc_id] for row in shared}
    )


def test_hot_key_is_distributed_across_all_shards():
    hot_entries = shared_keys.Entries(
        np.full(8000, 7, np.uint64), np.arange(8000), np.zeros(8000, np.int64)
    )
    [stage] = shared_keys.plan_shuffle_stages(8, shared_keys.MAX_FAN_OUT)
    [partitioned] = shared_keys._partition_batches(
        lambda _: [hot_entries], stage, iter([])
    )
    sizes = [
        len(arrays.unpack_array(blob, shared_keys._ENTRY_DTYPE))
        for blob in partitioned["entries"].to_pylist()
    ]
    assert len(sizes) == 8 and max(sizes) < 1200


def test_connected_components_handles_shuffled_chain_star_and_self_loop(table):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(200, leaf) for leaf in range(100, 150)],
        (300, 300),
        (200, 100),
    ]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in [*range(101, 150), 200]
    ]
    assert_rows_equal(connected_components(table("a long, b long", *edges)), expected)


def test_scratch_tables_are_cleaned_up_on_failure(spark):
    shared_dir = Folder(spark, get_shared_dir(spark))
    with pytest.raises(ZeroDivisionError), scratch_tables(
        spark, "doomed"
    ) as materialize:
        assert (
            materialize(spark.range(3)).count() == 3
            and shared_dir.count("doomed-*") == 1
        )
        raise ZeroDivisionError
    assert shared_dir.count("doomed-*") == 0
