"""Tests for skewed joins when there are too many groups to broadcast and AQE skew handling is disabled."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from riskloom.llm import exact_dedup, groups, jaccard_join, suffix_dedup, warc
from riskloom.llm.components import connected_components
from riskloom.llm.line_dedup import remove_duplicate_units
from riskloom.runtime import session_settings
from tests.llm.support import (
    reference_exact_duplicates,
    reference_substring_dedup,
    generate_text,
)
from tests.support import assert_rows_equal, recorded_plans

LARGE_GROUP_SIZE = 2000


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    for module in (exact_dedup, groups, jaccard_join, warc):
        monkeypatch.setattr(module, "MAX_BROADCAST_ROWS", 0)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="module")
def crowded_texts():
    """Return a skewed corpus where every third text is identical and the rest form duplicate pairs."""
    return {
        doc_id: generate_text(60, doc_id // 3 if doc_id % 3 else LARGE_GROUP_SIZE)
        for doc_id in range(3 * LARGE_GROUP_SIZE)
    }


def salts(plans: list[str], join_key: str) -> bool:
    lines = [
        line
        for plan in plans
        for line in plan.splitlines()
        if line.startswith("Left keys")
    ]
    return any(f"[{join_key}#" in line and "_salt#" in line for line in lines)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_groups_splits_hot_key_across_partitions(spark, how):
    df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 7, nullif(id div 3, 5)) AS key"
    )
    group_sizes = df.groupBy("key").count().filter("key % 2 = 1")
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    ):
        joined = groups.join_groups(df, group_sizes, ["key"], ["id"], how).withColumn(
            "task", spark_partition_id()
        )
        actual = joined.collect()
    assert max(Counter(row.task for row in actual).values()) < 2500
    assert_rows_equal(
        [row[:-1] for row in actual], df.join(group_sizes, "key", how).collect()
    )


def test_exact_dedup_uses_salted_join(spark, corpus, crowded_texts):
    with recorded_plans(spark) as plans:
        assert_rows_equal(
            exact_dedup.find_exact_duplicates(corpus(crowded_texts)),
            reference_exact_duplicates(crowded_texts),
        )
    assert salts(plans, "fingerprint")


def test_line_dedup_uses_salted_join(spark, corpus):
    texts = {doc_id: f"everywhere\nonly {doc_id}" for doc_id in range(LARGE_GROUP_SIZE)}
    expected = {doc_id: f"only {doc_id}" for doc_id in texts} | {0: texts[0]}
    with recorded_plans(spark) as plans:
        assert_rows_equal(
            remove_duplicate_units(corpus(texts)).select("doc_id", "text"),
            expected.items(),
        )
    assert salts(plans, "digest")


def test_substring_dedup_uses_salted_join(spark, corpus):
    texts = {
        doc_id: f"{generate_text(3, doc_id)} a passage that stands everywhere {doc_id}"
        for doc_id in range(LARGE_GROUP_SIZE)
    }
    expected = [
        (doc_id, kept_bytes)
        for doc_id, (_, kept_bytes) in reference_substring_dedup(texts, 24).items()
    ]
    with recorded_plans(spark) as plans:
        assert_rows_equal(
            suffix_dedup.remove_duplicate_substrings(corpus(texts), 24).select(
                "doc_id", "kept_bytes"
            ),
            expected,
        )
    assert salts(plans, "bucket")


def test_near_duplicate_detection_uses_salted_joins(spark, corpus):
    near_duplicates = {
        doc_id: f"{generate_text(60, 1)} ending{doc_id}"
        for doc_id in range(LARGE_GROUP_SIZE)
    }
    exact_duplicates = dict.fromkeys(
        range(LARGE_GROUP_SIZE, 2 * LARGE_GROUP_SIZE), generate_text(60, 2)
    )
    expected = (
        [(doc_id, 57, 0) for doc_id in near_duplicates]
        + [(doc_id, 56, LARGE_GROUP_SIZE) for doc_id in exact_duplicates]
        + [(-1, 56, -1)]
    )
    with recorded_plans(spark) as plans:
        assert_rows_equal(
            jaccard_join.find_near_copies(
                corpus(near_duplicates | exact_duplicates | {-1: generate_text(60, 3)})
            ).members,
            expected,
        )
    assert all(salts(plans, key) for key in ("digest", "class_id"))
    assert salts(plans, "doc_id") or salts(plans, "other_id")


def test_warc_revisit_detection_uses_salted_join(
    spark, corpus, crowded_texts, tmp_path
):
    pages = corpus(crowded_texts).selectExpr(
        "doc_id AS page_id", "string(NULL) AS url", "text AS html"
    )
    last_id_by_text = {text: page_id for page_id, text in crowded_texts.items()}
    expected = [
        (page_id, None if last_id_by_text[text] == page_id else last_id_by_text[text])
        for page_id, text in crowded_texts.items()
    ]
    with recorded_plans(spark) as plans:
        archives = warc.write_archives(
            warc.chunk_pages(pages), str(tmp_path), warc.page_id_of("record_id")
        )
    assert_rows_equal(
        warc.read_archives(archives).select(
            *map(warc.page_id_of, ("record_id", "refers_to"))
        ),
        expected,
    )
    assert salts(plans, "payload_sha256")


def test_connected_components_uses_salted_joins_for_hub_with_median_id(spark):
    edges = spark.range(2 * LARGE_GROUP_SIZE + 1).select(
        "id", lit(LARGE_GROUP_SIZE).cast("long").alias("hub")
    )
    with recorded_plans(spark) as plans:
        assert_rows_equal(
            connected_components(edges),
            [(node, 0) for node in range(1, 2 * LARGE_GROUP_SIZE + 1)],
        )
    assert salts(plans, "node") and salts(plans, "neighbour")


def test_handles_empty_group_table(table):
    df = table("key long, id long", (1, 1))
    group_sizes = table("key long, count long")
    assert groups.find_hot_keys(group_sizes, "key") == {}
    assert_rows_equal(
        groups.join_groups(df, group_sizes, ["key"], ["id"], "left"), [(1, 1, None)]
    )
