import random
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.jaccard_join import SimilarPairs, find_near_copies, find_similar_pairs
from riskloom.llm.pigeonhole import PigeonholePartitioner, size_to_band
from riskloom.llm.shingles import hash_shingle_sets
from tests.llm.support import (
    Texts,
    reference_connected_components,
    reference_shingles,
    words,
)
from tests.support import assert_rows_equal


def _apply_random_edits(
    tokens: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    tokens = list(tokens)
    for _ in range(num_edits):
        pos = rng.randint(0, len(tokens))
        tokens[pos : pos + rng.randint(0, 1)] = words(
            rng.randint(0, 1), rng.getrandbits(32)
        )
    return tokens


def _assert_join_matches_reference(actual: SimilarPairs, texts: Texts) -> None:
    shingles = {doc_id: reference_shingles(text, 5) for doc_id, text in texts.items()}
    min_id_by_text = {
        text: doc_id
        for doc_id, text in sorted(texts.items(), reverse=True)
        if shingles[doc_id]
    }
    class_ids = {
        doc_id: min_id_by_text.get(text, doc_id) for doc_id, text in texts.items()
    }
    link_counts, links = dict.fromkeys(texts, 0), []
    for (id_a, a), (id_b, b) in permutations(shingles.items(), 2):
        intersection_size = len(a & b)
        if intersection_size and 100 * intersection_size >= 80 * (
            union_size := len(a) + len(b) - intersection_size
        ):
            link_counts[id_a] += 1
            if class_ids[id_a] == id_a < id_b == class_ids[id_b]:
                links.append((id_a, id_b, intersection_size, union_size))
    assert_rows_equal(actual.links, links)
    assert_rows_equal(
        actual.members,
        [
            (doc_id, len(shingles[doc_id]), class_ids[doc_id], link_counts[doc_id])
            for doc_id in texts
        ],
    )


@settings(deadline=None)
@given(
    st.lists(st.text("aAbÉé \n\x0b\xa0", max_size=30), max_size=5), st.integers(1, 5)
)
def test_hashed_shingle_set_sizes_match_reference(texts, width):
    _, sizes = hash_shingle_sets(pa.array(texts, pa.string()), width)
    assert sizes.tolist() == [len(reference_shingles(text, width)) for text in texts]


@pytest.mark.parametrize("percent", [10, 50, 80, 95, 100])
def test_all_feasible_size_pairs_share_a_band_with_enough_credits(percent):
    partitioner = PigeonholePartitioner(percent)
    sizes = np.arange(1, 300)
    band_assignments = set(zip(*partitioner.bands(sizes)))
    for larger_size in sizes:
        smaller_sizes = np.arange(-(-larger_size * percent // 100), larger_size + 1)
        bands = size_to_band(smaller_sizes)
        max_difference = (
            larger_size
            + smaller_sizes
            - 2 * -(-percent * (larger_size + smaller_sizes) // (100 + percent))
        )
        assert all((larger_size - 1, band) in band_assignments for band in bands)
        assert (max_difference < partitioner.credits(larger_size, bands)).all()
        assert (
            partitioner.credits(larger_size, bands) <= partitioner.segment_counts(bands)
        ).all()
        assert all(
            (max_difference <= partitioner.max_difference_in_band(size, bands)).all()
            for size in (larger_size, smaller_sizes)
        )


def test_near_duplicates_match_reference_on_edge_cases(odd_rows, odd_texts):
    assert_rows_equal(
        find_near_copies(odd_rows).members, reference_connected_components(odd_texts)
    )


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (1, 60)])
def test_clusters_and_chains_near_threshold_match_reference(corpus, width, percent):
    rng, docs = random.Random(percent), []
    for cluster_id in range(60):
        base = words(rng.choice([3, 6, 9, 14, 20, 36, 68, 130, 260]), cluster_id)
        for _ in range(7):
            docs.append(
                _apply_random_edits(
                    base,
                    rng.randint(0, 1 + len(base) * (100 - percent) // (100 * width)),
                    rng,
                )
            )
            base = docs[-1] if cluster_id % 2 else base
    docs += [rng.choices("abcdefghijklmnop", k=rng.randint(1, 7)) for _ in range(150)]
    boundary_doc = [f"w{i}" for i in range(104)]
    docs += [
        boundary_doc,
        boundary_doc[:84],
        boundary_doc[21:],
        [word.upper() for word in boundary_doc],
    ]
    rng.shuffle(docs)
    texts = dict(enumerate(map(" ".join, docs)))

    members, links = find_near_copies(corpus(texts), width, percent)
    assert_rows_equal(members, reference_connected_components(texts, width, percent))
    for id_a, id_b, intersection_size, union_size in links.collect():
        a = reference_shingles(texts[id_a], width)
        b = reference_shingles(texts[id_b], width)
        assert (intersection_size, union_size) == (len(a & b), len(a | b))


def test_large_cluster_avoids_quadratic_link_count(corpus):
    rng, base = random.Random(0), words(200, 0)
    texts = {
        doc_id: " ".join(_apply_random_edits(base, doc_id % 3, rng))
        for doc_id in range(600)
    }
    members, links = find_near_copies(corpus(texts))
    assert {row.component_id for row in members.collect()} == {0}
    assert links.count() < 4 * len(texts)


def test_large_cluster_outliers_are_linked_through_shared_edits(corpus):
    rng, base = random.Random(1), words(150, 1)
    docs = [_apply_random_edits(base, i % 5, rng) for i in range(300)]
    for _ in range(150):
        docs.append(_apply_random_edits(rng.choice(docs[-80:]), 2, rng))
    texts = dict(enumerate(map(" ".join, docs)))
    assert_rows_equal(
        find_near_copies(corpus(texts)).members, reference_connected_components(texts)
    )


def test_similarity_join_finds_all_links_between_distinct_texts(corpus):
    rng, base = random.Random(2), words(150, 2)
    docs = [_apply_random_edits(base, i % 5, rng) for i in range(120)]
    docs += [
        _apply_random_edits(words(size, size), i % 3, rng)
        for size in (3, 9, 36, 68, 130)
        for i in range(8)
    ]
    for _ in range(60):
        docs.append(_apply_random_edits(rng.choice(docs), rng.randint(0, 2), rng))
    boundary_doc = [f"w{i}" for i in range(104)]
    docs += [
        boundary_doc,
        boundary_doc[:84],
        boundary_doc[21:],
        [word.upper() for word in boundary_doc],
    ]
    texts = dict(enumerate(map(" ".join, docs)))
    _assert_join_matches_reference(find_similar_pairs(corpus(texts)), texts)


def test_similarity_join_matches_reference_on_edge_cases(odd_rows, odd_texts):
    _assert_join_matches_reference(find_similar_pairs(odd_rows), odd_texts)


@pytest.mark.parametrize("find", [find_near_copies, find_similar_pairs])
def test_empty_input_returns_no_rows(corpus, find):
    assert all(df.isEmpty() for df in find(corpus({})))
