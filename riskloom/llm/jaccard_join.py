"""Near-duplicate detection on word shingles, using an exact :mod:`riskloom.llm.pigeonhole` similarity join.

1. Count segment subsets across the corpus. A document that can allocate all its credits to
   subsets unique to it has no match. This prunes most documents without shuffling their text.
2. Deduplicate the rest by text. A set's unique shingles bound the size of its matches, which
   prunes heavily edited copies. In a large cluster, rare shingles tighten the bound too, and
   the few sets that share them are verified separately.
3. Verify each set against the representatives of some of its subsets. This connects a large
   cluster of near-duplicates with a number of pairs that is linear in its size.
4. Index all subsets and their one-deletion neighbourhoods. Each set allocates its credits to the
   posting lists with the fewest sets from other components, and all of those are verified. No
   link that could change a component is missed, and no intra-component pair is generated.

Verification compares the actual words; hashes only select candidates. Without step 3, each set is
a singleton component and step 4 finds every link between distinct texts.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    expr,
    inline,
    least,
    row_number,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from riskloom.llm.components import connected_components
from riskloom.llm.corpus import MAX_BROADCAST_ROWS, documents
from riskloom.llm.groups import find_hot_keys, join_groups
from riskloom.llm.pigeonhole import PigeonholePartitioner
from riskloom.llm.shared_keys import find_shared_entries
from riskloom.llm.signing import SET_COLUMNS, SignatureGenerator
from riskloom.llm.tasks import Materializer, map_rows, scratch_tables, materialize
from riskloom.operators.columnwise import union_all
from riskloom.operators.skew import (
    balanced_lookup,
    detect_hot_keys,
    clear_known_partitioning,
)
from riskloom.runtime import broadcast_if_small, checkpoint_dataframe
from riskloom.shipping import map_batches

# A shingle is rare for a set if the set's typical shingle is at least 2 ** _RARITY times as frequent.
_RARITY = 4

_OTHER = ["other_id", "other_size", "other_reach", "other_component"]
_LIST = ["signature", "whole"]
_SIGNING = ["doc_id", "band"]


class NearDuplicates(NamedTuple):
    """``members``: ``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    ``links``: verified pairs of distinct texts that suffice to connect each component, as
    ``doc_id``, ``other_id``, ``n_common`` and ``n_union``.
    """

    members: DataFrame
    links: DataFrame


class SimilarPairs(NamedTuple):
    """``members``: ``doc_id``, ``n_shingles``, ``class_id`` and ``n_links`` of every document.

    ``links``: every similar pair of classes, as ``doc_id``, the greater ``other_id``, ``n_common`` and ``n_union``.
    """

    members: DataFrame
    links: DataFrame


def _find_candidate_docs(
    docs: DataFrame, profiles: DataFrame, signer: SignatureGenerator
) -> DataFrame:
    """Return ``digest``, ``size``, lowest ``doc_id`` and candidate ``bands`` per distinct text that may have a match.

    ``count`` is the number of documents with that text, all of which have the same candidate bands.
    """
    doc_bands = profiles.select("doc_id", "digest", "size", inline("signings"))
    shared = find_shared_entries(
        docs, signer.subsets, doc_bands.agg(F.sum("filled")).first()[0] or 0
    )
    counts = shared.groupBy("doc_id", col("slot").alias("band")).count()
    candidate_bands = doc_bands.join(counts, _SIGNING, "left").filter(
        zeroifnull("count") >= col("needed")
    )
    by_text = candidate_bands.groupBy("digest", "size")
    doc_count = expr("count(*) div cardinality(collect_set(band)) AS count")
    return by_text.agg(
        F.min("doc_id").alias("doc_id"), collect_set("band").alias("bands"), doc_count
    )


def _find_shared_shingles(
    candidate_docs: DataFrame, signer: SignatureGenerator, store: Materializer
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``signature`` and ``spread`` for each shingle that occurs in multiple sets.

    ``spread`` is log2 of the shingle's document frequency, or 1 if that frequency is at most ``2 ** _RARITY``.
    """
    total_shingles = candidate_docs.agg(F.sum("size")).first()[0] or 0
    entries = find_shared_entries(
        candidate_docs.select("doc_id", "text"), signer.shingles, total_shingles
    )
    shared = store(entries.toDF("doc_id", "size", "signature"))
    frequent = shared.groupBy("signature").count().filter(col("count") > 2**_RARITY)
    with_counts = join_groups(shared, frequent, ["signature"], ["doc_id"], "left")
    return with_counts.selectExpr(*shared.columns, "coalesce(log2(count), 1) AS spread")


def _compute_size_bounds(shingles: DataFrame, percent: int) -> DataFrame:
    """Return the maximum match size and the ``rare`` shingles of each set with enough shared shingles.

    ``full_reach`` bounds the size of any match; ``reach`` bounds matches that contain none of the rare shingles.
    """
    avg_spread = (
        shingles.groupBy("doc_id")
        .agg(avg("spread").alias("usual"))
        .filter(col("usual") >= 1 + _RARITY)
    )
    is_rare = col("spread") <= col("usual") - _RARITY
    counts = (
        shingles.join(
            broadcast_if_small(avg_spread, MAX_BROADCAST_ROWS), "doc_id", "left"
        )
        .groupBy("doc_id", "size")
        .agg(
            count("*").alias("shared"),
            collect_list(when(is_rare, col("signature"))).alias("rare"),
        )
    )
    return counts.filter(f"100 * shared >= {percent} * size").selectExpr(
        "doc_id",
        "size",
        "rare",
        f"shared * {100 + percent} div {percent} - size AS full_reach",
        f"(shared - cardinality(rare)) * {100 + percent} div {percent} - size AS reach",
    )


def _pair_by_rare_shingles(sets: DataFrame, shingles: DataFrame) -> DataFrame:
    """Pair each set with the few sets in other components that contain one of its rare shingles."""
    probes = sets.selectExpr(
        "doc_id",
        "size",
        "full_reach AS reach",
        "component",
        "explode(rare) AS signature",
    )
    rare_signatures = broadcast_if_small(
        probes.select("signature").distinct(), MAX_BROADCAST_ROWS
    )
    postings = (
        shingles.select("doc_id", "signature")
        .join(rare_signatures, "signature")
        .join(sets, "doc_id")
    )
    index = postings.selectExpr(
        "signature", "doc_id", "size", "full_reach", "component"
    ).toDF("signature", *_OTHER)
    return _join_across_components(probes, index, ["signature"], col("reach"))


def _entries(
    sets: DataFrame,
    candidate_docs: DataFrame,
    signer: SignatureGenerator,
    for_leaders: bool = False,
) -> DataFrame:
    """Generate signature entries with their ``component``. A set is ``indexed`` if it can be the smaller of a pair."""
    schema = (
        "doc_id long, size long, reach long, component long, "
        "band int, at_home boolean, spare int, segment int, signature long, whole boolean"
    )
    eligible = (
        sets.filter(f"100 * reach >= {signer.scheme.percent} * size")
        .select(*SET_COLUMNS)
        .hint("merge")
    )
    entries = map_batches(
        eligible.join(candidate_docs.drop("size"), "doc_id"),
        partial(signer.entries, for_leaders),
        schema,
    )
    return entries.withColumn("indexed", expr("at_home AND reach >= size")).drop(
        "at_home"
    )


def _pair_with_representatives(subsets: DataFrame) -> DataFrame:
    """Pair each set with its subset's representative: the set with the lowest fraction of unique shingles."""
    representative = expr(
        "max(struct(reach / size, doc_id AS other_id, size AS other_size, reach AS other_reach)) AS leader"
    )
    representatives = (
        subsets.groupBy("signature").agg(representative).select("signature", "leader.*")
    )
    return balanced_lookup(subsets, representatives, ["signature"], ["doc_id"])


def _build_postings(entries: DataFrame, store: Materializer) -> DataFrame:
    """Keep entries whose signature occurs in multiple components. Two deletions never need to match each other."""
    is_useful = expr(
        "bool_or(whole) AND bool_or(indexed) AND min(component) < max(component) AS useful"
    )
    signatures = store(
        entries.groupBy("signature")
        .agg(is_useful, count("*").alias("count"))
        .filter("useful")
    )
    hot_keys = find_hot_keys(signatures, "signature")
    return store(
        balanced_lookup(
            entries, signatures, ["signature"], ["doc_id"], "left_semi", hot_keys
        )
    )


def _estimate_probe_costs(postings: DataFrame) -> DataFrame:
    """Return the posting lists each segment ``credit`` would probe. ``cost`` counts postings from other components.

    The first credit probes equal subsets. The second probes the deletions that equal the subset and
    the subsets that equal its deletions.
    """
    component_counts = postings.groupBy("signature", "component").agg(
        expr("count_if(indexed AND whole) AS own_subsets"),
        expr("count_if(indexed AND NOT whole) AS own_deletions"),
    )
    list_stats = (
        postings.filter("indexed")
        .groupBy("signature")
        .agg(
            expr("count_if(whole) AS subsets"),
            expr("count_if(NOT whole) AS deletions"),
            expr("min(size) AS smallest"),
        )
    )
    counts = balanced_lookup(
        component_counts,
        list_stats,
        ["signature"],
        ["component"],
        hot=detect_hot_keys(postings, key="signature"),
    )
    costs_expr = """inline(if(whole,
        array(struct(1 AS credit, true AS whole, subsets - own_subsets AS cost),
              struct(2 AS credit, false AS whole, deletions - own_deletions AS cost)),
        array(struct(2 AS credit, true AS whole, subsets - own_subsets AS cost))))"""
    join_sides = [
        df.withColumn("part", xxhash64("signature", "component"))
        for df in (postings, counts)
    ]
    with_counts = balanced_lookup(
        *join_sides, ["part", "signature", "component"], ["doc_id"]
    )
    eligible = with_counts.filter("smallest <= least(size, reach)")
    probe_expr = "struct(doc_id, size, reach, component) AS probe"
    return eligible.selectExpr(
        *_SIGNING, probe_expr, "spare", "segment", "signature", costs_expr
    ).filter("cost > 0")


def _select_probes(probe_costs: DataFrame) -> DataFrame:
    """Select the posting lists each set must probe, leaving its ``spare`` most expensive credits unallocated.

    A second credit requires the first, so when the second is cheaper, both are priced at their mean.
    """
    segments = (
        probe_costs.repartition(*_SIGNING)
        .groupBy(*_SIGNING, "probe", "spare", "segment")
        .agg(
            expr("sum(if(credit = 1, cost, 0)) AS first_cost"),
            expr("sum(cost) AS both_costs"),
            collect_list(struct("credit", *_LIST)).alias("lists"),
        )
    )
    first_price = "least(first_cost, both_costs / 2)"
    price_window = Window.partitionBy(*_SIGNING).orderBy(
        desc("price"), "segment", desc("credit")
    )
    allocated = (
        segments.selectExpr(
            "*",
            f"stack(2, 1, {first_price}, 2, both_costs - {first_price}) AS (credit, price)",
        )
        .withColumn("place", row_number().over(price_window))
        .filter("place > spare")
    )
    return allocated.selectExpr(
        "probe.*", "inline(filter(lists, list -> list.credit = credit))"
    ).drop("credit")


def _join_across_components(
    probes: DataFrame, index: DataFrame, join_keys: list[str], max_size: Column
) -> DataFrame:
    """Join each probe to the postings in its list that belong to other components and are within ``max_size``.

    Probes first join to the list's distinct sizes and components, so ineligible pairs are never generated.
    """
    group_keys = [*join_keys, "other_size", "other_component"]
    groups = clear_known_partitioning(index.select(*group_keys).distinct(), "signature")
    eligible = probes.join(groups, join_keys).filter(
        expr("component != other_component") & (col("other_size") <= max_size)
    )
    return clear_known_partitioning(eligible, "signature").join(index, group_keys)


def _pair_by_segments(postings: DataFrame) -> DataFrame:
    """Generate pigeonhole candidate pairs. The larger set probes; ties go to the greater ``doc_id``."""
    index = (
        postings.filter("indexed").select(*_LIST, *SET_COLUMNS).toDF(*_LIST, *_OTHER)
    )
    candidates = _join_across_components(
        _select_probes(_estimate_probe_costs(postings)),
        index,
        _LIST,
        least("size", "reach"),
    )
    return candidates.filter("other_size < size OR other_id < doc_id")


def _deduplicate_pairs(candidates: DataFrame, percent: int) -> DataFrame:
    size_filter = (
        f"100 * least(size, other_size) >= {percent} * greatest(size, other_size)"
    )
    pairs = candidates.filter(
        f"doc_id != other_id AND size <= other_reach AND other_size <= reach AND {size_filter}"
    )
    return pairs.selectExpr(
        "least(doc_id, other_id) AS doc_id", "greatest(doc_id, other_id) AS other_id"
    ).distinct()


def _candidates(
    sets: DataFrame,
    candidate_docs: DataFrame,
    shingles: DataFrame,
    signer: SignatureGenerator,
    store: Materializer,
) -> DataFrame:
    """Return all candidate pairs of sets in different components."""
    postings = _build_postings(_entries(sets, candidate_docs, signer), store)
    pair_dfs = _pair_by_segments(postings), _pair_by_rare_shingles(sets, shingles)
    return _deduplicate_pairs(
        union_all(df.select(*SET_COLUMNS, *_OTHER) for df in pair_dfs),
        signer.scheme.percent,
    )


def _verify_pairs(
    pairs: DataFrame, candidate_docs: DataFrame, signer: SignatureGenerator
) -> DataFrame:
    """Keep the materialized pairs that meet the threshold. A hot representative's pairs are spread across tasks."""
    # Never broadcast the texts: near-duplicates compress so well that file sizes understate their real size.
    texts = candidate_docs.select(
        "doc_id", col("text").cast("binary").alias("data")
    ).hint("merge")
    with_left_text = balanced_lookup(pairs, texts, ["doc_id"], ["other_id"])
    other_texts = texts.toDF("other_id", "other_data")
    hot_keys = detect_hot_keys(pairs, key="other_id")
    with_texts = balanced_lookup(
        with_left_text, other_texts, ["other_id"], ["doc_id"], hot=hot_keys
    )
    return map_rows(
        with_texts,
        signer.verify,
        "doc_id long, other_id long, n_common long, n_union long",
    )


def _cluster_candidates(
    candidate_docs: DataFrame, signer: SignatureGenerator, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the connected components of the candidate documents and the links that connect them."""
    percent = signer.scheme.percent
    pair_cols = ["doc_id", "other_id"]
    shingles = _find_shared_shingles(candidate_docs, signer, store)
    size_bounds = checkpoint_dataframe(_compute_size_bounds(shingles, percent))

    singletons = size_bounds.withColumn("component", col("doc_id"))
    subsets = store(_entries(singletons, candidate_docs, signer, for_leaders=True))
    seed_pairs = checkpoint_dataframe(
        _deduplicate_pairs(_pair_with_representatives(subsets), percent)
    )
    links = checkpoint_dataframe(_verify_pairs(seed_pairs, candidate_docs, signer))
    components = connected_components(links.select(*pair_cols))

    clustered = size_bounds.join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    )
    clustered = checkpoint_dataframe(
        clustered.withColumn("component", coalesce("component", "doc_id"))
    )
    remaining_pairs = checkpoint_dataframe(
        _candidates(clustered, candidate_docs, shingles, signer, store).join(
            seed_pairs, pair_cols, "left_anti"
        )
    )
    cross_links = checkpoint_dataframe(
        _verify_pairs(remaining_pairs, candidate_docs, signer)
    )
    return connected_components(
        components.union(cross_links.select(*pair_cols))
    ), links.union(cross_links)


def _prefilter_documents(
    rows: DataFrame, signer: SignatureGenerator, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return every document's ``doc_id``, ``n_shingles`` and ``class_id``, and the candidates with their text."""
    docs = documents(rows)
    hashed = docs.withColumn("digest", unhex(sha2("text", 256)))
    schema = "doc_id long, digest binary, size long, signings array<struct<band: long, filled: long, needed: long>>"
    profiles = store(map_batches(hashed, signer.profiles, schema))
    candidates = store(_find_candidate_docs(docs, profiles, signer))
    canonical_ids = candidates.selectExpr("digest", "doc_id AS first_copy", "count")
    classes = join_groups(
        profiles, canonical_ids, ["digest"], ["doc_id"], "left"
    ).selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(first_copy, doc_id) AS class_id"
    )
    return classes, store(
        docs.join(
            broadcast_if_small(candidates.drop("digest", "count"), MAX_BROADCAST_ROWS),
            "doc_id",
        )
    )


def find_near_copies(
    rows: DataFrame, shingle_words: int = 5, percent: int = 80
) -> NearDuplicates:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100 (inclusive).

    A component is identified by its smallest ``doc_id``. Null, empty and blank texts have no
    shingles and match nothing. See :mod:`riskloom.llm.corpus` for the handling of null and
    duplicate ids, long texts, extra columns and empty tables.
    """
    signer = SignatureGenerator(shingle_words, PigeonholePartitioner(percent))
    with scratch_tables(rows.sparkSession, "jaccard-join") as store:
        classes, candidate_docs = _prefilter_documents(rows, signer, store)
        components, links = _cluster_candidates(candidate_docs, signer, store)
        clustered = balanced_lookup(
            classes,
            components.toDF("class_id", "component"),
            ["class_id"],
            ["doc_id"],
            "left",
        )
        members = clustered.selectExpr(
            "doc_id", "n_shingles", "coalesce(component, class_id) AS component_id"
        )
        return NearDuplicates(materialize(members, "near-copies"), links)


def _count_links(
    classes: DataFrame, links: DataFrame, store: Materializer
) -> DataFrame:
    """Count the links per document for each ``class_id``: its exact duplicates plus the members of similar classes."""
    sizes = store(classes.groupBy("class_id").agg(count("*").alias("size")))
    directed_edges = links.selectExpr(
        "stack(2, doc_id, other_id, other_id, doc_id) AS (class_id, partner)"
    )
    neighbours = balanced_lookup(
        directed_edges,
        sizes.toDF("partner", "size").hint("merge"),
        ["partner"],
        ["class_id"],
    )
    linked_sizes = sizes.union(neighbours.select("class_id", "size"))
    return store(
        linked_sizes.groupBy("class_id").agg((F.sum("size") - 1).alias("n_links"))
    )


def find_similar_pairs(
    rows: DataFrame, shingle_words: int = 5, percent: int = 80
) -> SimilarPairs:
    """Return all similar pairs and each document's link count, using the rules of :func:`find_near_copies`.

    Documents with identical text of at least one word form a class, identified by its smallest
    ``doc_id``, and are never expanded into pairs. A cluster of n distinct but similar texts still
    produces about n * n / 2 links; use :func:`find_near_copies` if only the clusters are needed.
    """
    signer = SignatureGenerator(shingle_words, PigeonholePartitioner(percent))
    with scratch_tables(rows.sparkSession, "jaccard-join") as store:
        classes, candidate_docs = _prefilter_documents(rows, signer, store)
        shingles = _find_shared_shingles(candidate_docs, signer, store)
        singletons = checkpoint_dataframe(
            _compute_size_bounds(shingles, percent).withColumn(
                "component", col("doc_id")
            )
        )
        pairs = checkpoint_dataframe(
            _candidates(singletons, candidate_docs, shingles, signer, store)
        )
        links = materialize(_verify_pairs(pairs, candidate_docs, signer), "links")
        members = balanced_lookup(
            classes,
            _count_links(classes, links, store).hint("merge"),
            ["class_id"],
            ["doc_id"],
        )
        return SimilarPairs(
            materialize(members.select(*classes.columns, "n_links"), "similar-pairs"),
            links,
        )
