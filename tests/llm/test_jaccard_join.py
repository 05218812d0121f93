from __future__ import annotations

import random
from fractions import Fraction
from hashlib import sha256
from itertools import combinations
from unittest import mock

import pytest

from panelwright.llm import jaccard_join, parcels, segment_tasks
from panelwright.llm.components import connected_components
from panelwright.llm.jaccard_join import (
    drop_near_duplicates,
    similarity_groups,
    similarity_join,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    with_conflicting_columns,
    words,
)
from tests.support import configured, rows, table


def build_shingle_sets(corpus: list[tuple], width: int) -> list[set]:
    token_lists = [(text or "").encode().lower().split() for _, text in corpus]
    return [
        (
            {
                tuple(tokens[i : i + width])
                for i in range(max(len(tokens) - width, 0) + 1)
            }
            if tokens
            else set()
        )
        for tokens in token_lists
    ]


def find_similar_pairs(shingle_sets: list[set], threshold: float) -> list[tuple]:
    candidate_pairs = (
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a] & shingle_sets[b]
    )
    scored_pairs = (
        (
            a,
            b,
            Fraction(
                len(shingle_sets[a] & shingle_sets[b]),
                len(shingle_sets[a] | shingle_sets[b]),
            ),
        )
        for a, b in candidate_pairs
    )
    return [
        (a, b, float(jaccard))
        for a, b, jaccard in scored_pairs
        if jaccard >= Fraction(str(threshold))
    ]


def brute_force_clusters(
    corpus: list[tuple], width: int, threshold: float
) -> list[tuple]:
    shingle_sets = build_shingle_sets(corpus, width)
    clusters = [{row} for row in range(len(corpus))]
    for a, b, _ in find_similar_pairs(shingle_sets, threshold):
        for row in (merged := clusters[a] | clusters[b]):
            clusters[row] = merged
    component_ids = [
        min(
            (corpus[row][0] for row in cluster if corpus[row][0] is not None),
            default=None,
        )
        for cluster in clusters
    ]
    return sorted(
        zip((doc_id for doc_id, _ in corpus), map(len, shingle_sets), component_ids),
        key=repr,
    )


def outcome(result) -> list[tuple]:
    return sorted(rows(result, "doc_id", "n_shingles", "component_id"), key=repr)


def families(rng: random.Random, vocab_size: int) -> list[str]:
    """Generate texts of varying length, each with variants whose similarities fall on both sides of any threshold."""
    texts = []
    for length in (1, 3, 5, 8, 12, 17, 25, 33, 48, 70, 100, 160):
        variants = [words(rng, length, vocab_size)]
        for _ in range(22):
            parent = rng.choice(variants)
            n_changes = rng.randrange(1 + len(parent) // 5)
            mutations = (
                parent + words(rng, n_changes, vocab_size),
                parent[n_changes:],
                apply_random_edits(rng, parent, n_changes // 5),
            )
            variants.append(rng.choice(mutations))
        texts += map(" ".join, variants)
    return texts


@pytest.mark.parametrize(
    ("width", "similarity", "vocabulary"),
    [(4, 0.85, 50_000), (5, 0.8, 4), (1, 0.7, 300)],
)
def test_matches_brute_force(spark, monkeypatch, width, similarity, vocabulary):
    rng = random.Random(width)
    texts = families(rng, vocabulary)
    corpus = list(zip(rng.sample(range(-100, 900), len(texts)), texts))
    long_text = words(rng, 12_000)
    corpus += [
        *make_edge_case_rows(1_000),
        *make_edge_case_rows(2_000),
        corpus[200],
        (None, texts[150].upper()),
        (None, "nameless"),
    ]
    corpus += [
        (corpus[0][0], texts[-1]),
        (3_000, " ".join(long_text)),
        (3_001, "\n".join(long_text[900:])),
    ]
    monkeypatch.setattr(jaccard_join, "VERIFY_BLOCK_BYTES", 2_000)
    monkeypatch.setattr(segment_tasks, "SCAN_BLOCK_BYTES", 3_000)
    monkeypatch.setattr(parcels, "PORTION_BYTES", 500)
    result = similarity_groups(documents(spark, corpus), width, similarity)
    assert outcome(result) == brute_force_clusters(corpus, width, similarity)


def test_index_finds_all_edges_without_leader_edges(spark):
    corpus = list(enumerate(families(random.Random(9), 40)))
    empty_edges = table(spark, [], jaccard_join.LINKS)
    with mock.patch.object(jaccard_join, "_links_to_leaders", lambda *_: empty_edges):
        result = similarity_groups(documents(spark, corpus), 2, 0.85)
    assert outcome(result) == brute_force_clusters(corpus, 2, 0.85)


def test_similarity_join_returns_distinct_text_pairs_and_per_row_link_counts(
    spark, monkeypatch
):
    texts = families(random.Random(11), 60)
    corpus = [
        *enumerate(texts),
        *make_edge_case_rows(1_000),
        *make_edge_case_rows(2_000),
        (200, texts[200]),
        (None, texts[150].upper()),
    ]
    corpus.append((0, texts[-1]))
    monkeypatch.setattr(jaccard_join, "VERIFY_BLOCK_BYTES", 4_000)
    pairs, members = similarity_join(
        with_conflicting_columns(documents(spark, corpus), "n_links"), 2, 0.8
    )

    def get_representative(row: int) -> tuple:
        text = corpus[row][1]
        ids = [
            doc_id
            for doc_id, other_text in corpus
            if other_text == text and doc_id is not None
        ]
        return min(ids, default=None), sha256(text.encode()).digest()

    shingle_sets = build_shingle_sets(corpus, 2)
    edges = find_similar_pairs(shingle_sets, 0.8)
    expected_pairs = set()
    for a, b, jaccard in edges:
        left, right = sorted(
            map(get_representative, (a, b)),
            key=lambda endpoint: (endpoint[0] is not None, endpoint),
        )
        if left != right:
            expected_pairs.add((left[0], right[0], left[1], right[1], jaccard))
    assert len(expected_pairs) == 447
    assert sorted(map(tuple, pairs.collect()), key=repr) == sorted(
        expected_pairs, key=repr
    )

    expected_members = [
        (
            doc_id,
            get_representative(row)[0] if shingle_sets[row] else doc_id,
            sum(row in edge[:2] for edge in edges),
        )
        for row, (doc_id, _) in enumerate(corpus)
    ]
    assert sorted(
        rows(members, "doc_id", "representative_id", "n_links"), key=repr
    ) == sorted(expected_members, key=repr)
    assert_conflicting_columns_preserved(members)


def test_similarity_join_handles_empty_table(spark):
    pairs, members = similarity_join(documents(spark, []))
    assert not pairs.collect() and not members.collect()


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    tokens = [f"w{i}" for i in range(40)]
    corpus = [
        (3, tokens[:20]),
        (2, tokens[:17]),
        (1, tokens[:15]),
        (4, tokens[20:]),
        (5, tokens[20:36]),
    ]
    result = similarity_groups(
        documents(spark, [(doc_id, " ".join(text)) for doc_id, text in corpus]), 1, 0.85
    )
    assert rows(result, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (5, 5),
    ]


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    rng = random.Random(3)
    original = words(rng, 200)
    corpus = [
        (doc_id, " ".join(apply_random_edits(rng, original, 3)))
        for doc_id in range(10, 310)
    ] + [(400, " ".join(original))]
    corpus += [
        corpus[0],
        (None, corpus[5][1]),
        (1, "a b"),
        (2, "A  b"),
        (3, None),
        (3, None),
        (4, ""),
        (None, "c"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, corpus))
    )
    assert rows(deduplicated_df, "doc_id") == [(None,), (1,), (3,), (4,), (10,)]
    assert_conflicting_columns_preserved(deduplicated_df)


def test_large_cluster_spans_few_blocks_regardless_of_partition_count(spark):
    node_rows = [
        (node, node, node % 2, jaccard_join.VERIFY_BLOCK_BYTES // 100)
        for node in range(400)
    ]
    nodes = table(
        spark, node_rows, "node long, text_hash long, leader long, bytes long"
    )
    many_partitions_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, many_partitions_conf):
        blocks = rows(jaccard_join._blocks(nodes.drop("text_hash"), nodes))
    assert (
        len(blocks) == 400 and len({(node % 2, block) for node, block in blocks}) <= 5
    )


def test_connected_components_across_multiple_tasks(spark):
    nodes = random.Random(4).sample(range(1_000), 90)
    chain, star = nodes[:40], nodes[40:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        (chain[1], chain[0]),
    ]
    result = connected_components(
        table(spark, edges, jaccard_join.LINKS), links_per_task=25
    )
    assert rows(result) == sorted(
        (node, min(component))
        for component in (chain, star)
        for node in component
        if node != min(component)
    )


def test_similarity_groups_handles_empty_table(spark):
    result = similarity_groups(documents(spark, []))
    assert (
        result.columns == ["doc_id", "text", "n_shingles", "component_id"]
        and not result.collect()
    )


def test_other_columns_pass_through(spark):
    result = similarity_groups(
        with_conflicting_columns(documents(spark, [(1, "a"), (2, "a")]), "component_id")
    )
    assert_conflicting_columns_preserved(result)
    assert rows(result, "component_id") == [(1,), (1,)]
