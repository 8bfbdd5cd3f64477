"""Test that the Chosen Path similarity join finds the same clusters and link counts as an all-pairs comparison."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from riskprep.frames import create_small_dataframe
from riskprep.llm import jaccard_join, queries
from riskprep.llm.chosen_path import ChosenPath
from riskprep.llm.components import connected_components
from riskprep.llm.jaccard_join import cluster_near_duplicates
from riskprep.llm.ragged import Ragged
from riskprep.llm.tiles import assign_tiles, map_tiles
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_by_id,
    documents,
    replace_random_words,
    make_edge_case_df,
    generate_text,
    get_shingles,
)
from tests.support import read_table_rows


def assert_matches_all_pairs(result_df, texts: dict[int, str]) -> None:
    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    clusters, n_links = {doc_id: {doc_id} for doc_id in shingle_sets}, Counter()
    for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2):
        if not set_a.isdisjoint(set_b) and 5 * len(set_a & set_b) >= 4 * len(
            set_a | set_b
        ):
            n_links.update([a, b])
            if clusters[a] is not clusters[b]:
                clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    expected = {
        key: (key, min(cluster), n_links[key], key == min(cluster))
        for key, cluster in clusters.items()
    }
    assert collect_by_id(result_df) == expected


def make_near_duplicate_texts() -> dict[int, str]:
    """Generate texts with varying degrees of overlap, keyed by document ID.

    Includes exact duplicates, near-duplicates of higher and lower similarity, a chain of successive edits,
    texts that share a passage, and pairs at and just below the Jaccard threshold.
    """
    rng = Random(0)
    original = generate_text(rng, 150)
    passage = generate_text(rng, 60)
    unique_words = [f"w{i}" for i in range(54)]
    edit_chain = [generate_text(rng, 100)]
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 1))
    texts = [
        *[original] * 30,
        *(
            replace_random_words(rng, original, rng.choice([1, 1, 2, 3, 5]))
            for _ in range(70)
        ),
        *edit_chain,
        *(f"{passage} {generate_text(rng, rng.randrange(5, 60))}" for _ in range(40)),
        *(" ".join(unique_words[:n_words]) for n_words in (54, 44, 35)),
        *("Two words", "two, WORDS!", "two words more"),
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts, -20))


def test_query_matches_all_pairs_comparison(spark, medium_data):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(medium_data, "documents")
    }
    assert_matches_all_pairs(queries.near_duplicate_classes(spark, medium_data), texts)


@pytest.mark.usefixtures("scattered")
def test_handles_groups_exceeding_bucket_and_block_limits(spark):
    texts = make_near_duplicate_texts()
    result_df = cluster_near_duplicates(
        documents(spark, texts.items()),
        ChosenPath(bucket_limit=8),
        block_shingles=25_000,
    )
    assert_matches_all_pairs(result_df, texts)


@pytest.fixture
def n_compared(monkeypatch) -> list[int]:
    """Record the number of texts passed to each ``map_tiles`` call for pairwise comparison."""
    counts = []
    monkeypatch.setattr(
        jaccard_join,
        "map_tiles",
        lambda *args: counts.append(args[0].count()) or map_tiles(*args),
    )
    return counts


def test_large_high_similarity_cluster_skips_pairwise_comparison(spark, n_compared):
    rng = Random(0)
    original = generate_text(rng, 300)
    rows = cluster_near_duplicates(
        documents(
            spark, [(i, replace_random_words(rng, original, 1)) for i in range(3000)]
        )
    ).collect()
    assert Counter((row.class_id, row.n_links) for row in rows) == {(0, 2999): 3000}
    assert n_compared == [0]


def test_lower_similarity_cluster_skips_pairwise_comparison_without_link_counts(
    spark, n_compared
):
    rng = Random(0)
    original = generate_text(rng, 150)
    texts = {
        i: replace_random_words(rng, original, rng.choice([1, 2, 2]))
        for i in range(400)
    }
    clusters_df = cluster_near_duplicates(
        documents(spark, texts.items()), block_shingles=60_000, count_links=False
    )
    assert collect_by_id(clusters_df) == {
        doc_id: (doc_id, 0, doc_id == 0) for doc_id in texts
    }
    assert n_compared == [0]


def test_handles_edge_case_rows(spark):
    assert_matches_all_pairs(
        cluster_near_duplicates(make_edge_case_df(spark)), EDGE_CASE_DOCUMENTS
    )


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.99), (0.8, 0.7), (0.9, 0.9), (1.0, 0.99)]
)
def test_meets_target_recall_for_threshold_pairs_at_max_depth(threshold, recall):
    search = ChosenPath(threshold, recall, 250, 12, 1)
    rng = np.random.default_rng(0)
    n_pairs = 2000
    tokens = rng.integers(0, 2**16 - 1, (n_pairs, 128), np.uint16)
    perturbed_tokens = tokens + (rng.random(tokens.shape) >= threshold)
    roots = Ragged(
        np.arange(n_pairs * search.n_runs), np.arange(n_pairs + 1) * search.n_runs
    )
    (rows, buckets), (_, perturbed_buckets) = search.descend(
        roots, tokens
    ), search.descend(roots, perturbed_tokens)
    observed_recall = len(set(rows[np.isin(buckets, perturbed_buckets)])) / n_pairs
    assert observed_recall >= recall - 3 * np.sqrt(recall * (1 - recall) / n_pairs)


def test_bounded_tiles_cover_each_pair_with_an_unresolved_member_once(spark):
    members_df = spark.range(120).selectExpr(
        "id AS doc_id", "id DIV 100 AS group", "1 AS load", "id % 2 = 0 AS settled"
    )
    tiles = defaultdict(list)
    for row in assign_tiles(members_df, 10).orderBy("doc_id").collect():
        tiles[row.group, row.tile].append(row)
    candidate_pairs = [
        (a.doc_id, b.doc_id)
        for rows in tiles.values()
        for a, b in combinations(rows, 2)
        if a.side * b.side <= 0
    ]
    assert sorted(candidate_pairs) == [
        (a, b)
        for a, b in combinations(range(120), 2)
        if a // 100 == b // 100 and (a | b) & 1
    ]
    assert max(map(len, tiles.values())) <= 35


def test_finds_connected_components_of_path_and_star_graphs(spark):
    path = Random(0).sample(range(40), 40)
    edges = [*pairwise(path), *((999, leaf) for leaf in range(100, 150)), (500, 500)]
    components_df = connected_components(
        create_small_dataframe(spark, edges, "doc_id long, other_id long")
    )
    assert dict(components_df.collect()) == dict.fromkeys(range(40), 0) | dict.fromkeys(
        [*range(100, 150), 999], 100
    )
