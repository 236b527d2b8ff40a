"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinetrace.llm.jaccard import join
from kinetrace.llm.jaccard.components import connected_components
from kinetrace.llm.jaccard.join import drop_near_duplicates, jaccard_join
from kinetrace.llm.jaccard.skipping import SkipIndex, find_similar_sets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_near_duplicate,
    prose,
)
from tests.support import force_large_data_paths

SETS_STRATEGY = st.lists(
    st.frozensets(st.integers(0, 11), min_size=1), min_size=1, max_size=12
)


def brute_force_components(texts: list) -> dict[int, tuple]:
    """Return each text's shingle count, component ID and link count by comparing all pairs."""
    tokenized_texts = [
        re.findall(rb"\S+", (text or "").encode().lower()) for text in texts
    ]
    shingles = [
        (
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
        for words in tokenized_texts
    ]
    component_ids, n_links = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            low, high = sorted([component_ids[a], component_ids[b]])
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return dict(enumerate(zip(map(len, shingles), component_ids, n_links)))


@pytest.fixture(scope="module")
def texts():
    """Edge cases, a chain of near duplicates, two related clusters near the threshold, and a widely shared passage."""
    base = prose(1, 120)
    passage = prose(2, 30)
    chain = [prose(3, 100)]
    for seed in range(15):
        chain.append(make_near_duplicate(chain[-1], seed, 2))
    variant = make_near_duplicate(base, 999, 3)
    near_duplicates = [
        make_near_duplicate(source, seed, seed % 5)
        for source in (base, variant)
        for seed in range(40)
    ]
    shared_passage_texts = [
        f"{passage} {prose(100 + seed, seed)}" for seed in range(60)
    ]
    boundary_texts = [" ".join(map(str, range(size))) for size in (8, 9, 11)]
    long_text = prose(4, 40_000)
    return [
        *chain[::2],
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        *shared_passage_texts,
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *chain[1::2],
        long_text,
        make_near_duplicate(long_text, 1, 99),
    ]


@settings(deadline=None, database=None)
@given(
    SETS_STRATEGY,
    st.none() | SETS_STRATEGY,
    st.sampled_from([Fraction(4, 5), Fraction(1, 2), Fraction(1, 10), Fraction(1)]),
)
def test_find_similar_sets_matches_brute_force(probes, indexed, threshold):
    arrays = [
        block and [np.array(sorted(tokens)) for tokens in block]
        for block in (probes, indexed)
    ]
    actual = {
        (probe, match_id)
        for probe, matches in find_similar_sets(*arrays, threshold)
        for match_id in matches
    }
    assert actual == {
        (a, b)
        for a, left in enumerate(probes)
        for b, right in enumerate(indexed or probes)
        if (indexed or a < b) and len(left & right) >= threshold * len(left | right)
    }


def test_skip_index_prunes_candidates_by_position():
    early_overlap = np.arange(2, 12)
    late_overlap = np.array([0, 1, 2, *range(20, 27)])
    assert SkipIndex([early_overlap, late_overlap], 27, Fraction(4, 5)).candidates(
        np.arange(2, 12)
    ).tolist() == [0]


def test_similar_sets_reuse_overlap_counts_without_rescanning_candidates(monkeypatch):
    scanned, count_marked = [], SkipIndex.count_marked
    monkeypatch.setattr(
        SkipIndex,
        "count_marked",
        lambda *args: scanned.extend(args[2]) or count_marked(*args),
    )
    similar_sets = [np.delete(np.arange(100), i) for i in range(50)]
    assert (
        sum(
            len(matches)
            for _, matches in find_similar_sets(similar_sets, None, Fraction(4, 5))
        )
        == 50 * 49 // 2
    )
    assert len(scanned) < 50


def test_components_and_link_counts_match_brute_force(spark, texts):
    results = collect_by_id(jaccard_join(documents(spark, texts), block_shingles=2000))
    actual = {
        doc_id: (row["n_shingles"], row["component_id"], row["n_links"])
        for doc_id, row in results.items()
    }
    assert actual == brute_force_components(texts)


def test_hot_shingles_and_split_clusters_preserve_components(spark, texts):
    with force_large_data_paths(spark, group_rows=20):
        results = collect_by_id(
            jaccard_join(documents(spark, texts), count_links=False, block_shingles=700)
        )
    expected = {
        doc_id: component_id
        for doc_id, (_, component_id, _) in brute_force_components(texts).items()
    }
    assert {doc_id: row["component_id"] for doc_id, row in results.items()} == expected


def test_block_comparisons_stay_linear_for_large_cluster_and_shared_passage(
    spark, monkeypatch
):
    base, passage = prose(1, 200), prose(2, 104)
    near_duplicates = [f"{base} last{n}" for n in range(300)]
    # Only texts with at most 15 unshared words reach the threshold, and most of those match only the first text.
    shared_passage_texts = [
        f"{passage} {' '.join(f'{n}-{i}' for i in range(13 + n % 8 if n else 10))}"
        for n in range(600)
    ]
    block_pair_counts = []
    compare = join._SimilarityJoin._compare
    monkeypatch.setattr(
        join._SimilarityJoin,
        "_compare",
        lambda *args: block_pair_counts.append(args[3].count()) or compare(*args),
    )
    results = collect_by_id(
        jaccard_join(
            documents(spark, near_duplicates + shared_passage_texts),
            count_links=False,
            block_shingles=2000,
        )
    )
    assert [results[n]["component_id"] for n in range(900)] == [0] * 300 + [
        300 + n * (n % 8 > 2) for n in range(600)
    ]
    assert sum(block_pair_counts) < 130


def test_deduplicates_rows_and_drops_null_ids(spark):
    docs_df = documents(
        spark, ["a b", "a b", "A B", "c", "a b", None, None], [7, 7, 9, -3, None, 1, 2]
    )
    results = collect_by_id(jaccard_join(docs_df))
    assert {
        doc_id: (row["component_id"], row["n_rows"], row["n_links"])
        for doc_id, row in results.items()
    } == {
        7: (7, 2, 1),
        9: (7, 1, 1),
        -3: (-3, 1, 0),
        1: (1, 1, 0),
        2: (2, 1, 0),
    }
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(collect_by_id(deduplicated_df)) == [-3, 1, 2, 7]


def test_compares_and_keeps_longest_text_per_id(spark):
    texts = ["a b", "a b", "c d e", "c d e", None, "c d e"]
    sources = list("uzyxzw")
    results = collect_by_id(
        drop_near_duplicates(
            documents(spark, texts, [3, 7, 7, 7, 7, 9], source=sources)
        )
    )
    assert {
        doc_id: (row["text"], row["source"]) for doc_id, row in results.items()
    } == {3: ("a b", "u"), 7: ("c d e", "y")}


def test_permuted_path_graph_forms_one_component(spark):
    path = np.random.default_rng(0).permutation(24).tolist()
    edges_df = spark.createDataFrame(
        [sorted(pair, reverse=True) for pair in zip(path, path[1:])],
        "node long, root long",
    )
    assert sorted(map(tuple, connected_components(edges_df).collect())) == [
        (node, 0) for node in range(1, 24)
    ]
