"""Test benchmark contamination detection against hand-computed cases and a brute-force search."""

import math

import pytest

from kinetrace.llm.decontamination import find_contamination
from kinetrace.operators.skew import BROADCAST_ROWS_SETTING
from tests.llm.corpus import collect_by_id, documents, make_near_duplicate, prose
from tests.support import force_large_data_paths, settings


def benchmark(spark, texts, ids=None):
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def test_matching_ignores_case_and_punctuation_and_handles_edge_cases(spark):
    benchmark_df = benchmark(
        spark,
        ["a b c d e f g h i j k", "Zed!", "p q r s", "zed", None, "zed"],
        [9, 10, None, 2, 3, 2],
    )
    texts = [
        "x A, b-c d e\nf g h i j y zed",
        "a b c d e f g h i",
        "p q r s",
        None,
        "b c d e f g h i j k",
        "zed",
        "zed",
    ]
    results = collect_by_id(
        find_contamination(
            documents(spark, [*texts, "zed"], [0, 1, 2, 3, 4, 5, 5, None]), benchmark_df
        )
    )
    assert {
        doc_id: (row["n_words"], row["n_hit"], row["item_ids"])
        for doc_id, row in results.items()
    } == {
        0: (13, 11, ["10", "2", "9"]),
        1: (9, 0, []),
        2: (4, 4, []),
        3: (0, 0, []),
        4: (10, 10, ["9"]),
        5: (1, 1, ["10", "2"]),
    }
    assert results[0]["spans"] == [{"start": 1, "end": 11}, {"start": 12, "end": 13}]


def find_contaminated_words(
    text: str, items: list[str], containment: float
) -> set[int]:
    words, matched_positions = text.split(), set()
    for item in map(str.split, items):
        for window in (
            item[start : start + 10] for start in range(max(len(item) - 9, 1))
        ):
            ngram_size = min(3, len(window))
            offsets = range(len(window) - ngram_size + 1)
            for start in range(len(words) - len(window) + 1):
                n_matches = sum(
                    words[start + i : start + i + ngram_size]
                    == window[i : i + ngram_size]
                    for i in offsets
                )
                if n_matches >= math.ceil(containment * len(offsets)):
                    matched_positions.update(range(start, start + len(window)))
    return matched_positions


@pytest.mark.parametrize("containment", [1.0, 0.5])
def test_both_join_strategies_match_brute_force(spark, containment):
    items = [prose(seed, size) for seed, size in enumerate([2, 4, 9, 10, 11, 25, 30])]
    texts = [
        f"{prose(100 + n, n % 9)} {make_near_duplicate(items[n % 7], n, n % 2)} {prose(200 + n, n % 5)}"
        for n in range(42)
    ]
    expected = [find_contaminated_words(text, items, containment) for text in texts]

    def collect_matched_positions() -> list[set[int]]:
        results = collect_by_id(
            find_contamination(
                documents(spark, texts),
                benchmark(spark, items),
                min_containment=containment,
            )
        )
        spans = [results[n]["spans"] for n in range(len(texts))]
        return [
            {i for span in doc_spans for i in range(span["start"], span["end"])}
            for doc_spans in spans
        ]

    assert collect_matched_positions() == expected
    with force_large_data_paths(spark):
        assert collect_matched_positions() == expected


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_both_join_strategies_fully_scan_long_documents(spark, broadcast_rows):
    item = "a b c d e f g h i j"
    docs_df = documents(spark, [f"{prose(1, 300_000)} {item}", f"{item} " * 10_000])
    with settings(
        spark,
        {
            BROADCAST_ROWS_SETTING: broadcast_rows,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        results = collect_by_id(find_contamination(docs_df, benchmark(spark, [item])))
    assert [(results[n]["n_words"], results[n]["n_hit"]) for n in (0, 1)] == [
        (300_010, 10),
        (100_000, 100_000),
    ]


def test_empty_benchmark_produces_no_matches(spark):
    assert (
        collect_by_id(
            find_contamination(documents(spark, ["a b"]), benchmark(spark, []))
        )[0]["n_hit"]
        == 0
    )
