"""Test the built-in text queries against their reference SQL and on empty tables."""

import pytest

from kinetrace.llm import queries
from kinetrace.llm.__main__ import main
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_near_duplicate,
    prose,
    write_data_folder,
)
from tests.support import assert_same_rows, run_sql

QUERIES_WITH_SQL = ("decontamination", "jaccard_components", "quality_rules")
QUERIES_WITHOUT_SQL = (
    "toxicity",
    "bpe_round_trip",
    "sharding",
    "token_counts",
    "suffix_dedup",
    "license_scan",
    "html_extraction",
)


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    base = prose(1, 200)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        base,
        base.upper(),
        make_near_duplicate(base, 1, 2),
        f"{base}\n{base}",
        prose(2, 2_000),
    ]
    excerpts = [base[start:][:120] for start in range(0, 900, 90)]
    items = [None, "", "!?", "ONE", "two, three", "x " * 12, "über", *excerpts]
    return write_data_folder(tmp_path_factory.mktemp("awkward-texts"), texts, items)


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, spark, name, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(
        getattr(queries, name)(spark, path),
        run_sql(getattr(queries, f"{name.upper()}_SQL"), path),
    )


@pytest.mark.parametrize("name", [*QUERIES_WITH_SQL, *QUERIES_WITHOUT_SQL])
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, name):
    assert (
        getattr(queries, name)(spark, write_data_folder(tmp_path, [])).collect() == []
    )


def test_jaccard_components_reports_direct_link_counts(spark, tmp_path):
    words = prose(1, 120).split()
    chain = [" ".join(words[start : start + 104]) for start in (0, 8, 16, 16)]
    results = collect_by_id(
        queries.jaccard_components(
            spark, write_data_folder(tmp_path, [*chain, prose(2, 50), None])
        )
    )
    assert [results[n]["component_id"] for n in range(6)] == [0, 0, 0, 0, 4, 5]
    assert [results[n]["n_links"] for n in range(6)] == [1, 3, 2, 2, 0, 0]


def test_suffix_dedup_reports_passages_below_removal_threshold(spark, tmp_path):
    short_passage, long_passage = (
        " ".join(f"{prefix}{i:02}" for i in range(n))
        for prefix, n in (("abc", 51), ("xyz", 80))
    )
    texts = [
        f"({short_passage})",
        f"[{short_passage}]",
        f"<{long_passage}>",
        f"/{long_passage}/",
        prose(1, 200),
        None,
    ]
    results = collect_by_id(
        queries.suffix_dedup(spark, write_data_folder(tmp_path, texts))
    )
    assert [results[n]["n_removed"] for n in range(6)] == [0, 0, 479, 479, 0, 0]
    assert [results[n]["n_passage_bytes"] for n in range(6)] == [
        305,
        305,
        479,
        479,
        0,
        0,
    ]


def test_cli_writes_query_result(spark, awkward_dir, output):
    main(["token_counts", awkward_dir, output])
    assert_same_rows(
        spark.read.parquet(output), queries.token_counts(spark, awkward_dir)
    )
