"""Test text metrics and host-level quality filtering against hand-computed cases."""

import numpy as np
import pytest

from kinetrace.llm.quality import apply_quality_rules, fit_priors, compute_text_metrics
from tests.llm.corpus import collect_by_id, documents, prose
from tests.support import force_large_data_paths, get_physical_plan


def test_text_metrics_match_expected_values(spark):
    texts = [
        None,
        "a b c d e X a b c d e",
        "a a a a a a",
        "né 🙂#\n \nné 🙂#\n \n<&>",
        "a b c d e A b c d e",
    ]
    metrics_df = compute_text_metrics(
        documents(spark, [*texts, "w " * 300_000], source=[None] * 6)
    )
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert {
        doc_id: tuple(row[name] for name in metric_names)
        for doc_id, row in collect_by_id(metrics_df).items()
    } == {
        0: (0, 0, 0, 0, 0),
        1: (11, 11, 0, 0, 10),
        2: (6, 6, 0, 0, 6),
        3: (5, 11, 5, 1, 0),
        4: (10, 10, 0, 0, 0),
        5: (300_000, 300_000, 0, 0, 300_000),
    }
    assert "Python" not in get_physical_plan(metrics_df)


def test_host_filter_rejects_low_quality_host_but_keeps_small_sample_host(spark):
    # Document counts per host as (valid, too short). The URLs are made up for this test.
    hosts = {
        "https://www.Spam.example/a": (3, 20),
        "http://spam.example:80/b?c": (2, 20),
    }
    hosts |= {"unlucky": (1, 2), None: (1, 9)}
    hosts |= {f"fine{n}": (30, n % 4) for n in range(12)}
    rows = [
        (text, host)
        for host, (n_valid, n_short) in hosts.items()
        for text in [prose(1, 50)] * n_valid + ["short"] * n_short
    ]
    docs_df = documents(
        spark, [text for text, _ in rows], source=[host for _, host in rows]
    )

    def collect_host_decisions() -> dict:
        valid_df = apply_quality_rules(docs_df).filter("not base_failed")
        return dict(valid_df.select("host", "kept").distinct().collect())

    expected = {"spam.example": False, "unlucky": True, None: True} | {
        f"fine{n}": True for n in range(12)
    }
    assert collect_host_decisions() == expected
    with force_large_data_paths(spark):
        assert collect_host_decisions() == expected


def test_fit_priors_recovers_beta_prior_from_sampled_hosts(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 60, 3000)
    rows = zip(
        doc_counts.tolist(), rng.binomial(doc_counts, rng.beta(2, 8, 3000)).tolist()
    )
    prior = fit_priors(
        spark.createDataFrame(rows, "n_docs long, failures long"), ["failures"]
    )["failures"]
    assert prior == pytest.approx((0.2, 10), rel=0.15)


def test_quality_rules_evaluate_duplicate_and_null_id_rows(spark):
    docs_df = documents(
        spark, [prose(1, 30), prose(1, 30), ""], [1, 1, None], source=["only"] * 3
    )
    results = (
        apply_quality_rules(docs_df)
        .orderBy("doc_id")
        .select("doc_id", "failed_rules", "kept")
        .collect()
    )
    assert list(map(tuple, results)) == [
        (None, ["too_short"], False),
        (1, [], True),
        (1, [], True),
    ]
