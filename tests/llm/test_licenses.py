"""Test license matching against hand-computed cases and a brute-force comparison with every template."""

import random
import textwrap
from itertools import combinations, pairwise

from kinetrace.llm import queries
from kinetrace.llm.license_templates import TEMPLATES
from kinetrace.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_near_duplicate,
    prose,
    read_texts_by_id,
)
from tests.support import force_large_data_paths

LICENSE_NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def test_detects_license_notices_without_false_positives(spark, data_dir):
    results = collect_by_id(queries.license_scan(spark, data_dir))
    for doc_id, text in read_texts_by_id(data_dir).items():
        assert {
            LICENSE_NOTICES[line]
            for line in text.split("\n")
            if line in LICENSE_NOTICES
        } <= set(results[doc_id]["licenses"].split(","))
        assert results[doc_id]["license"] is None or any(
            word in text.lower() for word in ("under", "rights")
        )


def test_matches_files_paragraphs_and_sentences_but_not_edge_cases(spark):
    license_texts = {name: text for name, text in reversed(TEMPLATES)}
    wrapped = textwrap.indent(
        textwrap.fill(" ".join(license_texts["BSD-3-Clause"].upper().split()), 60),
        " * ",
    )
    texts = [
        f"Copyright 2020 Nobody\n\n{license_texts['MIT']}",
        f"{wrapped}\n *\n{prose(1, 500)}",
        f"{prose(2, 200_000)}. Released under the MIT licence! All rights reserved. {prose(3, 40)}",
        "He spoke of the MIT License and of rights that were never reserved.",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(
        spark, [*texts, texts[0], texts[0]], [*range(len(texts)), 0, None]
    )
    results = collect_by_id(scan_licenses(docs_df))
    assert len(results) == len(texts)
    assert {
        doc_id: (row["license"], row["licenses"])
        for doc_id, row in results.items()
        if row["dice"]
    } == {
        0: ("MIT", ["MIT"]),
        1: ("BSD-3-Clause", ["BSD-3-Clause"]),
        2: ("MIT", ["LicenseRef-All-Rights-Reserved", "MIT"]),
    }
    assert results[0]["dice"] == 1


def test_length_filter_keeps_all_matching_templates(spark):
    templates = {
        f"L{size}": prose(size % 3, size) for size in (2, 3, 5, 8, 11, 14, 20, 23, 30)
    }
    texts = [
        make_near_duplicate(prose(n % 3, 3 + n % 37), n, n % 3) for n in range(120)
    ]

    def compute_best_dice(text: str) -> float | None:
        doc_bigrams, *template_bigrams = [
            set(zip(words, words[1:]))
            for words in map(str.split, [text, *templates.values()])
        ]
        best_score = max(
            2 * len(doc_bigrams & template) / (len(doc_bigrams) + len(template))
            for template in template_bigrams
        )
        return best_score if best_score >= 0.6 else None

    rows = [*templates.items(), ("empty", None), (None, texts[0])]
    templates_df = spark.createDataFrame(rows, "license string, text string")
    with force_large_data_paths(spark):
        results = collect_by_id(
            scan_licenses(documents(spark, texts), templates_df, min_dice=0.6)
        )
    assert [results[n]["dice"] for n in range(len(texts))] == list(
        map(compute_best_dice, texts)
    )


def test_detects_multiline_license_in_long_document(spark):
    license_texts = {name: " ".join(text.split()) for name, text in reversed(TEMPLATES)}
    cases = [
        (name, width)
        for name in ("BSD-2-Clause", "BSD-3-Clause", "GPL-3.0", "MIT")
        for width in (20, 72, 2000)
    ]

    def format_license(name: str, width: int) -> str:
        return ".\n\n".join(
            textwrap.fill(clause, width) for clause in license_texts[name].split(". ")
        )

    texts = [
        f"{prose(1, 400)}. {format_license(*case)} {prose(2, 400)}" for case in cases
    ]
    multi_license_text = f"All rights reserved.\n{format_license('BSD-3-Clause', 72)}\n{format_license('BSD-2-Clause', 72)}\n{prose(3, 400)}"
    results = collect_by_id(
        scan_licenses(
            documents(
                spark, [*texts, multi_license_text, "All rights reserved.\n" * 5000]
            )
        )
    )
    assert [
        (results[n]["licenses"], results[n]["dice"]) for n in range(len(results))
    ] == [
        *(([name], 1) for name, _ in cases),
        (["BSD-2-Clause", "BSD-3-Clause", "LicenseRef-All-Rights-Reserved"], 1),
        (["LicenseRef-All-Rights-Reserved"], 1),
    ]


def test_sentence_span_scores_match_brute_force(spark):
    rng = random.Random(1)
    templates = {
        f"L{size}": rng.choices("abcdefg", k=size) for size in (9, 12, 14, 20, 30)
    }
    docs = [
        [rng.choices("abcdefg"[: 3 + n % 5], k=rng.randrange(5)) for _ in range(n % 40)]
        for n in range(200)
    ]

    def compute_best_dice(sentences: list[list[str]]) -> float | None:
        span_bigrams = [
            set(pairwise(sum(sentences[a:b], [])))
            for a, b in combinations(range(len(sentences) + 1), 2)
        ]
        template_bigrams = [set(pairwise(words)) for words in templates.values()]
        best_score = max(
            (
                2 * len(span & template) / (len(span) + len(template))
                for span in span_bigrams
                for template in template_bigrams
            ),
            default=0,
        )
        return best_score if best_score >= 0.5 else None

    texts = [
        "".join(" ".join(words) + rng.choice([". ", "\n", "\n\n"]) for words in doc)
        for doc in docs
    ]
    rows = [(name, " ".join(words)) for name, words in templates.items()]
    templates_df = spark.createDataFrame(rows, "license string, text string")
    results = collect_by_id(
        scan_licenses(documents(spark, texts), templates_df, min_dice=0.5)
    )
    assert [results[n]["dice"] for n in range(len(texts))] == list(
        map(compute_best_dice, docs)
    )
