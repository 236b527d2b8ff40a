"""Tests for suffix sorting and substring deduplication against brute-force references."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from kinetrace.llm import queries, relations
from kinetrace.llm.repeats import removal
from kinetrace.llm.repeats.bwt import END_MARKER, Transform
from kinetrace.llm.repeats.removal import remove_repeats, repeated_spans, trim_repeats
from kinetrace.sources.storage import stored_result
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_near_duplicate,
    prose,
    read_texts_by_id,
)
from tests.support import force_large_data_paths, get_physical_plan

SYMBOLS = [b"--", b"aa", b"ab", b"ba"]
STRINGS_STRATEGY = st.lists(
    st.lists(st.integers(1, 3), min_size=1, max_size=12), min_size=1, max_size=10
)


def brute_force_repeated_spans(texts: dict, window_size: int) -> dict[int, list[dict]]:
    """Return each document's repeated byte spans by counting every sliding window."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    window_hashes = {
        doc_id: [
            hash(data[i : i + window_size]) for i in range(len(data) - window_size + 1)
        ]
        for doc_id, data in encoded.items()
    }
    counts = Counter(value for hashes in window_hashes.values() for value in hashes)
    spans = {}
    for doc_id, hashes in window_hashes.items():
        for offset in (i for i, value in enumerate(hashes) if counts[value] > 1):
            if doc_id not in spans or spans[doc_id][-1]["end"] < offset:
                spans.setdefault(doc_id, []).append({"start": offset})
            spans[doc_id][-1]["end"] = offset + window_size
    return spans


@settings(deadline=None, database=None)
@given(STRINGS_STRATEGY)
def test_column_insertion_builds_suffix_array_bwt_and_lcp(strings):
    strings, alphabet = sorted(strings, key=len, reverse=True), np.array(
        list(map(list, SYMBOLS)), np.uint8
    )
    transform = Transform.of_empty_strings(len(strings))
    for suffix_len in range(1, len(strings[0]) + 1):
        transform = transform.with_column(
            np.array(
                [string[-suffix_len] for string in strings if len(string) >= suffix_len]
            ),
            alphabet,
        )

    expected_rows = sorted(
        (
            b"".join(SYMBOLS[symbol] for symbol in string[start:]),
            string_id,
            len(string) - start,
            [END_MARKER, *string][start],
        )
        for string_id, string in enumerate(strings)
        for start in range(len(string) + 1)
    )
    assert list(zip(*transform.suffix_array(), transform.bwt)) == [
        row[1:] for row in expected_rows
    ]
    suffixes = [row[0] for row in expected_rows]
    assert transform.lcp.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]


def test_suffix_dedup_query_matches_brute_force(spark, data_dir):
    texts = read_texts_by_id(data_dir)
    expected = brute_force_repeated_spans(texts, 400)
    actual = collect_by_id(queries.suffix_dedup(spark, data_dir))
    assert expected and actual.keys() == texts.keys()
    passages = brute_force_repeated_spans(texts, 250)
    for doc_id, text in texts.items():
        spans = expected.get(doc_id, [])
        deduplicated = bytearray(text.encode())
        for span in reversed(spans):
            del deduplicated[span["start"] : span["end"]]
        n_bytes = len(text.encode())
        expected_stats = (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        passage_bytes = sum(
            span["end"] - span["start"] for span in passages.get(doc_id, [])
        )
        assert tuple(actual[doc_id].values()) == (*expected_stats, passage_bytes)


@pytest.mark.parametrize("window", [1, 7, 19, 40])
def test_short_windows_match_brute_force_on_two_letter_alphabet(spark, window):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("aé", [window, 1], k=rng.randrange(4 * window)))
        for _ in range(30)
    ]
    actual = collect_by_id(repeated_spans(documents(spark, texts), min_bytes=window))
    assert {
        doc_id: row["spans"] for doc_id, row in actual.items()
    } == brute_force_repeated_spans(dict(enumerate(texts)), window)


def test_splitting_hot_keys_preserves_all_repeated_spans(spark):
    passage = prose(1, 50)
    base_text = prose(2, 300)
    min_repeat = "".join(random.Random(3).choices("abcdefgh", k=400))
    skewed_texts = [
        f"{prose(100 + n, 60)} {prose(n % 7, 9)} {passage} {prose(n % 11, 12)}{n}"
        for n in range(60)
    ]
    boundary_cases = [
        f"<{min_repeat}>",
        f"({min_repeat})",
        f"<{min_repeat[::-1][:399]}>",
        f"({min_repeat[::-1][:399]})",
        "z" * 400,
        "y" * 401,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *skewed_texts,
        *boundary_cases,
        *(make_near_duplicate(base_text, n, 3) for n in range(12)),
        prose(4, 60_000) + base_text,
    ]
    with force_large_data_paths(spark):
        actual = collect_by_id(
            repeated_spans(documents(spark, texts), max_key_fragments=3)
        )
    assert {
        doc_id: row["spans"] for doc_id, row in actual.items()
    } == brute_force_repeated_spans(dict(enumerate(texts)), 400)


def test_remove_repeats_handles_null_texts_duplicate_rows_and_null_ids(spark):
    docs = documents(
        spark, [None, "abcdef", "abcdef", "uvwxyz", "uvwxyz"], [0, 1, 1, 2, None]
    )
    actual = sorted(
        map(
            tuple,
            remove_repeats(docs, min_bytes=4)
            .select("doc_id", "n_removed", "kept")
            .collect(),
        )
    )
    assert actual == [(0, 0, b""), (1, 6, b""), (1, 6, b""), (2, 0, b"uvwxyz")]


def test_trim_repeats_preserves_character_boundaries_and_schema(spark):
    # In UTF-8, the emoji share their first three bytes, and é and ĩ share their last byte.
    texts = [
        "1é-same part-🙂2",
        "3ĩ-same part-🙃4",
        "-same part-",
        "untouched",
        None,
        "",
    ]
    docs = documents(spark, texts).withColumn("n_chars", lit(99))
    trimmed_df = trim_repeats(docs, min_bytes=8)
    assert trimmed_df.dtypes == docs.dtypes
    actual = {
        doc_id: (row["text"], row["n_chars"])
        for doc_id, row in collect_by_id(trimmed_df).items()
    }
    assert actual == {
        0: ("12", 2),
        1: ("34", 2),
        3: ("untouched", 99),
        4: (None, 99),
        5: ("", 99),
    }


def test_large_corpus_shuffles_fragments_once_and_joins_only_texts_with_repeats(
    spark, monkeypatch
):
    plans, join_row_counts = {}, []

    def capture_plan_and_store(spark, name, compute):
        df = compute()
        plans[name] = get_physical_plan(df)
        return stored_result(spark, name, lambda: df)

    def spy_on_join(join_fn):
        return lambda df, *args: join_row_counts.append(df.count()) or join_fn(
            df, *args
        )

    monkeypatch.setattr(removal, "stored_result", capture_plan_and_store)
    monkeypatch.setattr(removal, "with_lists", spy_on_join(removal.with_lists))
    monkeypatch.setattr(relations, "attach", spy_on_join(relations.attach))
    texts = [random.Random(n).randbytes(500).hex() for n in range(40)]
    texts.append(f"<{texts[0][:600]}>")
    with force_large_data_paths(spark):
        actual = collect_by_id(remove_repeats(documents(spark, texts)))
    assert [actual[n]["n_removed"] for n in range(41)] == [600, *[0] * 39, 600]
    assert plans["fragments"].count("Exchange hashpartitioning") == 1
    assert join_row_counts == [2, 2]


def test_prefilter_false_positives_do_not_drop_or_duplicate_rows(spark, monkeypatch):
    monkeypatch.setattr(relations, "SIEVE_WORDS", 1)
    texts = [f"{n:02}-same part-{n:02}" if n % 2 else f"{n:02}" for n in range(60)]
    docs = documents(
        spark,
        [*texts, None, "twice over", "twice over", "no id"],
        [*range(61), 61, 61, None],
    )
    spans = brute_force_repeated_spans(dict(enumerate(texts)), 8)
    with force_large_data_paths(spark):
        actual = sorted(
            map(
                tuple,
                trim_repeats(docs, min_bytes=8).select("doc_id", "text").collect(),
            )
        )
    for doc_id, (span,) in spans.items():
        texts[doc_id] = texts[doc_id][: span["start"]] + texts[doc_id][span["end"] :]
    assert actual == list(enumerate([*texts, None]))


def test_detects_duplicates_across_hot_key_splits(spark):
    texts = [
        *[random.Random(n).randbytes(4).hex() for n in range(20)] * 2,
        "unlike the rest",
    ]
    actual = collect_by_id(
        repeated_spans(documents(spark, texts), min_bytes=6, max_key_fragments=1)
    )
    assert {
        doc_id: row["spans"] for doc_id, row in actual.items()
    } == brute_force_repeated_spans(dict(enumerate(texts)), 6)
