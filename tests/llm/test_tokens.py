"""Tests for token encoding, decoding and counting against reference tokenizers run on unsplit texts."""

import base64
import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kinetrace.llm import queries
from kinetrace.llm.batches import slice_by_bytes
from kinetrace.llm.tokens.bpe import (
    BpeCodec,
    decode_ids,
    encode_texts,
    tokenizer_from_ranks,
)
from kinetrace.llm.tokens.counts import TokenCounter, count_tokens
from kinetrace.llm.tokens.pieces import (
    byte_level_boundaries,
    split_at_boundaries,
    get_vocabulary_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    read_texts_by_id,
)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TEXT_FRAGMENTS = [
    *"as1.' \n\t\x1c\x85\xa0 　▁é語🙂²",
    "  ",
    "'ll",
    " the",
    "<|endoftext|>",
    "<s>",
    "é",
]
TRICKY_TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
    min_size=1,
    max_size=20,
)


def build_tiktoken_encoder(name: str):
    lines = map(bytes.split, Path(get_vocabulary_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def build_reference_token_counter(path: str):
    if path.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_codec_matches_tiktoken_and_round_trips_edge_case_texts(name):
    codec = BpeCodec(tokenizer_from_ranks(get_vocabulary_path(name)).to_str())
    reference_encode = build_tiktoken_encoder(name)

    @settings(deadline=None, database=None)
    @given(TRICKY_TEXTS_STRATEGY)
    def assert_matches_reference(texts):
        ids = codec.encode(pa.array(texts))
        assert ids.to_pylist() == list(map(reference_encode, texts))
        assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]

    assert_matches_reference()


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_splitting_edge_case_texts_preserves_token_counts(name):
    path = Path(get_vocabulary_path(name))
    counter = TokenCounter(path.read_bytes(), path.suffix)
    reference_counter = build_reference_token_counter(str(path))

    @settings(deadline=None, database=None)
    @given(TRICKY_TEXTS_STRATEGY)
    def assert_matches_reference(texts):
        assert counter(pa.array(texts)).tolist() == list(map(reference_counter, texts))

    assert_matches_reference()


def test_round_trip_query_digests_match_tiktoken(spark, data_dir):
    reference_encode = build_tiktoken_encoder(queries.RANKS_FILE)
    actual = collect_by_id(queries.bpe_round_trip(spark, data_dir))
    for doc_id, text in read_texts_by_id(data_dir).items():
        ids = np.array(reference_encode(text), "<u4")
        digests = [
            hashlib.sha256(data).hexdigest() for data in (ids.tobytes(), text.encode())
        ]
        assert list(actual.pop(doc_id).values()) == [doc_id, len(ids), *digests]
    assert not actual


def test_edge_case_and_long_texts_match_reference_offsets_and_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, prose(1, 60_000), "é" * 20_000]
    ranks_path = get_vocabulary_path(queries.RANKS_FILE)
    tokenizer = Tokenizer.from_file(get_vocabulary_path(queries.TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    tokens_df = encode_texts(documents(spark, texts), ranks_path)
    encoded = collect_by_id(tokens_df)
    decoded = collect_by_id(decode_ids(tokens_df, ranks_path))
    for doc_id, text in enumerate(texts):
        expected = tokenizer.encode(text or "", add_special_tokens=False)
        row = encoded[doc_id]
        assert (row["ids"], list(zip(row["starts"], row["ends"]))) == (
            expected.ids,
            expected.offsets,
        )
        assert decoded[doc_id]["text"] == (text or "")


def test_decode_handles_partial_characters_unknown_ids_and_null_arrays(spark):
    emoji_ids = build_tiktoken_encoder(queries.RANKS_FILE)("🙂")
    rows = [
        (0, emoji_ids),
        (1, emoji_ids[:1]),
        (2, [64, -1, None, 2**40]),
        (3, None),
        (None, []),
    ]
    tokens_df = spark.createDataFrame(rows, "doc_id long, ids array<long>")
    actual = collect_by_id(
        decode_ids(tokens_df, get_vocabulary_path(queries.RANKS_FILE))
    )
    assert [actual[doc_id]["text"] for doc_id, _ in rows] == ["🙂", "�", "a���", "", ""]
    assert "🙂".encode().startswith(actual[1]["decoded"])


def test_count_tokens_handles_edge_case_long_and_duplicate_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" + " a" * 1023,
        "a" + " a" * 1024,
        prose(1, 500_000),
        "twice",
        "twice",
        "no id",
    ]
    doc_ids = [*range(len(texts) - 3), 99, 99, None]
    path = get_vocabulary_path(queries.TOKENIZER_FILE)
    reference_counter = build_reference_token_counter(path)
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            n := reference_counter(text or ""),
            n > 1024,
        )
        for doc_id, text in zip(doc_ids, texts)
    ]
    actual = map(tuple, count_tokens(documents(spark, texts, doc_ids), path).collect())
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_text_is_split_only_at_safe_token_boundaries():
    pieces, offsets = split_at_boundaries(
        pa.array(["it's  a1, <|end|> b ", ""]), byte_level_boundaries(["<|end|>"])
    )
    assert pieces.to_pylist() == ["it", "'s", "  a", "1", ",", " <|end|>", " b "]
    assert offsets.tolist() == [0, 7, 7]


def test_batches_are_balanced_by_byte_size_not_row_count():
    sizes = np.array([5000, 100, 100, 100, 100, 100, 100, 100, 100, 900, 0])
    assert [(batch.start, batch.stop) for batch in slice_by_bytes(sizes, 1000)] == [
        (0, 1),
        (1, 9),
        (9, 10),
        (10, 11),
    ]
