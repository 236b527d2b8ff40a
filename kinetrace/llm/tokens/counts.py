"""Count tokens without storing them, for token budgets and length limits."""

import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kinetrace.llm.batches import (
    split_batches_by_bytes,
    id_field_ddl,
    map_in_arrow,
    sizes_to_offsets,
)
from kinetrace.llm.relations import valid_utf8_text
from kinetrace.llm.tokens.pieces import (
    PieceCache,
    byte_level_boundaries,
    split_at_boundaries,
    no_boundaries,
    space_boundaries,
)

# Splitting is enabled for a tokenizer only if it leaves the token counts of these texts unchanged.
_PROBE_TEXTS = (
    "one of the best, and it's  in the 1,000 of\n them . ",
    " a b\tc \n\n d é 語 e",
    "x y z ",
)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, *, limit: int = 1024
) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 ``n_bytes``, ``n_tokens`` and an ``over_limit`` flag on the token count.

    ``tokenizer_path`` is a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file on the
    driver. Counts match the library's result for the full text, without added special tokens, truncation or
    padding. Texts are split at safe boundaries and tokenized in batches of similar byte size, and only lengths
    are returned from the Python workers. Each input row produces one output row, including duplicates and rows
    with a null ID. Null or empty text has zero tokens.
    """
    kind = Path(tokenizer_path).suffix
    if kind not in (".json", ".model"):
        raise ValueError(f"{tokenizer_path} is neither a .json nor a .model file")
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_bytes()
    )

    def count_batch_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(broadcast_tokenizer.value, kind)
        for batch in split_batches_by_bytes(batches):
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": n_bytes,
                    "n_tokens": counter(batch["text"]),
                }
            )

    texts_df = docs.select("doc_id", valid_utf8_text())
    counts_df = map_in_arrow(
        texts_df,
        count_batch_tokens,
        f"{id_field_ddl(docs)}, n_bytes long, n_tokens long",
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


class TokenCounter:
    """Per-task token counter that splits texts at the boundaries that are safe for its tokenizer."""

    def __init__(self, definition: bytes, kind: str):
        # SentencePiece prepends a space to every input, so the leading space left by a split must be stripped.
        self._adds_space = kind == ".model"
        count_fn, self._boundaries = (
            _load_sentencepiece if self._adds_space else _load_hf_tokenizer
        )(definition)
        self._lengths = PieceCache(count_fn, pa.int64())
        if self(pa.array(_PROBE_TEXTS)).tolist() != count_fn(list(_PROBE_TEXTS)):
            self._boundaries = no_boundaries()

    def __call__(self, texts: pa.Array) -> np.ndarray:
        pieces, offsets = split_at_boundaries(texts, self._boundaries)
        if self._adds_space:
            is_first_piece = np.isin(np.arange(len(pieces)), offsets)
            pieces = pc.if_else(
                is_first_piece, pieces, pc.utf8_slice_codeunits(pieces, 1)
            )
        return np.diff(sizes_to_offsets(self._lengths(pieces).to_numpy())[offsets])


def _load_sentencepiece(definition: bytes):
    processor = sentencepiece.SentencePieceProcessor(model_proto=definition)
    return (
        lambda texts: list(map(len, processor.encode(texts, num_threads=1))),
        space_boundaries(),
    )


def _load_hf_tokenizer(definition: bytes):
    # Disable tokenizer threading because Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = tokenizers.Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def get_token_counts(texts: list[str]) -> list[int]:
        return list(
            map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    pre_tokenizer = tokenizer.pre_tokenizer
    if any(
        token.rstrip or token.single_word or " " in token.content
        for token in added_tokens
    ):
        return get_token_counts, no_boundaries()
    if (
        tokenizer.normalizer is None
        and getattr(pre_tokenizer, "use_regex", False)
        and not pre_tokenizer.add_prefix_space
    ):
        return get_token_counts, byte_level_boundaries(
            token.content for token in added_tokens
        )
    return get_token_counts, space_boundaries()
