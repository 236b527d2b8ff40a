"""Byte-level BPE encoding and decoding over Arrow batches, using a rank file and the tokenizers library.

The library merges characters rather than bytes, so each byte is mapped to a printable character and decoding
inverts that mapping. A multi-byte character may be split across several tokens. Concatenating their bytes
restores it, and the offsets of each of those tokens cover the whole character.
"""

import base64
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, make_valid_utf8

from kinetrace.llm.batches import (
    Batches,
    split_batches_by_bytes,
    slice_by_bytes,
    binary_array,
    get_bytes_and_offsets,
    id_field_ddl,
    list_array,
    map_in_arrow,
    sizes_to_offsets,
)
from kinetrace.llm.relations import valid_utf8_text
from kinetrace.llm.tokens.pieces import (
    PieceCache,
    byte_level_boundaries,
    split_at_boundaries,
)


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Tokenize each text and return ``doc_id``, token ``ids``, and ``starts`` and ``ends`` offsets in code points.

    ``ranks_path`` is a ``.tiktoken`` file on the driver. Texts are pre-tokenized with the standard byte-level
    regex, and special tokens are treated as plain text. Each input row produces one output row, including
    duplicates and rows with a null ID. Null or empty text produces no tokens.
    """

    def encode_batches(codec: BpeCodec, batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            ids = codec.encode(batch["text"])
            yield pa.record_batch(
                [batch["doc_id"], ids, *codec.offsets(ids)],
                ["doc_id", "ids", "starts", "ends"],
            )

    fields_ddl = "ids array<int>, starts array<int>, ends array<int>"
    return _map_with_codec(
        docs.select("doc_id", valid_utf8_text()), ranks_path, encode_batches, fields_ddl
    )


def decode_ids(tokens_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id``, the raw ``decoded`` bytes and their UTF-8 ``text``.

    A partial character at either end of the sequence becomes U+FFFD in ``text``. Null and out-of-vocabulary
    token IDs also decode to U+FFFD, and a null list decodes to an empty value.
    """

    def decode_batches(codec: BpeCodec, batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(
                4 * pc.list_value_length(batch["ids"]).to_numpy()
            ):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "decoded": codec.decode(batch["ids"][row_slice]),
                    }
                )

    ids = coalesce(col("ids").try_cast("array<int>"), array()).alias("ids")
    decoded_df = _map_with_codec(
        tokens_df.select("doc_id", ids), ranks_path, decode_batches, "decoded binary"
    )
    return decoded_df.withColumn("text", make_valid_utf8(col("decoded").cast("string")))


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode in one pass, so callers can verify that tokenization of training data is lossless.

    Returns ``doc_id``, ``n_tokens``, ``packed_ids`` (little-endian uint32, the format that training data
    loaders memory-map) and the ``decoded`` bytes. Duplicates and nulls are handled as in ``encode_texts``.
    """

    def round_trip_batches(
        codec: BpeCodec, batches: Batches
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            ids = codec.encode(batch["text"])
            n_tokens = pc.list_value_length(ids).to_numpy().astype(np.int64)
            packed_ids = binary_array(
                ids.flatten().to_numpy().astype("<u4"), sizes_to_offsets(n_tokens)
            )
            columns = [batch["doc_id"], n_tokens, packed_ids, codec.decode(ids)]
            yield pa.record_batch(
                columns, ["doc_id", "n_tokens", "packed_ids", "decoded"]
            )

    fields_ddl = "n_tokens long, packed_ids binary, decoded binary"
    return _map_with_codec(
        docs.select("doc_id", valid_utf8_text()),
        ranks_path,
        round_trip_batches,
        fields_ddl,
    )


def build_byte_to_unicode_table() -> list[str]:
    """Map each byte to a character: visible Latin-1 bytes to themselves, the rest to code points from U+0100 up."""
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return [
        chr(0x100 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    ]


def tokenizer_from_ranks(ranks_path: str) -> tokenizers.Tokenizer:
    """Build a BPE tokenizer from a rank file. Adjacent pairs that form a vocabulary token merge, lowest rank first."""
    byte_to_unicode = build_byte_to_unicode_table()
    lines = (
        line.split()
        for line in Path(ranks_path).read_bytes().splitlines()
        if line.strip()
    )
    ranks = {
        base64.b64decode(token).decode("latin-1").translate(byte_to_unicode): int(rank)
        for token, rank in lines
    }
    merges = [
        (token[:split], token[split:])
        for token in sorted(ranks, key=ranks.get)
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.BPE(ranks, merges, ignore_merges=True)
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(
        add_prefix_space=False
    )
    return tokenizer


class BpeCodec:
    """Per-task BPE encoder and decoder, with a lookup table from token ID to bytes."""

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer threading because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        self._boundaries = byte_level_boundaries()
        self._ids = PieceCache(
            lambda pieces: [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    pieces, add_special_tokens=False
                )
            ],
            pa.list_(pa.int32()),
        )
        unicode_to_byte = {
            ord(character): byte
            for byte, character in enumerate(build_byte_to_unicode_table())
        }
        vocabulary = tokenizer.get_vocab()
        # The extra entry after the highest ID is the fallback for unknown IDs.
        token_bytes = ["�".encode()] * (max(vocabulary.values()) + 2)
        for token, token_id in vocabulary.items():
            token_bytes[token_id] = token.translate(unicode_to_byte).encode("latin-1")
        self._spellings = pa.array(token_bytes, pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each valid UTF-8 text as a list of token IDs."""
        pieces, offsets = split_at_boundaries(texts, self._boundaries)
        ids = self._ids(pieces)
        return list_array(ids.flatten(), _list_offsets(ids)[offsets])

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token IDs to bytes."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        data, offsets = get_bytes_and_offsets(
            self._spellings.take(np.minimum(flat_ids.view(np.uint32), unknown_id))
        )
        return binary_array(data, offsets[_list_offsets(ids)])

    def offsets(self, ids: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return token start and end offsets in code points. Each list of IDs must encode a complete text."""
        data, byte_offsets = get_bytes_and_offsets(self._spellings)
        is_continuation = data & 0xC0 == 0x80
        flat_ids = ids.flatten().to_numpy()
        list_offsets = _list_offsets(ids)
        char_offsets = sizes_to_offsets(
            np.diff(sizes_to_offsets(~is_continuation)[byte_offsets])[flat_ids]
        )
        text_starts = np.repeat(char_offsets[list_offsets[:-1]], np.diff(list_offsets))
        starts = (
            char_offsets[:-1] - text_starts - is_continuation[byte_offsets[flat_ids]]
        )
        ends = char_offsets[1:] - text_starts
        return list_array(starts.astype(np.int32), list_offsets), list_array(
            ends.astype(np.int32), list_offsets
        )


def _list_offsets(lists: pa.Array) -> np.ndarray:
    return sizes_to_offsets(pc.list_value_length(lists).to_numpy())


def _map_with_codec(
    df: DataFrame,
    ranks_path: str,
    func: Callable[[BpeCodec, Batches], Batches],
    fields_ddl: str,
) -> DataFrame:
    broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(
        tokenizer_from_ranks(ranks_path).to_str()
    )
    return map_in_arrow(
        df,
        lambda batches: func(BpeCodec(broadcast_tokenizer.value), batches),
        f"{id_field_ddl(df)}, {fields_ddl}",
    )
