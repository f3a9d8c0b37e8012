"""Byte-level BPE tokenisation from a token rank file, backed by sentencepiece.

Both algorithms merge the adjacent pair that forms the highest-priority token, breaking ties leftmost
first. A sentencepiece BPE model therefore produces the same ids if each byte maps to one character,
each token is a piece scored by its negated rank, and normalisation is disabled. The model is built
directly from the ranks, without training.
"""

from __future__ import annotations

import base64
import struct
from array import array
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from leadlens.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffer,
    from_byte_buffer,
    to_list_array,
)
from leadlens.llm.tokens import ChunkEncoder
from leadlens.llm.workers import apply_text_udf, prepare_workers

# GPT-2 style pre-tokenisation pattern: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map bytes to U+0100 to U+01FF, which are all letters and have no special meaning in sentencepiece.
_BYTE_TO_PIECE = {byte: 0x100 + byte for byte in range(256)}
_PIECE_TO_BYTE = {piece: byte for byte, piece in _BYTE_TO_PIECE.items()}


def read_ranks(path: str | Path) -> list[bytes]:
    """Read a file of `base64 rank` lines and return its tokens in rank order."""
    lines = (
        line.rpartition(b" ") for line in Path(path).read_bytes().splitlines() if line
    )
    ranked = sorted((int(rank), base64.b64decode(token)) for token, _, rank in lines)
    tokens = [token for _, token in ranked]
    if [rank for rank, _ in ranked] != list(range(len(ranked))) or sum(
        len(token) == 1 for token in set(tokens)
    ) < 256:
        raise ValueError(
            f"{path} must rank its tokens from 0 without gaps, and hold every single byte"
        )
    return tokens


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_PIECE)


def _encode_varint(value: int) -> bytes:
    value %= 1 << 64
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def serialise_model(tokens: list[bytes]) -> bytes:
    """Serialise a sentencepiece model whose piece ids equal the ranks. Field numbers follow its protobuf schema."""
    # Piece fields: text (1), score (2) and type (3). The unknown piece is required but never used.
    pieces = [
        _encode_protobuf_field(1, _token_to_piece(token).encode())
        + _encode_protobuf_field(2, -float(rank))
        for rank, token in enumerate(tokens)
    ]
    pieces.append(_encode_protobuf_field(1, b"<unk>") + _encode_protobuf_field(3, 2))
    # Set the model type (3) to BPE and the UNK id (40); disable the BOS (41), EOS (42) and PAD (43) ids.
    trainer_spec = (
        _encode_protobuf_field(3, 2)
        + _encode_protobuf_field(40, len(tokens))
        + _encode_protobuf_field(41, -1)
        + _encode_protobuf_field(42, -1)
        + _encode_protobuf_field(43, -1)
    )
    # Set the normaliser name (1); disable the dummy prefix (3), extra whitespace removal (4) and whitespace escaping (5).
    normaliser_spec = (
        _encode_protobuf_field(1, b"identity")
        + _encode_protobuf_field(3, False)
        + _encode_protobuf_field(4, False)
        + _encode_protobuf_field(5, False)
    )
    return (
        b"".join(_encode_protobuf_field(1, piece) for piece in pieces)
        + _encode_protobuf_field(2, trainer_spec)
        + _encode_protobuf_field(3, normaliser_spec)
    )


class _LazyCodec:
    """A codec for Python workers. The model is broadcast as bytes and loaded on first use."""

    def __init__(self, model_proto: bytes) -> None:
        self._model = model_proto

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model, num_threads=1)

    @cached_property
    def _ranks(self) -> dict[str, int]:
        return {
            self._processor.id_to_piece(rank): rank
            for rank in range(self._processor.unk_id())
        }

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(
            [
                piece.translate(_PIECE_TO_BYTE).encode("latin-1")
                for piece in self._ranks
            ],
            pa.large_binary(),
        )

    @cached_property
    def _splitter(self) -> Split:
        # This regex engine matches the same Unicode letters and digits as tiktoken; the `regex` module matches more.
        return Split(Regex(SPLIT_PATTERN), "isolated")

    @cached_property
    def _encoder(self) -> ChunkEncoder:
        return ChunkEncoder(self._encode_chunks)

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        chunk_pretokens = [
            [pretoken for pretoken, _ in self._splitter.pre_tokenize_str(chunk)]
            for chunk in chunks
        ]
        pieces = {
            pretoken: _token_to_piece(pretoken.encode())
            for pretoken in chain.from_iterable(chunk_pretokens)
        }
        encodings = self._processor.encode(list(pieces.values()))
        # A pre-token that is in the vocabulary maps directly to its id, even if no merge sequence produces it.
        ids_by_pretoken = {
            pretoken: array(
                "I", [self._ranks[piece]] if piece in self._ranks else merged_ids
            ).tobytes()
            for (pretoken, piece), merged_ids in zip(pieces.items(), encodings)
        }
        return [
            b"".join(map(ids_by_pretoken.get, pretokens))
            for pretokens in chunk_pretokens
        ]

    def encode(self, texts: pa.Array) -> pa.Array:
        ids, offsets = self._encoder(texts)
        return to_list_array(offsets, ids.astype(np.int32))

    def decode(self, encoded: pa.Array) -> pa.Array:
        ids = encoded.flatten()
        in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        data, token_offsets = to_byte_buffer(
            self._tokens.take(pc.if_else(in_vocab, ids, None))
        )
        lengths = pc.fill_null(encoded.value_lengths(), 0).to_numpy()
        return from_byte_buffer(data, token_offsets[lengths_to_offsets(lengths)]).cast(
            pa.binary()
        )


class ByteBpe:
    """Encode and decode text using the vocabulary in a `.tiktoken` rank file, without a shuffle.

    Both methods return one row per input row, including duplicates and null ids, and preserve the other
    columns. The output column replaces any existing column of the same name. Empty input gives empty output.
    """

    def __init__(self, spark: SparkSession, ranks_path: str | Path) -> None:
        prepare_workers(spark)
        self._codec = spark.sparkContext.broadcast(
            _LazyCodec(serialise_model(read_ranks(ranks_path)))
        )

    def encode(self, docs_df: DataFrame) -> DataFrame:
        """Tokenise `text` into `ids`, with no truncation or special tokens. Null or empty text yields no ids."""
        codec = self._codec
        return docs_df.withColumn(
            "ids",
            apply_text_udf(
                lambda texts: codec.value.encode(texts), "array<int>", "text"
            ),
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode `ids` into a binary `decoded` column. Null arrays, null ids and unknown ids yield no bytes."""
        codec = self._codec
        return encoded_df.withColumn(
            "decoded",
            apply_text_udf(lambda ids: codec.value.decode(ids), "binary", "ids"),
        )
