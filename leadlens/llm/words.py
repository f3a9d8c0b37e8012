"""Vectorised word tokenization with dictionary encoding, so each distinct word is processed once per batch."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from leadlens.llm.arrays import lengths_to_offsets, to_byte_buffer, from_byte_buffer

WHITE_SPACE = b" \t\n\v\f\r"


@dataclass(frozen=True)
class TokenizedTexts:
    """The dictionary-encoded tokens of a batch of texts, with ASCII letters lowercased.

    Text `i` contains the tokens in `[bounds[i], bounds[i + 1])`. Token `j` is `distinct[index[j]]` and
    spans the byte range `[starts[j], ends[j])` of the concatenated texts.
    """

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> TokenizedTexts:
        """Split texts into maximal runs of bytes not in the ASCII `separators`. A null text has no tokens."""
        data, text_offsets = to_byte_buffer(texts)
        lowercased = data.tobytes().lower()
        is_token_byte = np.frombuffer(
            lowercased.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        continues_token = np.zeros(len(data) + 1, bool)
        continues_token[1:-1] = is_token_byte[:-1] & is_token_byte[1:]
        continues_token[text_offsets] = False
        starts = np.flatnonzero(is_token_byte & ~continues_token[:-1])
        ends = np.flatnonzero(is_token_byte & ~continues_token[1:]) + 1
        encoded = from_byte_buffer(
            lowercased.translate(None, separators), lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, text_offsets),
            starts,
            ends,
        )

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each token."""
        distinct = self.distinct.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct))[
            self.index
        ]
