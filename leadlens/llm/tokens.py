"""Shared helpers for the two tokenizing operators: vocabulary file lookup and cached encoding of distinct words."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leadlens.llm.arrays import to_byte_buffer, from_byte_buffer

ID_TYPE = np.dtype("<u4")

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_MAX_PARTS = 256


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of `name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"give the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)


def _find_chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return chunk offsets, splitting before a word's leading space or line feed and a full stop or comma after a letter."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    whitespace_offsets = np.flatnonzero(
        ((data == ord(" ")) | (data == ord("\n"))) & ~is_boundary[1:]
    )
    next_bytes = data[whitespace_offsets + 1]
    is_boundary[
        whitespace_offsets[
            (next_bytes > ord(" ")) & ~np.isin(next_bytes, _UNICODE_SPACE_LEAD_BYTES)
        ]
    ] = True
    punctuation_offsets = (
        np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    )
    previous_bytes = data[punctuation_offsets - 1] | 0x20
    is_boundary[
        punctuation_offsets[(previous_bytes >= ord("a")) & (previous_bytes <= ord("z"))]
    ] = True
    return np.flatnonzero(is_boundary)


class ChunkEncoder:
    """Encodes texts in roughly word-sized chunks, caching the token ids of up to `capacity` chunks.

    This is exact for tokenizers that pre-tokenize text into words with their leading space, numbers
    and runs of punctuation, because a chunk never ends inside one of those. `encode_chunks` maps
    each chunk to its token ids, serialised as the bytes of an `ID_TYPE` array.
    """

    def __init__(
        self,
        encode_chunks: Callable[[list[str]], Iterable[bytes]],
        capacity: int = 1_000_000,
    ) -> None:
        self._encode_chunks = encode_chunks
        self._capacity = capacity
        # Cache in an Arrow table, which uses a fifth of the memory per chunk that a dict would.
        self._known = pa.schema(
            {"chunk": pa.large_binary(), "ids": pa.large_binary()}
        ).empty_table()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        data, text_offsets = to_byte_buffer(texts)
        chunk_offsets = _find_chunk_offsets(data, text_offsets)
        chunks = from_byte_buffer(data, chunk_offsets).dictionary_encode()
        ids, id_offsets = to_byte_buffer(
            self._ids_of(chunks.dictionary).take(chunks.indices)
        )
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(chunk_offsets, text_offsets)]
            // ID_TYPE.itemsize,
        )

    def _ids_of(self, distinct_chunks: pa.Array) -> pa.Array:
        positions = pc.index_in(self._known["chunk"], distinct_chunks)
        cached_ids = self._known["ids"].filter(positions.is_valid())
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_chunks)), hit_indices)
        uncached_chunks = distinct_chunks.take(miss_indices)
        chunk_strings = [
            chunk.decode(errors="replace")
            for chunk in uncached_chunks.to_numpy(zero_copy_only=False)
        ]
        new_ids = pa.array(list(self._encode_chunks(chunk_strings)), pa.large_binary())
        self._remember(pa.table({"chunk": uncached_chunks, "ids": new_ids}))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )

    def _remember(self, new_entries: pa.Table) -> None:
        cache = pa.concat_tables([self._known, new_entries])
        if len(cache) > self._capacity:
            # Frequent words tend to appear early, so keep the older half and evict the rest.
            cache = cache.slice(0, self._capacity // 2)
        self._known = (
            cache.combine_chunks() if cache["ids"].num_chunks > _MAX_PARTS else cache
        )
