"""Pack tokenized documents into training sequences, splitting only documents that exceed the sequence length."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadlens.llm.arrays import (
    lengths_to_offsets,
    from_byte_buffer,
    offsets_to_segment_ids,
    to_struct_array,
)
from leadlens.llm.frames import nest_columns, with_row_number, unnest_columns
from leadlens.llm.packing_plan import plan_packing
from leadlens.llm.tokens import ID_TYPE, ChunkEncoder
from leadlens.llm.workers import prepare_workers, iter_slices
from leadlens.session import spooled

DEFAULT_SEQUENCE_LENGTH = 2048
CHUNKS_PER_CALL = 512

_PROBE_TEXT = "It's a test, of  12.5 words.\n\nÉh, again.\nEnd "


class _LazyEncoder:
    """A `tokenizers` wrapper for Python workers. The definition is serialised as JSON and loaded on first use."""

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def encode(self) -> ChunkEncoder:
        return ChunkEncoder(self._encode_chunks)

    def _encode_chunks(self, chunks: list[str]) -> Iterator[bytes]:
        for batch in batched(chunks, CHUNKS_PER_CALL):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            id_bytes = np.array(encoding.ids, ID_TYPE).tobytes()
            offsets = (
                np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
                * ID_TYPE.itemsize
            )
            yield from [
                id_bytes[start:end] for start, end in pairwise(offsets.tolist())
            ]

    def works_in_chunks(self) -> bool:
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        return self.encode(pa.array([_PROBE_TEXT]))[0].tolist() == expected_ids


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append `eos_id` and split into pieces of `capacity` tokens; the last may be shorter.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`, and `ids` as
    little-endian unsigned 32-bit integers. A null or empty text yields only `eos_id`, and special token
    strings are encoded as ordinary text. Every row is a document, even with a null or duplicate id; other
    columns are ignored. The tokenizer must be a `tokenizers` file whose tokens never cross word boundaries.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    if not _LazyEncoder(tokenizer_json).works_in_chunks():
        raise ValueError(
            f"{tokenizer_path} does not split its input into words and punctuation"
        )
    prepare_workers(docs.sparkSession)
    encoder = docs.sparkSession.sparkContext.broadcast(_LazyEncoder(tokenizer_json))

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                ids, offsets = encoder.value.encode(batch["text"][row_slice])
                ids = np.insert(ids, offsets[1:], eos_id)
                offsets = offsets + np.arange(len(offsets))
                first_pieces = lengths_to_offsets(-(-np.diff(offsets) // capacity))
                doc_index = offsets_to_segment_ids(first_pieces)
                piece_index = np.arange(len(doc_index)) - first_pieces[doc_index]
                piece_offsets = np.append(
                    offsets[doc_index] + piece_index * capacity, len(ids)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_index),
                        "piece": piece_index.astype(np.int32),
                        "start": piece_index * capacity,
                        "length": np.diff(piece_offsets),
                        "ids": from_byte_buffer(
                            ids, piece_offsets * ID_TYPE.itemsize
                        ).cast(pa.binary()),
                    }
                )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize_and_split, schema
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Add each piece's `sequence_id` and its `offset` in that sequence, contiguous from 0; see `packing_plan`.

    Requires `doc_id`, `piece` and a `length` from 1 to `capacity`; any other length raises `ValueError`.
    Only the length histogram is collected to the driver. Each piece then looks up its placement by its row
    number, ordered by descending length, `doc_id` and `piece`; duplicate rows get distinct numbers. Other
    columns are preserved unless their name matches an added column. Empty input produces no sequences.
    """
    spark = pieces.sparkSession
    nested_pieces = spooled(nest_columns(pieces, length=F.col("length").cast("bigint")))
    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in nested_pieces.groupBy(length_or_zero).count().collect():
        counts[length] = count
    if counts[0]:
        raise ValueError(
            f"{counts[0]} pieces do not have a length from 1 to {capacity}"
        )
    plan = spark.sparkContext.broadcast(
        np.array(plan_packing(counts), np.int64).reshape(-1, 4)
    )

    def lookup_placement(row_numbers: pa.Array, lengths: pa.Array) -> pa.Array:
        row_number = row_numbers.to_numpy()
        placements = plan.value[
            np.searchsorted(plan.value[:, 0], row_number, "right") - 1
        ]
        first_piece, first_sequence, per_sequence, offset = placements.T
        sequence_index, slot_index = np.divmod(row_number - first_piece, per_sequence)
        return to_struct_array(
            sequence_id=first_sequence + sequence_index,
            offset=offset + slot_index * lengths.to_numpy(),
        )

    prepare_workers(spark)
    numbered_pieces, _ = with_row_number(
        nested_pieces, [F.desc("length"), "row.doc_id", "row.piece"]
    )
    placement = F.arrow_udf(lookup_placement, "sequence_id bigint, offset bigint")(
        "number", "length"
    )
    return unnest_columns(
        numbered_pieces.select("row", placement.alias("place")).select(
            "row", "place.*"
        ),
        "sequence_id",
        "offset",
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, plus the `doc_ids` and `offsets` of its pieces for attention masking.

    A sequence cannot have more pieces than its token capacity, which bounds the size of the collected list.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequence_tokens = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    piece_cols = [
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    ]
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select("sequence_id", sequence_tokens.alias("ids"), *piece_cols)
    )
