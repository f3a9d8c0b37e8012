import base64
import random
from itertools import batched

import pytest
import tiktoken

from leadlens.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, read_ranks
from leadlens.llm.queries import BYTE_VOCABULARY
from leadlens.llm.tokens import vocabulary_path
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
)
from tests.support import make_df, only

TEXT_FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0\u2003\u3000\u0301▁.,'!aZé1²字😀",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
    "<unk>",
]


@pytest.fixture(scope="module")
def bpe(spark):
    return ByteBpe(spark, vocabulary_path(BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def library():
    ranks = {
        token: rank
        for rank, token in enumerate(read_ranks(vocabulary_path(BYTE_VOCABULARY)))
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_encoding_matches_tiktoken_and_round_trips(bpe, library):
    rng = random.Random(1)
    input_rows = EDGE_CASE_ROWS + [
        (doc_id, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))))
        for doc_id in range(3000)
    ]
    input_rows += [
        (0, "a" * 50_000),
        (0, " " * 5000),
        (0, "ends in spaces  "),
        (0, "and the next text begins"),
    ]
    actual = (
        bpe.decode(
            bpe.encode(
                with_conflicting_columns(
                    make_df(DOCS_SCHEMA, input_rows), "ids", "decoded"
                )
            )
        )
        .toArrow()
        .to_pylist()
    )
    assert [(row["doc_id"], row["text"]) for row in actual] == input_rows
    for row in actual:
        assert row["ids"] == library.encode_ordinary(row["text"] or "")
        assert (row["decoded"], row["row"]) == ((row["text"] or "").encode(), "extra")


def test_pre_tokenization_matches_tiktoken_for_unicode_planes_with_letters(
    bpe, library
):
    # After a letter or digit, `'s` is a single pre-token; any other character is grouped with the apostrophe.
    words = [
        f" {chr(code_point)}'s"
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = ["".join(batch) for batch in batched(words, 256)]
    actual = bpe.encode(documents(texts)).toArrow().to_pylist()
    assert [
        row["text"][1]
        for row in actual
        if row["ids"] != library.encode_ordinary(row["text"])
    ] == []
    assert len(actual) == len(texts)


def test_decode_skips_null_and_unknown_ids(bpe):
    encoded = make_df("ids array<int>", [(None,), ([],), ([0, None, -1, 10**6, 1],)])
    assert [row.decoded for row in bpe.decode(encoded).collect()] == [b"", b"", b'!"']


def test_empty_input_returns_no_rows(bpe):
    assert bpe.decode(bpe.encode(documents([]))).collect() == []


def write_ranks(path, tokens):
    path.write_bytes(
        b"".join(
            base64.b64encode(token) + b" %d\n" % rank
            for rank, token in enumerate(tokens)
        )
    )
    return path


def test_exact_pre_token_match_bypasses_merges_and_ties_merge_leftmost(spark, tmp_path):
    small_bpe = ByteBpe(
        spark,
        write_ranks(
            tmp_path / "ranks", [*(bytes([byte]) for byte in range(256)), b"abc", b"zz"]
        ),
    )
    assert only(small_bpe.encode(documents(["abc\nabcd\nzzz"]))).ids == [
        256,
        *b"\nabcd\n",
        257,
        ord("z"),
    ]


def test_rejects_vocabulary_with_missing_bytes(tmp_path):
    with pytest.raises(ValueError, match="every single byte"):
        read_ranks(write_ranks(tmp_path / "ranks", [b"a", b"b"]))
