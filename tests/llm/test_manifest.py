import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from leadlens.llm import manifest as module
from leadlens.llm.manifest import Manifest, proof_digest
from tests.llm.corpus import EDGE_CASE_ROWS, with_conflicting_columns
from tests.support import column, make_df, only, rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, source string, lang string, n_chars bigint, text string"
)


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return digest(
        *[
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        ]
    )


def reference_merkle_tree(leaves, fanout):
    """Return the root digest and each leaf's sibling digests, ordered from leaf to root."""
    nodes, proofs, leaves_per_node = leaves, [[] for _ in leaves], 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for leaf_index, proof in enumerate(proofs):
            group_index, offset = divmod(leaf_index // leaves_per_node, fanout)
            proof += groups[group_index][:offset] + groups[group_index][offset + 1 :]
        nodes, leaves_per_node = [
            digest(*group) for group in groups
        ], leaves_per_node * fanout
    return nodes[0], proofs


def reference_manifest(input_rows, fanout=2):
    """Return the expected (id, leaf, subroot, root, proof digest) for each row."""
    rows_by_lang = defaultdict(list)
    for row in sorted(
        input_rows,
        key=lambda r: (r[2] is not None, r[2], r[0] is not None, r[0], plain_leaf(r)),
    ):
        rows_by_lang[row[2]].append(row)
    subtrees = [
        reference_merkle_tree(list(map(plain_leaf, lang_rows)), fanout)
        for lang_rows in rows_by_lang.values()
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return [
        (row[0], plain_leaf(row), subroot, root, digest(*leaf_proof, *subroot_proof))
        for lang_rows, (subroot, leaf_proofs), subroot_proof in zip(
            rows_by_lang.values(), subtrees, subroot_proofs
        )
        for row, leaf_proof in zip(lang_rows, leaf_proofs)
    ]


def corpus(lang_counts):
    langs = [lang for lang, count in lang_counts.items() for _ in range(count)]
    return [
        (n * 7919 % 10007 + 10, f"s{n % 3}" if n % 9 else None, lang, n, f"é {n}")
        for n, lang in enumerate(langs)
    ]


EDGE_CASE_DOCUMENTS = [
    (doc_id, "", "en", None, text) for doc_id, text in EDGE_CASE_ROWS
]


@pytest.mark.parametrize(("fanout", "tile"), [(2, 256), (2, 4), (3, 9)])
def test_manifest_matches_reference_merkle_tree(monkeypatch, fanout, tile):
    monkeypatch.setattr(module, "TILE_NODES", tile)
    input_rows = (
        corpus({"en": 2 * tile - 8, "de": tile, None: 3, "": 2, "～": 1, "😀": 5})
        + EDGE_CASE_DOCUMENTS
    )
    docs_df = with_conflicting_columns(
        make_df(DOCUMENTS_SCHEMA, input_rows), "key", "tree", "leaf", "position", "root"
    ).repartition(3)
    entries_df = Manifest(fanout=fanout).build(docs_df)
    actual = entries_df.select(
        "key", "leaf", "subroot", "root", proof_digest("proof")
    ).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(
        reference_manifest(input_rows, fanout), key=str
    )
    assert column(Manifest(fanout=fanout).verify(docs_df, entries_df), "verified") == [
        True
    ] * len(input_rows)


def test_stored_manifest_detects_modified_forged_and_missing_rows(spark, tmp_path):
    input_rows = [(n, "web", "en" if n else "de", 1, "x") for n in range(6)]
    manifest = Manifest()
    manifest.build(
        make_df(DOCUMENTS_SCHEMA, input_rows + input_rows[5:])
    ).write.parquet(f"{tmp_path}/manifest")
    entries_df = spark.read.parquet(f"{tmp_path}/manifest")
    # Deliberately tampered rows: modified text, a shifted field boundary, a second row for an existing id, and a new id.
    tampered_rows = [
        (1, "web", "en", 1, "y"),
        (2, "we", "ben", 1, "x"),
        (4, None, "en", 1, "x"),
        (9, "web", "en", 1, "x"),
    ]
    docs_df = make_df(
        DOCUMENTS_SCHEMA, [input_rows[0], input_rows[4], input_rows[5], *tampered_rows]
    )
    result_df = manifest.verify(docs_df, entries_df).select(
        "key", "verified", F.isnull("folded_root")
    )
    assert rows(result_df.where("verified"), "key") == [(0,), (4,), (5,)]
    assert rows(result_df.where("NOT verified").drop("verified")) == [
        (1, False),
        (2, False),
        (4, False),
        (9, True),
    ]
    assert column(manifest.missing(docs_df, entries_df), "key") == [1, 2, 3, 5]


def test_single_row_is_its_own_root_and_empty_input_has_no_root():
    row = (1, None, None, None, None)
    entry = only(Manifest().build(make_df(DOCUMENTS_SCHEMA, [row])))
    assert (entry.leaf, entry.subroot, entry.root, entry.proof) == (
        *[digest("1:1----")] * 3,
        [],
    )
    empty_df = make_df(DOCUMENTS_SCHEMA, [])
    assert Manifest().verify(empty_df, Manifest().build(empty_df)).collect() == []
    with pytest.raises(ValueError, match="fanout"):
        Manifest(fanout=1)


def test_verify_splits_skewed_join_key_across_tasks(spark):
    session = spark.newSession()
    manifest = Manifest(fields=("doc_id", "text"))
    scaled_down_aqe_conf = {
        "skewJoin.skewedPartitionThresholdInBytes": "1k",
        "skewJoin.skewedPartitionFactor": "2",
        "advisoryPartitionSizeInBytes": "8k",
        "coalescePartitions.enabled": "false",
    }
    for name, value in scaled_down_aqe_conf.items():
        session.conf.set(f"spark.sql.adaptive.{name}", value)
    skewed_df = session.range(6000).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "string(id) AS text", "'en' AS lang"
    )
    result_df = manifest.verify(
        skewed_df, manifest.build(skewed_df.where("text IN ('0', '1')"))
    )
    assert sorted(row.key for row in result_df.collect() if row.verified) == [0, 1]
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"skew=true\) \[(?:cast\()?(\w+)", plan)) == {"name", "place"}
