"""Merkle trees over the paragraphs and sections of a text, built with native Spark expressions.

Each line is a paragraph. Sections use content-defined chunking: one ends after an empty line, or after a
paragraph whose digest marks a boundary (one in eight). Inserting a paragraph therefore changes one section
and leaves later ones intact. Two roots are equal if and only if the texts are; otherwise only the differing
sections are compared by paragraph. Trees are never shuffled, and no step is quadratic in text length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions import ColumnOrName, column
from leadlens.llm.successors import with_successor

REMOVED, ADDED = -1, 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once however often `body` references it."""
    return F.transform(F.array(value), body)[0]


def _runs(items: Column, is_boundary: Callable[[Column, Column], Column]) -> Column:
    """Split an array into subarrays between adjacent elements for which `is_boundary` is true."""

    def split_array(items: Column) -> Column:
        indices = F.transform(items, lambda _, i: i)
        starts = F.filter(
            indices,
            lambda i: (i == 0) | is_boundary(F.get(items, i - 1), F.get(items, i)),
        )

        def slice_run(starts: Column, index: Column) -> Column:
            start = F.get(starts, index)
            end = F.coalesce(F.get(starts, index + 1), F.size(items))
            return F.slice(items, start + 1, end - start)

        return _let(
            starts,
            lambda starts: F.transform(
                starts, lambda _, index: slice_run(starts, index)
            ),
        )

    return _let(items, split_array)


def _node_digest(level: str, content: Column) -> Column:
    """Hash `content` prefixed with its level, so a text made of digests cannot collide with their parent node."""
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256)


def build_merkle_tree(text: ColumnOrName) -> Column:
    """Build a text's Merkle tree as a struct of `root`, `size` and `sections`, each with a `digest` and `paragraphs`.

    A paragraph has a `digest`, a zero-based `number` within the text and a `size`. Sizes count code points
    plus one newline per paragraph. A null text is treated as empty, which gives one empty paragraph.
    """
    text_col = F.coalesce(column(text), F.lit(""))

    def build_leaf(line: Column, index: Column) -> Column:
        size = F.length(line) + 1
        return F.struct(
            _node_digest("paragraph", line).alias("digest"),
            index.alias("number"),
            size.alias("size"),
        )

    def build_section(leaves: Column) -> Column:
        digest = _node_digest("section", F.array_join(leaves["digest"], ""))
        return F.struct(digest.alias("digest"), leaves.alias("paragraphs"))

    def build_tree(sections: Column) -> Column:
        root = _node_digest("root", F.array_join(sections["digest"], ""))
        return F.struct(
            root.alias("root"),
            (F.length(text_col) + 1).alias("size"),
            sections.alias("sections"),
        )

    leaves = F.transform(F.split(text_col, "\n"), build_leaf)
    chunks = _runs(
        leaves, lambda previous, _: (previous["size"] == 1) | (previous["digest"] < "2")
    )
    return _let(F.transform(chunks, build_section), build_tree)


def _unmatched_nodes(nodes: Column) -> Column:
    """Return the multiset symmetric difference of both sides by digest. The first fields must be `digest` and `side`."""

    def get_unmatched(digest_group: Column) -> Column:
        def slice_excess(net_count: Column) -> Column:
            return F.slice(
                digest_group,
                F.when(net_count > 0, -net_count).otherwise(1),
                F.abs(net_count),
            )

        return _let(
            F.aggregate(digest_group["side"], F.lit(0), lambda acc, side: acc + side),
            slice_excess,
        )

    return F.flatten(
        F.transform(
            _runs(F.sort_array(nodes), lambda a, b: a["digest"] != b["digest"]),
            get_unmatched,
        )
    )


def edits(old_tree: ColumnOrName, new_tree: ColumnOrName) -> Column:
    """Return the paragraph-level diff of two trees: removals first, then additions, each in text order.

    Each edit has a `side` (`REMOVED` or `ADDED`), its `section` and `paragraph` numbers in its own text,
    and a `size`. Moving a paragraph does not count as an edit, but duplicating one does.
    """
    old, new = column(old_tree), column(new_tree)

    def tag_sections(tree: Column, side: int) -> Column:
        def tag_section(node: Column, index: Column) -> Column:
            fields = {
                "digest": node["digest"],
                "side": F.lit(side),
                "number": index,
                "leaves": node["paragraphs"],
            }
            return F.struct(*[value.alias(name) for name, value in fields.items()])

        return F.transform(tree["sections"], tag_section)

    def expand_section(section: Column) -> Column:
        def tag_leaf(leaf: Column) -> Column:
            side = section["side"].alias("side")
            fields = [
                section["number"].alias("section"),
                leaf["number"].alias("paragraph"),
                leaf["size"].alias("size"),
            ]
            return F.struct(
                leaf["digest"].alias("digest"),
                side,
                F.struct(side, *fields).alias("edit"),
            )

        return F.transform(section["leaves"], tag_leaf)

    changed_sections = _unmatched_nodes(
        F.concat(tag_sections(old, REMOVED), tag_sections(new, ADDED))
    )
    diff = F.sort_array(
        _unmatched_nodes(F.flatten(F.transform(changed_sections, expand_section)))[
            "edit"
        ]
    )
    return F.when(old["root"] == new["root"], F.array()).otherwise(diff)


def paragraph_similarity(old_tree: ColumnOrName, new_tree: ColumnOrName) -> Column:
    """Return the fraction of two texts' combined size that lies in shared paragraphs, from 0 to 1."""
    old, new = column(old_tree), column(new_tree)
    edited_size = F.aggregate(
        edits(old, new)["size"], F.lit(0.0), lambda acc, size: acc + size
    )
    return 1 - edited_size / (old["size"].cast("double") + new["size"])


def with_merkle_tree(
    docs: DataFrame, text_col: str = "text", tree_col: str = "tree"
) -> DataFrame:
    """Add the Merkle tree of each full, untruncated text as `tree_col`, replacing any column of that name.

    All rows are kept, including duplicates and null ids. A null text is treated as empty, equal texts
    have equal trees, and empty input gives an empty result.
    """
    return docs.withColumn(tree_col, build_merkle_tree(text_col))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Return each `doc_id`, `text` and `tree`, with the `next_text` by id and their similarity as `near_next`.

    Each tree is built once. Nulls, ties, long texts, other columns and empty input are handled as in
    `with_successor`; a single document is its own successor, with a similarity of 1.
    """
    trees = with_successor(docs, tree=build_merkle_tree("text"))
    return trees.withColumn(
        "near_next", paragraph_similarity("tree", "next_tree")
    ).drop("next_tree")


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """Add `edited_tree`, `edits` and the similarity `near_edited` to rows with a `tree` and an `edited_text`.

    Rows are handled as in `with_merkle_tree`, and existing columns with the added names are replaced.
    """
    new_cols = {
        "edits": edits("tree", "edited_tree"),
        "near_edited": paragraph_similarity("tree", "edited_tree"),
    }
    return with_merkle_tree(docs, "edited_text", "edited_tree").withColumns(new_cols)
