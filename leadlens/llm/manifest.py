"""A Merkle manifest of a dataset: a single root hash and an inclusion proof for every row.

Rows are the leaves of one tree per group, and the groups' subroots are the leaves of a top-level tree. Each
level is built with a pivot: conditional aggregates spread a parent's children across `fanout` slot columns.
Hashing all the slots gives the parent's digest, and the slots other than a child's own are its siblings.

Nodes are shuffled once for several levels, in tiles of at most `TILE_NODES` adjacent nodes, so a large group is
never processed by a single task. The proof above a tile is joined to it once, before its members are exploded.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions import ColumnOrName
from leadlens.operators.sequences import with_sequence_columns
from leadlens.session import spooled

TILE_NODES = 256
# One element per level: the concatenated digests of a node's left and right siblings.
PROOF_TYPE = "array<struct<left: string, right: string>>"


def _sha256_concat(*cols: ColumnOrName) -> Column:
    return F.sha2(F.concat_ws("", *cols), 256)


def compute_root_from_proof(leaf: ColumnOrName, proof: ColumnOrName) -> Column:
    """Recompute the Merkle root from a leaf and its inclusion proof, without the rest of the dataset."""
    return F.aggregate(
        proof,
        leaf,
        lambda digest, level: _sha256_concat(level["left"], digest, level["right"]),
    )


def proof_digest(proof: ColumnOrName) -> Column:
    """Hash all sibling digests in a proof, bottom-up and left to right."""
    return _sha256_concat(
        F.transform(proof, lambda level: F.concat(level["left"], level["right"]))
    )


def _build_parent_level(nodes: DataFrame, fanout: int) -> DataFrame:
    """Build the next level up. Each parent inherits its children's `members`, with their proofs extended by one level."""
    slot_conditions = [F.col("position") % fanout == slot for slot in range(fanout)]
    slots = [f"slot_{slot}" for slot in range(fanout)]
    pivoted = nodes.groupBy(
        "tree", "tile", F.expr(f"position div {fanout:d}").alias("parent")
    ).agg(
        *[
            F.max(F.when(in_slot, F.col("digest"))).alias(name)
            for name, in_slot in zip(slots, slot_conditions)
        ],
        *[
            F.max(F.when(in_slot, F.col("members"))).alias(f"below_{name}")
            for name, in_slot in zip(slots, slot_conditions)
        ],
    )

    def extend_proofs(slot: int) -> Column:
        left = F.concat_ws("", *slots[:slot])
        right = F.concat_ws("", *slots[slot + 1 :])
        siblings = F.array(F.struct(left.alias("left"), right.alias("right")))
        return F.transform(
            f"below_{slots[slot]}",
            lambda member: member.withField(
                "proof", F.concat(member["proof"], siblings)
            ),
        )

    # A tree already reduced to its root passes through unchanged, even if larger trees need more levels.
    is_root = (F.col("parent") == 0) & F.isnull(slots[1])
    members = F.flatten(F.array_compact(F.array(*map(extend_proofs, range(fanout)))))
    return pivoted.select(
        "tree",
        "tile",
        F.col("parent").alias("position"),
        F.when(is_root, F.col(slots[0]))
        .otherwise(_sha256_concat(*slots))
        .alias("digest"),
        F.when(is_root, F.col(f"below_{slots[0]}")).otherwise(members).alias("members"),
    )


def _tiers(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """Build tiers of tiles over nodes with a `tree`, `position`, `digest` and `entry`, until each tree is one tile."""
    max_position = nodes.agg(F.max("position")).first()[0] or 0
    tiers = []
    while max_position or not tiers:
        levels = 1
        while fanout**levels <= max_position and fanout ** (levels + 1) <= TILE_NODES:
            levels += 1
        initial_members = F.array(
            F.struct("entry", F.array().cast(PROOF_TYPE).alias("proof"))
        ).alias("members")
        tile = F.expr(f"position div {fanout**levels:d}").alias("tile")
        nodes = nodes.select(
            "tree", tile, "position", "digest", initial_members
        ).repartition("tree", "tile")
        for _ in range(levels):
            nodes = _build_parent_level(nodes, fanout)
        nodes = spooled(nodes.drop("tile")).withColumn(
            "entry", F.struct("tree", "position")
        )
        tiers.append(nodes)
        max_position //= fanout**levels
    return tiers


def _propagate_proofs(
    top_tier: DataFrame, lower_tiers: Sequence[DataFrame], *passthrough_cols: str
) -> DataFrame:
    """Propagate proofs from `top_tier` down through `lower_tiers`, returning each leaf entry with its full `proof`."""

    def explode_members(tiles: DataFrame) -> DataFrame:
        exploded = tiles.select(
            F.explode("members").alias("member"), "proof", *passthrough_cols
        )
        return exploded.select(
            "member.entry",
            F.concat("member.proof", "proof").alias("proof"),
            *passthrough_cols,
        )

    proofs = explode_members(top_tier)
    for tiles in reversed(lower_tiers):
        # Force a sort-merge join: both sides grow with the data and are far larger in memory than on disk.
        proofs = explode_members(tiles.join(proofs.hint("merge"), "entry"))
    return proofs


def _with_position(nodes: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each node's zero-based `position` within its tree."""
    return with_sequence_columns(nodes, ["tree"], order_by).withColumn(
        "position", F.col("position") - 1
    )


@dataclass(frozen=True)
class Manifest:
    """Merkle manifest specification: the `fields` hashed into each leaf, the row `key` column and the `group` column.

    Digests are lowercase hex SHA-256, and parents hash that hex text. Every `fanout` consecutive nodes form
    a parent, as do any nodes left over at the end of a level, until one node remains.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    key: str = "doc_id"
    group: str = "lang"
    fanout: int = 2

    def __post_init__(self) -> None:
        if not 2 <= self.fanout <= TILE_NODES:
            raise ValueError(f"the fanout must be from 2 to {TILE_NODES}")

    def leaf(self) -> Column:
        """Return a row's digest. Fields are encoded as `<UTF-8 length>:<text>`, or `-` if null, to avoid ambiguity."""
        values = [F.col(name).cast("string") for name in self.fields]
        length_prefixed = [
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
            for value in values
        ]
        return _sha256_concat(
            *[F.coalesce(field, F.lit("-")) for field in length_prefixed]
        )

    def build(self, rows: DataFrame) -> DataFrame:
        """Return each row's `key`, `group`, `position` in the group, `leaf`, group `subroot`, `root` and `proof`.

        Leaves are sorted by key and subroots by group, nulls first. Ties are broken by digest, and each duplicate
        row gets its own leaf. A single-row group has that leaf as its subroot, and a single subroot is the root.
        Texts are hashed once, in full, and are not shuffled; empty and null texts hash differently.
        Other columns are ignored. Empty input has no root and gives an empty result.
        """
        # Salt with the input partition id so that even identical rows spread across range partitions.
        hashed = rows.select(self.group, self.key, self.leaf(), F.spark_partition_id())
        leaves = _with_position(
            spooled(hashed.toDF("tree", "key", "digest", "origin")),
            ["key", "digest", "origin"],
        )
        entry = F.struct(
            "key",
            F.col("tree").alias("group"),
            "position",
            F.col("digest").alias("leaf"),
        )
        *lower_tiers, subroots = _tiers(leaves.withColumn("entry", entry), self.fanout)

        groups = _with_position(
            subroots.select(F.lit(True).alias("tree"), "entry", "digest"), ["entry"]
        )
        *upper_tiers, top_tier = _tiers(groups, self.fanout)
        top_tier = top_tier.withColumns(
            {"root": F.col("digest"), "proof": F.array().cast(PROOF_TYPE)}
        )
        subroots = subroots.join(
            _propagate_proofs(top_tier, upper_tiers, "root").hint("merge"), "entry"
        )
        proofs = _propagate_proofs(
            subroots.withColumn("subroot", F.col("digest")),
            lower_tiers,
            "subroot",
            "root",
        )
        return proofs.select("entry.*", "subroot", "root", "proof")

    def verify(self, rows: DataFrame, entries: DataFrame) -> DataFrame:
        """Return each row's entry from `build`, the root recomputed from its digest (`folded_root`) and a `verified` flag.

        `rows` may be any subset of the dataset. Each row is checked against the first entry with the same key and
        digest, falling back to the first with the same key; key matching is null-safe. A row with no entry keeps
        only its key and is not verified. Rows absent from `rows` are not checked; use `missing` to find them.
        """
        join_key = F.struct("key").alias("name")
        location = F.struct("group", "position")
        # Materialize both aggregates: adaptive query execution splits a skewed join on stored rows, but not on an aggregate.
        first_by_digest = spooled(
            entries.groupBy(join_key, F.col("leaf").alias("shown")).agg(
                F.min(location).alias("same")
            )
        )
        first_by_key = spooled(
            first_by_digest.groupBy("name").agg(F.min("same").alias("first"))
        )
        return (
            rows.select(F.col(self.key).alias("key"), self.leaf().alias("shown"))
            .select("*", join_key)
            .join(first_by_digest.hint("merge"), ["name", "shown"], "left")
            .join(first_by_key.hint("merge"), "name", "left")
            .select("key", "shown", F.coalesce("same", "first").alias("place"))
            .join(
                entries.withColumn("place", location).drop("key").hint("merge"),
                "place",
                "left",
            )
            .withColumn("folded_root", compute_root_from_proof("shown", "proof"))
            .withColumn(
                "verified",
                F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)),
            )
            .drop("place", "shown")
        )

    def missing(self, rows: DataFrame, entries: DataFrame) -> DataFrame:
        """Return the `key` and `leaf` of every entry that was deleted or modified in `rows`, counting duplicates."""
        return entries.select("key", "leaf").exceptAll(
            rows.select(self.key, self.leaf())
        )
