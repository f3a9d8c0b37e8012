"""Near-duplicate document detection with b-bit MinHash and locality-sensitive hashing (LSH).

Identical texts are collapsed into one node. Nodes that share an LSH band are candidates. Their packed signatures
filter out most candidates, and the rest are verified on the full shingle sets. Groups are connected components.

A bucket is never expanded into all its pairs. Its members are first compared with a single pivot, which connects
a group of duplicates with one edge each, and this repeats while it is cost-effective. Only members that are still
in different components are then compared pairwise. That comparison runs in tiles of bounded size, first on
signatures and then on texts, and each tile emits only the edges that merge components.
Templated pages produce large buckets without being duplicates; an exact upper bound on their overlap prunes
those comparisons. Bucket sizes are not capped, so the result matches comparing every pair that shares a band.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.llm.arrays import CsrMatrix, lengths_to_offsets
from leadlens.llm.components import connected_components
from leadlens.llm.frames import nest_columns, text_or_empty, unnest_columns
from leadlens.llm.shingles import SKETCH_TYPE, MinHash, shingle_sets
from leadlens.llm.workers import apply_text_udf, iter_slices
from leadlens.operators.frames import explode_rows, top_k_per_group, salted_join
from leadlens.session import create_local_df, spooled

# A tile is two blocks of about this many rows each. A text counts as one extra row per `MAX_INLINE_SHINGLES` shingles.
BLOCK_ROWS = 512
MAX_INLINE_SHINGLES = 2048


def _text_digest() -> Column:
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))


def _row_key(digest: Column) -> Column:
    """Build a non-null key that matches only for rows with the same id and text."""
    return F.concat(
        digest, F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")
    )


def _candidate_pair_mask(method: MinHash, tile: pa.Table) -> np.ndarray:
    """Return a mask of the pairs across a tile's two blocks that pass the signature filter and are not yet merged."""
    components, blocks, paired_blocks = (
        tile[name].to_numpy() for name in ("component", "block", "met")
    )
    unmerged_pairs = (paired_blocks[:, None] == blocks) & (
        components[:, None] != components
    )
    return unmerged_pairs & method.promising(tile["signature"].combine_chunks())


def _filter_candidate_rows(method: MinHash, tile: pa.Table) -> pa.Table:
    return tile.filter(_candidate_pair_mask(method, tile).any(axis=1))


def _verify_candidate_pairs(method: MinHash, tile: pa.Table) -> pa.Table:
    """Verify a tile's candidate pairs on their full shingle sets, skipping pairs connected by earlier edges."""
    texts = tile["text"].combine_chunks()
    nodes = tile["node"].to_numpy()
    hash_sets = [
        hashes
        for chunk in iter_slices(texts)
        for hashes in shingle_sets(texts[chunk], method.shingle_words)
    ]
    sizes = np.array([len(hashes) for hashes in hash_sets])
    shingles, shingle_ids = np.unique(np.concatenate(hash_sets), return_inverse=True)
    shingle_matrix = CsrMatrix(
        lengths_to_offsets(sizes), shingle_ids, np.ones(len(shingle_ids), bool)
    )
    components = tile["component"].to_numpy().copy()
    last_seen_row = np.full(len(shingles), -1)
    edges = []
    for row, is_candidate in enumerate(np.triu(_candidate_pair_mask(method, tile))):
        if not len(
            candidates := np.flatnonzero(is_candidate & (components != components[row]))
        ):
            continue
        last_seen_row[
            shingle_ids[shingle_matrix.bounds[row] : shingle_matrix.bounds[row + 1]]
        ] = row
        candidate_sets = shingle_matrix.take(candidates)
        matches = candidates[
            method.similar(
                candidate_sets.row_sums(last_seen_row[candidate_sets.columns] == row),
                sizes[row] + sizes[candidates],
            )
        ]
        matched_components, first_indices = np.unique(
            components[matches], return_index=True
        )
        components[np.isin(components, matched_components)] = components[row]
        edges += [(row, other_row) for other_row in matches[first_indices]]
    endpoints = nodes[np.array(edges, int).reshape(-1, 2)]
    return pa.table({"node": endpoints[:, 0], "other": endpoints[:, 1]})


def _apply_per_tile(
    rows: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group rows by the unordered block pair (`block`, `met`) and apply `func` to each group."""
    tiles = rows.withColumns(
        {"low": F.least("block", "met"), "high": F.greatest("block", "met")}
    )
    return tiles.groupBy("low", "high").applyInArrow(
        lambda tile: func(tile.drop(["low", "high"])), schema
    )


class _DuplicateClusterer:
    """Find connected components among candidate nodes, given their shared `buckets`, `signature`, `weight` and `text`."""

    def __init__(self, candidates: DataFrame, method: MinHash) -> None:
        self.suspects = candidates
        self.method = method
        self.components = create_local_df(
            candidates.sparkSession, [], "node bigint, component bigint"
        )

    def run(self) -> DataFrame:
        initial_members = prev_pending_pairs = None
        for seed in count():
            buckets = self._open_buckets(seed)
            totals = F.sum("members"), F.sum(
                F.col("outsiders") * F.col("members").cast("double")
            )
            num_members, pending_pairs = buckets.agg(*totals).first()
            if not num_members:
                return self.components
            # Run another pivot round only if tiling would shuffle more rows and the last round resolved most pairs.
            if seed and (
                pending_pairs / BLOCK_ROWS <= initial_members
                or pending_pairs > prev_pending_pairs / 2
            ):
                return self._merged(self._remaining_links(buckets))
            initial_members = initial_members or num_members
            prev_pending_pairs = pending_pairs
            self.components = self._merged(self._pivot_links(buckets))

    def _merged(self, edges: DataFrame) -> DataFrame:
        return connected_components(edges.union(self.components))

    def _labelled(self) -> DataFrame:
        with_components = self.suspects.join(self.components, "node", "left")
        return with_components.withColumn("component", F.coalesce("component", "node"))

    def _members(self) -> DataFrame:
        return self._labelled().withColumn("bucket", F.explode("buckets"))

    def _open_buckets(self, seed: int) -> DataFrame:
        """Return the buckets that span multiple components.

        `pivot` is sampled from the bucket's largest component, and `outsiders` counts the members outside it.
        """
        pivot_key = F.struct(
            F.xxhash64("node", F.lit(seed)).alias("draw"),
            "node",
            "component",
            "signature",
        )
        component_stats = (
            self._members()
            .groupBy("bucket", "component")
            .agg(F.count("*").alias("n"), F.min(pivot_key).alias("pivot"))
        )
        buckets = component_stats.groupBy("bucket").agg(
            F.sum("n").alias("members"),
            (F.sum("n") - F.max("n")).alias("outsiders"),
            F.min(F.struct(-F.col("n"), "pivot"))["pivot"].alias("pivot"),
        )
        return spooled(buckets.where(F.col("outsiders") > 0))

    def _pivot_links(self, buckets: DataFrame) -> DataFrame:
        """Return an edge from each outsider to its best-scoring pivot, if verified on the full shingle sets."""
        pivot_texts = self.suspects.select(
            F.col("node").alias("other"), F.col("text").alias("other_text")
        )
        return (
            self._members()
            .join(buckets, "bucket")
            .where(F.col("component") != F.col("pivot.component"))
            .withColumn(
                "estimate",
                self.method.estimate(F.col("signature"), F.col("pivot.signature")),
            )
            .where(F.col("estimate") >= self.method.lowest_estimate)
            .groupBy("node")
            .agg(F.max_by("pivot.node", "estimate").alias("other"))
            .join(self.suspects.select("node", "text"), "node")
            .join(pivot_texts, "other")
            .withColumn(
                "linked",
                apply_text_udf(self.method.confirmed, "boolean", "text", "other_text"),
            )
            .where("linked")
            .select("node", "other")
        )

    def _distinctive(self, buckets: DataFrame) -> DataFrame:
        """Return the members of `buckets` with enough unique shingles to satisfy `MinHash.is_distinctive`."""
        nodes = (
            self._members()
            .join(buckets, "bucket", "left_semi")
            .select("node")
            .distinct()
        )
        texts = self.suspects.join(nodes, "node")
        node_sets = texts.select(
            "node",
            apply_text_udf(self.method.sets, "array<bigint>", "text").alias("set"),
        )
        node_shingles = node_sets.select(
            "node",
            F.size("set").cast("bigint").alias("size"),
            F.explode("set").alias("shingle"),
        )
        shingle_counts = node_shingles.groupBy("shingle").agg(
            F.count("*").alias("n"), *[F.min(c).alias(c) for c in ("node", "size")]
        )
        unique_counts = (
            shingle_counts.where(F.col("n") == 1).groupBy("node", "size").count()
        )
        return spooled(
            unique_counts.where(
                self.method.is_distinctive(F.col("count"), F.col("size"))
            ).select("node")
        )

    def _sides(self, buckets: DataFrame) -> DataFrame:
        """Flag the members of unresolved buckets with `is_outsider`. Non-outsiders need no comparison with each other.

        The non-outsiders are the pivot's component or, in a bucket that spans many tiles, the distinctive members
        if there are more of those.
        """
        is_outsider = (F.col("component") != F.col("pivot.component")).alias(
            "is_outsider"
        )
        members = (
            self._members()
            .join(buckets, "bucket")
            .select("bucket", "members", "node", "weight", is_outsider)
        )
        if (large_buckets := buckets.where(F.col("outsiders") > BLOCK_ROWS)).isEmpty():
            return members.withColumn("is_distinctive", F.lit(False))
        distinctive_nodes = self._distinctive(large_buckets).withColumn(
            "is_distinctive", F.lit(True)
        )
        members = spooled(members.join(distinctive_nodes, "node", "left").fillna(False))
        non_distinctive_counts = members.groupBy("bucket").agg(
            F.count_if(~F.col("is_distinctive")).alias("plain")
        )
        template_buckets = (
            non_distinctive_counts.join(large_buckets, "bucket")
            .where("plain < outsiders")
            .select("bucket", "plain")
        )
        is_outsider = F.when(F.isnull("plain"), F.col("is_outsider")).otherwise(
            ~F.col("is_distinctive")
        )
        remaining_members = members.join(template_buckets, "bucket", "left").where(
            ~F.col("plain").eqNullSafe(0)
        )
        return remaining_members.withColumn("is_outsider", is_outsider).drop("plain")

    def _remaining_links(self, buckets: DataFrame) -> DataFrame:
        """Find the remaining edges. Texts are shuffled only to tiles where their signatures leave pairs to verify."""
        largest_bucket = F.max(F.struct("members", "bucket")).over(
            Window.partitionBy("node")
        )
        members = (
            self._sides(buckets).withColumn("largest", largest_bucket).drop("members")
        )
        tile_rows = _meetings(spooled(members)).join(
            self._labelled().select("node", "component", "signature"), "node"
        )
        candidates = _apply_per_tile(
            tile_rows,
            partial(_filter_candidate_rows, self.method),
            tile_rows.schema.simpleString(),
        )
        with_texts = candidates.join(self.suspects.select("node", "text"), "node")
        return _apply_per_tile(
            with_texts,
            partial(_verify_candidate_pairs, self.method),
            "node bigint, other bigint",
        )


def _blocks(members: DataFrame) -> DataFrame:
    """Assign each node a `block`. Nodes within two hops of the same large bucket share blocks, to keep blocks full.

    Distinctive nodes get separate blocks, because one outsider among them would force the rest to be compared too.
    """
    anchor_buckets = spooled(
        members.groupBy("bucket").agg(F.max("largest").alias("home"))
    )
    group_key = F.xxhash64(F.max("home")["bucket"], F.max("is_distinctive")).alias(
        "home"
    )
    node_groups = spooled(
        members.join(anchor_buckets, "bucket").groupBy("node", "weight").agg(group_key)
    )
    block_counts = node_groups.groupBy("home").agg(
        F.ceil(F.sum("weight") / BLOCK_ROWS).alias("blocks")
    )
    block = F.xxhash64("home", F.pmod(F.xxhash64("node"), F.col("blocks")))
    return spooled(
        salted_join(node_groups, block_counts, ["home"], "node").select(
            "node", block.alias("block")
        )
    )


def _meetings(members: DataFrame) -> DataFrame:
    """Return one row per node, its `block` and each block to compare it with (`met`), deduplicated across bands.

    An outsider is paired with every block in its bucket, and other members only with blocks that contain outsiders.
    """
    with_blocks = members.join(_blocks(members), "node")
    pairings = explode_rows(
        {"is_outsider": True, "met": F.col("every")},
        {"is_outsider": False, "met": F.col("outer")},
    )
    outsider_blocks = F.collect_set(F.when(F.col("is_outsider"), F.col("block"))).alias(
        "outer"
    )
    target_blocks = spooled(
        with_blocks.groupBy("bucket")
        .agg(F.collect_set("block").alias("every"), outsider_blocks)
        .select("bucket", pairings)
    )
    return (
        with_blocks.join(target_blocks, ["bucket", "is_outsider"])
        .groupBy("node", "block")
        .agg(F.array_distinct(F.flatten(F.collect_list("met"))).alias("met"))
        .withColumn("met", F.explode("met"))
    )


def _find_lsh_candidates(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the nodes that share an LSH band with another node. Only their texts are retained for verification."""
    node_buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    shared_buckets = spooled(
        node_buckets.groupBy("bucket")
        .count()
        .where(F.col("count") > 1)
        .select("bucket")
    )
    candidates = (
        node_buckets.join(shared_buckets, "bucket", "left_semi")
        .groupBy("node")
        .agg(F.collect_list("bucket").alias("buckets"))
        .join(nodes.select("node", "signature", "weight", "row_key"), "node")
    )
    texts = docs.select(_row_key(_text_digest()).alias("row_key"), "text")
    return spooled(
        top_k_per_group(texts.join(candidates, "row_key"), ["node"], ["node"]).drop(
            "row_key", "place"
        )
    )


def _cluster_documents(
    docs: DataFrame, method: MinHash
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's `text_key`, each text key's `component`, and each component's first row as its `leader`."""
    sketches = docs.select(
        "doc_id",
        _text_digest().alias("digest"),
        apply_text_udf(method.sketches, SKETCH_TYPE, "text").alias("sketch"),
    )
    # Texts without words are not duplicates of each other, so their key includes the document id.
    text_key = F.when(F.col("sketch.n_shingles") > 0, F.col("digest")).otherwise(
        _row_key(F.col("digest"))
    )
    rows = spooled(
        sketches.select("doc_id", "digest", text_key.alias("text_key"), "sketch.*")
    )
    nodes = spooled(
        top_k_per_group(rows, ["text_key"], [F.asc_nulls_last("doc_id")]).select(
            F.monotonically_increasing_id().alias("node"),
            _row_key(F.col("digest")).alias("row_key"),
            (F.col("n_shingles") / MAX_INLINE_SHINGLES + 1).alias("weight"),
            *["text_key", "doc_id", "bands", "signature"],
        )
    )
    components = _DuplicateClusterer(_find_lsh_candidates(docs, nodes), method).run()
    labelled_nodes = nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    first_row = F.min(
        F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
    )
    representatives = spooled(
        labelled_nodes.groupBy("component").agg(first_row.alias("leader"))
    )
    return rows, labelled_nodes.select("text_key", "component"), representatives


def find_near_duplicate_groups(
    docs: DataFrame, method: MinHash = MinHash()
) -> DataFrame:
    """Assign every row to a near-duplicate group.

    Returns `doc_id`, `n_shingles`, `component_id` (the group's smallest id) and `kept` (whether the row has that id).

    Texts are never truncated; A-Z is lowercased and words are split on ASCII whitespace. A null text, or one
    without words, has no shingles and forms its own group. Duplicate rows are preserved, and rows that share
    only an id are grouped by their own texts. Null ids sort last, so `component_id` is null only if every id
    in the group is null. Other columns are ignored, and empty input returns an empty result.
    """
    rows, components, representatives = _cluster_documents(docs, method)
    groups = components.join(representatives, "component").select(
        "text_key", F.col("leader.doc_id").alias("component_id")
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return rows.join(groups, "text_key").select(
        "doc_id", "n_shingles", "component_id", is_kept.alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Keep exactly one row, with the smallest id and all its columns, per `find_near_duplicate_groups` group."""
    _, _, representatives = _cluster_documents(docs, method)
    deduplicated = top_k_per_group(
        nest_columns(docs, row_key=_row_key(_text_digest())), ["row_key"], ["row_key"]
    )
    return unnest_columns(
        deduplicated.join(
            representatives.select("leader.row_key"), "row_key", "left_semi"
        )
    )
