"""Connected components of a graph represented as a DataFrame of edges."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.workers import prepare_workers
from leadlens.operators.frames import explode_rows
from leadlens.session import spooled

EDGES_PER_TASK = 500_000
MAX_BUFFERED_BATCHES = 100


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each buffered chunk of edges with one edge from each node to the smallest node in its local component."""
    for chunk in batched(batches, MAX_BUFFERED_BATCHES):
        edges = pa.Table.from_batches(chunk)
        nodes, endpoints = np.unique(
            np.concatenate([col.to_numpy() for col in edges.columns]),
            return_inverse=True,
        )
        roots = np.arange(len(nodes))
        while (
            (edge_roots := roots[endpoints].reshape(2, -1))[0] != edge_roots[1]
        ).any():
            np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
            while (roots != (grandparents := roots[roots])).any():
                roots = grandparents
        has_parent = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
        )


def connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each `node` with the smallest node reachable from it as `component`, given two bigint edge columns.

    The smallest node of each component is omitted. Each iteration contracts about `links_per_task` edges
    per task, hooks a node's smaller neighbours onto the smallest of them, and applies pointer jumping, so
    chains shrink geometrically. Intermediate results are written to shared storage, which truncates the
    lineage and lets adaptive query execution split the skewed join on the centre of a large star.
    """
    prepare_workers(edges_df.sparkSession)
    endpoint_cols = edges_df.columns
    edges = edges_df.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    )
    while True:
        edges = spooled(edges)
        coalesced = edges.coalesce(edges.count() // links_per_task + 1)
        edges = spooled(
            coalesced.mapInArrow(_contract_to_stars, "node bigint, parent bigint")
        )
        endpoint_rows = explode_rows(
            {"node": edges.node, "parent": edges.parent},
            {"node": edges.parent, "parent": None},
        )
        not_converged = (F.min("parent") != F.max("parent")) | F.bool_or(
            F.isnull("parent")
        )
        parents = spooled(
            edges.select(endpoint_rows)
            .groupBy("node")
            .agg(F.min("parent").alias("component"), not_converged.alias("unsettled"))
            .where(F.col("component").isNotNull())
        )
        if not parents.where("unsettled").count():
            return parents.select("node", "component")
        hooked = edges.join(parents, "node").select(
            F.when(F.col("parent") == F.col("component"), F.col("node"))
            .otherwise(F.col("parent"))
            .alias("node"),
            F.col("component").alias("parent"),
        )
        grandparents = parents.select(
            F.col("node").alias("parent"), F.col("component").alias("grandparent")
        )
        edges = hooked.join(grandparents, "parent", "left").select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )
