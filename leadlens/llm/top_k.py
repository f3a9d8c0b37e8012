"""Exact top-k maximum inner product search, using norm-sorted candidates and Cauchy-Schwarz pruning.

Candidates are sorted by descending norm and split into blocks, which are searched in rounds of increasing size.
Each round raises a query's score threshold. A query scans only the blocks, and the vectors within them, whose
norm is large enough to reach that threshold, and then terminates early. Vectors are rotated onto the candidates'
singular vectors, so that the leading coordinates account for most of an inner product. That partial sum plus the
product of the residual norms is an upper bound on the score, and only the pairs it cannot prune are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions import ColumnOrName
from leadlens.llm.frames import with_row_number
from leadlens.llm.workers import prepare_workers
from leadlens.operators.frames import top_k_per_group
from leadlens.session import create_local_df, spooled

# If the product of two vectors' norms reaches this value, their score may overflow int64.
INT64_OVERFLOW_BOUND = 2.0**63
# Bounds are computed in floating point, so they are widened by this fraction of the product of the two norms.
BOUND_TOLERANCE = 1e-9
HEAD_ENERGY_FRACTION = 0.9
ROWS_PER_STEP = 256
SCORING_BATCH_SIZE = 8192
# Each round's end block index is this multiple of its start block index.
ROUND_GROWTH_FACTOR = 4

_HITS_SCHEMA = "query bigint, query_id bigint, vec_id bigint, score bigint"


def quantise(vector: ColumnOrName, scale: int) -> Column:
    """Quantise each component to `floor(scale * x)`. Null and non-finite components become null."""
    return F.transform(
        vector,
        lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * scale)),
    )


def _valid_vectors_with_norm(vectors: DataFrame) -> DataFrame:
    """Add the L2 norm as `length` and drop rows with a null id or norm. Any null component makes the norm null."""
    norm = F.sqrt(
        F.aggregate(
            F.col("vector").cast("array<double>"),
            F.lit(0.0),
            lambda acc, x: acc + x * x,
        )
    )
    columns = [
        F.col("vec_id").cast("bigint"),
        F.col("vector").cast("array<bigint>"),
        norm.alias("length"),
    ]
    return vectors.select(*columns).where(
        F.col("vec_id").isNotNull() & F.col("length").isNotNull()
    )


def _to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Stack vectors as matrix rows, truncated or zero-padded to `dim` columns."""
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=dim)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dim]


def _compute_singular_vectors(candidates: DataFrame) -> tuple[np.ndarray, int]:
    """Return the candidates' right singular vectors and the number needed to capture `HEAD_ENERGY_FRACTION`.

    The vectors are columns, in descending order of singular value. They are computed from the Gram matrix
    of all candidates, whose size depends only on the dimension.
    """
    dim = candidates.agg(F.max(F.size("vector"))).first()[0] or 1

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim, dim))
        for batch in batches:
            matrix = _to_matrix(batch["vector"], dim).astype(float)
            gram += matrix.T @ matrix
        cells = np.flatnonzero(np.tril(gram))
        yield pa.record_batch({"cell": cells, "value": gram.ravel()[cells]})

    partial_grams = candidates.select("vector").mapInArrow(
        compute_partial_gram, "cell bigint, value double"
    )
    cell_sums = (
        partial_grams.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    gram = np.zeros(dim * dim)
    gram[cell_sums["cell"].to_numpy()] = cell_sums["value"].to_numpy()
    eigenvalues, eigenvectors = np.linalg.eigh(gram.reshape(dim, dim), "L")
    return (
        eigenvectors[:, ::-1],
        int(
            (
                np.cumsum(eigenvalues[::-1]) < HEAD_ENERGY_FRACTION * eigenvalues.sum()
            ).sum()
        )
        + 1,
    )


@dataclass(frozen=True)
class _BlockSearch:
    """Searches one block of candidates for one group of queries, each with a score threshold in `to_beat`."""

    directions: np.ndarray
    head: int
    k: int

    def _rotated(self, table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the original vectors, and their leading rotated coordinates with the residual norm appended."""
        vectors = _to_matrix(table["vector"].combine_chunks(), len(self.directions))
        rotated = vectors @ self.directions
        return vectors, np.column_stack(
            [rotated[:, : self.head], np.linalg.norm(rotated[:, self.head :], axis=1)]
        )

    def __call__(
        self, queries: pa.Table, block: pa.Table, scored: Accumulator
    ) -> pa.Table:
        block = block.sort_by("number")
        (query_vectors, reduced_queries), (candidate_vectors, reduced_candidates) = (
            self._rotated(queries),
            self._rotated(block),
        )
        query_ids = queries["vec_id"].to_numpy()
        candidate_ids = block["vec_id"].to_numpy()
        query_norms = queries["length"].to_numpy()
        candidate_norms = block["length"].to_numpy()
        thresholds = queries["to_beat"].to_numpy().copy()
        top_hits = np.empty((3, 0), np.int64)
        for start in range(0, len(candidate_ids), ROWS_PER_STEP):
            norm_bounds = query_norms * candidate_norms[start]
            relaxed_thresholds = thresholds - BOUND_TOLERANCE * norm_bounds
            active_queries = np.flatnonzero(norm_bounds >= relaxed_thresholds)
            if not len(active_queries):
                break
            upper_bounds = (
                reduced_queries[active_queries]
                @ reduced_candidates[start : start + ROWS_PER_STEP].T
            )
            ids_differ = (
                query_ids[active_queries, None]
                != candidate_ids[start : start + ROWS_PER_STEP]
            )
            rows, columns = np.nonzero(
                (upper_bounds >= relaxed_thresholds[active_queries, None]) & ids_differ
            )
            scored.add(len(rows))
            hit_batches = [top_hits]
            for batch_start in range(0, len(rows), SCORING_BATCH_SIZE):
                batch = slice(batch_start, batch_start + SCORING_BATCH_SIZE)
                query_idx = active_queries[rows[batch]]
                candidate_idx = start + columns[batch]
                overflow_idx = np.flatnonzero(
                    query_norms[query_idx]
                    * candidate_norms[candidate_idx]
                    * (1 + BOUND_TOLERANCE)
                    >= INT64_OVERFLOW_BOUND
                )
                if len(overflow_idx):
                    pair = f"{query_ids[query_idx[overflow_idx[0]]]} and {candidate_ids[candidate_idx[overflow_idx[0]]]}"
                    raise OverflowError(
                        f"the product of vectors {pair} may not fit into 64 bits"
                    )
                hit_batches.append(
                    [
                        query_idx,
                        candidate_ids[candidate_idx],
                        np.einsum(
                            "ij,ij->i",
                            query_vectors[query_idx],
                            candidate_vectors[candidate_idx],
                        ),
                    ]
                )
            top_hits = self._leaders(np.hstack(hit_batches), thresholds)
        query_idx, vec_id, score = top_hits
        query_numbers = queries["number"].to_numpy()
        return pa.table(
            {
                "query": query_numbers[query_idx],
                "query_id": query_ids[query_idx],
                "vec_id": vec_id,
                "score": score,
            }
        )

    def _leaders(self, hits: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return each query's top `k` (query, id, score) columns, raising `thresholds` in place to the k-th score."""
        query_idx, _, score = hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
        rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) + 1
        np.maximum.at(thresholds, query_idx[rank == self.k], score[rank == self.k])
        return hits[:, rank <= self.k]


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    group_rows: int = 2048,
    block_rows: int = 8192,
    scored: Accumulator | None = None,
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. Scores are exact, and ties
    are broken by the smaller id. A query is never matched to a candidate with the same id. Otherwise, duplicate
    rows on either side count once per occurrence. Shorter vectors are zero-padded. Rows with a null id, vector
    or component are skipped. Empty input yields an empty result. There is no limit on a single vector's norm,
    but the search fails if it has to score a pair whose norm product reaches `INT64_OVERFLOW_BOUND`.

    Neither side is broadcast: a task holds `group_rows` queries and `block_rows` candidates at a time.
    To measure pruning effectiveness, pass an accumulator as `scored`; it counts the pairs that are not pruned.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    prepare_workers(spark)
    indexed_candidates, n_candidates = with_row_number(
        _valid_vectors_with_norm(candidates), [F.desc("length"), "vec_id"]
    )
    indexed_candidates = indexed_candidates.withColumn(
        "block", F.expr(f"number div {block_rows:d}")
    )
    indexed_queries, _ = with_row_number(_valid_vectors_with_norm(queries), ["vec_id"])
    indexed_queries = indexed_queries.withColumn(
        "group", F.expr(f"number div {group_rows:d}")
    )
    search_broadcast = spark.sparkContext.broadcast(
        _BlockSearch(*_compute_singular_vectors(indexed_candidates), k)
    )
    scored = scored or spark.sparkContext.accumulator(0)

    def search_tile(group: pa.Table, block: pa.Table) -> pa.Table:
        return search_broadcast.value(group, block, scored)

    def search_blocks(query_blocks: DataFrame) -> DataFrame:
        tiles = query_blocks.select(
            F.col("group").alias("for_group"), F.col("block").alias("visited")
        ).distinct()
        replicated_candidates = indexed_candidates.join(
            tiles, F.col("block") == F.col("visited")
        ).drop("visited")
        cogrouped = query_blocks.groupBy("group", "block").cogroup(
            replicated_candidates.groupBy("for_group", "block")
        )
        return cogrouped.applyInArrow(search_tile, _HITS_SCHEMA)

    block_max_norms = indexed_candidates.where(
        F.col("number") % block_rows == 0
    ).select("block", F.col("length").alias("longest"))
    can_reach_threshold = F.col("length") * F.col("longest") * (
        1 + BOUND_TOLERANCE
    ) >= F.col("to_beat")
    top_hits = create_local_df(spark, [], f"{_HITS_SCHEMA}, place int")
    start_block = 0
    n_blocks = -(-n_candidates // block_rows)
    while start_block < n_blocks:
        end_block = min(max(start_block * ROUND_GROWTH_FACTOR, 1), n_blocks)
        kth_scores = top_hits.where(F.col("place") == k).select(
            F.col("query").alias("number"), F.col("score").alias("kth")
        )
        queries_with_threshold = indexed_queries.join(
            kth_scores, "number", "left"
        ).withColumn("to_beat", F.coalesce("kth", F.lit(float("-inf"))))
        max_norm = block_max_norms.where(F.col("block") == start_block).first().longest
        if (
            active_queries := queries_with_threshold.withColumn(
                "longest", F.lit(max_norm)
            )
            .where(can_reach_threshold)
            .drop("longest")
        ).isEmpty():
            break
        round_blocks = F.explode(
            F.sequence(F.lit(start_block).cast("bigint"), F.lit(end_block - 1))
        )
        new_hits = search_blocks(
            active_queries.withColumn("block", round_blocks)
            .join(block_max_norms, "block")
            .where(can_reach_threshold)
        )
        top_hits = spooled(
            top_k_per_group(
                top_hits.drop("place").unionByName(new_hits),
                ["query"],
                [F.desc("score"), "vec_id"],
                k,
            )
        )
        start_block = end_block
    return top_hits.select("query_id", F.col("place").alias("rank"), "vec_id", "score")
