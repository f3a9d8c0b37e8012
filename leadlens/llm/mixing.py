"""Mix sources to target weights using full epochs followed by weighted sampling without replacement.

Each source's target is first filled with as many full epochs as fit. The remainder is an Efraimidis-Spirakis
sample: every document gets an exponential random key divided by its quality, and documents are selected in
ascending key order until their cumulative size reaches the remainder. This reduces to one cutoff key per source,
so only keys and sizes are sorted, and the documents themselves are just joined to the plan by source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.llm.frames import nest_columns, text_or_empty, unnest_columns
from leadlens.operators.sequences import with_sequence_columns
from leadlens.session import spooled


def word_count() -> Column:
    """Count the words in `text`, split on ASCII whitespace. A proxy for size when no tokenizer is available."""
    return F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def prose_ratio() -> Column:
    """Return the fraction of `text` that is letters or whitespace (0 if empty). A proxy for a quality classifier."""
    non_prose_length = F.length(F.regexp_replace("text", r"[\p{L}\p{M}\s]+", ""))
    return F.coalesce(1 - F.try_divide(non_prose_length, F.length("text")), F.lit(0.0))


def _sampling_columns(seed: int) -> dict[str, Column]:
    """Return a document's source (wrapped in a struct for null-safe joins), size and sampling key."""
    size = F.greatest(F.col("size").cast("bigint"), F.lit(0))
    quality = F.nanvl(F.col("quality").cast("double"), F.lit(0.0))
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", size), 12) + 0.5
    ) / 2.0**52
    # Sorts after the key of any valid quality, while keeping a random order.
    fallback_key = (1 + uniform) * 1e300
    key = F.when(quality > 1e-290, -F.log(uniform) / quality).otherwise(fallback_key)
    return {"pool": F.struct("source"), "size": size, "key": key}


def _with_targets(
    sources: DataFrame, budget_ratio: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's cap until no cap is exceeded."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    budget = budget_ratio * (sources.agg(F.sum("source_size")).first()[0] or 0)
    per_weight = 0.0
    while True:
        is_capped = cap <= weight * per_weight
        capped_size, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_per_weight = (
            (budget - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else per_weight
        )
        if next_per_weight <= per_weight:
            return sources.withColumn("target", F.least(cap, weight * per_weight))
        per_weight = next_per_weight


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_ratio: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Return one row per `source` with its `source_size`, `weight`, `target`, full `epochs` and sample cutoff `last_key`.

    Takes the same arguments as `mix_sources`. `last_key` is null if the sample is empty. Cumulative sizes are computed
    over range partitions, so a source of any size is distributed across the cluster and is never collected.
    """
    if not (0 <= budget_ratio < math.inf and 0 <= max_epochs < math.inf):
        raise ValueError("share and max_epochs must be finite and not negative")
    sizes_by_key = spooled(
        docs.select(
            [value.alias(name) for name, value in _sampling_columns(seed).items()]
        )
        .groupBy("pool", "key")
        .agg(F.sum("size").alias("size"))
    )
    weight = F.col("weight").cast("double")
    valid_weights = weights.where((weight > 0) & (weight < math.inf)).groupBy(
        F.struct("source").alias("pool")
    )
    source_sizes = sizes_by_key.groupBy("pool").agg(F.sum("size").alias("source_size"))
    sources = spooled(
        source_sizes.join(
            valid_weights.agg(F.max(weight).alias("weight")), "pool", "left"
        ).fillna(0, "weight")
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    sources = _with_targets(sources, budget_ratio, max_epochs).withColumn(
        "epochs", epochs
    )

    remainder = F.col("target") - F.col("epochs") * F.col("source_size")
    cutoffs = (
        with_sequence_columns(sizes_by_key, ["pool"], ["key"], earlier=["size"])
        .join(sources, "pool")
        .where(F.col("earlier_size") + F.col("size") / 2 < remainder)
        .groupBy("pool")
        .agg(F.max("key").alias("last_key"))
    )
    return spooled(
        sources.join(cutoffs, "pool", "left").select("pool.source", "*").drop("pool")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_ratio: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Add each document's number of `copies` in the mix, their total size (`taken`), `source_size` and `target`.

    `docs` needs `doc_id`, `source`, `size` (in tokens) and `quality`; `weights` needs `source` and `weight`.
    The budget is `budget_ratio` times the total document size, and each source is capped at `max_epochs` times its
    own size. Any budget left after capping is unused. Documents are never split, so a source misses its target
    by at most half the size of one draw. The result is deterministic for the same rows and `seed`.

    Null is treated as a regular source. A source without a positive, finite weight gets no budget, and one with
    several weights uses the largest. A null or negative size counts as 0. Documents without a positive quality are
    sampled last. Rows with the same source, id (null-safe), size and quality, such as duplicates, form one draw
    and get the same number of copies. Other columns are kept unless an added column has the same name. Empty
    input gives an empty result.
    """
    plan = plan_mix(docs, weights, budget_ratio, max_epochs, seed).withColumn(
        "pool", F.struct("source")
    )
    copies = F.col("epochs") + F.when(F.col("key") <= F.col("last_key"), 1).otherwise(0)
    new_cols = {"taken": copies * F.col("size"), "copies": copies}
    return unnest_columns(
        nest_columns(docs, **_sampling_columns(seed))
        .join(plan, "pool")
        .withColumns(new_cols),
        "source_size",
        "target",
        *new_cols,
    )


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """Explode the output of `mix_sources` into one row per copy, with a zero-based `epoch`."""
    exploded = nest_columns(
        mixed.where(F.col("copies") > 0),
        epoch=F.explode(F.sequence(F.lit(0), F.col("copies") - 1)),
    )
    return unnest_columns(exploded, "epoch")
