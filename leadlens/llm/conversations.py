"""Detect defects in chat transcripts and repair their structure at minimum edit cost.

Spark sorts the rows, detects the defects and applies the edits. Python only searches short signatures
(`turn_search`) and never receives the text. A short conversation is shuffled once and searched as a whole.
A long one is split into parts that are searched independently and merged in a tree, with the same result.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from leadlens.llm.frames import text_or_empty
from leadlens.llm.turn_search import (
    END,
    LAST,
    START,
    UNUSABLE,
    EditCosts,
    Search,
    cheapest_repair,
)
from leadlens.llm.workers import prepare_workers
from leadlens.operators.sequences import with_sequence_columns
from leadlens.session import spooled

DEFECT_COLUMNS = ("blank", "duplicate", "truncated")
METRIC_COLUMNS = ("gaps", *DEFECT_COLUMNS, "illegal", "cost")
# Allowed pairs of consecutive roles, by initial (system, user, assistant).
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

_TURN_SORT_COLUMNS = ("turn", "role", "text")
_PART_KEY = ["conversation", "part"]
_REPAIR_TYPE = (
    "struct<cost: bigint, audit: string, turns: array<struct<row: int, role: string>>>"
)
_TRANSITIONS_TYPE = "array<array<bigint>>"


def _apply_row_udf(func: Callable, return_type: str, *input_cols: str) -> Column:
    """Return a column that applies `func` to `input_cols` row by row in an Arrow UDF."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *[column.to_pylist() for column in columns])), arrow_type
        )

    # Mark the UDF nondeterministic so the optimizer does not copy it into filters and evaluate it twice.
    return F.arrow_udf(apply, return_type).asNondeterministic()(*input_cols)


def _parts(rows: DataFrame) -> DataFrame:
    """Aggregate numbered rows into parts, each with its defect counts and signature."""
    last_char = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    defect = (
        F.when(last_char == "", "blank")
        .when(F.col("is_repeat"), "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )
    role_initial = F.substring("role", 1, 1)
    role_code = F.when(role_initial.isin(*"sua"), role_initial).otherwise("o")
    symbol = (
        F.when(F.isnull("fault"), role_code)
        .when(F.col("fault") == "truncated", F.upper(role_code))
        .otherwise(UNUSABLE)
    )
    return (
        rows.withColumn("fault", defect)
        .groupBy(_PART_KEY)
        .agg(
            F.try_sum(
                F.greatest(F.try_subtract("turn", "previous_turn") - 1, F.lit(0))
            ).alias("gaps"),
            *[
                F.count_if(F.col("fault") == name).alias(name)
                for name in DEFECT_COLUMNS
            ],
            F.count_if(
                ~F.concat(F.substring("previous_role", 1, 1), role_initial).isin(
                    *VALID_ROLE_TRANSITIONS
                )
            ).alias("illegal"),
            F.sort_array(
                F.collect_list(
                    F.struct("position", symbol.alias("mark"), *_TURN_SORT_COLUMNS)
                )
            ).alias("rows"),
            F.max(F.when(F.col("is_last"), LAST)).alias("ending"),
        )
        .withColumn("signature", F.concat_ws("", "rows.mark", "ending"))
    )


def _group_as_single_part(rows: DataFrame) -> DataFrame:
    """Aggregate each conversation of bounded length into a single part, using one shuffle."""
    turn_window = Window.partitionBy("conversation").orderBy(*_TURN_SORT_COLUMNS)
    lag_cols = {
        f"previous_{name}": F.lag(name).over(turn_window) for name in ("turn", "role")
    }
    occurrence = F.row_number().over(
        Window.partitionBy("conversation", "role", "text").orderBy("position")
    )
    numbered = rows.withColumns(
        {"position": F.row_number().over(turn_window), **lag_cols}
    )
    flagged = numbered.withColumns(
        {
            "is_repeat": occurrence > 1,
            "part": F.lit(0).cast("bigint"),
            "is_last": F.lit(True),
        }
    )
    return _parts(flagged).withColumns({"entry": F.lit(START), "goal": F.lit(END)})


def _resolve_boundary_states(parts: DataFrame, max_parts: int, span: int) -> DataFrame:
    """Return each part's entry and exit states in the optimal repair, given its transitions (`crossings`).

    Groups of `span` consecutive parts are recursively merged into transitions of their own, until one group
    covers the conversation. Its optimal path then determines the boundary states at each level, top-down.
    """
    groups = parts.groupBy(
        "conversation", F.expr(f"part div {span:d}").alias("run")
    ).agg(
        F.sort_array(F.collect_list(F.struct("part", "crossings")))["crossings"].alias(
            "members"
        )
    )
    groups = groups.withColumnRenamed("run", "part")
    if max_parts <= span:
        groups = groups.withColumns({"entry": F.lit(START), "goal": F.lit(END)})
    else:
        groups = spooled(groups)
        transitions = _apply_row_udf(
            lambda members: Search.of_runs(members).crossings(),
            _TRANSITIONS_TYPE,
            "members",
        )
        groups = groups.join(
            _resolve_boundary_states(
                groups.withColumn("crossings", transitions), -(-max_parts // span), span
            ),
            _PART_KEY,
        )

    def find_member_states(
        members: list, entry: int, goal: int
    ) -> list[tuple[int, int]]:
        return [
            (state, move.target)
            for state, move in Search.of_runs(members).route(entry, goal)
        ]

    states = _apply_row_udf(
        find_member_states,
        "array<struct<entry: int, goal: int>>",
        "members",
        "entry",
        "goal",
    )
    members = groups.withColumn("states", states).select(
        *_PART_KEY, F.posexplode("states")
    )
    return members.select(
        "conversation", (F.col("part") * span + F.col("pos")).alias("part"), "col.*"
    )


def _split_into_parts(rows: DataFrame, span: int) -> DataFrame:
    """Split conversations of any `length` into parts of `span` rows. No step collects more rows than that per group."""
    # Salt with the input partition id so that even identical rows spread across range partitions.
    salted = rows.withColumn("origin", F.spark_partition_id())
    numbered = with_sequence_columns(
        salted,
        ["conversation"],
        [*_TURN_SORT_COLUMNS, "origin"],
        previous=["turn", "role"],
        discard=["origin"],
    )
    part = F.expr(f"(position - 1) div {span:d}")
    first_occurrences = (
        numbered.groupBy("conversation", "role", F.unhex(F.sha2("text", 256)))
        .agg(F.min("position").alias("position"))
        .groupBy("conversation", part.alias("part"))
        .agg(F.collect_list("position").alias("originals"))
    )
    is_duplicate = ~F.array_contains("originals", F.col("position")).eqNullSafe(True)
    joined = numbered.withColumn("part", part).join(
        first_occurrences, _PART_KEY, "left"
    )
    return _parts(
        joined.withColumns(
            {"is_repeat": is_duplicate, "is_last": F.col("position") == F.col("length")}
        )
    )


def _repair_parts(parts: DataFrame, costs: EditCosts, is_whole: bool) -> DataFrame:
    def build_turn(edit: Column) -> Column:
        row = F.get("rows", edit["row"])
        role = F.coalesce(edit["role"], row["role"])
        text = F.coalesce(row["text"], F.lit(""))
        return F.struct(
            row["turn"].alias("turn"), role.alias("role"), text.alias("text")
        )

    repair = _apply_row_udf(
        lambda *args: cheapest_repair(*args, costs),
        _REPAIR_TYPE,
        "signature",
        "entry",
        "goal",
    )
    return parts.withColumn("repair", repair).select(
        "conversation.conv_id",
        "part",
        F.lit(is_whole).alias("is_whole"),
        "gaps",
        *DEFECT_COLUMNS,
        "illegal",
        "repair.cost",
        "repair.audit",
        F.transform("repair.turns", build_turn).alias("turns"),
    )


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    max_whole: int = 512,
    span: int = 32,
) -> DataFrame:
    """Return each conversation's defect counts and minimum-cost repair, given `conv_id`, `turn`, `role` and `text`.

    A conversation of up to `max_whole` rows produces one row with `is_whole` set. A longer one produces one row
    per `span` input rows, numbered by `part`; sum the metrics and concatenate the audits and turns to combine them.

    - `gaps` counts skipped turn numbers, and `illegal` counts adjacent roles not in `VALID_ROLE_TRANSITIONS`.
    - A row counts under its first matching defect: `blank` (whitespace only), `duplicate` (same role and text as an
      earlier row) or `truncated` (does not end in `.`, `!` or `?`). Blank rows and duplicates are always deleted.
    - `audit` has one letter per edit, in order: Keep, Rerole, Delete, or Insert a turn with empty text.
      Ties on `cost` are broken by the lexicographically smallest audit.
    - `turns` is the repaired conversation, with each turn's original number, or null if it was inserted.

    Rows are ordered by turn (nulls first), then by role and text, so a repeated row is a duplicate. Roles are
    identified by their initial. A null role or text is treated as empty, and rows with a null id form one
    conversation. Texts are never truncated. Other columns are ignored, and empty input gives an empty result.
    """
    if span < 2:
        raise ValueError("a part must span at least two rows")
    prepare_workers(turns.sparkSession)
    rows = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    lengths = rows.groupBy("conversation").agg(F.count("*").alias("length"))
    long_conversations = spooled(lengths.where(F.col("length") > max_whole))
    if (max_length := long_conversations.agg(F.max("length")).first()[0]) is None:
        return _repair_parts(_group_as_single_part(rows), costs, True)

    parts = spooled(
        _split_into_parts(rows.join(long_conversations, "conversation"), span)
    )
    transitions = _apply_row_udf(
        lambda signature: Search.of_rows(signature, costs).crossings(),
        _TRANSITIONS_TYPE,
        "signature",
    )
    states = _resolve_boundary_states(
        parts.withColumn("crossings", transitions), -(-max_length // span), span
    )
    short_repairs = _repair_parts(
        _group_as_single_part(
            rows.join(long_conversations, "conversation", "left_anti")
        ),
        costs,
        True,
    )
    return short_repairs.unionByName(
        _repair_parts(parts.join(states, _PART_KEY), costs, False)
    )


def _merge_parts(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Merge sorted parts into one row per conversation. Transcripts are hashed incrementally, not buffered."""
    parts = (part for batch in batches for part in batch.to_pylist())
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        metrics, audit, digest, separator = (
            dict.fromkeys(METRIC_COLUMNS, 0),
            io.StringIO(),
            hashlib.sha256(),
            "",
        )
        for part in conv_parts:
            metrics = {name: metrics[name] + part[name] for name in METRIC_COLUMNS}
            audit.write(part["audit"])
            if part["transcript"]:
                digest.update(f"{separator}{part['transcript']}".encode())
                separator = "\n"
        row = {
            "conv_id": conv_id,
            **metrics,
            "audit": audit.getvalue(),
            "repaired_sha256": digest.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist([row], schema)


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """Reduce `repair_conversations` output to one row per conversation: `METRIC_COLUMNS`, `audit` and `repaired_sha256`.

    `repaired_sha256` hashes the repaired turns as `role:text`, one per line. Partial SHA-256 hashes cannot be
    merged, so the parts of a long conversation are streamed through one task, which buffers only their audit.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat_ws(":", turn["role"], turn["text"])
    )
    transcripts = repaired.withColumn("transcript", F.array_join(lines, "\n")).drop(
        "turns"
    )
    digest = F.sha2("transcript", 256).alias("repaired_sha256")
    single_part = transcripts.where("is_whole").select(
        "conv_id", *METRIC_COLUMNS, "audit", digest
    )
    sorted_parts = (
        transcripts.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part.union(
        sorted_parts.mapInArrow(
            partial(_merge_parts, schema=to_arrow_schema(single_part.schema)),
            single_part.schema,
        )
    )
