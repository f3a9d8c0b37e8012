"""Profile the structure of raw JSON payloads by path, without exposing any values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.sources.payloads import parse_json_text, with_parsed_document

MAX_DEPTH = 8
GUID_PATTERN = r'\A"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}"\z'
DATE_PATTERN = r'\A"\d{4}-\d\d-\d\d'
# Matches the end of a key, such as "a.b", whose path could collide with that of a nested key.
AMBIGUOUS_KEY_PATTERN = r'[.\[\\][^".\[\\]*+"{1,2}\s*:'
UNREADABLE = "unreadable"


def _expand_child_nodes(nodes_df: DataFrame) -> DataFrame:
    """Expand one level of nesting: replace objects with their members, and add a row for each array's first element.

    Each node has a `path` and one of: `members` for an object, `items` and an `elements` count for
    an array, or `json` for any other value. Leaf nodes pass through unchanged.
    """
    children_expr = (
        "coalesce(members, if(size(items) > 0, map('', NULL, '[0]', items[0]), NULL))"
    )
    return (
        nodes_df.selectExpr("*", f"explode_outer({children_expr}) AS (step, child)")
        .selectExpr(
            "origin",
            "ambiguous_id",
            "elements",
            "json",
            "child",
            "if(child IS NULL, path, concat(path, if(elements IS NULL, '.', ''), step)) AS path",
            "try_cast(child AS map<string, variant>) AS members",
            "try_cast(child AS array<variant>) AS items",
        )
        .selectExpr(
            "origin",
            "ambiguous_id",
            "path",
            "members",
            "items",
            "if(child IS NULL, elements, array_size(items)) AS elements",
            """CASE WHEN child IS NULL THEN json
                    WHEN items IS NULL AND coalesce(size(members) <= 0, true) THEN to_json(child) END AS json""",
        )
    )


def json_shape(payloads_df: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Count payloads by `origin`, JSON path and value type.

    Also returns the minimum and maximum length of strings and arrays. A path normally occurs once per
    payload, so node counts can be aggregated map-side. Only payloads with an ambiguous key include
    their `payload_id` in the shuffle key, so that duplicate paths are counted once.
    """
    nodes_df = with_parsed_document(
        payloads_df, "payload", "map<string, variant>"
    ).select(
        "origin",
        F.when(
            F.col("payload").rlike(AMBIGUOUS_KEY_PATTERN), F.col("payload_id")
        ).alias("ambiguous_id"),
        F.lit("$").alias("path"),
        F.col("document").alias("members"),
        F.lit(None).cast("array<variant>").alias("items"),
        F.lit(None).cast("int").alias("elements"),
        F.when(F.col("document").isNull(), UNREADABLE)
        .when(F.size("document") == 0, "{}")
        .alias("json"),
    )
    for _ in range(max_depth):
        nodes_df = _expand_child_nodes(nodes_df)

    json = F.col("json")
    is_string = json.startswith('"')
    value_kind = (
        F.when(F.col("elements").isNotNull(), "array")
        .when(
            is_string,
            F.when(json.rlike(GUID_PATTERN), "guid")
            .when(json.rlike(DATE_PATTERN), "date-like")
            .otherwise("string"),
        )
        .when(json.isin("null", UNREADABLE), json)
        .when(json.isin("true", "false"), "bool")
        .when(json == "{}", "object")
        .when(json.isNotNull(), "number")
    )
    length = F.coalesce(
        "elements", F.when(is_string, F.length(parse_json_text("json")))
    )
    return (
        nodes_df.withColumn("length", length)
        .groupBy(
            "origin",
            F.col("path").alias("json_path"),
            value_kind.alias("value_kind"),
            "ambiguous_id",
        )
        .agg(
            F.count("*").alias("nodes"),
            F.min("length").alias("min_length"),
            F.max("length").alias("max_length"),
        )
        .groupBy("origin", "json_path", "value_kind")
        .agg(
            F.sum(
                F.when(F.col("ambiguous_id").isNull(), F.col("nodes")).otherwise(1)
            ).alias("payloads"),
            F.min("min_length").alias("min_length"),
            F.max("max_length").alias("max_length"),
        )
        .dropna(subset="value_kind")
    )
