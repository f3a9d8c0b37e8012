"""URL allowlists and blocklists, matched on hashed host suffixes and path prefixes using native Spark expressions."""

from __future__ import annotations

import json
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.llm.frames import nest_columns, unnest_columns

VERDICTS = ("allow", "block")
PREFIX_HEX_DIGITS = 8

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _count_host_labels(host: str) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."))) + 1


def _with_expression_hash(df: DataFrame, host: Column, path: Column) -> DataFrame:
    """Add the `digest` of a host and path, and its short `prefix`. `?` is a safe delimiter, as no host contains one."""
    hashed = df.withColumn("digest", F.sha2(F.concat(host, F.lit("?"), path), 256))
    return hashed.withColumn(
        "prefix",
        F.conv(F.substring("digest", 1, PREFIX_HEX_DIGITS), 16, 10).cast("bigint"),
    )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Return one valid rule per host and path. `block` wins conflicts because it sorts after `allow`."""
    return (
        rules.select(
            _ascii_lower(F.col("host")).alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
            "verdict",
        )
        .where((F.col("host") != "") & F.col("verdict").isin(*VERDICTS))
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
    )


def _build_lookup_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each URL into hashed host suffix and path prefix pairs, only for shapes that occur in the rules.

    A shape is a (host label count, path length) pair, so the longest rule bounds the number of shapes.
    """
    shapes = (
        rules.select(
            _count_host_labels("host").alias("labels"), F.length("path").alias("length")
        )
        .distinct()
        .collect()
    )
    shapes_array = F.from_json(
        F.lit(json.dumps([row.asDict() for row in shapes])),
        "array<struct<labels: int, length: int>>",
    )
    exploded = urls.select("*", F.inline(shapes_array)).where(
        (F.col("labels") <= _count_host_labels("host"))
        & (F.col("length") <= F.length("path"))
    )
    return _with_expression_hash(
        exploded,
        F.expr("substring_index(host, '.', -labels)"),
        F.left("path", "length"),
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add `host`, `path`, the best matching `rule` and its `verdict` to pages with a `page_id` and a `url`.

    The host runs from the first `://` to the next `/`, `?`, `#` or the end, with ASCII letters lowercased. The
    path runs from there to the next `?`, `#` or the end. Both are empty for a null URL or one without `://`.

    `rules` has `host`, `path` and `verdict` columns and may be of any size. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest rule wins, then the one with the longer
    host, then `block` if a rule has both verdicts. A null path matches every path; rules with no host or an
    unknown verdict are ignored. If no rule matches, `rule` is null and the verdict is `default`.

    Each input row is returned exactly once, including duplicates and null ids. Other columns are preserved
    unless an added column has the same name.
    URLs are never truncated, and empty input gives empty output.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {', '.join(VERDICTS)}")
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    # Salt the join key with the page id to avoid skew when many pages share a URL.
    urls = nest_columns(
        pages, salt=F.xxhash64("page_id"), host=_ascii_lower(host), path=path
    )
    join_keys = ["salt", "host", "path"]

    rules = _deduplicate_rules(rules)
    rule_name = F.concat("host", "path")
    rule_entry = F.struct(
        F.length(rule_name),
        F.length("host"),
        rule_name.alias("rule"),
        "verdict",
        "digest",
    )
    # Rules are already deduplicated, so a bucket has multiple entries only when hash prefixes collide.
    rule_buckets = (
        _with_expression_hash(rules, F.col("host"), F.col("path"))
        .groupBy("prefix")
        .agg(F.collect_list(rule_entry).alias("entries"))
    )

    digest_match = F.array_max(
        F.filter("entries", lambda candidate: candidate["digest"] == F.col("digest"))
    )
    prefix_matches = _build_lookup_expressions(urls.select(*join_keys), rules).join(
        rule_buckets, "prefix"
    )
    best_matches = prefix_matches.groupBy(*join_keys).agg(
        F.max(digest_match).alias("winner")
    )
    verdict_cols = {
        "rule": F.col("winner.rule"),
        "verdict": F.coalesce("winner.verdict", F.lit(default)),
    }
    return unnest_columns(
        urls.join(best_matches, join_keys, "left").withColumns(verdict_cols),
        "host",
        "path",
        *verdict_cols,
    )
