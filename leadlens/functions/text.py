"""Column expressions for parsing names, ids and user agents from free text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlens.functions import ColumnOrName

# (substring, label) pairs in priority order. A user agent can contain several, so the first match wins.
BROWSERS = (
    ("edg/", "Edge"),
    ("chrome", "Chrome"),
    ("firefox", "Firefox"),
    ("safari", "Safari"),
)
OPERATING_SYSTEMS = (
    ("iphone", "iOS"),
    ("ipad", "iOS"),
    ("android", "Android"),
    ("mac os", "Mac"),
    ("windows", "Windows"),
    ("linux", "Linux"),
)


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null, leaving other values unchanged."""
    return F.nullif(text, F.lit(""))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return null_if_empty(F.trim(text))


def normalise_field_name(name: ColumnOrName) -> Column:
    """Lowercase a field name and strip trailing spaces, matching how the operational database compares names."""
    return F.lower(F.rtrim(name))


def placeholder_name(prefix: str, id_column: str) -> Column:
    """Build a placeholder name such as `Affiliate 7`, or null if the id is null."""
    return F.concat(F.lit(f"{prefix} "), F.col(id_column).cast("string"))


def extract_id_from_name(name: ColumnOrName) -> Column:
    """Extract the id from a name such as `Some Name (59)`; null unless the name ends with a parenthesised id."""
    return null_if_empty(F.regexp_extract(name, r"\((\d+)\)\s*\z", 1)).try_cast(
        "bigint"
    )


def classify_user_agent(user_agent: ColumnOrName) -> Column:
    """Browser and system, such as `Chrome Android`, or `other` when neither is recognised."""
    user_agent_lower = F.lower(user_agent)

    def first_match(patterns: Sequence[tuple[str, str]]) -> Column:
        return F.coalesce(
            *[
                F.when(user_agent_lower.contains(substring), label)
                for substring, label in patterns
            ]
        )

    return F.coalesce(
        null_if_empty(
            F.concat_ws(" ", first_match(BROWSERS), first_match(OPERATING_SYSTEMS))
        ),
        F.lit("other"),
    )
