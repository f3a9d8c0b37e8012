"""Strict parsing of JSON string columns that rejects truncated payloads and trailing content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions import ColumnOrName

CORRUPT_RECORD_COLUMN = "doubtful_text"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}
QUOTED_DECIMAL_PATTERN = r'\A"[+-]?(\d+\.?\d*|\.\d+)"\z'
# Payload and sentinel keys of the wrapper object. The random suffix avoids collisions with keys in the payload.
BODY = "body_5f0c9d7e41b2"
END = "end_5f0c9d7e41b2"


def with_parsed_document(
    df: DataFrame, payload: ColumnOrName, schema: str
) -> DataFrame:
    """Add a `document` column with the parsed payload, or null unless it is exactly one JSON value matching `schema`.

    `from_json` is too permissive in two ways. First, it ignores content after the first value, so the payload
    is wrapped in an object that must parse to just the payload and a trailing sentinel key. Second, it continues
    after both type mismatches (the JSON is still valid) and syntax errors (it is not), so the few payloads
    flagged as corrupt are reparsed with the strict variant parser. JSON allows duplicate keys, so this
    function configures the session to make that parser keep the last value, as `from_json` does.

    The `inline_outer` generator blocks pushdown of later filters, which would parse every payload twice.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = F.concat(
        F.lit(f'{{"members":{{"{BODY}":'), payload, F.lit(f',"{END}":null}}}}')
    )
    parsed = F.from_json(
        wrapped,
        f"members map<string, {schema}>, {CORRUPT_RECORD_COLUMN} string",
        STRICT_JSON_OPTIONS,
    )

    def extract_body(members: Column) -> Column:
        return F.when(F.map_keys(members) == F.lit([BODY, END]), members[BODY])

    reparsed = F.try_variant_get(
        F.try_parse_json(CORRUPT_RECORD_COLUMN), "$.members", "map<string, variant>"
    )
    document = F.when(
        F.col(CORRUPT_RECORD_COLUMN).isNull(), extract_body(F.col("members"))
    ).otherwise(F.try_variant_get(extract_body(reparsed), "$", schema))
    return (
        df.select("*", F.inline_outer(F.array(parsed)))
        .withColumn("document", document)
        .drop("members", CORRUPT_RECORD_COLUMN)
    )


def parse_json_number(column: str) -> Column:
    """Parse a JSON-encoded column as a double, returning null unless it is a number or a quoted plain decimal."""
    unquoted = f"if(`{column}` RLIKE r'{QUOTED_DECIMAL_PATTERN}', trim(BOTH '\"' FROM `{column}`), NULL)"
    number_sql = f"CASE WHEN startswith(`{column}`, '\"') THEN {unquoted} WHEN `{column}` != 'null' THEN `{column}` END"
    return F.expr(f"try_cast({number_sql} AS double)")


def parse_json_text(column: str) -> Column:
    """Parse a JSON-encoded column as plain text, mapping booleans to `True` or `False` and JSON null to SQL null."""
    return F.expr(
        f"""CASE WHEN `{column}` = 'true' THEN 'True' WHEN `{column}` = 'false' THEN 'False'
            WHEN contains(`{column}`, r'\\') THEN parse_json(`{column}`)::string
            WHEN `{column}` != 'null' THEN trim(BOTH '"' FROM `{column}`) END"""
    )
