"""Parse applicants' affordability metrics from their JSON payloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.bands import ALL_METRICS, UNKNOWN, Metric
from leadlens.functions.text import null_if_empty
from leadlens.sources.payloads import parse_json_text, with_parsed_document

RESULT_KEY = "Result"


def read_applicants(
    lead_metrics: DataFrame, metrics: Sequence[Metric] = ALL_METRICS
) -> DataFrame:
    """Parse each payload into a `readable` flag, the lender `result` and one JSON-encoded column per metric.

    A metric column is SQL null if the key is missing and the string `null` if the value is JSON null,
    because missing metrics are not counted while null ones count as unknown.
    Decode these columns with `parse_json_number` or `parse_json_text`.
    """
    keys = dict.fromkeys(
        [RESULT_KEY, *(key for metric in metrics for key in metric.keys)]
    )
    parsed_df = with_parsed_document(
        lead_metrics,
        "payload",
        f"struct<{', '.join(f'`{key}` variant' for key in keys)}>",
    )

    def coalesce_keys(aliases: Sequence[str]) -> Column:
        return F.expr(
            f"to_json(coalesce({', '.join(f'document.`{key}`' for key in aliases)}))"
        )

    metric_columns = {metric.name: coalesce_keys(metric.keys) for metric in metrics}
    return (
        parsed_df.withColumns(
            {
                "readable": F.col("document").isNotNull(),
                "result": coalesce_keys([RESULT_KEY]),
                **metric_columns,
            }
        )
        .withColumn(
            "result",
            F.coalesce(null_if_empty(parse_json_text("result")), F.lit(UNKNOWN)),
        )
        .drop("payload", "document")
    )
