"""Quality classifier: ordinal regression with a cumulative logit link on hashed text features.

A single weight vector scores each text, and ordered thresholds map the score to grades. The probability of
exceeding the k-th grade is `sigmoid(score - threshold[k])`. With two grades this reduces to logistic regression.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.arrays import (
    CsrMatrix,
    to_byte_buffer,
    splitmix64,
    offsets_to_segment_ids,
    to_struct_array,
)
from leadlens.llm.frames import nest_columns, sample_labelled_documents, unnest_columns
from leadlens.llm.optimize import minimise, sigmoid
from leadlens.llm.words import TokenizedTexts
from leadlens.llm.workers import apply_text_udf, release_memory

FEATURE_BITS = 16
MAX_ITERATIONS = 60
LONG_WORD_BYTES = 16

# Character class of each byte for word-shape features: punctuation maps to itself, digits to "0", the rest to "a".
_CHAR_CLASSES = np.array(
    [
        b if chr(b) in punctuation else ord("0" if b in b"0123456789" else "a")
        for b in range(256)
    ]
)


def extract_text_features(texts: pa.Array) -> CsrMatrix:
    """Return the square root of each hashed feature's count in each text, normalised by word count.

    Each word contributes its hash, its length, the classes of its first and last characters combined with
    that of the previous word's last character, and whether it repeats the previous word or an earlier trigram.
    A text without words gets a single indicator feature.
    """
    data, _ = to_byte_buffer(texts)
    words = TokenizedTexts.split(texts)
    hashes = words.hashes()
    row_ids = offsets_to_segment_ids(words.bounds)
    word_counts = np.diff(words.bounds)

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[words.bounds[:-1][word_counts > 0]] = 0
        return shifted

    last_char_classes = _CHAR_CLASSES[data[words.ends - 1]]
    trigram_hashes = (
        splitmix64(lag(splitmix64(lag(hashes)) + hashes) + row_ids.astype(np.uint64))
        + hashes
    )
    trigram_ids = pa.array(trigram_hashes).dictionary_encode().indices.to_numpy()
    is_repeated_trigram = np.diff(np.maximum.accumulate(trigram_ids), prepend=-1) == 0
    empty_rows = np.flatnonzero(word_counts == 0)
    feature_groups = [
        (row_ids, hashes),
        (row_ids, np.minimum(words.ends - words.starts, LONG_WORD_BYTES)),
        (
            row_ids,
            lag(last_char_classes) << 16
            | _CHAR_CLASSES[data[words.starts]] << 8
            | last_char_classes,
        ),
        (row_ids, 2 * is_repeated_trigram + (hashes == lag(hashes))),
        (empty_rows, np.zeros(len(empty_rows))),
    ]
    salts = splitmix64(np.arange(1, len(feature_groups) + 1, dtype=np.uint64))
    feature_hashes = splitmix64(
        np.concatenate(
            [
                values.astype(np.uint64) + salt
                for (_, values), salt in zip(feature_groups, salts)
            ]
        )
    )
    counts = CsrMatrix.counting(
        np.concatenate([rows for rows, _ in feature_groups]),
        feature_hashes >> 64 - FEATURE_BITS,
        len(texts),
    )
    return CsrMatrix(
        counts.bounds,
        counts.columns,
        np.sqrt(counts.values / np.maximum(word_counts, 1)[counts.rows]),
    )


@dataclass(frozen=True)
class OrdinalModel:
    """An ordinal regression model: ascending observed `grades`, the `thresholds` between them, and shared `weights`."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, features: CsrMatrix, labels: np.ndarray, penalty: float
    ) -> OrdinalModel:
        """Fit by maximum likelihood with an L2 `penalty`, parameterising thresholds as a first value plus positive gaps."""
        grades, grade_index = np.unique(labels, return_inverse=True)
        num_features = 1 << FEATURE_BITS
        if len(grades) < 2:
            return cls(grades, np.zeros(0), np.zeros(num_features))

        def build_model(params: np.ndarray) -> OrdinalModel:
            return cls(
                grades,
                np.cumsum(
                    [params[num_features], *np.logaddexp(0, params[num_features + 1 :])]
                ),
                params[:num_features],
            )

        def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            tail_probs = np.pad(
                build_model(params).at_least(features), ((0, 0), (0, 1))
            )
            prob_at_least, prob_above = (
                tail_probs[np.arange(len(grade_index)), idx]
                for idx in (grade_index, grade_index + 1)
            )
            likelihood = np.maximum(prob_at_least - prob_above, 1e-300)
            lower_term, upper_term = (
                prob * (1 - prob) / likelihood for prob in (prob_at_least, prob_above)
            )
            weight_grad = np.bincount(
                features.columns,
                features.values * (upper_term - lower_term)[features.rows],
                num_features,
            )
            threshold_grad = (
                np.bincount(grade_index, lower_term)[1:]
                - np.bincount(grade_index, upper_term)[:-1]
            )
            gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
                1, sigmoid(params[num_features + 1 :])
            )
            loss = (
                penalty / 2 * params[:num_features] @ params[:num_features]
                - np.log(likelihood).sum()
            )
            return loss / len(grade_index), np.concatenate(
                [weight_grad + penalty * params[:num_features], gap_grad]
            ) / len(grade_index)

        return build_model(
            minimise(
                compute_loss_and_gradient,
                np.zeros(num_features + len(grades) - 1),
                MAX_ITERATIONS,
            )
        )

    def at_least(self, features: CsrMatrix) -> np.ndarray:
        """Return, for each text and grade, the probability that the text has that grade or higher."""
        scores = features.row_sums(features.values * self.weights[features.columns])
        return sigmoid(scores[:, None] - np.append(-np.inf, self.thresholds))

    def assess(self, texts: pa.Array, min_grade: int) -> pa.StructArray:
        if not len(self.grades):
            return to_struct_array(
                expected_grade=pa.nulls(len(texts), pa.float64()),
                tail_probability=np.ones(len(texts)),
            )
        tail_probs = self.at_least(extract_text_features(texts))
        min_grade_prob = tail_probs[:, self.grades >= min_grade].max(axis=1, initial=0)
        return to_struct_array(
            expected_grade=tail_probs @ np.diff(self.grades, prepend=0),
            tail_probability=min_grade_prob,
        )


def _collect_training_data(sample: DataFrame) -> tuple[CsrMatrix, np.ndarray]:
    features = apply_text_udf(
        lambda texts: extract_text_features(texts).to_arrow(),
        CsrMatrix.SPARK_TYPE,
        "text",
    )
    examples = (
        sample.select("doc_id", "label", features.alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    return (
        CsrMatrix.from_arrow(examples["features"].combine_chunks()),
        examples["label"].to_numpy(),
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 10_000,
    penalty: float = 0.05,
) -> OrdinalModel:
    """Fit the model on at most `max_examples` labelled documents, sampled by `sample_labelled_documents`.

    `labels` has a `doc_id` and an integer grade column named by `label_col`, where higher is better. If the
    sample contains only one grade, the model predicts that grade for every text.
    """
    model = OrdinalModel.fit(
        *_collect_training_data(
            sample_labelled_documents(docs, labels, label_col, max_examples)
        ),
        penalty,
    )
    release_memory()
    return model


def score_quality(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add `expected_grade`, `tail_probability` (of `min_grade` or better) and a `kept` flag.

    `kept` is true when `tail_probability >= min_probability`. Texts are scored without truncation or a shuffle,
    and a null text is treated as empty. Every row is returned, including duplicates and null ids. A model
    trained on no labels keeps every row, with a null expected grade. Other columns are preserved unless
    their name matches an added column. Empty input returns an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "expected_grade double, tail_probability double"
    scored = nest_columns(
        docs,
        result=apply_text_udf(
            lambda texts: broadcast_model.value.assess(texts, min_grade), schema, "text"
        ),
    )
    flagged = scored.select("row", "result.*").withColumn(
        "kept", F.col("tail_probability") >= min_probability
    )
    return unnest_columns(flagged, "expected_grade", "tail_probability", "kept")
