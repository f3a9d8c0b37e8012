"""Toxicity scoring by k-nearest-neighbour classification with exact TF-IDF cosine similarity.

Terms are words and word prefixes, so inflections missing from the training examples still match. By default
every example is indexed on all of its terms. Neighbour votes are weighted by similarity and converted to a
probability by Platt scaling. The weighting parameters and calibration are chosen by cross-validation.

When only a few words of a long text are abusive, its nearest neighbours are texts on the same topic, which
hurts recall. Optional feature selection, standard in k-NN text classification, addresses this. Only terms
associated with the toxic label get their own dimension, and one extra dimension holds the total word count,
which distinguishes an isolated term in a long text from a text full of such terms.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.arrays import (
    CsrMatrix,
    lengths_to_offsets,
    to_list_array,
    splitmix64,
    offsets_to_segment_ids,
    to_struct_array,
)
from leadlens.llm.block_max import BlockMaxIndex
from leadlens.llm.frames import nest_columns, sample_labelled_documents, unnest_columns
from leadlens.llm.optimize import minimise, sigmoid
from leadlens.llm.words import WHITE_SPACE, TokenizedTexts
from leadlens.llm.workers import apply_text_udf, prepare_workers, iter_slices
from leadlens.session import spooled

STEM_LENGTHS = (3, 4, 5, 6, 7)
# Candidate values for each `WeightingParams` field. Fields are tuned one at a time, starting from their first values.
FULL_VOCABULARY_PARAM_GRID = {"sublinear": (True, False), "doubt": (0.01, 0.1, 1.0)}
TERM_SELECTION_PARAM_GRID = {
    "strength": (10.0, 15.0, 22.0, 35.0, 60.0),
    "all_words": (1.0, 0.5, 0.25),
    **FULL_VOCABULARY_PARAM_GRID,
}
# A selected term must also be at least this many times as frequent in toxic examples as in non-toxic ones.
MIN_LIFT = 4
NUM_FOLDS = 5
# Prior slope and intercept for Platt scaling. The prior dominates when there are few examples.
PRIOR_CALIBRATION = (8.0, -4.0)

_SEPARATORS = WHITE_SPACE + punctuation.encode()
_UNICODE_PUNCTUATION = "‘’‚“”„«»‹›¡¿…–— "
_SCORE_RESULT_TYPE = """
    score double, terms array<string>, neighbours array<struct<doc_id: bigint, toxic: int, cosine: double>>"""


def count_terms(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[CsrMatrix, pa.Array]:
    """Return the document-term count matrix and its vocabulary, which defaults to all terms in `texts`.

    An extra last column, stored for every text, holds the text's word count.
    """
    tokens = TokenizedTexts.split(texts, _SEPARATORS)
    words = pc.utf8_trim(
        pc.utf8_lower(tokens.distinct.cast(pa.string())), _UNICODE_PUNCTUATION
    )
    lengths = pc.utf8_length(words)
    word_forms = [pc.if_else(pc.greater(lengths, 0), words, None)]
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        word_forms.append(pc.if_else(pc.greater_equal(lengths, length), stems, None))
    terms = pa.concat_arrays(word_forms)
    if vocabulary is None:
        vocabulary = terms.drop_null().unique()
    word_term_ids = (
        pc.fill_null(pc.index_in(terms, vocabulary), -1)
        .to_numpy()
        .reshape(len(word_forms), -1)
    )
    matched_tokens = np.flatnonzero((word_term_ids >= 0).any(axis=0)[tokens.index])
    term_ids = word_term_ids[:, tokens.index[matched_tokens]]
    rows = np.append(
        np.broadcast_to(
            offsets_to_segment_ids(tokens.bounds)[matched_tokens], term_ids.shape
        )[term_ids >= 0],
        np.arange(len(texts)),
    )
    counts = CsrMatrix.counting(
        rows,
        np.append(term_ids[term_ids >= 0], np.full(len(texts), len(vocabulary))),
        len(texts),
    )
    counts.values[counts.bounds[1:] - 1] = np.diff(tokens.bounds)
    return counts, vocabulary


def term_likelihood_ratio(
    toxic_freq: np.ndarray, harmless_freq: np.ndarray, num_toxic: int, num_harmless: int
) -> np.ndarray:
    """Return each term's likelihood-ratio (G-test) statistic against the label, or 0 if its lift is below `MIN_LIFT`."""

    def entropy(*counts: np.ndarray | int) -> np.ndarray:
        return -sum(
            n * np.log(np.maximum(n, 1) / np.maximum(sum(counts), 1)) for n in counts
        )

    conditional_entropy = entropy(toxic_freq, harmless_freq) + entropy(
        num_toxic - toxic_freq, num_harmless - harmless_freq
    )
    meets_min_lift = toxic_freq * num_harmless >= MIN_LIFT * harmless_freq * num_toxic
    return np.where(
        meets_min_lift,
        2 * (entropy(num_toxic, num_harmless) - conditional_entropy),
        0.0,
    )


@dataclass(frozen=True)
class WeightingParams:
    """Hyperparameters for TF-IDF weighting and neighbour voting.

    A term's weight is its IDF times its count, or times `1 + ln(count)` if `sublinear`. A non-zero `strength` is
    the minimum `term_likelihood_ratio` for a term to be selected. The word-count feature is `all_words` times the
    square root of the word count. `doubt` smooths the vote: it is the weight of a non-toxic pseudo-neighbour that
    outweighs distant neighbours.
    """

    sublinear: bool
    doubt: float
    strength: float = 0.0
    all_words: float = 0.0


class NeighbourIndex:
    """A block-max index of labelled examples for nearest-neighbour search."""

    def __init__(
        self,
        counts: CsrMatrix,
        labels: np.ndarray,
        idf: np.ndarray,
        weighting: WeightingParams,
        k: int,
    ) -> None:
        self.idf = np.append(idf[:-1], 0)
        self.weighting = weighting
        self.k = k
        if weighting.strength:
            class_doc_freqs = (
                np.bincount(
                    counts.columns[labels[counts.rows] == label], None, len(idf)
                )
                for label in (1, 0)
            )
            self.idf *= (
                term_likelihood_ratio(
                    *class_doc_freqs, int(labels.sum()), int((1 - labels).sum())
                )
                >= weighting.strength
            )
        vectors = self.vectors(counts)
        # Cluster examples into blocks by their highest-weighted term to keep the other blocks' maxima low.
        nonempty_rows = np.flatnonzero(np.diff(vectors.bounds))
        weight_order = np.lexsort(
            (-vectors.values, vectors.columns == len(idf) - 1, vectors.rows)
        )
        top_terms = vectors.columns[weight_order][vectors.bounds[nonempty_rows]]
        self.examples = nonempty_rows[np.argsort(top_terms, kind="stable")]
        self.labels = labels[self.examples]
        self.index = BlockMaxIndex(vectors.take(self.examples), len(idf))

    def vectors(self, counts: CsrMatrix) -> CsrMatrix:
        """Return L2-normalised TF-IDF vectors. A text with no indexed term gets an empty row."""
        word_count_col = len(self.idf) - 1
        is_indexed = self.idf[counts.columns] > 0
        uses_word_count = (counts.row_sums(is_indexed) > 0) & (
            self.weighting.all_words > 0
        )
        features = counts.where(
            is_indexed
            | ((counts.columns == word_count_col) & uses_word_count[counts.rows])
        )
        tf = features.values.astype(float)
        tf_idf = (1 + np.log(tf) if self.weighting.sublinear else tf) * self.idf[
            features.columns
        ]
        weights = np.where(
            features.columns == word_count_col,
            self.weighting.all_words * np.sqrt(tf),
            tf_idf,
        )
        return CsrMatrix(
            features.bounds,
            features.columns,
            weights / np.sqrt(features.row_sums(weights**2))[features.rows],
        )

    def vote(self, vectors: CsrMatrix) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's toxic vote share, weighted by squared cosine, and its neighbours' indices and cosines."""
        neighbour_indices, cosines = self.index.nearest(vectors, self.k)
        weights = cosines**2
        toxic_weight = (weights * np.append(self.labels, 0)[neighbour_indices]).sum(
            axis=1
        )
        return (
            toxic_weight / (weights.sum(axis=1) + self.weighting.doubt),
            neighbour_indices,
            cosines,
        )


def _calibrate(votes: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit Platt scaling from votes to labels. Return the regularised log loss and the fitted slope and intercept."""
    features = np.column_stack([votes, np.ones(len(votes))])
    prior = np.array(PRIOR_CALIBRATION)

    def loss_and_gradient(coefs: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ coefs
        prior_deviation = (coefs - prior) / 5
        loss = (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + prior_deviation @ prior_deviation / 2
        return loss, (sigmoid(logits) - labels) @ features + prior_deviation / 5

    best_coefs = minimise(loss_and_gradient, prior, 100)
    return loss_and_gradient(best_coefs)[0], best_coefs


def _cross_validate(
    counts: CsrMatrix,
    labels: np.ndarray,
    idf: np.ndarray,
    k: int,
    param_grid: Mapping[str, Sequence],
) -> tuple[NeighbourIndex, np.ndarray]:
    """Tune the weighting to minimise calibrated loss. Return the index of all examples and its calibration.

    Each fold builds its index and selects its terms without the held-out examples, to avoid leakage.
    """
    folds = splitmix64(np.arange(len(labels), dtype=np.uint64)) % NUM_FOLDS

    @cache
    def evaluate(weighting: WeightingParams) -> tuple[float, np.ndarray]:
        votes = np.zeros(len(labels))
        for fold in range(NUM_FOLDS):
            train_rows = np.flatnonzero(folds != fold)
            validation_rows = np.flatnonzero(folds == fold)
            fold_index = NeighbourIndex(
                counts.take(train_rows), labels[train_rows], idf, weighting, k
            )
            votes[validation_rows] = fold_index.vote(
                fold_index.vectors(counts.take(validation_rows))
            )[0]
        return _calibrate(votes, labels)

    best_params = WeightingParams(
        **{name: values[0] for name, values in param_grid.items()}
    )
    for name, values in param_grid.items():
        best_params = min(
            [replace(best_params, **{name: value}) for value in values],
            key=lambda params: evaluate(params)[0],
        )
    return NeighbourIndex(counts, labels, idf, best_params, k), evaluate(best_params)[1]


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model with all the state needed for scoring. Its size is bounded by the training examples."""

    vocabulary: pa.Array
    doc_ids: np.ndarray
    neighbours: NeighbourIndex
    calibration: np.ndarray

    def assess(self, texts: pa.Array) -> pa.StructArray:
        vectors = self.neighbours.vectors(count_terms(texts, self.vocabulary)[0])
        votes, neighbour_indices, cosines = self.neighbours.vote(vectors)
        is_found = neighbour_indices >= 0
        terms = vectors.where(vectors.columns < len(self.vocabulary))
        neighbour_structs = to_struct_array(
            doc_id=self.doc_ids[self.neighbours.examples[neighbour_indices[is_found]]],
            toxic=self.neighbours.labels[neighbour_indices[is_found]].astype(np.int32),
            cosine=cosines[is_found],
        )
        return to_struct_array(
            score=sigmoid(self.calibration[0] * votes + self.calibration[1]),
            terms=to_list_array(terms.bounds, self.vocabulary.take(terms.columns)),
            neighbours=to_list_array(
                lengths_to_offsets(is_found.sum(axis=1)), neighbour_structs
            ),
        )


def _build_vocabulary(examples: DataFrame, select_terms: bool) -> pa.Array:
    """Return the sorted terms of the examples.

    With `select_terms`, prefilter at half the lowest selection threshold, so each fold can still select its own terms.
    """

    def count_class_doc_freqs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch["text"]):
                counts, terms = count_terms(batch["text"][rows])
                labels = batch["label"][rows].to_numpy()[counts.rows]
                toxic, harmless = (
                    np.bincount(counts.columns[labels == label], None, len(terms) + 1)
                    for label in (1, 0)
                )
                yield pa.record_batch(
                    {"term": terms, "toxic": toxic[:-1], "harmless": harmless[:-1]}
                )

    class_counts = dict(examples.groupBy("label").count().collect())

    def likelihood_ratio(toxic: pa.Array, harmless: pa.Array) -> pa.Array:
        return pa.array(
            term_likelihood_ratio(
                toxic.to_numpy(),
                harmless.to_numpy(),
                class_counts.get(1, 0),
                class_counts.get(0, 0),
            )
        )

    partial_counts = examples.mapInArrow(
        count_class_doc_freqs, "term string, toxic bigint, harmless bigint"
    )
    terms = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("harmless").alias("harmless")
    )
    if select_terms:
        min_ratio = min(TERM_SELECTION_PARAM_GRID["strength"]) / 2
        terms = terms.where(
            (F.col("toxic") > 0)
            & (
                F.arrow_udf(likelihood_ratio, "double")("toxic", "harmless")
                >= min_ratio
            )
        )
    return terms.select("term").toArrow().sort_by("term")["term"].combine_chunks()


def _compute_idf(corpus: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute the smoothed IDF, `1 + ln((1 + documents) / (1 + document frequency))`, over the whole corpus."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column is stored for every text, so its total is the number of documents.
        totals = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for rows in iter_slices(batch["text"]):
                totals += np.bincount(
                    count_terms(batch["text"][rows], vocabulary)[0].columns,
                    None,
                    len(totals),
                )
        yield pa.record_batch(
            {"term": np.flatnonzero(totals), "documents": totals[totals > 0]}
        )

    partial_counts = corpus.select("text").mapInArrow(
        count_doc_freqs, "term bigint, documents bigint"
    )
    doc_freqs = np.zeros(len(vocabulary) + 1)
    for term_id, total in partial_counts.groupBy("term").sum("documents").collect():
        doc_freqs[term_id] = total
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    corpus: DataFrame | None = None,
    k: int = 15,
    max_examples: int = 20_000,
    select_terms: bool = False,
) -> ToxicityModel:
    """Train a k-NN model on at most `max_examples` labelled documents, sampled by `sample_labelled_documents`.

    All terms are indexed by default. With `select_terms`, only terms associated with the toxic label are indexed,
    with no cap on their number, and only the examples that contain one. This is also far cheaper: without it,
    the time to score a text grows with the number of examples.

    `labels` has `doc_id` and `toxic` columns, where any value above 0 is toxic. Document frequencies are computed
    over every row of `corpus`, which defaults to `docs`. Unless both classes are present no term is selected, and
    every text then gets the same score: high if all the examples are toxic, and low otherwise.
    """
    prepare_workers(docs.sparkSession)
    binary_labels = labels.select(
        "doc_id", (F.col("toxic").cast("double") > 0).alias("toxic")
    )
    examples = spooled(
        sample_labelled_documents(docs, binary_labels, "toxic", max_examples)
    )
    vocabulary = _build_vocabulary(examples, select_terms)
    idf = _compute_idf(docs if corpus is None else corpus, vocabulary)
    counts_col = apply_text_udf(
        lambda texts: count_terms(texts, vocabulary)[0].to_arrow(),
        CsrMatrix.SPARK_TYPE,
        "text",
    )
    table = (
        examples.select("doc_id", "label", counts_col.alias("counts"))
        .toArrow()
        .sort_by("doc_id")
    )
    counts = CsrMatrix.from_arrow(table["counts"].combine_chunks())
    param_grid = (
        TERM_SELECTION_PARAM_GRID if select_terms else FULL_VOCABULARY_PARAM_GRID
    )
    fitted = _cross_validate(counts, table["label"].to_numpy(), idf, k, param_grid)
    return ToxicityModel(vocabulary, table["doc_id"].to_numpy(), *fitted)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, plus the text's indexed `terms` and its `neighbours` to explain it.

    Each neighbour has the example's `doc_id`, its `toxic` label and the `cosine` similarity. Neighbours are
    sorted nearest first, with ties broken by index order. The score depends only on the text, which is never
    truncated, and needs no shuffle. A text with no indexed term, such as a null or empty one, has no neighbours
    and scores the toxic rate of such examples. All rows are returned, including duplicates and null ids. Other
    columns are preserved unless an added column has the same name. Empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    scored = nest_columns(
        docs,
        result=apply_text_udf(
            lambda texts: broadcast_model.value.assess(texts),
            _SCORE_RESULT_TYPE,
            "text",
        ),
    )
    return unnest_columns(
        scored.select("row", "result.*"), "score", "terms", "neighbours"
    )
