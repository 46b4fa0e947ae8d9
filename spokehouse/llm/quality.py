"""A weakly supervised quality classifier that needs no labelled documents.

Overlapping heuristic labelling functions vote on every document, and a label model estimates their
accuracies from their agreement (:mod:`~spokehouse.llm.labellers`). Its posteriors are the soft labels for a
logistic regression on hashed words and word shapes, which also scores texts on which the heuristics abstain.
"""

from dataclasses import dataclass, replace
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from spokehouse.llm.arrays import (
    to_list_array,
    offsets_from_sizes,
    hash64,
    group_ids_from_offsets,
)
from spokehouse.llm.corpus import null_to_empty
from spokehouse.llm.labellers import (
    CLEAN,
    MIN_WORDS,
    LABELLING_FUNCTIONS,
    LabellingFunction,
    LabelModel,
    TextStats,
    sigmoid,
    build_label_matrix,
)
from spokehouse.llm.tasks import map_batches, map_columns

# Words, word shapes and shape bigrams are each hashed into a separate feature table.
FEATURE_BITS = 12
FEATURE_TABLES = 3
# Lower bound on the prior probability that a text is clean, which is otherwise estimated from the corpus.
CLEAN_PRIOR = 0.75

_EXAMPLE_SCHEMA = "draw BIGINT, clean DOUBLE, index ARRAY<SMALLINT>, value ARRAY<FLOAT>"
_TRAINING_STEPS = 600
_MINIBATCH_SIZE = 128
_LEARNING_RATE = 3.0
_MOMENTUM = 0.9


class _SparseFeatures(NamedTuple):
    """A sparse feature matrix in CSR format, with one row per text."""

    bounds: np.ndarray
    index: np.ndarray
    value: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            group_ids_from_offsets(self.bounds),
            self.value * weights[self.index],
            len(self.bounds) - 1,
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier, with the estimated accuracy of each labelling function used to train it."""

    accuracies: dict[str, float]
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a whole text of any length is clean, or 0 if it is null or has no words."""
        return map_columns(self._scores, "DOUBLE", null_to_empty(text))

    def _scores(self, texts: pa.Array) -> pa.Array:
        features = _extract_features(texts)
        return pa.array(
            sigmoid(features.times(self.weights) + self.bias)
            * (np.diff(features.bounds) > 0)
        )


def fit_quality_model(
    docs: DataFrame,
    *,
    labellers: tuple[LabellingFunction, ...] = LABELLING_FUNCTIONS,
    max_training_docs: int = 10_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit the label model on all rows, and the classifier on a sample of at most ``max_training_docs``.

    Rows are sampled by a hash of id and text, so the model does not depend on the partitioning.
    Duplicate rows and rows with a null id are included, and other columns are ignored. If the input is
    empty, the model keeps any text that has words.
    """
    texts_df = docs.select(
        null_to_empty(text_col).alias("text"), xxhash64(id_col, text_col).alias("draw")
    )
    num_labellers = len(labellers)

    def compute_votes(batch: pa.Array) -> pa.Array:
        return to_list_array(
            build_label_matrix(batch, labellers).ravel(),
            num_labellers * np.arange(len(batch) + 1),
        )

    # Each labelling function has three possible votes, which bounds the number of patterns collected.
    votes_df = texts_df.select(
        map_columns(compute_votes, "ARRAY<TINYINT>", "text").alias("votes")
    )
    patterns = sorted(votes_df.groupBy("votes").count().collect())
    counts = np.array([count for _, count in patterns])
    label_model = LabelModel.fit(
        np.array([votes for votes, _ in patterns], np.int8).reshape(-1, num_labellers),
        counts,
    )
    accuracies = {
        labeller.name: float(accuracy)
        for labeller, accuracy in zip(labellers, label_model.accuracies)
    }
    prior = max(label_model.shares[CLEAN], CLEAN_PRIOR)
    label_model = replace(label_model, shares=np.array([1 - prior, prior]))

    def build_examples(batch: pa.RecordBatch) -> pa.RecordBatch:
        offsets, indices, values = _extract_features(batch["text"])
        soft_labels = label_model.posterior(
            build_label_matrix(batch["text"], labellers)
        )
        columns = [
            batch["draw"],
            soft_labels,
            to_list_array(indices, offsets),
            to_list_array(values, offsets),
        ]
        return pa.record_batch(columns, ["draw", "clean", "index", "value"])

    sampled_df = texts_df.filter(
        col("draw") / 2.0**64 + 0.5 <= max_training_docs / max(int(counts.sum()), 1)
    )
    examples_df = map_batches(sampled_df, build_examples, _EXAMPLE_SCHEMA)
    bias = float(np.log(prior / (1 - prior)))
    weights = _train(
        examples_df.orderBy("draw").limit(max_training_docs).toArrow(), bias
    )
    return QualityModel(accuracies, weights, bias)


def classify_quality(
    docs: DataFrame,
    model: QualityModel | None = None,
    *,
    threshold: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``quality_score`` and ``kept`` flag (score at or above ``threshold``).

    If no ``model`` is given, one is fitted on ``docs``.
    """
    model = model or fit_quality_model(docs, id_col=id_col, text_col=text_col)
    scored_df = docs.select(
        col(id_col).alias("doc_id"), model.score(text_col).alias("quality_score")
    )
    return scored_df.withColumn("kept", col("quality_score") >= threshold)


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel | None = None,
    *,
    threshold: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that :func:`classify_quality` marks as kept, with all their columns."""
    model = model or fit_quality_model(docs, id_col=id_col, text_col=text_col)
    return docs.filter(model.score(text_col) >= threshold)


def _extract_features(texts: pa.Array) -> _SparseFeatures:
    """Compute each hashed feature's frequency per text, smoothed so that short texts give weaker evidence."""
    stats = TextStats(texts)
    shape = stats.kinds.astype(np.int64)
    first_kind = stats.byte_kinds[stats.starts]
    last_kind = stats.byte_kinds[stats.ends - 1]
    for component in (first_kind, last_kind, stats.stutters, stats.echoes):
        shape = shape << 5 | component
    prev_shape = np.roll(shape, 1)
    prev_shape[stats.bounds[:-1][stats.counts > 0]] = 0
    hashes_by_table = stats.hashes, hash64(shape), hash64(prev_shape << 32 | shape)

    num_features = FEATURE_TABLES << FEATURE_BITS
    flat_indices = [
        stats.texts * num_features
        + (table << FEATURE_BITS)
        + (hashes >> (64 - FEATURE_BITS)).view(np.int64)
        for table, hashes in enumerate(hashes_by_table)
    ]
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    text_ids, feature_ids = np.divmod(flat_indices, num_features)
    frequencies = counts / (stats.counts[text_ids] + MIN_WORDS)
    offsets = offsets_from_sizes(np.bincount(text_ids, minlength=len(texts)))
    return _SparseFeatures(
        offsets, feature_ids.astype(np.int16), frequencies.astype(np.float32)
    )


def _train(examples: pa.Table, bias: float) -> np.ndarray:
    """Fit logistic regression weights to soft labels using stochastic gradient descent with momentum."""
    weights = np.zeros(FEATURE_TABLES << FEATURE_BITS)
    velocity = np.zeros_like(weights)
    batches = filter(len, examples.combine_chunks().to_batches(_MINIBATCH_SIZE))
    for step, batch in enumerate(islice(cycle(batches), _TRAINING_STEPS)):
        sizes = batch["index"].value_lengths().to_numpy()
        indices, values = (
            batch[name].flatten().to_numpy() for name in ("index", "value")
        )
        features = _SparseFeatures(offsets_from_sizes(sizes), indices, values)
        errors = sigmoid(features.times(weights) + bias) - batch["clean"].to_numpy()
        errors /= min(len(examples), _MINIBATCH_SIZE)
        velocity *= _MOMENTUM
        velocity += np.bincount(
            features.index, features.value * np.repeat(errors, sizes), len(weights)
        )
        weights -= _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * velocity
    return weights
