"""Text quality grading using ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector over hashed features gives each text a latent score, and ordered thresholds divide that scale
into grades: the probability of exceeding grade ``k`` is ``sigmoid(score - thresholds[k])``.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import (
    GOLDEN_GAMMA,
    distinct,
    to_list_array,
    compute_ragged_indices,
    mix64,
    sigmoid,
    union_distinct,
)
from fleetgauge.llm.frames import broadcast_model, with_text_udf_columns
from fleetgauge.llm.training import sample_labelled_documents
from fleetgauge.llm.words import Words, iter_hashed_sections

HASH_BITS = 18
# Length and repetition are thermometer-encoded: every level up to the text's own is a feature with this value.
LEVEL_VALUE = 0.3
REPETITION_LEVELS = 20
# Word shapes collapse three character classes: digits, uppercase letters, and lowercase letters plus non-ASCII bytes.
_CHAR_SHAPES = np.arange(256, dtype=np.uint64)
_CHAR_SHAPES[ord("0") : ord("9") + 1] = ord("0")
_CHAR_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_CHAR_SHAPES[ord("a") : ord("z") + 1] = _CHAR_SHAPES[128:] = ord("a")


@dataclass(frozen=True)
class QualityModel:
    """Ordinal regression model: ascending grades, the thresholds between them, and the hashed feature weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array, min_grade: float) -> list[np.ndarray]:
        """Return each text's expected grade and the probability that its grade is at least ``min_grade``."""
        rows, feature_indices, values = _extract_features(texts)
        scores = np.bincount(rows, self.weights[feature_indices] * values, len(texts))
        tail_probs = sigmoid(
            scores[:, None] - np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        )
        expected_grades = (-np.diff(tail_probs, axis=1) * self.grades).sum(axis=1)
        return [expected_grades, tail_probs[:, np.searchsorted(self.grades, min_grade)]]


def fit_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    l2: float = 0.05,
    max_iterations: int = 60,
    max_rows: int = 8000,
    max_bytes: int = 24 << 20,
) -> QualityModel:
    """Train on documents (``doc_id``, ``text``) and their ratings (``doc_id``, ``label``) on any numeric scale.

    The training sample is bounded by ``max_rows`` and ``max_bytes``. Rows with nulls are ignored, and a document may
    have several ratings. With only one distinct grade the model always predicts it; with no ratings it predicts 0.
    """
    labels_df = ratings.select("doc_id", F.col("label").cast("double"))
    sample_df = sample_labelled_documents(documents, labels_df, max_rows, max_bytes)
    features_df = with_text_udf_columns(
        sample_df, _feature_lists, slots="array<int>", values="array<float>"
    )
    table = features_df.drop("text").toArrow().sort_by("place")
    grades, label_indices = np.unique(table["label"].to_numpy(), return_inverse=True)
    weights = np.zeros(1 << HASH_BITS, np.float32)
    if len(grades) < 2:
        return QualityModel(
            grades if len(grades) else np.zeros(1), np.empty(0), weights
        )

    feature_indices, values = (
        table[name].combine_chunks() for name in ("slots", "values")
    )
    is_active = (
        np.bincount(feature_indices.flatten().to_numpy(), minlength=len(weights)) > 0
    )
    columns = (np.cumsum(is_active) - 1)[feature_indices.flatten().to_numpy()]
    matrix = (
        feature_indices.value_parent_indices().to_numpy(),
        columns,
        values.flatten().to_numpy(),
    )
    num_thresholds = len(grades) - 1
    loss_fn = partial(
        ordinal_loss,
        cuts=num_thresholds,
        matrix=matrix,
        truth=label_indices,
        importance=table["weight"].to_numpy(),
        l2=l2,
    )
    fitted_params = _minimise_lbfgs(
        loss_fn, np.zeros(num_thresholds + is_active.sum()), max_iterations
    )
    weights[is_active] = fitted_params[num_thresholds:]
    return QualityModel(
        grades, _decode_thresholds(fitted_params[:num_thresholds]), weights
    )


def grade_quality(
    documents: DataFrame,
    model: QualityModel,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of ``min_grade`` or higher) and ``selected`` for each ``text``.

    A text is selected if its tail probability is at least ``min_probability``. Long texts are not truncated: they are
    processed in sections, keeping only their distinct bigrams in memory. A null text is graded as an empty one, which
    has a latent score of 0. Every row is graded, including duplicates. Existing columns with the new names are replaced
    and all others pass through. Empty input produces empty output.
    """
    get_model = broadcast_model(documents, model)
    output_types = {"expected_grade": "double", "tail_probability": "double"}
    graded_df = with_text_udf_columns(
        documents, lambda texts: get_model().predict(texts, min_grade), **output_types
    )
    return graded_df.withColumn(
        "selected", F.col("tail_probability") >= min_probability
    )


def ordinal_loss(
    parameters: np.ndarray,
    cuts: int,
    matrix: tuple,
    truth: np.ndarray,
    importance: np.ndarray,
    l2: float,
) -> tuple[float, np.ndarray]:
    """Return the L2-regularised negative log-likelihood and its gradient for a COO matrix (rows, columns, values).

    ``parameters`` holds the first threshold, the logs of the ``cuts - 1`` gaps between consecutive thresholds, and the
    feature weights. ``truth`` holds the label indices and ``importance`` the sample weights.
    """
    (rows, columns, values), raw_thresholds, weights = (
        matrix,
        parameters[:cuts],
        parameters[cuts:],
    )
    bounds = np.concatenate([[-np.inf], _decode_thresholds(raw_thresholds), [np.inf]])
    scores = np.bincount(rows, weights[columns] * values, len(truth))
    p_at_least = sigmoid(scores - bounds[truth])
    p_above = sigmoid(scores - bounds[truth + 1])
    likelihoods = np.maximum(p_at_least - p_above, 1e-300)
    grad_lower = importance * p_at_least * (1 - p_at_least) / likelihoods
    grad_upper = -importance * p_above * (1 - p_above) / likelihoods
    grad_thresholds = (
        np.bincount(truth, grad_lower, cuts + 2)
        + np.bincount(truth + 1, grad_upper, cuts + 2)
    )[1:-1]
    grad_raw_thresholds = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
        1, np.exp(raw_thresholds[1:])
    )
    grad_weights = l2 * weights - np.bincount(
        columns, (grad_lower + grad_upper)[rows] * values, len(weights)
    )
    return l2 / 2 * weights @ weights - importance @ np.log(
        likelihoods
    ), np.concatenate([grad_raw_thresholds, grad_weights])


def _decode_thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(raw_thresholds[0], np.exp(raw_thresholds[1:])))


def _minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    """Minimise ``loss_fn`` from the initial ``params`` using L-BFGS with a backtracking line search."""
    (loss, gradient), history = loss_fn(params), deque(maxlen=6)
    for _ in range(max_iterations):
        if np.abs(gradient).max() < 1e-6:
            break
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction -= alphas[-1] * grad_delta
        step, grad_delta = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        direction *= step @ grad_delta / (grad_delta @ grad_delta)
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
        while (
            not (trial := loss_fn(params + direction))[0]
            <= loss + 1e-4 * gradient @ direction
        ):
            direction /= 2
        if direction @ (trial[1] - gradient) > 0:
            history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial
    return params


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extract word, word shape, length and repetition features as a COO matrix (rows, feature indices, values)."""
    word_counts = np.zeros(len(texts), np.int64)
    feature_counts = [None, None]
    bigrams = []
    for section in iter_hashed_sections(texts, overlap=1):
        text_indices = section.owners
        hashes = section.hashes
        non_overlap = slice(section.carried, None)
        word_counts += np.bincount(text_indices[non_overlap], minlength=len(texts))
        for feature_type, tokens in enumerate(
            [hashes[non_overlap], _hash_word_shapes(section.words)]
        ):
            feature_counts[feature_type] = _accumulate_counts(
                text_indices[non_overlap] << HASH_BITS
                | _hash_to_feature_indices(tokens),
                feature_counts[feature_type],
            )
        bigram_keys = text_indices[1:] << 32 | (
            hashes[:-1] * GOLDEN_GAMMA + hashes[1:] >> 32
        ).view(np.int64)
        bigrams.append(distinct(bigram_keys[text_indices[1:] == text_indices[:-1]]))

    word_counts = np.maximum(word_counts, 1)
    feature_blocks = []
    for keys, counts in feature_counts:
        rows = keys >> HASH_BITS
        feature_indices = keys & (1 << HASH_BITS) - 1
        feature_blocks.append(
            (rows, feature_indices, np.sqrt(counts / word_counts[rows]))
        )
    repetition_ratio = (
        word_counts
        - 1
        - np.bincount(union_distinct(bigrams) >> 32, minlength=len(texts))
    ) / word_counts
    for feature_type, levels in enumerate(
        [2 * np.log2(word_counts), REPETITION_LEVELS * repetition_ratio], start=1
    ):
        rows, level = compute_ragged_indices(levels.astype(int))
        feature_blocks.append(
            (
                rows,
                _hash_to_feature_indices(
                    mix64(level.view(np.uint64) + (feature_type << 32))
                ),
                np.full(len(rows), LEVEL_VALUE),
            )
        )
    return tuple(map(np.concatenate, zip(*feature_blocks)))


def _hash_word_shapes(words: Words) -> np.ndarray:
    """Hash each word's shape: the classes of its first character, its last two, and the character after it."""
    positions = (
        words.starts,
        np.maximum(words.ends - 2, words.starts),
        words.ends - 1,
        words.ends,
    )
    return mix64(
        sum(
            _CHAR_SHAPES[words.data[position]] << 8 * byte
            for byte, position in enumerate(positions)
        )
    )


def _accumulate_counts(
    keys: np.ndarray, previous: tuple[np.ndarray, np.ndarray] | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and their counts, merged with any ``previous`` keys and counts."""
    keys, counts = np.unique(keys, return_counts=True)
    if previous is None:
        return keys, counts
    keys, inverse = np.unique(np.concatenate([previous[0], keys]), return_inverse=True)
    return keys, np.bincount(inverse, np.concatenate([previous[1], counts]))


def _hash_to_feature_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - HASH_BITS).view(np.int64)


def _feature_lists(texts: pa.Array) -> list[pa.Array]:
    rows, feature_indices, values = _extract_features(texts)
    order = np.argsort(rows, kind="stable")
    counts = np.bincount(rows, minlength=len(texts))
    return [
        to_list_array(feature_indices[order].astype(np.int32), counts),
        to_list_array(values[order].astype(np.float32), counts),
    ]
