"""Toxicity scoring with logistic regression trained by FTRL-Proximal (McMahan et al., KDD 2013).

Features are the 64-bit hashes of a text's unigrams, bigrams and 1-skip bigrams. They are binary and not normalised by
text length, so non-toxic text around an insult does not dilute it. Spark counts features over the training sample to
compute their scales, and feature selection is left entirely to L1 regularisation, which yields a sparse model.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import GOLDEN_GAMMA, distinct, to_list_array, mix64, sigmoid
from fleetgauge.llm.frames import broadcast_model, with_text_udf_columns
from fleetgauge.llm.training import sample_labelled_documents
from fleetgauge.llm.words import Words, iter_hashed_sections
from fleetgauge.sources.scratch import materialize

# Words are runs of letters, marks and digits.
_ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_OTHER_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]"
# Distances between the words of a pair: 1 for bigrams, 2 for skip-grams.
PAIR_DISTANCES = (1, 2)
# Dropout must retain an anchor feature: one with at least this document frequency and at least this fraction of the
# text's largest absolute feature value.
FREQUENT_FEATURE_COUNT = 12
NEARLY = 0.75
_FILTER_BITS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse linear model: sorted feature hashes, their non-zero weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's toxicity probability and its predicted label (1 if the probability is at least 0.5)."""
        row_indices, feature_indices = _lookup_features(texts, self.features)
        scores = sigmoid(
            self.intercept
            + np.bincount(row_indices, self.weights[feature_indices], len(texts))
        )
        return [scores, (scores >= 0.5).astype(np.int32)]


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser with per-coordinate learning rate ``alpha / (beta + sqrt(sum of squared gradients))``.

    Updates use feature dropout: insults tend to co-occur, and dropout makes each one predictive on its own. Dropout is
    skipped unless a frequent feature of near-maximum magnitude survives, as incidental words would gain weight instead.

    Regardless of sample size, training stops once an epoch lowers the mean loss by less than ``tolerance``. Rare
    features need several epochs to overcome ``l1`` before the loss can fall, hence ``min_epochs``.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 16.0
    l2: float = 0.1
    dropout: float = 0.5
    tolerance: float = 0.004
    min_epochs: int = 6
    max_epochs: int = 50

    def fit(
        self,
        examples: list[tuple[np.ndarray, float, float]],
        scales: np.ndarray,
        texts: np.ndarray,
    ) -> np.ndarray:
        """Fit weights to (feature indices, label, sample weight) examples. The last weight is an unpenalised intercept.

        ``scales`` holds the value each feature takes when present, and ``texts`` holds its document frequency.
        """
        z_sums = np.zeros(len(scales))
        grad_sq_sums = np.zeros(len(scales))
        rng = np.random.default_rng(0)
        magnitudes = np.append(np.abs(scales[:-1]), 0)
        frequent_magnitudes = np.where(texts >= FREQUENT_FEATURE_COUNT, magnitudes, -1)
        anchors = [
            np.flatnonzero(frequent_magnitudes[idx] >= NEARLY * magnitudes[idx].max())
            for idx, _, _ in examples
        ]

        def compute_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
            thresholded = z - z.clip(-self.l1, self.l1)
            thresholded[-1] = z[-1]
            return -thresholded / ((self.beta + sqrt_n) / self.alpha + self.l2)

        def update(
            active: np.ndarray,
            label: float,
            sample_weight: float,
            anchor_idx: np.ndarray,
        ) -> float:
            keep_mask = rng.random(len(active)) >= self.dropout
            if keep_mask[anchor_idx].any():
                keep_mask[-1] = True
                active = active[keep_mask]
            z = z_sums[active]
            n = grad_sq_sums[active]
            x = scales[active]
            weights = compute_weights(z, sqrt_n := np.sqrt(n))
            margin = weights @ x
            gradient = sample_weight * (sigmoid(margin) - label) * x
            grad_sq_sums[active] = n = n + gradient**2
            z_sums[active] = z + gradient - weights * (np.sqrt(n) - sqrt_n) / self.alpha
            return sample_weight * np.logaddexp(0, -margin if label else margin)

        loss = np.inf
        for epoch in range(1, self.max_epochs + 1):
            prev_loss = loss
            loss = np.mean(
                [update(*example, idx) for example, idx in zip(examples, anchors)]
            )
            if epoch >= self.min_epochs and prev_loss - loss < self.tolerance:
                break
        return compute_weights(z_sums, np.sqrt(grad_sq_sums))


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    optimiser: Ftrl = Ftrl(),
    max_rows: int = 10_000,
    max_bytes: int = 32 << 20,
) -> ToxicityModel:
    """Train a model on documents (``doc_id``, ``text``) and labels (``doc_id``, ``label``), where 0 is non-toxic.

    ``max_rows`` and ``max_bytes`` cap the training sample and are the only limit on model size. Rows with nulls are
    ignored. If there are no toxic examples, the model scores every text as 0.
    """
    is_toxic = (F.col("label").cast("int") != 0).cast("int").alias("label")
    sample = materialize(
        sample_labelled_documents(
            documents, labels.select("doc_id", is_toxic), max_rows, max_bytes
        )
    )
    num_toxic, num_non_toxic = sample.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if not num_toxic:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), -np.inf)
    features, scales, doc_freqs = _compute_feature_scales(
        sample, num_toxic, num_non_toxic
    )
    coefs = optimiser.fit(
        _collect_training_examples(sample, features),
        np.append(scales, 1),
        np.append(doc_freqs, 0),
    )
    pa.default_memory_pool().release_unused()
    weights = scales * coefs[:-1]
    return ToxicityModel(
        features[weights != 0], weights[weights != 0], float(coefs[-1])
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` and ``predicted`` (1 if score >= 0.5) columns, computed over the full ``text``.

    Null and empty texts get the intercept-only score. Every row is scored, including duplicates; other columns pass
    through, and empty input gives empty output. Long texts are processed in sections, at the cost of one extra copy.
    """
    get_model = broadcast_model(documents, model)
    return with_text_udf_columns(
        documents,
        lambda texts: get_model().predict(texts),
        score="double",
        predicted="int",
    )


def _words(texts: pa.Array) -> Words:
    return Words.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_SEPARATORS, " "),
        _ASCII_SEPARATORS,
    )


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, hashes) for unigrams, bigrams and skip-grams. Section overlaps repeat some occurrences."""
    for section in iter_hashed_sections(texts, max(PAIR_DISTANCES), _words):
        row_indices = section.owners
        hashes = section.hashes
        yield row_indices, hashes
        for distance in PAIR_DISTANCES:
            same_row = row_indices[:-distance] == row_indices[distance:]
            pair_hashes = mix64(
                hashes[:-distance] * GOLDEN_GAMMA + hashes[distance:] + distance
            )
            yield row_indices[distance:][same_row], pair_hashes[same_row]


def _feature_sets(texts: pa.Array) -> list[pa.Array]:
    row_indices, hashes = map(np.concatenate, zip(*_extract_features(texts)))
    order = np.argsort(row_indices, kind="stable")
    hashes, offsets = hashes[order].view(np.int64), np.searchsorted(
        row_indices[order], np.arange(len(texts) + 1)
    )
    feature_sets = [distinct(hashes[start:end]) for start, end in pairwise(offsets)]
    return [
        to_list_array(
            np.concatenate(feature_sets), [len(features) for features in feature_sets]
        )
    ]


def _lookup_features(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row index, feature index) pairs for the ``features`` that occur in ``texts``."""
    # Prefilter on the leading hash bits to discard nearly all unknown features before the binary search.
    prefix_filter = np.zeros(1 << _FILTER_BITS, bool)
    prefix_filter[features >> 64 - _FILTER_BITS] = True
    packed_pairs = []
    for row_indices, hashes in _extract_features(texts):
        candidates = np.flatnonzero(
            prefix_filter[(hashes >> 64 - _FILTER_BITS).view(np.int64)]
        )
        indices = np.minimum(
            np.searchsorted(features, hashes[candidates]), len(features) - 1
        )
        packed_pairs.append(
            distinct(
                (row_indices[candidates] << 32 | indices)[
                    features[indices] == hashes[candidates]
                ]
            )
        )
    return np.divmod(distinct(np.concatenate(packed_pairs)), 1 << 32)


def _feature_indices(texts: pa.Array, features: np.ndarray) -> list[pa.Array]:
    row_indices, feature_indices = _lookup_features(texts, features)
    return [
        to_list_array(
            feature_indices.astype(np.int32),
            np.bincount(row_indices, minlength=len(texts)),
        )
    ]


def _collect_training_examples(
    sample: DataFrame, features: np.ndarray
) -> list[tuple[np.ndarray, float, float]]:
    """Collect the sample as shuffled examples for ``Ftrl.fit``. Feature indices are views into a few shared arrays."""
    encoded = with_text_udf_columns(
        sample, partial(_feature_indices, features=features), active="array<int>"
    )
    table = encoded.select(
        F.array_append("active", len(features)).alias("active"),
        "label",
        "weight",
        "place",
    ).toArrow()
    feature_indices = (active.values.to_numpy() for active in table["active"])
    examples = list(
        zip(feature_indices, table["label"].to_pylist(), table["weight"].to_pylist())
    )
    return [examples[i] for i in np.argsort(table["place"].to_numpy())]


def _compute_feature_scales(
    sample: DataFrame, num_toxic: int, num_non_toxic: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sample's sorted feature hashes with their scales and document frequencies.

    The scale is the naive Bayes log-count ratio (Wang and Manning, 2012), with the favoured class's count reduced by
    one standard error. Features with a scale of 0 always have a zero gradient, so they are dropped.
    """
    feature_sets = with_text_udf_columns(sample, _feature_sets, features="array<long>")
    counts = (
        feature_sets.select("label", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("harmless"))
    )

    def clipped_log_ratio(
        count: Column, total: int, other_count: Column, other_total: int
    ) -> Column:
        smoothing = 1 / (total + other_total)
        ratio = ((count - F.sqrt(count)) / max(total, 1) + smoothing) / (
            other_count / max(other_total, 1) + smoothing
        )
        return F.greatest(F.log(ratio), F.lit(0.0))

    toxic_counts = (F.col("toxic"), num_toxic)
    non_toxic_counts = (F.col("harmless"), num_non_toxic)
    scale = clipped_log_ratio(*toxic_counts, *non_toxic_counts) - clipped_log_ratio(
        *non_toxic_counts, *toxic_counts
    )
    scaled = counts.select(
        "feature", scale.alias("value"), F.expr("int(toxic + harmless)")
    ).where("value != 0")
    hashes, scales, doc_freqs = (
        column.to_numpy() for column in scaled.toArrow().columns
    )
    order = np.argsort(hashes.view(np.uint64))
    return hashes[order].view(np.uint64), scales[order], doc_freqs[order]
