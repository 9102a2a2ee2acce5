"""Language identification with a byte-level convolutional network (based on Kim, 2014, and Zhang et al., 2015).

Each text is split into fixed-length windows. Filters of several widths are convolved over a window's one-hot encoded
bytes, followed by max pooling and a softmax over languages. Log probabilities are then summed across all windows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fleetgauge.llm.arrays import counts_to_offsets, softmax
from fleetgauge.llm.frames import with_text_udf_columns
from fleetgauge.llm.training import sample_labelled_documents
from fleetgauge.llm.words import concat_text_bytes

UNDETERMINED = "und"
WINDOW_BYTES = 64
WINDOW_BATCH_SIZE = 64
# Maximum number of windows extracted at a time, regardless of text length.
WINDOWS_HELD = 4096
# Windows are padded with a byte that never occurs in UTF-8.
PADDING = 0xFF
LEARNING_RATE = 0.02


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. Each kernel has shape (width, 256 byte values, filters)."""

    languages: list[str]
    log_priors: np.ndarray
    kernels: list[np.ndarray]
    weights: np.ndarray
    biases: np.ndarray

    def responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Convolve windows (one per column) into a feature map per kernel, with shape (position, window, filter)."""
        feature_maps = []
        for kernel in self.kernels:
            output_length = len(windows) - len(kernel) + 1
            feature_map = kernel[0].take(windows[:output_length], axis=0)
            for offset in range(1, len(kernel)):
                feature_map += kernel[offset].take(
                    windows[offset : offset + output_length], axis=0
                )
            feature_maps.append(feature_map)
        return feature_maps

    def forward(self, feature_maps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's activations after max pooling and ReLU, and its language probabilities."""
        pooled = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
        )
        return pooled, softmax(
            np.einsum("wf,fl->wl", pooled, self.weights) + self.biases
        )

    def gradients(self, windows: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss with respect to the kernels, weights and biases."""
        feature_maps = self.responses(windows)
        pooled, logit_grads = self.forward(feature_maps)
        logit_grads[np.arange(len(truth)), truth] -= 1
        logit_grads /= len(truth)
        pooled_grads = np.hsplit(
            logit_grads @ self.weights.T * (pooled > 0), len(self.kernels)
        )
        kernel_grads = [np.zeros_like(kernel) for kernel in self.kernels]
        for kernel_grad, feature_map, pooled_grad in zip(
            kernel_grads, feature_maps, pooled_grads
        ):
            max_positions, (window_indices, filter_indices) = feature_map.argmax(
                axis=0
            ), np.indices(pooled_grad.shape)
            for offset in range(len(kernel_grad)):
                np.add.at(
                    kernel_grad[offset],
                    (windows[max_positions + offset, window_indices], filter_indices),
                    pooled_grad,
                )
        return [*kernel_grads, pooled.T @ logit_grads, logit_grads.sum(axis=0)]

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Sum the window log probabilities for each text and language."""
        data, offsets = concat_text_bytes(texts)
        # Overlap the windows so that every filter is applied at every byte position.
        stride = WINDOW_BYTES - max(map(len, self.kernels)) + 1
        window_offsets = counts_to_offsets(-(-np.diff(offsets) // stride))
        totals = np.zeros((len(self.languages), len(texts)))
        for start in range(0, window_offsets[-1], WINDOWS_HELD):
            window_indices = np.arange(
                start, min(start + WINDOWS_HELD, window_offsets[-1])
            )
            text_indices = np.searchsorted(window_offsets, window_indices, "right") - 1
            windows = _extract_byte_windows(
                data,
                offsets[text_indices]
                + (window_indices - window_offsets[text_indices]) * stride,
                offsets[text_indices + 1],
            )
            batches = np.array_split(
                windows, -(-len(text_indices) // WINDOW_BATCH_SIZE), axis=1
            )
            probs = np.vstack(
                [
                    self.forward(self.responses(batch.astype(np.intp, order="C")))[1]
                    for batch in batches
                ]
            )
            # The epsilon prevents a single window in another language from dominating the sum.
            for total, log_probs in zip(
                totals, np.log(probs.T.astype(np.float64, order="C") + 1e-4)
            ):
                np.add.at(total, text_indices, log_probs)
        return totals.T

    def predict(self, texts: pa.Array) -> list[pa.Array]:
        """Return the most likely language of each full text, and its probability."""
        if not self.languages:
            return [pa.array([UNDETERMINED] * len(texts)), np.zeros(len(texts))]
        posteriors = softmax(self.evidence(texts) + self.log_priors)
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        predictions = pa.array(self.languages).take(posteriors.argmax(axis=1))
        return [
            pc.if_else(has_letter, predictions, UNDETERMINED),
            pc.if_else(has_letter, posteriors.max(axis=1), 0.0),
        ]


def fit_language_model(
    documents: DataFrame,
    widths: tuple[int, ...] = (2, 3, 5),
    filters: int = 16,
    steps: int = 1500,
    max_rows: int = 8000,
    max_bytes: int = 16 << 20,
) -> LanguageModel:
    """Train on documents (``doc_id``, ``text``, ``lang``) with Adam, sampling windows uniformly across languages.

    The training sample is bounded by ``max_rows`` and ``max_bytes``. Rows with a null in those columns or with no
    letters are ignored, and a model without training data predicts ``und``. Increase ``filters`` for many languages.
    """
    with_letters = documents.where(documents["text"].rlike(r"\p{L}"))
    labels = documents.selectExpr("doc_id", "string(lang) AS label")
    sample = sample_labelled_documents(
        with_letters, labels, max_rows, max_bytes
    ).toArrow()
    sample = sample.sort_by([("label", "ascending"), ("place", "ascending")])
    languages, class_starts, class_sizes = np.unique(
        sample["label"].to_numpy(), return_index=True, return_counts=True
    )
    rng = np.random.default_rng(0)
    model = LanguageModel(
        languages.tolist(),
        np.log(sample["weight"].to_numpy()[class_starts] * class_sizes),
        [
            0.1 * rng.standard_normal((width, 256, filters), np.float32)
            for width in widths
        ],
        0.1 * rng.standard_normal((len(widths) * filters, len(languages)), np.float32),
        np.zeros(len(languages), np.float32),
    )
    if len(languages) < 2:
        return model

    data, offsets = concat_text_bytes(sample["text"].combine_chunks())
    parameters = [*model.kernels, model.weights, model.biases]
    moments = [np.zeros((2, *parameter.shape), np.float32) for parameter in parameters]
    for step in range(1, steps + 1):
        targets = rng.integers(len(languages), size=WINDOW_BATCH_SIZE)
        text_indices = class_starts[targets] + rng.integers(class_sizes[targets])
        starts = rng.integers(offsets[text_indices], offsets[text_indices + 1])
        # Randomly truncate some windows to mimic short texts and the last window of a text.
        ends = np.minimum(
            starts + rng.integers(1, 4 * WINDOW_BYTES, len(text_indices)),
            offsets[text_indices + 1],
        )
        gradients = model.gradients(
            _extract_byte_windows(data, starts, ends).astype(np.intp, order="C"),
            targets,
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / (steps + 1))
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for parameter, (first_moment, second_moment), gradient in zip(
            parameters, moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` for each ``text``, replacing existing columns of those names.

    A text that is null or has no letters gets ``und`` and 0. Ties resolve to the first language in sort order. Every
    row is scored, including duplicates, other columns pass through, and empty input gives empty output. Long texts are
    scored without truncation, at the cost of one extra copy in memory.
    """
    return with_text_udf_columns(
        documents, model.predict, lang_pred="string", score="double"
    )


def _extract_byte_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one column of bytes per start offset, padded from the corresponding end offset onward."""
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(positions < ends, data.take(positions, mode="clip"), PADDING)
