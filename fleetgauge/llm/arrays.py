"""Small numpy and Arrow idioms that tasks share."""

import numpy as np
import pyarrow as pa

# An odd 64-bit multiplier: the fractional part of the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values evenly over their range, one to one (the SplitMix64 finaliser)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def compute_ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of these lengths laid end to end: the run of each element, and its place within that run."""
    runs = np.repeat(np.arange(len(counts)), counts)
    return runs, np.arange(len(runs)) - counts_to_offsets(counts)[runs]


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first one does."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order. For hashes, sorting is far quicker than ``np.unique``."""
    values = np.sort(values)
    return values[is_run_start(values)]


def union_distinct(sets: list[np.ndarray]) -> np.ndarray:
    """The union of one or more results of ``distinct``. The list is emptied, so that no value is held three times."""
    if len(sets) == 1:
        return sets.pop()
    values = np.concatenate(sets)
    sets.clear()
    values.sort()
    return values[is_run_start(values)]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """The logistic function, without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Each row turned into probabilities."""
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Values cut into lists of these lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def to_binary_array(values: np.ndarray, counts: np.ndarray | None = None) -> pa.Array:
    """The bytes of each row of a matrix or, given their lengths, of each run of a flat array."""
    counts = np.full(len(values), values.shape[1]) if counts is None else counts
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(counts) * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(counts), buffers).cast(
        pa.binary()
    )


def binary_array_to_matrix(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> np.ndarray:
    """The matrix whose rows are the values of a binary column. These are equally long, and there is at least one."""
    return np.frombuffer(
        b"".join(column.to_numpy(zero_copy_only=False)), dtype
    ).reshape(len(column), -1)
