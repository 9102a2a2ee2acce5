"""Tokenise batches of texts into words and hash them, operating directly on UTF-8 bytes."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetgauge.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    compute_ragged_indices,
    mix64,
    is_run_start,
)

WHITE_SPACE = b" \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
_SPACE = re.compile(b"[%b]" % WHITE_SPACE)

# Texts are processed in chunks of about this many bytes to bound task memory and stay CPU cache-friendly.
CHUNK_BYTES = 1 << 19


def iter_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch into slices of whole texts. A slice exceeds ``size`` bytes by at most its last text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    chunk_starts = np.flatnonzero(
        is_run_start(counts_to_offsets(lengths + 1)[:-1] // size)
    )
    return (
        slice(start, end)
        for start, end in pairwise([*chunk_starts.tolist(), len(texts)])
    )


def iter_sections(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Yield (first row index, section) pairs, where a section is a run of whole texts or one piece of a long text.

    Long texts are split after the first whitespace beyond ``CHUNK_BYTES``, so words stay intact and the split points
    do not depend on batching.
    """
    first_row = 0
    for long_row in np.flatnonzero(
        pc.binary_length(texts).fill_null(0).to_numpy() > CHUNK_BYTES
    ).tolist():
        if first_row < long_row:
            yield first_row, texts[first_row:long_row]
        data = texts[long_row].as_buffer()
        start = 0
        first_row = long_row + 1
        while start < len(data):
            end = (
                match.end()
                if (match := _SPACE.search(data, start + CHUNK_BYTES))
                else len(data)
            )
            yield long_row, pa.array([data[start:end].to_pybytes()], pa.string())
            start = end
    if first_row < len(texts):
        yield first_row, texts[first_row:]


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, each newline-terminated, and their offsets. Nulls count as empty."""
    empty, newline = (pa.scalar(text, pa.large_string()) for text in ("", "\n"))
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.large_string()).fill_null(empty), empty, newline
    )
    offsets = counts_to_offsets(pc.binary_length(terminated).to_numpy())
    return np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1]), offsets


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` consecutive hashes."""
    num_ngrams = max(len(hashes) - width + 1, 0)
    ngrams = np.full(num_ngrams, width, np.uint64)
    for offset in range(width):
        ngrams *= GOLDEN_GAMMA
        ngrams += hashes[offset : offset + num_ngrams]
    return mix64(ngrams)


@dataclass(frozen=True)
class Words:
    """Tokenised texts. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``, stored as byte ranges of ``data``."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> Self:
        """Split texts on runs of ASCII ``separators``, which must include the newline character."""
        data, text_offsets = concat_text_bytes(texts)
        in_word = np.frombuffer(
            data.tobytes().translate(
                bytes(byte not in separators for byte in range(256))
            ),
            bool,
        )
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of the text containing each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading eight bytes at a time."""
        lane_counts = (self.ends - self.starts + 7) >> 3
        word_idx, lane_idx = compute_ragged_indices(lane_counts)
        byte_offsets = self.starts[word_idx] + 8 * lane_idx
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        values = np.ndarray(len(self.data), "<u8", padded, strides=1)[byte_offsets]
        excess_bits = (8 * np.maximum(byte_offsets + 8 - self.ends[word_idx], 0)).view(
            np.uint64
        )
        salts = (64 * lane_idx.view(np.uint64) + excess_bits + 1) * GOLDEN_GAMMA
        prefix_sums = np.cumsum(mix64((values << excess_bits) + salts))
        return np.diff(prefix_sums[np.cumsum(lane_counts) - 1], prepend=np.uint64(0))


@dataclass(frozen=True)
class HashedSection:
    """A section's word hashes, preceded by ``carried`` words of overlap from the previous section.

    ``owners`` holds each word's row index in the chunk. ``skipped`` counts the words of that text before the overlap.
    """

    words: Words
    owners: np.ndarray
    hashes: np.ndarray
    carried: int
    skipped: int

    def positions(self, indices: np.ndarray) -> np.ndarray:
        """Convert indices into ``hashes`` to word positions within their texts."""
        return (
            self.skipped + indices - np.searchsorted(self.owners, self.owners[indices])
        )


def iter_hashed_sections(
    texts: pa.Array, overlap: int, tokenise: Callable[[pa.Array], Words] = Words.of
) -> Iterator[HashedSection]:
    """Yield a chunk's hashed words by section. Each n-gram of ``overlap + 1`` words appears in exactly one section."""
    row_indices = np.empty(0, np.int64)
    hashes = np.empty(0, np.uint64)
    words_seen = np.zeros(len(texts), np.int64)
    for first_row, section in iter_sections(texts):
        words = tokenise(section)
        num_carried = min(overlap, int(words_seen[first_row]))
        row_indices = np.concatenate(
            [row_indices[len(row_indices) - num_carried :], first_row + words.owners()]
        )
        hashes = np.concatenate([hashes[len(hashes) - num_carried :], words.hashes()])
        yield HashedSection(
            words,
            row_indices,
            hashes,
            num_carried,
            int(words_seen[first_row]) - num_carried,
        )
        words_seen[first_row : first_row + len(section)] += words.counts


def find_word_bounds(
    texts: pa.Array, row_indices: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the start and end byte offsets of the given words within their texts, or -1 for missing words."""
    bounds = np.full((2, len(row_indices)), -1)
    words_seen, bytes_seen = np.zeros((2, len(texts)), np.int64)
    for first_row, section in iter_sections(texts):
        words = Words.of(section)
        rows = slice(first_row, first_row + len(section))
        local_pos = positions - words_seen[row_indices]
        words_seen[rows] += words.counts
        hits = np.flatnonzero((local_pos >= 0) & (positions < words_seen[row_indices]))
        text_idx = row_indices[hits] - first_row
        word_idx = words.offsets[text_idx] + local_pos[hits]
        shift = bytes_seen[row_indices[hits]] - words.text_offsets[text_idx]
        bounds[:, hits] = words.starts[word_idx] + shift, words.ends[word_idx] + shift
        bytes_seen[rows] += np.diff(words.text_offsets) - 1
    return bounds
