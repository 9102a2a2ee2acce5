"""Passage-level deduplication with a sparse suffix array (based on Grabowski and Raniszewski, 2015).

Each window of ``min_words`` words has a *seed*, or minimizer: the n-gram of half the window length with the smallest
hash. Identical windows have the same seed at the same offset, so only suffixes that start at a seed are indexed, about
four per ``min_words`` words. Suffixes are bucketed by seed and sorted. Comparing adjacent suffixes extends a match to
the right, and doing the same on reversed left contexts extends it to the left. A window is a duplicate when the match
covers it in both directions.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    binary_array_to_matrix,
    to_list_array,
    mix64,
    is_run_start,
)
from fleetgauge.llm.frames import (
    prevent_udf_pushdown,
    group_offsets,
    limit_arrow_batch_size,
    map_groups,
    deduplicate_by_key,
    unpack_row_struct,
)
from fleetgauge.llm.words import (
    HashedSection,
    iter_chunks,
    hash_ngrams,
    iter_hashed_sections,
    concat_text_bytes,
    find_word_bounds,
)
from fleetgauge.operators.joins import join_skewed, join_large
from fleetgauge.sources.scratch import materialize

_SPANS_SCHEMA = "doc_id long, start int, end int, fingerprint long"
_CLEANED_TEXT_SCHEMA = (
    "text string, removed_words long, removed_spans array<struct<start: int, end: int>>"
)


def remove_repeated_passages(
    documents: DataFrame, min_words: int = 50, max_bucket_size: int = 2048
) -> DataFrame:
    """Remove from each ``text`` every sequence of ``min_words`` words that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id`` and then by position, and the first is kept. Words are split on ASCII
    whitespace and compared by case-sensitive hash; whitespace differences are ignored. Returns all input columns with
    ``text`` cleaned, and adds or overwrites ``removed_words`` and ``removed_spans`` (zero-based, end-exclusive word
    index ranges). Seeds with more than ``max_bucket_size`` suffixes are salted into sub-buckets of about that size,
    which are sorted separately and then reconciled. This does not change the result.

    A duplicate that overlaps its own first occurrence removes part of it: a short line repeated many times in a row is
    reduced to one copy. Texts without duplicates, including null and empty ones, are unchanged. Long texts are read in
    sections without truncation, and removing spans from one takes four copies of it in memory. Rows with a null id are
    dropped, and rows that share an id are deduplicated, keeping the greatest text. Empty input gives an empty result.
    """
    if min_words < 2:
        raise ValueError(f"a passage needs at least two words, not {min_words}")
    processor = _SuffixProcessor(min_words)
    documents = deduplicate_by_key(limit_arrow_batch_size(documents), "doc_id", "text")
    rows = documents.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))

    # Most seeds are unique, so only shuffle the context words of repeated seeds.
    texts = rows.select("doc_id", "row.text")
    seeds = materialize(
        texts.mapInArrow(processor.seeds, "doc_id long, number int, seed long")
    )
    repeated_seeds = seeds.groupBy("seed").count().where("count > 1")
    n_salts = F.ceil(F.col("count") / max_bucket_size)
    salt = (
        F.when(n_salts > 1, 1 + F.pmod(F.xxhash64("doc_id", "number"), n_salts))
        .otherwise(0)
        .cast("int")
    )
    candidate_list = F.collect_list(F.struct("number", salt.alias("part"))).alias(
        "chosen"
    )
    candidates_by_doc = (
        join_skewed(seeds, repeated_seeds, ["seed"])
        .groupBy("doc_id")
        .agg(candidate_list)
    )
    # Keep both joins against the full rows in one query plan so they reuse a single shuffle of the texts.
    contexts = join_large(rows, candidates_by_doc, ["doc_id"]).mapInArrow(
        processor.contexts,
        "seed long, part int, doc_id long, position int, before binary, after binary",
    )
    spans = _reconcile_spans(
        map_groups(
            contexts, ["seed", "part"], ["after"], processor.matches, _SPANS_SCHEMA
        )
    )
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )

    text = F.col("row.text")
    cleaned = prevent_udf_pushdown(
        F.arrow_udf(_remove_spans, _CLEANED_TEXT_SCHEMA)(
            F.when(F.col("spans").isNotNull(), text), "spans"
        )
    )
    return unpack_row_struct(
        join_large(rows, spans_by_doc, ["doc_id"], "left").select(
            "row", cleaned.alias("cut")
        ),
        documents.columns,
        text=F.coalesce("cut.text", text),
        removed_words=F.col("cut.removed_words"),
        removed_spans=F.col("cut.removed_spans"),
    )


def _reconcile_spans(spans: DataFrame) -> DataFrame:
    """Return confirmed duplicate spans, plus windows whose fingerprint occurs earlier in another sub-bucket."""
    is_confirmed = F.col("fingerprint").isNull()
    window_spec = Window.partitionBy(
        "fingerprint", F.when(is_confirmed, F.col("doc_id"))
    ).orderBy("doc_id", "start")
    return spans.withColumn("place", F.row_number().over(window_spec)).where(
        is_confirmed | (F.col("place") > 1)
    )


class _Seeds(NamedTuple):
    """Per-seed arrays: text index, seed number within the text, hash, start, and first and last window start.

    Starts are word offsets within a section. A seed whose windows span two sections appears once in each.
    """

    owners: np.ndarray
    numbers: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    first_windows: np.ndarray
    last_windows: np.ndarray


@dataclass(frozen=True)
class _SuffixProcessor:
    """Executor-side suffix array operations for windows of ``width`` words."""

    width: int

    @property
    def reach(self) -> int:
        """The number of words in a window outside its seed."""
        return self.width // 2

    def select(self, texts: pa.Array) -> Iterator[tuple[HashedSection, _Seeds]]:
        """Yield each hashed section of a chunk of texts with its seeds."""
        seed_counts = np.zeros(len(texts), np.int64)
        for section in iter_hashed_sections(texts, self.width - 1):
            ngrams = hash_ngrams(section.hashes, self.width - self.reach)
            text_idx = section.owners
            # Pack the position into the low 32 bits, so the minimum key locates the seed and ties pick the leftmost.
            keys = ngrams >> 32 << 32 | np.arange(len(ngrams), dtype=np.uint64)
            covered = 1
            while covered <= self.reach:
                step = min(covered, self.reach + 1 - covered)
                keys = np.minimum(keys[:-step], keys[step:])
                covered = covered + step
            windows = np.flatnonzero(
                text_idx[: len(keys)] == text_idx[self.width - 1 :]
            )
            positions = keys[windows].astype(np.uint32).astype(np.int64)
            is_first = is_run_start(positions)
            starts = positions[is_first]
            first_windows = windows[is_first]
            last_windows = windows[np.roll(is_first, -1)]
            text_idx = text_idx[starts]
            numbers = (
                seed_counts[text_idx]
                + np.arange(len(text_idx))
                - np.searchsorted(text_idx, text_idx)
            )
            seed_counts += np.bincount(text_idx, minlength=len(texts))
            yield section, _Seeds(
                text_idx,
                numbers.astype(np.int32),
                ngrams[starts].view(np.int64),
                starts,
                first_windows,
                last_windows,
            )

    def seeds(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the seeds of each text, numbered sequentially within the text."""
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_chunks(batch["text"])
        ):
            for _, seeds in self.select(chunk["text"]):
                doc_ids = chunk["doc_id"].take(seeds.owners)
                yield pa.record_batch(
                    {"doc_id": doc_ids, "number": seeds.numbers, "seed": seeds.hashes}
                )

    def contexts(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each candidate seed with its reversed left context and right context, zero-padded past its windows."""
        offsets = np.arange(self.reach)
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_chunks(batch["row"].field("text"))
        ):
            candidates = chunk["chosen"].flatten()
            pending_keys = (
                chunk["chosen"].value_parent_indices().to_numpy() << 32
                | candidates.field("number").to_numpy()
            )
            order = np.argsort(pending_keys)
            pending_keys = pending_keys[order]
            salts = candidates.field("part").take(order)
            for section, seeds in self.select(chunk["row"].field("text")):
                section_keys = seeds.owners << 32 | seeds.numbers
                n_matched = np.searchsorted(
                    pending_keys, section_keys.max(initial=-1), "right"
                )
                matched_idx = np.searchsorted(section_keys, pending_keys[:n_matched])
                text_idx, _, hashes, starts, first_windows, last_windows = (
                    column[matched_idx] for column in seeds
                )
                # Row i holds the hashes of the words immediately before word i.
                context_hashes = sliding_window_view(
                    np.pad(section.hashes.astype(np.uint32) | 1, self.reach), self.reach
                )
                before = context_hashes[starts, ::-1] * (
                    offsets < (starts - first_windows)[:, None]
                )
                after = context_hashes[starts + self.width] * (
                    offsets < (last_windows + self.reach - starts)[:, None]
                )
                yield pa.record_batch(
                    {
                        "seed": hashes,
                        "part": salts[:n_matched],
                        "doc_id": chunk["doc_id"].take(text_idx),
                        "position": section.positions(starts).astype(np.int32),
                        "before": to_binary_array(before),
                        "after": to_binary_array(after),
                    }
                )
                pending_keys = pending_keys[n_matched:]
                salts = salts[n_matched:]

    def matches(self, table: pa.Table) -> Iterator[pa.RecordBatch]:
        """Yield the span around each seed that duplicates an earlier span in the same bucket of sorted suffixes.

        Salted sub-buckets also emit their remaining windows with fingerprints, since an earlier occurrence may be in
        another sub-bucket.
        """
        doc_ids = table["doc_id"].to_numpy()
        positions = table["position"].to_numpy()
        before, after = (
            binary_array_to_matrix(table[side], np.uint32)
            for side in ("before", "after")
        )
        is_repeat = _find_repeated_windows(
            before,
            after,
            group_offsets(table, ["seed", "part"]),
            np.lexsort([positions, doc_ids]),
        )
        rows = np.flatnonzero(is_repeat.any(axis=1))
        max_left = self.reach - is_repeat[rows, ::-1].argmax(axis=1)
        min_left = is_repeat[rows].argmax(axis=1)
        ends = positions[rows] - min_left + self.width
        yield _build_span_batch(
            doc_ids[rows],
            positions[rows] - max_left,
            ends,
            pa.nulls(len(rows), pa.int64()),
        )

        salted_rows = np.flatnonzero(table["part"].to_numpy())
        (has_left, left_hashes), (has_right, right_hashes) = _hash_prefixes(
            before[salted_rows]
        ), _hash_prefixes(after[salted_rows])
        rows, n_left = np.nonzero(
            has_left & has_right[:, ::-1] & ~is_repeat[salted_rows]
        )
        context_hashes = mix64(
            left_hashes[rows, n_left] * GOLDEN_GAMMA
            + right_hashes[rows, self.reach - n_left]
        ).view(np.int64)
        rows = salted_rows[rows]
        starts = positions[rows] - n_left
        yield _build_span_batch(
            doc_ids[rows],
            starts,
            starts + self.width,
            table["seed"].to_numpy()[rows] ^ context_hashes,
        )


def _find_repeated_windows(
    before: np.ndarray,
    after: np.ndarray,
    bucket_offsets: np.ndarray,
    corpus_order: np.ndarray,
) -> np.ndarray:
    """Flag, per suffix and ``n``, whether an earlier suffix has the same window starting ``n`` words before the seed.

    Suffixes that share a context prefix on one side form a contiguous run when sorted by that side's context.
    """
    n_suffixes, context_len = before.shape
    left_order = np.lexsort(
        [
            before.view(f"V{4 * context_len}")[:, 0],
            np.repeat(bucket_offsets[:-1], np.diff(bucket_offsets)),
        ]
    )
    right_lcp = _common_prefix_lengths(after, bucket_offsets)
    left_lcp = _common_prefix_lengths(before[left_order], bucket_offsets)
    left_ranks = np.argsort(left_order)[corpus_order]
    is_repeat = np.ones((n_suffixes, context_len + 1), bool)
    for n_left in range(context_len + 1):
        right_runs = np.cumsum(right_lcp < context_len - n_left)
        left_runs = np.cumsum(left_lcp < n_left)
        _, first_idx = np.unique(
            right_runs[corpus_order] * (n_suffixes + 1) + left_runs[left_ranks],
            return_index=True,
        )
        is_repeat[corpus_order[first_idx], n_left] = False
    return is_repeat


def _common_prefix_lengths(
    contexts: np.ndarray, bucket_offsets: np.ndarray
) -> np.ndarray:
    """Return each row's longest common prefix (LCP) with the previous row, in words, or -1 at the start of a bucket."""
    is_match = (contexts == np.roll(contexts, 1, axis=0)) & (contexts != 0)
    lcp = np.pad(is_match, ((0, 0), (0, 1))).argmin(axis=1)
    lcp[bucket_offsets[:-1]] = -1
    return lcp


def _hash_prefixes(contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and prefix length ``n`` from 0, return whether the row has ``n`` words and the prefix's hash."""
    words = np.pad(contexts, ((0, 0), (1, 0)), constant_values=1).astype(np.uint64)
    return words != 0, np.cumsum(
        mix64(words + GOLDEN_GAMMA * np.arange(words.shape[1], dtype=np.uint64)), axis=1
    )


def _build_span_batch(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, fingerprints: np.ndarray
) -> pa.RecordBatch:
    columns = [doc_ids, starts.astype(np.int32), ends.astype(np.int32), fingerprints]
    return pa.record_batch(columns, ["doc_id", "start", "end", "fingerprint"])


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_spans_in_chunk(texts[chunk], spans[chunk])
            for chunk in iter_chunks(texts)
        ]
    )


def _remove_spans_in_chunk(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge and remove each text's spans with their trailing whitespace (leading whitespace at the end of a text)."""
    # Pack the row index into the high 32 bits of each word index so spans from different texts never merge.
    bases = spans.value_parent_indices().to_numpy() << 32
    starts, ends = (
        bases + spans.flatten().field(name).to_numpy() for name in ("start", "end")
    )
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    is_new_span = starts > np.append(-1, ends)[:-1]
    (text_idx, starts), ends = np.divmod(starts[is_new_span], 1 << 32), ends[
        np.roll(is_new_span, -1)
    ] % (1 << 32)

    boundary_words = np.concatenate([starts - 1, starts, ends - 1, ends])
    bounds = find_word_bounds(texts, np.tile(text_idx, 4), boundary_words).reshape(
        2, 4, len(text_idx)
    )
    (_, first_starts, _, next_starts), (previous_ends, _, last_ends, _) = bounds
    data, offsets = concat_text_bytes(texts)
    keep_mask = np.ones(len(data), bool)
    lengths = np.diff(offsets) - 1
    has_neighbour = [next_starts >= 0, previous_ends >= 0]
    byte_starts = offsets[text_idx] + np.select(
        has_neighbour, [first_starts, previous_ends], 0
    )
    byte_ends = offsets[text_idx] + np.select(
        has_neighbour, [next_starts, last_ends], lengths[text_idx]
    )
    keep_mask[offsets[1:] - 1] = False
    for row, byte_start, byte_end in zip(text_idx, byte_starts, byte_ends):
        keep_mask[byte_start:byte_end] = False
        lengths[row] -= byte_end - byte_start
    span_counts = np.bincount(text_idx, minlength=len(texts))
    changed_rows = pa.array(np.arange(len(texts)), mask=span_counts == 0)
    merged_spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    columns = [
        to_binary_array(data[keep_mask], lengths).view(pa.string()).take(changed_rows),
        np.bincount(text_idx, ends - starts, len(texts)).astype(np.int64),
        to_list_array(merged_spans, span_counts),
    ]
    return pa.StructArray.from_arrays(
        columns, ["text", "removed_words", "removed_spans"]
    )
