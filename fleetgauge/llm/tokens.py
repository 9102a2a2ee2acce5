"""Tokenize documents and split their token ids into pieces of bounded length."""

from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from fleetgauge.llm.arrays import (
    to_binary_array,
    to_list_array,
    counts_to_offsets,
    compute_ragged_indices,
)
from fleetgauge.llm.frames import limit_arrow_batch_size
from fleetgauge.llm.words import CHUNK_BYTES, iter_chunks

# Per-task limits: bytes of text per cache lookup, words in the token id cache, and words per tokenizer call.
LOOKUP_BYTES = 5 << 19
REMEMBERED_WORDS = 500_000
WORDS_PER_CALL = 512


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    max_length: int,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split results longer than ``max_length`` into pieces of that size.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document), ``length`` and ``ids``
    (packed little-endian uint32). The tokenizer file is read once and broadcast to the executors. If the tokenizer
    lowercases, splits on whitespace and punctuation and uses an end-of-word suffix, ``word_by_word`` produces the
    same ids several times faster by encoding each distinct word once.

    A null or empty text produces one piece containing only ``eos_id``. Duplicate rows and rows with a null id are
    included. Other columns are ignored, and empty input gives an empty result.
    """
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or (_CachedWordEncoder if word_by_word else _TextEncoder)(
                Tokenizer.from_str(tokenizer_json.value)
            )
            for row_slice in iter_chunks(batch["text"], encoder.chunk_bytes):
                ids, offsets = encoder.encode(batch["text"][row_slice])
                token_counts = np.diff(offsets) + 1
                text_idx, piece_idx = compute_ragged_indices(
                    -(-token_counts // max_length)
                )
                lengths = np.minimum(
                    token_counts[text_idx] - piece_idx * max_length, max_length
                )
                packed_ids = to_binary_array(
                    np.insert(ids, offsets[1:], eos_id).astype("<u4"), lengths
                )
                doc_ids = batch["doc_id"][row_slice].take(text_idx)
                columns = [
                    doc_ids,
                    piece_idx.astype(np.int32),
                    piece_idx * max_length,
                    lengths,
                    packed_ids,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "piece", "start", "length", "ids"]
                )
                pa.default_memory_pool().release_unused()

    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )
    return limit_arrow_batch_size(texts).mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


class _TextEncoder:
    """Encode texts as a flat array of token ids plus each text's offset into it."""

    chunk_bytes = CHUNK_BYTES

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), counts_to_offsets(
            [len(text_ids) for text_ids in ids]
        )


class _CachedWordEncoder:
    """Encode like ``_TextEncoder``, but word by word. Caches the first words seen, which include the frequent ones."""

    chunk_bytes = LOOKUP_BYTES

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.words = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.list_(pa.uint32()))
        vocabulary = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Splitting off periods and commas and lowercasing greatly reduces the number of distinct words.
        spaced_texts = pc.replace_substring_regex(
            texts.cast(pa.large_string()), "([a-z])([.,])", r"\1 \2"
        )
        word_lists = pc.ascii_split_whitespace(spaced_texts)
        dict_encoded = word_lists.flatten().dictionary_encode()
        words = dict_encoded.dictionary
        lowercased = pc.if_else(
            pc.utf8_is_alpha(words), pc.ascii_lower(words), words
        ).dictionary_encode()
        ids = self._look_up(lowercased.dictionary).take(
            lowercased.indices.take(dict_encoded.indices)
        )
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[
            word_lists.offsets.to_numpy()
        ].astype(np.int64)

    def _look_up(self, words: pa.Array) -> pa.Array:
        input_idx = pc.index_in(self.words, value_set=words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        misses = misses[
            np.argsort(
                pc.utf8_is_alpha(words.take(misses)).to_numpy(zero_copy_only=False),
                kind="stable",
            )
        ]
        cache_idx[misses] = len(self.words) + np.arange(len(misses))
        all_words = pa.concat_arrays([self.words, words.take(misses)])
        batch_starts = range(len(self.words), len(all_words), WORDS_PER_CALL)
        ids = pa.concat_arrays(
            [
                self.ids,
                *(
                    self._encode(all_words[i : i + WORDS_PER_CALL])
                    for i in batch_starts
                ),
            ]
        )
        self.words, self.ids = all_words[:REMEMBERED_WORDS], ids[:REMEMBERED_WORDS]
        return ids.take(cache_idx)

    def _encode(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word.

        Every alphabetic word produces at least one end-of-word token. If each produces exactly one, the words can be
        encoded as a single string and the ids split at those tokens.
        """
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        if pc.all(pc.utf8_is_alpha(words)).as_py():
            (encoding,) = self.tokenizer.encode_batch_fast(
                [" ".join(word_list)], add_special_tokens=False
            )
            ids = np.array(encoding.ids, np.uint32)
            if len(word_ends := np.flatnonzero(self.ends_word[ids])) == len(words):
                return to_list_array(ids, np.diff(word_ends, prepend=-1))
        encoding = self.tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, int), minlength=len(words)
        )
        return to_list_array(np.array(encoding.ids, np.uint32), token_counts)
