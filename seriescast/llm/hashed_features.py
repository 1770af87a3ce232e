"""Hash word n-grams into buckets by their CRC-32, without materializing the n-gram strings.

A CRC is incremental: an n-gram's CRC can be derived from the CRC of its first n - 1 words. If the last word is in the
*head* of the vocabulary (the frequent words), its cached CRC is combined with the prefix's without reading any bytes,
and a frequent bigram is looked up directly. A word in the *tail* is processed byte by byte. Both paths produce the same
hash, so the choice of head affects only performance.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seriescast.llm.terms import Terms
from seriescast.llm.texts import Texts, dictionary_encode

# Longer words are excluded from the head, which bounds its size in bytes.
MAX_HEAD_WORD_LENGTH = 32

# Lookup table for updating the CRC register by one byte.
_CRC_TABLE = np.array(
    [zlib.crc32(bytes([byte]), 0xFFFFFFFF) ^ 0xFFFFFFFF for byte in range(256)],
    np.uint32,
)


class FeatureHasher:
    """Hashes n-grams of 1 to ``max_n`` terms. ``head`` lists the words and space-separated bigrams to cache."""

    def __init__(self, head: Sequence[bytes], n_buckets: int, max_n: int):
        self.n_buckets = n_buckets
        self.longest_run = max_n
        word_to_id = {
            word: i
            for i, word in enumerate(
                sorted({word for ngram in head for word in ngram.split()})
            )
        }
        bigrams = [ngram for ngram in head if b" " in ngram]
        self._words = pa.array(list(word_to_id), pa.large_binary())
        self._word_states = np.array(list(map(zlib.crc32, word_to_id)), np.uint32)
        self._pairs = pa.array(
            [word_to_id[a] << 32 | word_to_id[b] for a, b in map(bytes.split, bigrams)],
            pa.int64(),
        )
        self._pair_states = np.array(list(map(zlib.crc32, bigrams)), np.uint32)
        self._pair_buckets = self._pair_states % n_buckets

    def buckets(self, terms: Terms) -> np.ndarray:
        """Return buckets indexed by ``[n - 1, last term]``, with ``n_buckets`` where the text has no such n-gram."""
        word_ids = _lookup_indices(terms.column(), self._words)
        bucket_ids = np.empty((self.longest_run, len(terms)), np.int64)
        states = self._continued(
            np.zeros(len(terms), np.uint32),
            terms.spellings,
            word_ids,
            np.arange(len(terms)),
        )
        bucket_ids[0] = states % self.n_buckets
        for prefix_len in range(1, self.longest_run):
            prefix_states = np.roll(states, 1)
            uncached = np.arange(len(terms))
            if prefix_len == 1:
                bigram_ids = _lookup_indices(
                    pa.array(np.roll(word_ids, 1) << 32 | word_ids), self._pairs
                )
                cached = np.flatnonzero(bigram_ids >= 0)
                uncached = np.flatnonzero(bigram_ids < 0)
                states[cached] = self._pair_states[bigram_ids[cached]]
                bucket_ids[prefix_len, cached] = self._pair_buckets[bigram_ids[cached]]
            crcs = self._continued(
                ~_update_crc_registers(~prefix_states[uncached], ord(" ")),
                terms.spellings,
                word_ids,
                uncached,
            )
            states[uncached], bucket_ids[prefix_len, uncached] = (
                crcs,
                crcs % self.n_buckets,
            )
        for position in range(self.longest_run - 1):
            bucket_ids[position + 1 :, terms.nth(position)] = self.n_buckets
        return bucket_ids

    def _continued(
        self,
        states: np.ndarray,
        words: Texts,
        word_ids: np.ndarray,
        indices: np.ndarray,
    ) -> np.ndarray:
        """Return each CRC in ``states`` extended by the corresponding word at ``indices``."""
        word_ids = word_ids[indices]
        starts = words.offsets[indices]
        lengths = words.offsets[indices + 1] - starts
        head = np.flatnonzero(word_ids >= 0)
        tail = np.flatnonzero(word_ids < 0)
        result = np.empty_like(states)
        result[head] = (
            _shift_crc_states(states[head], lengths[head])
            ^ self._word_states[word_ids[head]]
        )
        result[tail] = _update_crc_over_ranges(
            states[tail], words.data, starts[tail], lengths[tail]
        )
        return result


def top_ngrams(terms: Terms, limit: int) -> tuple[pa.Array, np.ndarray]:
    """Return a batch's ``limit`` most frequent words and bigrams that are eligible for the head, with their counts."""
    word_ids, vocabulary = dictionary_encode(terms.column())
    counts = np.bincount(word_ids) * (
        pc.binary_length(vocabulary).to_numpy() <= MAX_HEAD_WORD_LENGTH
    )
    words = np.argsort(-counts, kind="stable")[: min(limit, np.count_nonzero(counts))]
    is_frequent = np.isin(word_ids, words, kind="table")
    is_bigram_end = is_frequent & np.roll(is_frequent, 1)
    is_bigram_end[terms.nth(0)] = False
    bigrams, bigram_counts = np.unique(
        (np.roll(word_ids, 1) << 32 | word_ids)[is_bigram_end], return_counts=True
    )

    counts = np.concatenate([counts[words], bigram_counts])
    top_indices = np.sort(np.argsort(-counts, kind="stable")[:limit])
    words, bigrams = (
        words[top_indices[top_indices < len(words)]],
        bigrams[top_indices[top_indices >= len(words)] - len(words)],
    )
    bigram_words = vocabulary.take(bigrams >> 32), vocabulary.take(bigrams & 0xFFFFFFFF)
    bigram_strings = pc.binary_join_element_wise(
        *bigram_words, pa.scalar(b" ", vocabulary.type)
    )
    return (
        pa.concat_arrays([vocabulary.take(words), bigram_strings]),
        counts[top_indices],
    )


def _lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy().astype(np.int64)


def _update_crc_registers(registers: np.ndarray, byte: np.ndarray | int) -> np.ndarray:
    """Return the registers updated with one byte. A register is its CRC with all bits inverted."""
    return _CRC_TABLE.take(registers.astype(np.uint8) ^ byte) ^ (registers >> 8)


def _update_crc_over_ranges(
    states: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Extend each CRC over a byte range of ``data``. Leading bytes are vectorized; the few long ranges finish in a loop."""
    capped_lengths = np.minimum(lengths, MAX_HEAD_WORD_LENGTH).astype(np.uint8)
    order = np.argsort(capped_lengths, kind="stable")
    registers = ~states[order]
    offsets = starts[order]
    result = np.empty_like(states)
    for step, n_finished in enumerate(np.cumsum(np.bincount(capped_lengths))[:-1]):
        registers[n_finished:] = _update_crc_registers(
            registers[n_finished:], data.take(offsets[n_finished:] + step)
        )
    result[order] = ~registers
    for i in np.flatnonzero(lengths > MAX_HEAD_WORD_LENGTH):
        result[i] = zlib.crc32(
            data[starts[i] + MAX_HEAD_WORD_LENGTH : starts[i] + lengths[i]], result[i]
        )
    return result


def _shift_crc_states(states: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each state's contribution to the CRC after ``lengths`` more bytes: by linearity, an XOR of per-byte lookups."""
    tables = _crc_shift_tables()
    offsets = lengths << 8
    return np.bitwise_xor.reduce(
        [tables[n].take(offsets + (states >> 8 * n).astype(np.uint8)) for n in range(4)]
    )


@cache
def _crc_shift_tables() -> np.ndarray:
    """Build one shift table per byte of the CRC state, each indexed by ``256 * length + value``."""
    paddings = [bytes(length) for length in range(MAX_HEAD_WORD_LENGTH + 1)]
    cases = (
        (padding, value << 8 * n)
        for n in range(4)
        for padding in paddings
        for value in range(256)
    )
    return np.array(
        [zlib.crc32(padding, state) ^ zlib.crc32(padding) for padding, state in cases],
        np.uint32,
    ).reshape(4, -1)
