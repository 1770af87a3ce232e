"""Encode word n-gram (shingle) sets as sorted 64-bit tokens, using a global ordering that puts rare shingles first."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import xxhash

from seriescast.llm.texts import Texts, lengths_to_offsets

_LENGTH_BITS = 7
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: Texts, n: int) -> list[np.ndarray]:
    """Return each text's distinct ``n``-word shingles after ASCII lowercasing. A shorter text yields one shingle.

    A token's high bits decrease with the shingle's byte length, and the remaining bits are a hash of its words. Long
    words tend to be rare, so sorting tokens in ascending order puts rare shingles first without a counting pass.
    """
    is_upper = (texts.data >= ord("A")) & (texts.data <= ord("Z"))
    words = Texts(texts.data + is_upper * np.uint8(32), texts.offsets).words()
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Padding after each text stops shingles from crossing text boundaries and completes a short text's only shingle.
    positions = np.arange(len(words.ids)) + words.owners() * n
    padded_hashes, padded_lengths = np.zeros(
        (2, len(words.ids) + (len(texts) + 1) * n), np.uint64
    )
    padded_hashes[positions], padded_lengths[positions] = (
        word_hashes[words.ids],
        words.n_bytes,
    )
    shingle_hashes, n_bytes = np.zeros((2, len(padded_hashes) - n), np.uint64)
    for offset in range(n):
        shingle_hashes ^= shingle_hashes >> 32
        shingle_hashes += padded_hashes[offset : offset - n]
        shingle_hashes *= _HASH_MULTIPLIER
        n_bytes += padded_lengths[offset : offset - n]
    length_prefix = (
        2 ** (_LENGTH_BITS - 1)
        - 1
        - np.minimum(n_bytes, 2**_LENGTH_BITS - 1).view(np.int64)
    )
    tokens = (length_prefix << (64 - _LENGTH_BITS)) | (
        shingle_hashes >> _LENGTH_BITS
    ).view(np.int64)

    token_sets = []
    for start, end in pairwise(lengths_to_offsets(np.diff(words.offsets) + n).tolist()):
        n_words = end - start - n
        doc_tokens = np.sort(
            tokens[start : start + max(n_words - n + 1, min(n_words, 1))]
        )
        token_sets.append(
            np.concatenate(
                [doc_tokens[:1], doc_tokens[1:][doc_tokens[1:] != doc_tokens[:-1]]]
            )
        )
    return token_sets


def set_digest(tokens: np.ndarray) -> bytes:
    """Return a 128-bit hash of a sorted token set."""
    return xxhash.xxh3_128_digest(tokens.tobytes())
