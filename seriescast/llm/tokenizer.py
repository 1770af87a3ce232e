"""Tokenization with a ``tokenizers`` file, encoding each distinct word only once where the tokenizer allows it."""

from __future__ import annotations

import os
import re
import sys
from functools import cache, lru_cache
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from seriescast.llm.texts import (
    Texts,
    split_buffer,
    dictionary_encode,
    lengths_to_offsets,
)

# Limits for each worker's token id cache: number of words and bytes per word.
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 40
_WORDS_PER_CALL = 64


def broadcast_tokenizer(
    spark: SparkSession, path: str | None = None, specials_as_text: bool = False
) -> Broadcast:
    """Broadcast the arguments of :func:`encoder_for` to the executors.

    ``path`` defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``.
    """
    file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return spark.sparkContext.broadcast(
        (file.read_text(encoding="utf-8"), specials_as_text)
    )


@lru_cache(maxsize=1)
def encoder_for(definition: str, specials_as_text: bool) -> Encoder:
    """Return this worker's encoder, whose word cache is reused across tasks."""
    return Encoder(definition, specials_as_text)


class Encoder:
    """Batch encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    By default, a special token string in a text is encoded as that token. With ``specials_as_text`` it is treated as
    ordinary text, so a document cannot inject a document boundary.

    A plain byte-level tokenizer never merges a word with the whitespace or punctuation after it, so texts are split at
    those boundaries and only uncached words are tokenized. Texts are passed whole if they contain a special token or
    if any other kind of tokenizer is used.
    """

    def __init__(self, definition: str, specials_as_text: bool = False):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = specials_as_text
        self._specials = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _encodes_words_independently(self._tokenizer)
        self._remembered: dict[bytes, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: Texts, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids, with ``end_id`` after each text, and the texts' offsets into it."""
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        if self._by_word:
            is_boundary[1:-1] = _word_boundary_mask(texts)
            for text_index in np.flatnonzero(
                self._spell_special(split_buffer(texts.data, texts.offsets))
            ):
                is_boundary[
                    texts.offsets[text_index] : texts.offsets[text_index + 1]
                ] = False
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        indices, distinct_words = dictionary_encode(
            split_buffer(texts.data, boundaries)
        )
        encoded = Texts.of(self._packed_ids(distinct_words).take(indices))
        starts = encoded.offsets[boundaries.searchsorted(texts.offsets)] // 4
        return np.insert(
            encoded.data.view("<i4"), starts[1:], end_id
        ), lengths_to_offsets(np.diff(starts) + 1)

    def _spell_special(self, texts: pa.Array) -> np.ndarray:
        has_special_token = np.zeros(len(texts), bool)
        for token in self._specials:
            has_special_token |= pc.match_substring_regex(
                texts, re.escape(token)
            ).to_numpy(zero_copy_only=False)
        return has_special_token

    def _packed_ids(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self._remembered.get, words))
        uncached = {
            index: words[index].decode(errors="replace")
            for index, ids in enumerate(packed)
            if ids is None
        }
        can_batch = self._by_word & ~self._spell_special(distinct_words)
        batchable = [
            index
            for index, word in uncached.items()
            if can_batch[index] and _is_context_independent(word)
        ]
        for index, ids in zip(
            batchable,
            self._encode_together([uncached.pop(index) for index in batchable]),
        ):
            packed[index] = ids
        for index, word in uncached.items():
            packed[index] = np.array(self._ids(word), "<i4").tobytes()
        entries = (
            (words[i], packed[i])
            for i in [*uncached, *batchable]
            if len(words[i]) <= _MAX_CACHED_WORD_BYTES
        )
        self._remembered.update(
            islice(entries, _MAX_CACHED_WORDS - len(self._remembered))
        )
        return pa.array(packed, pa.large_binary())

    def _encode_together(self, words: list[str]) -> list[bytes]:
        """Encode words in batches to amortize call overhead, then split the ids per word using token byte lengths."""
        all_ids: list[int] = []
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            all_ids += self._ids(
                "".join(words[batch_start : batch_start + _WORDS_PER_CALL])
            )
        ids = np.array(all_ids, "<i4")
        offsets = lengths_to_offsets(self._token_bytes[ids]).searchsorted(
            lengths_to_offsets([len(word.encode()) for word in words])
        )
        packed = ids.tobytes()
        return [packed[start:end] for start, end in pairwise((4 * offsets).tolist())]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and isinstance(model, BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(model.token_to_id(byte) is not None for byte in ByteLevel.alphabet())
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _is_context_independent(word: str) -> bool:
    """Return whether a word encodes to the same ids alone as when concatenated with other such words."""
    return word.startswith((" ", "\n")) and not word[-1].isspace()


def _word_boundary_mask(texts: Texts) -> np.ndarray:
    """Return a mask, over all bytes but the last, of the bytes that always end a token.

    These are ASCII letters before an ASCII non-letter, and the last byte of visible characters before ASCII whitespace.
    """
    data = texts.data
    is_letter = (data | 0x20) - ord("a") < 26
    is_word_end = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    before_space = np.flatnonzero(
        texts.is_space()[1:] & (data[:-1] > 0x20) & ~is_word_end
    )
    is_word_end[before_space] = ~_unicode_space_suffix_mask()[
        data[before_space - 1], data[before_space]
    ]
    return is_word_end


@cache
def _unicode_space_suffix_mask() -> np.ndarray:
    """Build a lookup table that flags the last two UTF-8 bytes of every non-ASCII whitespace character."""
    table = np.zeros((256, 256), bool)
    for character in filter(str.isspace, map(chr, range(0x80, sys.maxunicode + 1))):
        table[tuple(character.encode()[-2:])] = True
    return table
