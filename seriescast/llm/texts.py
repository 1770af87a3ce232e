"""Text batches stored as flat NumPy arrays, so tasks can avoid Python loops over bytes or words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Words:
    """The words of a batch as indices into its vocabulary. Text ``i`` maps to ``ids[offsets[i]:offsets[i + 1]]``."""

    ids: np.ndarray
    n_bytes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


@dataclass(frozen=True)
class Texts:
    """UTF-8 texts in one contiguous buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Build a batch from an Arrow column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:end].tobytes()
            for start, end in pairwise(self.offsets.tolist())
        )

    def slices(self, max_bytes: int) -> Iterator[tuple[int, Texts]]:
        """Yield ``(start index, slice)`` pairs of whole texts, up to ``max_bytes``. A longer text is yielded alone."""
        start = 0
        while start < len(self):
            end = max(
                start + 1,
                int(self.offsets.searchsorted(self.offsets[start] + max_bytes, "right"))
                - 1,
            )
            offsets = self.offsets[start : end + 1]
            yield start, Texts(
                self.data[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
            start = end

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.flatnonzero(mask).searchsorted(self.offsets))

    def is_space(self) -> np.ndarray:
        """Return a mask of ASCII whitespace bytes."""
        return (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))

    def is_continuation(self) -> np.ndarray:
        """Return a mask of UTF-8 continuation bytes."""
        return (self.data & 0xC0) == 0x80

    def words(self) -> Words:
        """Split the texts into words matching :data:`WORD_PATTERN`."""
        is_space = self.is_space()
        after_break = np.concatenate(([True], is_space))
        after_break[self.offsets] = True
        in_word = ~is_space
        is_word_start = in_word & after_break[:-1]
        word_bytes = self.data[in_word]
        word_offsets = np.append(
            np.flatnonzero(is_word_start[in_word]), len(word_bytes)
        )
        ids, vocabulary = dictionary_encode(split_buffer(word_bytes, word_offsets))
        return Words(
            ids,
            np.diff(word_offsets),
            lengths_to_offsets(self.count(is_word_start)),
            vocabulary,
        )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def split_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into a zero-copy Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def dictionary_encode(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values`` and return the indices and the distinct values."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
