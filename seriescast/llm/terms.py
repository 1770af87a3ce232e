"""Terms: what is left of a text for matching once case and punctuation are set aside.

A term is a run of ASCII letters, ASCII digits and any characters beyond ASCII, with only A to Z put in lower case.
:func:`terms_of` finds them in a column and :meth:`Terms.of` inside a task, with the same result.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from seriescast.llm.texts import Texts, split_buffer, lengths_to_offsets

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_IS_TERM_BYTE = bytes(byte not in _SEPARATORS for byte in range(256))
_LOWERCASE_TABLE = bytes(range(256)).lower()


def extract_terms(text: Column) -> Column:
    """The terms of a text in order, repeats included. A null text has none."""
    is_ascii = F.octet_length(text) == F.length(text)
    lowered = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
    return F.regexp_extract_all(F.coalesce(lowered, F.lit("")), F.lit(TERM_PATTERN), 0)


@dataclass(frozen=True)
class Terms:
    """The terms of a batch of texts. Text ``i`` has the ``spellings`` from ``offsets[i]`` to ``offsets[i + 1]``."""

    spellings: Texts
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> Terms:
        """Split every text into its terms."""
        content = texts.data.tobytes()
        in_term = np.frombuffer(content.translate(_IS_TERM_BYTE), bool)
        is_edge = np.ones(len(content) + 1, bool)
        is_edge[1:-1] = in_term[1:] != in_term[:-1]
        is_edge[texts.offsets] = True
        firsts = np.flatnonzero(in_term & is_edge[:-1])
        lasts = np.flatnonzero(in_term & is_edge[1:])
        letters = np.frombuffer(
            content.translate(_LOWERCASE_TABLE, _SEPARATORS), np.uint8
        )
        return cls(
            Texts(letters, lengths_to_offsets(lasts - firsts + 1)),
            firsts.searchsorted(texts.offsets),
        )

    def __len__(self) -> int:
        return len(self.spellings)

    def column(self) -> pa.Array:
        """The spellings as an Arrow column of bytes."""
        return split_buffer(self.spellings.data, self.spellings.offsets)

    def per_text(self) -> np.ndarray:
        """How many terms each text has."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """The number of the text that each term is in."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.per_text())

    def nth(self, place: int) -> np.ndarray:
        """The numbers of the terms that have exactly ``place`` terms before them in their text."""
        return self.offsets[:-1][self.per_text() > place] + place
