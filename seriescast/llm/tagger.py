"""Character-level span tagging for texts of any length."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from seriescast.llm.lstm_crf import BiLstmCrf, fit, viterbi
from seriescast.llm.spans import Span
from seriescast.llm.texts import Texts, lengths_to_offsets

# Each window scores only its core. The margins on either side provide context and are scored by adjacent windows.
_CORE, _MARGIN = 512, 32
_WINDOWS_PER_BATCH = 1024
_PAD_SYMBOL = ord("\n")
_BEGIN_TAG = 1

# Characters are encoded by their first byte. All digits share one symbol, and all non-ASCII characters share another.
_BYTE_TO_SYMBOL = np.minimum(np.arange(256), 128).astype(np.uint8)
_BYTE_TO_SYMBOL[ord("0") : ord("9") + 1] = ord("0")


class Example(NamedTuple):
    """A text with all of its spans labelled."""

    text: str
    spans: Sequence[Span]


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and training hyperparameters. The network size determines the inference cost per character."""

    hidden: int = 14
    embedding: int = 6
    steps: int = 1000
    batch: int = 48
    window: int = 72
    rate: float = 0.012
    seed: int = 0


@dataclass(frozen=True)
class Tagger:
    """A span tagger backed by a trained BiLSTM-CRF of a few kilobytes.

    Tag 1 is the "begin" tag, and tags 2, 3, ... are the "inside" tags for ``kinds``. A single-character span has only
    an "inside" tag.
    """

    network: BiLstmCrf
    kinds: tuple[str, ...]

    @classmethod
    def train(
        cls, examples: Sequence[Example], config: TrainingConfig = TrainingConfig()
    ) -> Tagger:
        """Train on randomly sampled windows of the examples. Deterministic for the same examples and seed."""
        kinds = tuple(
            sorted({span.kind for example in examples for span in example.spans})
        )
        if not kinds:
            raise ValueError("there is no labelled span to learn from")
        rng = np.random.default_rng(config.seed)
        network = BiLstmCrf.untrained(
            _BYTE_TO_SYMBOL.max() + 1,
            len(kinds) + 2,
            config.embedding,
            config.hidden,
            rng,
        )
        return cls(
            fit(
                network,
                _iter_training_batches(examples, kinds, config, rng),
                config.steps,
                config.rate,
            ),
            kinds,
        )

    def tag(self, texts: Texts) -> list[list[Span]]:
        """Return the predicted spans for each text, sorted by start offset.

        Texts are scored in overlapping windows, and each character takes its scores from the window with the most
        context on both sides. Viterbi decoding runs over the combined scores, so window boundaries cannot split or
        shift a span. Each text's result is independent of the other texts in the batch.
        """
        lengths = np.diff(texts.offsets) - texts.count(texts.is_continuation())
        window_offsets = lengths_to_offsets(lengths // _CORE + 1)
        tags = viterbi(self.stitched_scores(texts, lengths), self.network.transitions)
        return [
            self._spans(tags[offset * _CORE :][:length])
            for offset, length in zip(window_offsets, lengths)
        ]

    def stitched_scores(
        self, texts: Texts, lengths: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the emission scores of the window cores in batches. ``lengths`` are the text lengths in characters.

        Each text is padded to a whole number of cores and ends with at least one position forced to the "outside" tag.
        """
        symbols = _BYTE_TO_SYMBOL.take(texts.data[~texts.is_continuation()])
        n_windows = lengths // _CORE + 1
        padded_offsets = (
            lengths_to_offsets(n_windows) * _CORE
            + (np.arange(len(texts) + 1) + 1) * _MARGIN
        )
        padded = np.full(padded_offsets[-1] + _CORE + _MARGIN, _PAD_SYMBOL, np.uint8)
        for dst, src, length in zip(
            padded_offsets.tolist(),
            lengths_to_offsets(lengths).tolist(),
            lengths.tolist(),
        ):
            padded[dst : dst + length] = symbols[src : src + length]

        starts = (
            np.arange(n_windows.sum()) * _CORE
            + np.repeat(np.arange(len(texts)), n_windows) * _MARGIN
        )
        n_remaining = (
            np.repeat(padded_offsets[:-1] + lengths, n_windows) - starts - _MARGIN
        )
        windows = sliding_window_view(padded, _CORE + 2 * _MARGIN)
        for batch_indices in np.array_split(
            np.arange(len(starts)), len(starts) // _WINDOWS_PER_BATCH + 1
        ):
            scores = self.network.scores(
                np.ascontiguousarray(windows[starts[batch_indices]].T), margin=_MARGIN
            )
            np.copyto(
                scores[:, 1:],
                -np.inf,
                where=np.arange(_CORE)[:, None, None] >= n_remaining[batch_indices],
            )
            yield scores

    def _spans(self, tags: np.ndarray) -> list[Span]:
        if not tags.any():
            return []
        runs = pairwise(np.flatnonzero(np.diff(tags, prepend=0, append=0)).tolist())
        follows_begin = np.append(False, tags == _BEGIN_TAG)
        inside_runs = ((start, end) for start, end in runs if tags[start] > _BEGIN_TAG)
        return [
            Span(self.kinds[tags[start] - 2], start - int(follows_begin[start]), end)
            for start, end in inside_runs
        ]


def _iter_training_batches(
    examples: Sequence[Example],
    kinds: tuple[str, ...],
    config: TrainingConfig,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (symbols, tags) batches indefinitely, sampled from windows that do not split a span.

    Some gaps between examples are as long as a window margin, matching the padding used at inference.
    """
    gaps = rng.choice([1, _MARGIN], len(examples), p=[0.9, 0.1])
    padded_texts = [
        example.text + chr(_PAD_SYMBOL) * gap for example, gap in zip(examples, gaps)
    ]
    concatenated = Texts.of(
        pa.array(["".join(padded_texts) + chr(_PAD_SYMBOL) * config.window])
    )
    symbols = _BYTE_TO_SYMBOL.take(concatenated.data[~concatenated.is_continuation()])
    tags = np.zeros_like(symbols)
    for example, offset in zip(
        examples, lengths_to_offsets([len(text) for text in padded_texts])
    ):
        for kind, start, end in example.spans:
            tags[offset + start : offset + end] = kinds.index(kind) + 2
            if end - start > 1:
                tags[offset + start] = _BEGIN_TAG
    is_valid_boundary = tags <= _BEGIN_TAG
    starts = np.flatnonzero(
        is_valid_boundary[: -config.window] & is_valid_boundary[config.window :]
    )
    while True:
        batch_indices = np.arange(config.window)[:, None] + rng.choice(
            starts, config.batch
        )
        yield symbols[batch_indices], tags[batch_indices]
