"""Tests that word-level encoding produces the same token IDs as encoding whole texts."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from seriescast.llm.texts import Texts
from seriescast.llm.tokenizer import Encoder
from tests.llm.builders import EDGE_CASE_TEXTS, encode_text, tokenizer_path

TEXT_FRAGMENTS = [
    *"  \n\n\t\r\x0b\x1c\x85\xa0\u2003\u3000\u200b\u0301'.,@[`{0a7Z\u00e9\u4e2d\U0001f326"
]
TEXT_FRAGMENTS += ["'s", "'ll", " the", "ing", "<|endoftext|>"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_edge_case_texts_match_reference_tokenizer(name):
    encoder = Encoder(Path(tokenizer_path(name)).read_text(encoding="utf-8"))
    rng = random.Random(0)
    for _ in range(3):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14)))
            for _ in range(3000)
        ]
        texts += [*EDGE_CASE_TEXTS, "a <|endoftext|> b", "x" * 5000]
        ids, offsets = encoder.encode(Texts.of(pa.array(texts)), end_id=7)
        assert [chunk.tolist() for chunk in np.split(ids, offsets[1:-1])] == [
            encode_text(text, 7, name) for text in texts
        ]


def test_special_token_can_be_encoded_as_plain_text():
    tokenizer_json = Path(tokenizer_path()).read_text(encoding="utf-8")
    texts = Texts.of(pa.array(["a <|endoftext|> b"]))
    assert Encoder(tokenizer_json).encode(texts, end_id=7)[0].tolist() == [
        64,
        220,
        50256,
        275,
        7,
    ]
    plain_text_ids = (
        Encoder(tokenizer_json, specials_as_text=True)
        .encode(texts, end_id=7)[0]
        .tolist()
    )
    assert plain_text_ids == encode_text("a <|", 7)[:-1] + encode_text(
        "endoftext|> b", 7
    )


@pytest.mark.parametrize("texts", [[None], ["", None], ["a"], [" "]])
def test_encodes_null_empty_and_single_byte_texts(texts):
    encoder = Encoder(Path(tokenizer_path()).read_text(encoding="utf-8"))
    ids, _ = encoder.encode(Texts.of(pa.array(texts, pa.string())), end_id=7)
    assert ids.tolist() == [token for text in texts for token in encode_text(text, 7)]


def test_slices_cover_each_text_once_and_isolate_oversized_texts():
    texts = [b"aaa", b"", b"bb", b"c" * 20, b"d", b""]
    slices = Texts.of(pa.array([b"skipped", *texts])[1:]).slices(max_bytes=5)
    assert [(start, list(chunk)) for start, chunk in slices] == [
        (0, texts[:3]),
        (3, texts[3:4]),
        (4, texts[4:]),
    ]
