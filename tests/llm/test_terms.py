"""Tests that the column-expression and Arrow tokenizers both match the reference implementation."""

from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seriescast.llm.terms import Terms, extract_terms
from seriescast.llm.texts import Texts
from tests.llm.builders import EDGE_CASE_TEXTS, documents, plain_terms
from tests.support import values

TEXTS = [
    *EDGE_CASE_TEXTS,
    "".join(map(chr, range(300))),
    "ÉCOLE İ K snake_case x2",
    "ASCII-Only's",
]


def test_extract_terms_matches_reference(spark):
    result = documents(spark, enumerate(TEXTS)).select(
        "doc_id", extract_terms(F.col("text")).alias("terms")
    )
    assert values(result) == list(enumerate(map(plain_terms, TEXTS)))


@given(st.lists(st.sampled_from(TEXTS) | st.text("aB1 _É", max_size=8), max_size=6))
def test_arrow_tokenizer_respects_text_boundaries(texts):
    terms = Terms.of(Texts.of(pa.array(texts, pa.string())))
    decoded = [term.decode() for term in terms.spellings]
    assert [decoded[start:end] for start, end in pairwise(terms.offsets)] == list(
        map(plain_terms, texts)
    )
