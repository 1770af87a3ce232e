"""Test the combined automaton against a brute-force search with Python's regular expressions."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from seriescast.llm.automaton import Rule, Scanner, compile_rules
from seriescast.llm.texts import Texts

PATTERNS = [
    "a|ab|abb",
    "(ab?)+c",
    "b{2,3}",
    "a{2}",
    "c[^c]*c",
    r"(?:a*|\x20)*b",
    r"\d{2,}",
    "(a|b)*abb",
]


def find_leftmost_longest(pattern: str, text: str) -> list[tuple]:
    matches, start = [], 0
    while start < len(text):
        ends = [
            end
            for end in range(start + 1, len(text) + 1)
            if re.fullmatch(pattern, text[start:end])
        ]
        matches += [(pattern, start, end) for end in ends[-1:]]
        start = max(ends, default=start + 1)
    return matches


def test_single_scan_finds_leftmost_longest_matches_for_all_rules():
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aabbc 1\u00e9\U0001f326", k=rng.randrange(25)))
        for _ in range(300)
    ]
    matches = Scanner([Rule(pattern, pattern) for pattern in PATTERNS]).scan(
        Texts.of(pa.array(texts))
    )
    assert matches == [
        [span for pattern in PATTERNS for span in find_leftmost_longest(pattern, text)]
        for text in texts
    ]


def test_matches_cross_lane_boundaries_but_not_text_boundaries():
    texts = ["<" + "x" * 20_000 + ">", "<xx", "xx>"]
    assert Scanner([Rule("tag", "<x*>")]).scan(Texts.of(pa.array(texts))) == [
        [("tag", 0, 20_002)],
        [],
        [],
    ]


def test_equivalent_patterns_compile_to_same_minimal_automaton():
    simple, redundant = (
        compile_rules([Rule("", pattern)])
        for pattern in ("(a|b)*abb", "(a*b*)*(abb|aabb|babb)")
    )
    assert len(simple.transitions) == len(redundant.transitions) == 5


@pytest.mark.parametrize(
    "pattern", ["^a", r"a\b", "(?=a)b", "a+?", r"(a)\1", "(a", "a)", "a*", "[\u00e9]"]
)
def test_rejects_invalid_or_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        Scanner([Rule("", pattern)])
