"""Tests for the tagger's numerical correctness and held-out accuracy, and the regex rules. All PII is synthetic."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from seriescast.llm import pii, queries
from seriescast.llm.lstm_crf import BiLstmCrf, viterbi
from seriescast.llm.pii import find_personal_data
from seriescast.llm.pii_examples import generate_examples, sample_labelled_examples
from seriescast.llm.spans import SPANS_TYPE, Span
from seriescast.llm.tagger import Tagger, TrainingConfig
from seriescast.llm.texts import Texts
from seriescast.schemas import STRING, schema
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    table,
    with_clashing_columns,
)
from tests.support import values


def passes_luhn(digits: list[str]) -> bool:
    doubled = "".join(
        str(int(digit) * (1 + index % 2))
        for index, digit in enumerate(reversed(digits))
    )
    return 13 <= len(digits) <= 19 and sum(map(int, doubled)) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: passes_luhn(re.findall("[0-9]", text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(re.findall("[0-9]", text)) <= 15,
    ),
}


def plain_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def tag_texts(tagger: Tagger, texts: list[str]) -> list[list]:
    return tagger.tag(Texts.of(pa.array(texts)))


def random_network() -> BiLstmCrf:
    rng = np.random.default_rng(0)
    return BiLstmCrf(
        *(
            weights + rng.normal(0, 0.7, weights.shape)
            for weights in BiLstmCrf.untrained(6, 3, 2, 3, rng)
        )
    )


def path_scores(network: BiLstmCrf, scores: np.ndarray) -> dict[tuple, float]:
    """Return the score of every possible tag sequence for one window."""
    return {
        path: scores[range(len(path)), path].sum()
        + network.transitions[(0, *path), (*path, 0)].sum()
        for path in itertools.product(range(scores.shape[1]), repeat=len(scores))
    }


@pytest.fixture(scope="module")
def tagger(spark, corpus_dir) -> Tagger:
    return Tagger.train(
        generate_examples(
            queries.read_table(spark, corpus_dir, "documents").filter("doc_id % 2 = 0")
        )
    )


def test_loss_and_viterbi_path_match_brute_force():
    network = random_network()
    rng = np.random.default_rng(1)
    symbols = rng.integers(6, size=(5, 1))
    tags = rng.integers(3, size=(5, 1))
    paths = path_scores(network, network.scores(symbols)[:, :, 0])
    expected = np.logaddexp.reduce(list(paths.values())) - paths[tuple(tags[:, 0])]
    assert network.gradient(symbols, tags)[0] == pytest.approx(expected)

    for stddev in [4, 0.5] * 10:
        scores = rng.normal(0, stddev, (2, 3, 4))
        paths = path_scores(network, scores.transpose(2, 0, 1).reshape(-1, 3))
        best_path = viterbi([scores[:, :, :3], scores[:, :, 3:]], network.transitions)
        assert paths[tuple(best_path)] == pytest.approx(max(paths.values()), abs=0.01)


def test_gradient_matches_finite_differences():
    network = random_network()
    rng = np.random.default_rng(1)
    batch = rng.integers(6, size=(7, 4)), rng.integers(3, size=(7, 4))
    loss, gradients = network.gradient(*batch)
    for weights, gradient in zip(network, gradients):
        for index in np.ndindex(weights.shape):
            weights[index] += 1e-6
            assert (network.gradient(*batch)[0] - loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-3
            )
            weights[index] -= 1e-6


def test_tags_at_window_boundaries_match_full_text_decoding(tagger):
    rng = random.Random(0)
    text = " ".join(
        rng.choices(
            ["4111 1111", "10.2.3.4", "x@y.org", "+44 20", "word", "9" * 500], k=400
        )
    )
    [scores] = tagger.stitched_scores(Texts.of(pa.array([text])), np.array([len(text)]))
    single_window = scores.transpose(2, 0, 1).reshape(-1, scores.shape[1], 1)
    expected = viterbi([single_window], tagger.network.transitions)
    assert expected.any() and np.array_equal(
        viterbi([scores], tagger.network.transitions), expected
    )


def test_separates_adjacent_values_and_ignores_non_pii_numbers(tagger):
    expected = {
        "4111111111111112 4111111111111113": ["card", "card"],
        "020 7946 0958": ["phone"],
        "555.867.5309": ["phone"],
        **dict.fromkeys(
            [
                "ISBN 978-3-16-148410-0",
                "9783161484100",
                "1712345678901",
                "order 12345678901234",
            ],
            [],
        ),
    }
    predicted = tag_texts(tagger, [f"see the {value} for more" for value in expected])
    assert [[span.kind for span in spans] for spans in predicted] == list(
        expected.values()
    )


def test_keeps_model_spans_of_any_length_unless_covered_by_rules(
    spark, tagger, monkeypatch
):
    model_spans = [Span("name", 0, 2), Span("email", 6, 11), Span("email", 12, 17)]
    monkeypatch.setattr(Tagger, "tag", lambda _, texts: [model_spans])
    monkeypatch.setattr(
        pii,
        "map_spans",
        lambda _, find, *args: find(Texts.of(pa.array(["Al is jo'an@b.org"]))),
    )
    assert find_personal_data(documents(spark, []), tagger) == [
        [[("email", 9, 17)]],
        [model_spans[:2]],
    ]


def test_exact_match_precision_and_recall_on_held_out_spans(spark, corpus_dir, tagger):
    held_out_df = queries.read_table(spark, corpus_dir, "documents").filter(
        "doc_id % 2 = 1"
    )
    texts, expected = zip(*generate_examples(held_out_df, n_examples=2000, seed=1))
    predicted = tag_texts(tagger, list(texts))
    true_positives = sum(
        len(set(spans) & set(labels)) for spans, labels in zip(predicted, expected)
    )
    assert true_positives > 0.95 * sum(
        map(len, expected)
    ) and true_positives > 0.95 * sum(map(len, predicted))


def test_detects_spans_across_window_boundaries(tagger):
    email = "some.body@mail.example.org"
    filler = random_text(0, 200)
    texts = [f"{filler[:length]} {email} {filler}" for length in range(460, 550)]
    assert tag_texts(tagger, texts) == [
        [("email", text.index(email), text.index(email) + len(email))] for text in texts
    ]


def test_learns_context_dependent_entity_type_from_labelled_table(spark):
    def make_row(seed: int) -> tuple[str, list]:
        prefix = f"{random_text(seed, 5)} Dr. "
        name = random_text(-seed, 1)
        return f"{prefix}{name} {random_text(seed + 5000, 5)}", [
            ("name", len(prefix), len(prefix) + len(name))
        ]

    labelled = table(
        spark,
        schema(text=STRING, spans=SPANS_TYPE),
        [*map(make_row, range(1, 900)), (None, None), ("plain", None)],
    )
    examples = sample_labelled_examples(labelled, max_examples=800)
    texts, spans = zip(*map(make_row, range(1000, 1050)))
    assert len(examples) == 800 and tag_texts(
        Tagger.train(examples, TrainingConfig(steps=150)), list(texts)
    ) == list(spans)


def test_query_keeps_rule_spans_adds_unvalidated_cards_and_ignores_clean_texts(
    spark, corpus_dir, corpus
):
    n_added = 0
    for doc_id, *counts, digest, serialized_spans in values(
        queries.personal_data_spans(spark, corpus_dir)
    ):
        text, rule_spans = corpus[doc_id], [
            "{}:{}:{}".format(*span) for span in plain_spans(corpus[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in rule_spans)
            for kind in REFERENCE_RULES
        ]
        assert digest == hashlib.sha256(",".join(rule_spans).encode()).hexdigest()
        all_spans = serialized_spans.split(",") if serialized_spans else []
        assert [span for span in all_spans if span in rule_spans] == rule_spans
        card_spans = [
            span.split(":")
            for span in all_spans
            if span.startswith("card") or span not in rule_spans
        ]
        card_numbers = [
            word
            for _, start, end in card_spans
            for word in text[int(start) : int(end)].split(" ")
        ]
        assert card_numbers == re.findall(r"\b\d{16}\b", text)
        n_added += len(all_spans) - len(rule_spans)
    assert n_added > 0


def test_rule_spans_match_reference_on_random_edge_case_and_long_texts(spark, tagger):
    parts = [
        "4111 1111",
        "1111",
        "0",
        "1.2",
        ".255",
        ".0256",
        "+1",
        "x@y",
        ".org",
        "a_b",
        *" -()@\n\u00e9",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_x@d.e",
        random_text(0, 400_000) + " last@example.org",
    ]
    result = find_personal_data(
        with_clashing_columns(documents(spark, enumerate(texts)), "rule_spans"), tagger
    )
    rule_spans = [spans for _, spans in values(result, "doc_id", "rule_spans")]
    assert rule_spans == list(map(plain_spans, texts))
    assert {span.kind for spans in rule_spans for span in spans} == set(REFERENCE_RULES)


def test_redacts_rule_and_model_spans_in_duplicate_rows(spark, tagger):
    text = "ring the desk on (202) 555-0143 or write to nobody@example.org before 2031-05-17 at the latest"
    result = find_personal_data(
        documents(spark, [(None, text)] * 2), tagger, redact=True
    )
    expected = (
        "ring the desk on [PHONE] or write to [EMAIL] before 2031-05-17 at the latest"
    )
    assert values(result, "redacted") == [(expected,)] * 2


def test_empty_input_returns_no_rows_but_still_generates_training_examples(
    spark, tagger
):
    assert find_personal_data(documents(spark, []), tagger).collect() == []
    assert any(
        example.spans
        for example in generate_examples(documents(spark, []), n_examples=20)
    )
    assert tag_texts(tagger, ["", ""]) == [[], []]
