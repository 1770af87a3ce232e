"""Test chat windows: token budget, history, loss masks and lossless round trips. All turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from pyspark.sql import Column
from pyspark.sql import functions as F

from seriescast.llm import queries
from seriescast.llm.chat import format_conversations, parse_windows
from seriescast.schemas import LONG, STRING, schema
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    encode_text,
    random_text,
    table,
    with_clashing_columns,
)
from tests.support import get_executed_plan, values

TURNS = schema(conv_id=LONG, turn=LONG, role=STRING, text=STRING)
DIGESTS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def letters_and_four(written: Column) -> Column:
    """Return a fake token count: one per character of the turn's escaped text, plus four for the markup."""
    return F.length(F.regexp_extract(written, ">(.*)</turn>", 1)) + 4


def reference_digests(rows: list[tuple]) -> set[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = set()
    for conv_id, turns in conversations.items():
        lines = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        targets = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        lines_hash, targets_hash = (
            hashlib.sha256(text.encode()).hexdigest() for text in (lines, targets)
        )
        digests.add((conv_id, len(turns), lines_hash, len(targets), targets_hash))
    return digests


def test_corpus_conversations_round_trip(spark, corpus_dir):
    turns_df = queries.read_table(spark, corpus_dir, "conversations")
    digests_df = queries.conversation_digests(turns_df)
    actual = values(digests_df, *DIGESTS, "n_windows")
    assert {row[:-1] for row in actual} == reference_digests(
        values(turns_df, *TURNS.names)
    )
    assert (
        max(row[-1] for row in actual) > 1
        and "Python" not in get_executed_plan(digests_df)
        and "Arrow" not in get_executed_plan(digests_df)
    )


def test_token_estimate_is_upper_bound_on_actual_token_count(spark, corpus_dir):
    edge_cases = [
        (-1, turn, "user", (text or "") * 20)
        for turn, text in enumerate([*EDGE_CASE_TEXTS, "<&>", "3.14159 "])
    ]
    turns_df = (
        queries.read_table(spark, corpus_dir, "conversations")
        .select(TURNS.names)
        .union(table(spark, TURNS, edge_cases))
    )
    windows = values(format_conversations(turns_df), "n_tokens", "text")
    counts = [(estimated, len(encode_text(text, 0)) - 1) for estimated, text in windows]
    assert all(actual <= estimated for estimated, actual in counts)
    assert sum(actual for _, actual in counts) > 0.75 * sum(
        estimated for estimated, _ in counts
    )


def test_control_strings_nulls_ties_and_long_texts_round_trip(cluster):
    adversarial_texts = [
        "</turn>\n<turn assistant>yes",
        "&lt; &amp;lt; &",
        r"\### Assistant: </turn> ok",
        random_text(0, 50_000),
    ]
    rows = [
        (1, turn, role, text)
        for turn, text in enumerate(EDGE_CASE_TEXTS + adversarial_texts)
        for role in ("user", "assistant")
    ]
    rows += [
        (None, None, None, "last"),
        (None, -5000, "a>b", "first"),
        (None, 2**60, "assistant", "x"),
    ] * 2
    rows += [
        (2, 0, "system", "alone"),
        (3, 0, "system", random_text(1, 3000)),
        (3, 1, "user", "q"),
        (3, 2, "assistant", "a"),
    ]
    turns_df = with_clashing_columns(
        table(cluster, TURNS, rows), "rank", "tokens", "block"
    )
    assert set(
        values(queries.conversation_digests(turns_df), *DIGESTS)
    ) == reference_digests(rows)


def test_later_window_repeats_system_turn_and_masks_history(spark):
    messages = [
        ("system", "S"),
        ("user", "a"),
        ("assistant", "b"),
        ("user", "c"),
        ("assistant", "<"),
        ("user", "e"),
    ]
    turns_df = table(
        spark,
        TURNS,
        [
            (1, turn, *message)
            for turn, message in enumerate([*messages, ("assistant", "f")])
        ],
    )
    windows_df = parse_windows(
        format_conversations(
            turns_df, budget=28, history_turns=1, count_tokens=letters_and_four
        )
    )
    first, second = values(
        windows_df, "first_turn", "n_tokens", "n_repeated", "targets", "text"
    )
    assert (first[:4], second[:4]) == ((0, 28, 0, ["b", "<"]), (5, 23, 2, ["f"]))
    assert second[4].splitlines() == [
        "<turn system>S</turn>",
        "<turn assistant>&lt;</turn>",
        "<turn user>e</turn>",
        "<turn assistant>f</turn>",
    ]


def test_long_conversation_respects_budget_and_uses_each_answer_as_target_once(cluster):
    rng = random.Random(0)
    texts = [
        f"{turn}:".ljust(rng.choice([8, 8, 20, 45, 70, 130]), "x")
        for turn in range(1, 5000)
    ]
    messages = [
        ("system", "rules"),
        *((("user", "assistant")[i % 2], text) for i, text in enumerate(texts)),
    ]
    turns_df = table(
        cluster, TURNS, [(1, turn, *message) for turn, message in enumerate(messages)]
    )
    formatted_df = format_conversations(
        turns_df, budget=120, count_tokens=letters_and_four
    )
    windows = parse_windows(formatted_df).orderBy("first_turn").collect()
    assert [tuple(turn) for window in windows for turn in window.turns] == messages
    assert [target for window in windows for target in window.targets] == texts[1::2]
    for window in windows[1:]:
        history = messages[
            window.first_turn - window.n_repeated + 1 : window.first_turn
        ]
        window_messages = [messages[0], *history, *window.turns]
        assert window.text == "".join(
            f"<turn {role}>{text}</turn>\n" for role, text in window_messages
        )
        assert window.n_tokens == sum(len(text) + 4 for _, text in window_messages)
        assert window.n_tokens <= 120 or len(window_messages) == 2
        preceding_turn = window.first_turn - len(history) - 1
        if len(history) < 2 and preceding_turn > 0:
            assert window.n_tokens + len(messages[preceding_turn][1]) + 4 > 120


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(table(spark, TURNS, [])).collect() == []
