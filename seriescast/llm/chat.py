"""Format conversations as training windows that fit a token budget, using only built-in DataFrame functions.

A turn is serialized as ``<turn ROLE>TEXT</turn>`` followed by a newline. ``&``, ``<`` and ``>`` in roles and texts are
escaped as entities, which prevents marker injection and keeps the format reversible.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriescast.llm.frames import with_prefix_sums
from seriescast.operators.joins import lookup_join
from seriescast.sources.parquet import materialize

_OPENING, _CLOSING = "<turn ", "</turn>\n"
_ENTITIES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))
_TURNS_PER_BLOCK = 1024


def estimated_tokens(text: Column) -> Column:
    """Estimate the token count without a vocabulary, erring high for byte-level tokenizers even on unknown words.

    Counts one token per two ASCII letters or digits and one for each remaining byte, excluding single spaces.
    """
    return (
        F.regexp_count(text, F.lit("[A-Za-z]{1,2}|[0-9]{1,2}|[^ ]| (?= )"))
        + F.octet_length(text)
        - F.length(text)
    )


def format_conversations(
    turns: DataFrame,
    budget: int = 1024,
    history_turns: int = 2,
    history_share: float = 0.25,
    count_tokens: Callable[[Column], Column] = estimated_tokens,
) -> DataFrame:
    """Split conversations at turn boundaries into windows of ``budget`` tokens.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``. ``count_tokens`` receives each serialized
    turn, including its markers and escaped entities.

    Every turn is new in exactly one window. Later windows repeat the leading system turn, then as many of the last
    ``history_turns`` turns as fit; ``history_share`` of the remaining budget is reserved for that history. Only new
    assistant texts are loss targets, so each is trained on once.

    Returns ``conv_id``, ``first_turn`` (the rank of the first new turn, which orders the windows), ``text``,
    ``n_tokens``, ``n_repeated`` (turns before the new ones) and ``loss_spans`` (code point ranges of the targets).

    An oversized turn is not truncated: it gets its own window, whose ``n_tokens`` exceeds the budget. A null role
    or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Turns are ordered by ``turn``
    with nulls last, then by role and text. Duplicate rows are kept and other columns are ignored. Empty input
    returns no rows.

    Each task holds at most 1,024 consecutive turn numbers of a conversation, regardless of its length. Rows of one
    conversation with the same turn number, including null, are still processed by a single task.
    """
    if not 0 <= history_share < 1:
        raise ValueError("history_share must be at least 0 and below 1")
    ranked_turns = materialize(_rank_turns(turns, count_tokens))
    bounds = _compute_window_bounds(ranked_turns, budget, history_share)

    history_start = F.greatest(F.col("first_turn") - history_turns, F.lit(0))
    system_ranks = F.when(
        (F.col("system_tokens") > 0) & (history_start > 0), F.array(F.lit(0))
    ).otherwise(F.array())
    window_ranks = bounds.withColumn(
        "rank",
        F.explode(F.concat(system_ranks, F.sequence(history_start, "last_turn"))),
    )
    candidates = lookup_join(
        window_ranks, ranked_turns, "conversation", "rank", how="inner"
    )
    fits_budget = (
        F.col("system_tokens") + F.col("span_end") - F.col("tokens_before") <= budget
    )
    return _render_windows(
        candidates.filter(
            fits_budget | _is_system_turn() | (F.col("rank") >= F.col("first_turn"))
        )
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse formatted windows, adding their new ``turns`` (role and text) and loss ``targets``, both unescaped."""

    def parse_turn(block: Column) -> Column:
        header = F.substring_index(block, ">", 1)
        role = F.substr(header, F.lit(len(_OPENING) + 1))
        text = F.substr(block, F.length(header) + 2)
        return F.struct(_unescape(role).alias("role"), _unescape(text).alias("text"))

    def extract_target(span: Column) -> Column:
        return _unescape(F.substr("text", span.start + 1, span.end - span.start))

    blocks = F.filter(
        F.split("text", _CLOSING),
        lambda block, index: (block != "") & (index >= F.col("n_repeated")),
    )
    return windows.withColumns(
        {
            "turns": F.transform(blocks, parse_turn),
            "targets": F.transform("loss_spans", extract_target),
        }
    )


def _rank_turns(
    turns: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    df = turns.select(
        F.struct("conv_id").alias("conversation"),
        "turn",
        role.alias("role"),
        text.alias("text"),
    )
    df = df.withColumn("tokens", count_tokens(_format_turn()).cast("long"))
    block_id = F.floor(F.col("turn") / _TURNS_PER_BLOCK)
    order_by = ["turn", "role", "text"]
    return with_prefix_sums(
        df,
        "conversation",
        block_id,
        order_by,
        rank=F.lit(1),
        tokens_before=F.col("tokens"),
    )


def _turn_header() -> Column:
    return F.concat(F.lit(_OPENING), _escape(F.col("role")), F.lit(">"))


def _format_turn() -> Column:
    return F.concat(_turn_header(), _escape(F.col("text")), F.lit(_CLOSING))


def _is_system_turn() -> Column:
    return (F.col("rank") == 0) & (F.col("role") == "system")


def _compute_window_bounds(
    ranked_turns: DataFrame, budget: int, history_share: float
) -> DataFrame:
    """Return one row per window with the rank range of its new turns, computed from the prefix sums alone.

    Frame ``k`` covers ``capacity`` tokens starting at ``k * stride``. A turn is assigned to the first frame that
    contains its end. If it starts before that frame, it gets a separate window between that frame and the previous one.
    """
    system_turns = ranked_turns.filter(_is_system_turn()).select(
        "conversation", F.col("tokens").alias("system_tokens")
    )
    df = lookup_join(ranked_turns, system_turns, "conversation").fillna(
        0, ["system_tokens"]
    )
    capacity = F.greatest(budget - F.col("system_tokens"), F.lit(1))
    stride = capacity - F.floor(capacity * history_share)
    start = F.col("tokens_before") - F.col("system_tokens")
    frame = F.greatest(F.ceil((start + F.col("tokens") - capacity) / stride), F.lit(0))
    window_id = (
        F.when(start <= 0, 0)
        .when(start < frame * stride, 2 * frame - 1)
        .otherwise(2 * frame)
    )
    return df.groupBy("conversation", "system_tokens", window_id.alias("slot")).agg(
        F.min("rank").alias("first_turn"),
        F.max("rank").alias("last_turn"),
        F.max(F.col("tokens_before") + F.col("tokens")).alias("span_end"),
    )


def _render_windows(window_turns: DataFrame) -> DataFrame:
    df = window_turns.withColumn("block", _format_turn()).drop("text")
    block_end = F.sum(F.length("block")).over(
        Window.partitionBy("conversation", "first_turn").orderBy("rank")
    )
    start = block_end - F.length("block") + F.length(_turn_header())
    end = block_end - len(_CLOSING)
    is_new = F.col("rank") >= F.col("first_turn")
    loss_span = F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))
    df = df.withColumn(
        "target", F.when(is_new & (F.col("role") == "assistant"), loss_span)
    )
    windows = df.groupBy("conversation", "first_turn").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("rank", "block")))["block"], ""
        ).alias("text"),
        F.sum("tokens").alias("n_tokens"),
        F.count_if(~is_new).alias("n_repeated"),
        F.sort_array(F.collect_list("target")).alias("loss_spans"),
    )
    return windows.select(
        "conversation.conv_id",
        "first_turn",
        "text",
        "n_tokens",
        "n_repeated",
        "loss_spans",
    )


def _escape(text: Column) -> Column:
    for char, entity in _ENTITIES:
        text = F.replace(text, F.lit(char), F.lit(entity))
    return text


def _unescape(text: Column) -> Column:
    for char, entity in reversed(_ENTITIES):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text
