"""Mix data sources using weights that vary over the course of training.

A source's *schedule* lists its weights at evenly spaced points from the start of training (0) to the end (1), with
linear interpolation in between. The area under the schedule determines how many words the source contributes, and the
cumulative integral determines when. A document is positioned at the time when the source's cumulative word count
reaches the document's offset in the source's shuffled order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriescast.llm.frames import (
    hint_hash_join_if_small,
    row_key,
    salted_join,
    unpack_row,
    pack_row,
    with_row_index,
    with_prefix_sums,
)
from seriescast.llm.texts import WORD_PATTERN
from seriescast.session import repartition_if_small
from seriescast.sources.parquet import materialize

# Mean weights of 5, 2 and 1: bulk sources decay, the middle tier is constant and scarce sources ramp up at the end.
TIERED_SCHEDULES = ((6.0, 5.5, 3.0), (2.0, 2.0, 2.0), (0.0, 0.5, 3.0))

# Compute each source's prefix sums in 2 ** 12 blocks, so a task holds only a small fraction of the largest source.
_QUEUE_BLOCK_BITS = 12


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]] = TIERED_SCHEDULES
) -> DataFrame:
    """Return ``source`` and ``weights``, assigning schedules round-robin to sources in code point order, null last."""
    sources = with_row_index(
        docs.select("source").distinct(), F.asc_nulls_last("source")
    )
    schedule_index = (F.col("place") % len(schedules)).cast("int")
    schedule_array = F.array(
        *(F.lit([float(weight) for weight in weights]) for weights in schedules)
    )
    return sources.select(
        "source", F.get(schedule_array, schedule_index).alias("weights")
    )


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    total_share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
    whole_documents: bool = False,
) -> DataFrame:
    """Plan how often and when each document is used in training.

    ``schedules`` has one row per ``source`` with two or more non-negative ``weights``. A budget of ``total_share``
    times the corpus word count is allocated to the sources in proportion to their mean weights. Each source is capped
    at ``max_epochs`` times its own word count, and the excess is redistributed to the others. A source's last sampled
    document is truncated to meet its target. With ``whole_documents`` the source instead misses its target by up to
    half a document.

    Returns one row per input row: ``row_key``, ``doc_id``, ``source``, ``size`` (word count), ``source_size``,
    ``target``, ``taken`` (words sampled, including repeats) and ``positions`` (a time between 0 and 1 for each
    occurrence). The plan is deterministic for the same rows and seed, regardless of partitioning.

    Null texts, texts without words and sources without a schedule are never sampled. A null source is treated as its
    own source. Duplicate rows are sampled separately; ties are broken by id and content. Words are counted over the
    full text, whatever its length. Other columns are ignored. Empty input returns no rows.
    """
    texts = repartition_if_small(
        docs.select(_document_key(), _null_safe_source_key(), "text")
    )
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast("long")
    doc_sizes = materialize(texts.select("row_key", "origin", word_count.alias("size")))
    source_targets = _with_word_targets(doc_sizes, schedules, total_share, max_epochs)

    # Number duplicate rows first, so they hash differently and spread across the source's shuffled order.
    copies = (
        doc_sizes.groupBy(doc_sizes.columns)
        .count()
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "count")))
    )
    hashed = copies.select(
        *doc_sizes.columns, F.xxhash64(F.lit(seed), "row_key", "copy").alias("draw")
    )
    block_id = F.shiftright("draw", 64 - _QUEUE_BLOCK_BITS)
    doc_offsets = with_prefix_sums(
        hashed, "origin", block_id, ["draw", "row_key"], words_before=F.col("size")
    )
    df = salted_join(doc_offsets, source_targets, "origin", spread_by="draw")

    def plan_epoch(epoch: int) -> Column:
        start = F.col("words_before") + epoch * F.col("source_size")
        if whole_documents:
            n_words = F.when(start + F.col("size") / 2 < F.col("target"), F.col("size"))
        else:
            n_words = F.least("size", F.round("target").cast("long") - start)
        return F.struct(n_words.alias("words"), (start + n_words / 2).alias("demand"))

    df = df.withColumn(
        "uses",
        F.filter(
            F.array(*map(plan_epoch, range(max_epochs))), lambda usage: usage.words > 0
        ),
    )
    sampled_words = F.aggregate(
        "uses.words", F.lit(0).cast("long"), lambda acc, n_words: acc + n_words
    ).alias("taken")
    positions = F.transform(
        "uses.demand", lambda offset: _time_at_share(offset / F.col("target"))
    ).alias("positions")
    return df.select(
        "row_key",
        "row_key.doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        sampled_words,
        positions,
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row per occurrence in a :func:`plan_mix` of ``docs``, range-sorted by a new ``position`` column.

    Partially sampled texts are truncated to their planned word count. All other columns are preserved, except that an
    existing ``position`` is replaced. Rows with the same id, text and source (compared null-safely) are deduplicated
    before joining to the plan. Texts without words never appear, and ties in position are broken by id. Empty input
    returns no rows.
    """
    occurrences = plan.select(
        "row_key", "size", "taken", F.posexplode("positions").alias("use", "position")
    )
    remaining = F.col("taken") - F.col("use") * F.col("size")
    positions = materialize(
        occurrences.select(
            "row_key",
            "position",
            F.when(remaining < F.col("size"), remaining).alias("cut_after"),
        )
    )
    unique_docs = docs.select(pack_row(), _document_key()).dropDuplicates(["row_key"])
    ordered_docs = unique_docs.join(
        hint_hash_join_if_small(positions), "row_key"
    ).orderBy("position", "row_key")
    spaced_words = F.regexp_extract_all("row.text", F.lit(f"(?s).*?{WORD_PATTERN}"), 0)
    truncated = F.when(
        F.col("cut_after").isNotNull(),
        F.array_join(F.slice(spaced_words, 1, F.col("cut_after")), ""),
    )
    return unpack_row(
        ordered_docs, text=F.coalesce(truncated, "row.text"), position=F.col("position")
    )


def _document_key() -> Column:
    return row_key("text", "source")


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct("source").alias("origin")


def _with_word_targets(
    doc_sizes: DataFrame, schedules: DataFrame, total_share: float, max_epochs: int
) -> DataFrame:
    """Return each source's target word count, raising the words per unit weight until no more sources hit their cap."""
    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        source_sizes.join(_integrate_schedules(schedules), "origin", "left")
    )
    mean_weight = F.zeroifnull(F.element_at("areas", -1) / (F.size("areas") - 1))
    max_words = (max_epochs * F.col("source_size")).cast("double")

    words_per_weight = 0.0
    while True:
        is_capped = mean_weight * words_per_weight > max_words
        remaining_words = total_share * F.sum("source_size") - F.zeroifnull(
            F.sum(F.when(is_capped, max_words))
        )
        next_estimate = sources.agg(
            F.try_divide(remaining_words, _exact_sum(F.when(~is_capped, mean_weight)))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            return sources.withColumn(
                "target", F.least(mean_weight * words_per_weight, max_words)
            )
        words_per_weight = next_estimate


def _exact_sum(values: Column) -> Column:
    """Sum as decimals so the result does not depend on row order."""
    return F.sum(values.cast("decimal(38,18)")).cast("double")


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Validate the schedules and add ``areas``, the cumulative integral at each point, using a step width of 1."""
    is_valid = F.forall(
        "weights", lambda weight: (weight >= 0) & (weight < float("inf"))
    ) & (F.size("weights") >= 2)
    is_unique = F.count("*").over(Window.partitionBy("source")) == 1
    weights = F.when(
        is_valid & is_unique, F.col("weights").cast("array<double>")
    ).otherwise(
        F.raise_error(
            F.lit(
                "a source needs one schedule of two or more finite, non-negative weights"
            )
        )
    )

    def accumulate_area(areas: Column, step: Column) -> Column:
        trapezoid = (F.get("weights", step - 1) + F.get("weights", step)) / 2
        return F.array_append(areas, F.element_at(areas, -1) + trapezoid)

    areas = F.aggregate(
        F.sequence(F.lit(1), F.size("weights") - 1),
        F.lit([0.0]).cast("array<double>"),
        accumulate_area,
    )
    return schedules.select(
        _null_safe_source_key(), weights.alias("weights")
    ).withColumn("areas", areas)


def _time_at_share(share: Column) -> Column:
    """Return the time at which a source has contributed ``share`` of its target word count.

    The cumulative word count is quadratic in time within each step.
    """
    area = share * F.element_at("areas", -1)
    n_steps = F.size("areas") - 1
    step = (
        F.least(
            F.size(F.filter("areas", lambda cumulative_area: cumulative_area <= area)),
            n_steps,
        )
        - 1
    )
    remaining_area = area - F.get("areas", step)
    weight = F.get("weights", step)
    slope = F.get("weights", step + 1) - weight
    sqrt_discriminant = F.sqrt(
        F.greatest(weight * weight + 2 * slope * remaining_area, F.lit(0.0))
    )
    return (
        step
        + F.zeroifnull(F.try_divide(2 * remaining_area, weight + sqrt_discriminant))
    ) / n_steps
