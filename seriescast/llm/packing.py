"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

Apply :func:`tokenize_and_split`, :func:`pack` and :func:`assemble_sequences` in that order. If only the layout is
needed, drop the ``ids`` column before packing to avoid shuffling tokens. To preserve an existing training order, use
:func:`assign_phases` to divide the documents into phases and :func:`pack_in_order` to pack each, token ids included.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType

from seriescast.llm.bins import assign_bins
from seriescast.llm.frames import salted_join, unpack_row, pack_row
from seriescast.llm.tasks import (
    map_batches,
    iter_consecutive_groups,
    ship_library,
    iter_text_slices,
)
from seriescast.llm.texts import split_buffer, lengths_to_offsets
from seriescast.llm.tokenizer import Encoder, broadcast_tokenizer, encoder_for
from seriescast.operators.joins import lookup_join
from seriescast.schemas import INT, LONG, schema
from seriescast.session import repartition_if_small, get_task_count
from seriescast.sources.parquet import materialize

CAPACITY = 2048

_PIECE_SCHEMA = schema(piece=INT, start=LONG, length=LONG, ids=BinaryType())
# Bit width of each field in a sequence id from pack_in_order: phase, partition id and index within the partition.
_ID_FIELD_BITS = 21


def tokenize_and_split(
    docs: DataFrame,
    end_id: int,
    capacity: int = CAPACITY,
    tokenizer_path: str | None = None,
    keep: Sequence[str] = (),
    specials_as_text: bool = False,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    The first piece holds the remainder. Returns ``doc_id``, the ``keep`` columns, ``piece`` (zero-based), ``start``
    (token offset within the document), ``length`` and ``ids`` (little-endian 32-bit integers).

    A null or empty text yields only the end id. Each input row produces its own pieces, even if its id is null or
    duplicated. Other columns are ignored. Empty input returns no rows. Special-token strings in a text are encoded
    as special tokens unless ``specials_as_text`` is set.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path, specials_as_text)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        return _tokenize_and_split_batches(
            batches, encoder_for(*tokenizer.value), end_id, capacity
        )

    texts = repartition_if_small(docs.select("doc_id", *keep, "text"))
    return map_batches(
        texts, split_batches, schema(texts.drop("text").schema, _PIECE_SCHEMA)
    )


def pack(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    pieces_per_shard: int = 16_384,
    phase: str | None = None,
) -> DataFrame:
    """Bin-pack rows by ``length`` into as few sequences as the heuristic finds, adding ``sequence_id`` and ``offset``.

    Pieces are hash-partitioned into shards of about ``pieces_per_shard``, so all shards have a similar length
    distribution. Within a shard, provably optimal groups of up to three pieces are fixed first and the rest are placed
    by best fit (see :mod:`seriescast.llm.bins`). The result is independent of input order and partitioning.

    ``phase`` optionally names a column that divides a training run into phases. If set, no sequence mixes phases and
    sequence ids increase with the phase.

    Duplicate rows are each packed, and ties are broken by row hash. A length that is null or outside 1 to ``capacity``
    raises an error. Other columns are preserved unless they share a name with the two output columns. Empty input
    returns no rows.
    """
    ship_library(pieces.sparkSession)
    phase_key = F.struct((F.col(phase) if phase else F.lit(0)).alias("value")).alias(
        "phase"
    )
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(
        F.raise_error(F.lit(f"every piece needs a length from 1 to {capacity}"))
    )
    rows = materialize(pieces.select(pack_row(), phase_key, length.alias("length")))
    sharded = _assign_shards(rows, pieces_per_shard)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        bins, offsets = assign_bins(shard["length"].to_pylist(), capacity)
        sequence_ids = (shard["shard"][0].as_py() << 32) + bins
        return pa.table(
            {"row": shard["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    output_schema = schema(sharded.select("row").schema, sequence_id=LONG, offset=LONG)
    packed = sharded.groupBy("shard").applyInArrow(pack_shard, output_schema)
    return unpack_row(packed, sequence_id=F.col("sequence_id"), offset=F.col("offset"))


def assign_phases(
    docs: DataFrame, docs_per_phase: int = 4096, min_phases: int = 8
) -> DataFrame:
    """Return ``doc_id``, ``text``, ``place`` and ``phase`` for rows stored in training order, ready for packing.

    ``place`` is the global row index, in file name order or, for other inputs, in partition order. Phases are
    equal-sized contiguous ranges of that index, regardless of file boundaries. Packing may reorder rows within a
    phase, so even a small corpus gets ``min_phases``. Each phase is sorted and contained in a single partition.

    Every row gets its own index, even with a null or duplicate id or a null, empty or long text. Other columns are
    ignored. Empty input returns no rows.
    """
    try:
        docs.metadataColumn("_metadata")
    except AnalysisException:
        docs = materialize(docs.select("doc_id", "text"))
    metadata = docs.metadataColumn("_metadata")
    rows = docs.select(
        "doc_id",
        "text",
        metadata["file_path"].alias("file"),
        metadata["row_index"].alias("index"),
    )
    row_counts = rows.groupBy("file").agg((F.max("index") + 1).alias("n_rows"))
    # Part numbers are not fixed-width, so sort by path length first.
    file_window = Window.orderBy(F.length("file"), "file")
    file_offsets = materialize(
        row_counts.withColumn(
            "start", F.sum("n_rows").over(file_window) - F.col("n_rows")
        )
    )
    n_rows = file_offsets.agg(F.sum("n_rows")).first()[0] or 1
    n_phases = min(max(min_phases, -(-n_rows // docs_per_phase)), 2**_ID_FIELD_BITS)

    position = F.col("start") + F.col("index")
    phase = F.call_function("div", position * n_phases, F.lit(n_rows)).cast("int")
    phased = lookup_join(rows, file_offsets, "file").select(
        "doc_id", "text", position.alias("place"), phase.alias("phase")
    )
    return phased.repartitionById(
        min(n_phases, get_task_count(docs)), "phase"
    ).sortWithinPartitions("place")


def pack_in_order(
    docs: DataFrame,
    end_id: int,
    capacity: int = CAPACITY,
    tokenizer_path: str | None = None,
    pieces_per_shard: int = 8192,
    phase: str | None = None,
    keep: Sequence[str] = (),
    specials_as_text: bool = False,
) -> DataFrame:
    """Tokenize, split and pack documents that are already in training order, in a single pass with no shuffle.

    A shard is up to ``pieces_per_shard`` consecutive pieces of one partition, so a document shares a sequence only
    with its neighbours in training order, and a task holds one shard's token ids at a time. Sequences within a shard
    are numbered by the mean position of their pieces. ``phase`` optionally names a non-negative integer column, with
    null treated as 0. If set, no sequence mixes phases and sequence ids increase with the phase.

    Returns the columns of :func:`tokenize_and_split` and :func:`pack`, plus ``phase``. A null or empty text yields only
    the end id, and long texts are tokenized in full. Every row is packed, even if its id is null or duplicated, and
    ties are broken by row order. Extra columns not listed in ``keep`` are ignored. Empty input returns no rows.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path, specials_as_text)
    phase_key = F.zeroifnull(F.col(phase) if phase else F.lit(0)).cast("int")
    texts = docs.select("doc_id", *keep, phase_key.alias("phase"), "text")
    pieces_schema = schema(texts.drop("text").schema, _PIECE_SCHEMA)
    arrow_schema = to_arrow_schema(pieces_schema)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        pieces = _tokenize_and_split_batches(
            batches, encoder_for(*tokenizer.value), end_id, capacity
        )
        partition_id = TaskContext.get().partitionId()
        n_sequences = 0
        piece_batches = (
            pa.record_batch(columns, schema=arrow_schema) for columns in pieces
        )
        for shard in iter_consecutive_groups(
            piece_batches, ["phase"], pieces_per_shard
        ):
            bins, offsets = assign_bins(shard["length"].to_pylist(), capacity)
            sequence_ids = _sequence_ids(
                shard["phase"][0].as_py(),
                partition_id,
                n_sequences + _renumber_bins_by_mean_position(bins),
            )
            packed = shard.append_column("sequence_id", [sequence_ids]).append_column(
                "offset", [offsets]
            )
            yield from (batch.columns for batch in packed.to_batches())
            n_sequences += bins.max() + 1

    return map_batches(
        texts, pack_batches, schema(pieces_schema, sequence_id=LONG, offset=LONG)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus per-piece ``doc_ids`` and ``offsets`` for the attention mask.

    Null and duplicate document ids are preserved, and an empty text contributes only its end id. Offsets are unique
    within a sequence. Other columns are ignored. Empty input returns no rows.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("length")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return sequences.select(
        "sequence_id",
        "length",
        ids.alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _tokenize_and_split_batches(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int, capacity: int
) -> Iterator[list]:
    """Expand each row into one row per piece, replacing ``text`` with the piece columns."""
    for passthrough, texts in iter_text_slices(batches):
        ids, offsets = encoder.encode(texts, end_id)
        piece_counts = -(-np.diff(offsets) // capacity)
        doc_idx = np.repeat(np.arange(len(texts)), piece_counts)
        piece_idx = np.arange(len(doc_idx)) - lengths_to_offsets(piece_counts)[doc_idx]
        bounds = np.append(
            0, offsets[doc_idx + 1] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
        )
        yield [
            *passthrough.take(doc_idx).columns,
            piece_idx,
            bounds[:-1] - offsets[doc_idx],
            np.diff(bounds),
            split_buffer(ids, bounds),
        ]


def _renumber_bins_by_mean_position(bins: np.ndarray) -> np.ndarray:
    """Renumber bins in ascending order of the mean position of their items."""
    mean_positions = np.bincount(bins, np.arange(len(bins))) / np.bincount(bins)
    return np.argsort(np.argsort(mean_positions, kind="stable"))[bins]


def _sequence_ids(phase: int, partition_id: int, local_ids: np.ndarray) -> np.ndarray:
    limit = 2**_ID_FIELD_BITS
    if phase < 0 or max(phase, partition_id, local_ids.max()) >= limit:
        raise ValueError(
            f"phases, partitions and the sequences of one partition must be numbered from 0 below {limit}"
        )
    return (phase * limit + partition_id) * limit + local_ids


def _assign_shards(df: DataFrame, pieces_per_shard: int) -> DataFrame:
    """Hash each row to a shard within its phase. Duplicate rows are numbered first so they spread across shards."""
    phases = df.groupBy("phase").agg(
        F.ceil(F.count("*") / pieces_per_shard).alias("n_shards")
    )
    phases = phases.withColumn(
        "first_shard",
        F.sum("n_shards").over(Window.orderBy("phase")) - F.col("n_shards"),
    )
    numbered = (
        df.groupBy(*df.columns)
        .count()
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "count")))
    )
    hashed = salted_join(
        numbered.withColumn("draw", F.xxhash64("row", "copy")),
        phases,
        "phase",
        spread_by="draw",
    )
    return hashed.select(
        (F.col("first_shard") + F.pmod("draw", "n_shards")).alias("shard"),
        "draw",
        "length",
        "row",
    )
