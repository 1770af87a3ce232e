"""Parquet storage for a tokenized corpus, laid out so readers can fetch a few documents or only their lengths.

``<path>/shards`` holds one row per document in ascending ``doc_id`` order, with its token ids in an array column. Row
groups and pages are small and every page is indexed, so filters on ``doc_id`` or token offset skip unrelated data.
``<path>/index`` holds one row per shard with its global token offset. It is written last, so it also serves as the
completion marker.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from seriescast.llm.tasks import map_batches, iter_text_slices
from seriescast.llm.tokenizer import broadcast_tokenizer, encoder_for
from seriescast.operators.joins import lookup_join, sort_skewed
from seriescast.schemas import INT, LONG, schema

_SHARDS = schema(
    doc_id=LONG,
    shard=INT,
    shard_start=LONG,
    shard_end=LONG,
    n_tokens=LONG,
    token_ids=ArrayType(INT, False),
)
_INDEX = schema(shard=INT, tokens_before=LONG, shard_tokens=LONG)
_DOCUMENT_COLUMNS = ("doc_id", "start", "n_tokens", "token_ids")
# Broadcast the index up to this many rows (20 bytes each) to avoid shuffling tokens on read.
_MOST_BROADCAST_SHARDS = 1_000_000


@dataclass(frozen=True)
class StorageLayout:
    """Parquet settings for token ids. Dictionary encoding suits natural text; delta suits similar consecutive ids."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 128
    compression: str = "snappy"

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return options for Spark's Parquet writer, which delta-encodes integers when dictionary encoding is off."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    layout: StorageLayout = StorageLayout(),
    specials_as_text: bool = False,
) -> TokenFiles:
    """Tokenize each text, append ``end_id`` and write the corpus to ``path``, which must not already contain one.

    Null or empty texts produce only ``end_id``, and long texts are never truncated. Null ``doc_id`` values sort first;
    rows with a duplicate ``doc_id`` are all written, ordered by text hash. Other columns are ignored. Empty input gives
    an empty corpus. Special token strings in a text are encoded as special tokens unless ``specials_as_text`` is set.

    Texts are sorted before encoding because they are smaller than their token ids. Rows with a skewed ``doc_id`` span
    several shards. Spark's writer commits each shard, so task retries don't create duplicates.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path, specials_as_text)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        encoder = encoder_for(*tokenizer.value)
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        for batch, texts in iter_text_slices(batches):
            ids, offsets = encoder.encode(texts, end_id)
            positions = tokens_written + offsets
            tokens = pa.ListArray.from_arrays(offsets, ids)
            yield [
                batch["doc_id"],
                np.full(len(texts), shard),
                positions[:-1],
                positions[1:],
                np.diff(offsets),
                tokens,
            ]
            tokens_written += len(ids)

    texts_df = docs.select(F.col("doc_id").cast("long"), "text").toDF("doc_id", "text")
    sorted_df = sort_skewed(
        texts_df.withColumn("content", F.xxhash64("text")), "doc_id", "content"
    ).drop("content")
    map_batches(sorted_df, encode_shard, _SHARDS).write.options(
        **layout.writer_options()
    ).parquet(f"{path}/shards")

    corpus = TokenFiles(spark, path)
    shard_sizes = (
        corpus.shards().groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
    )
    shard_offset = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col(
        "shard_tokens"
    )
    shard_sizes.withColumn("tokens_before", shard_offset).write.parquet(f"{path}/index")
    return corpus


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a corpus written by :func:`write_tokens`."""

    spark: SparkSession
    path: str

    def shards(self) -> DataFrame:
        """Read the documents as stored, with token offsets relative to their shard."""
        return self.spark.read.schema(_SHARDS).parquet(f"{self.path}/shards")

    def index(self) -> DataFrame:
        """Read the index: one row per shard, so at most one per shuffle partition of the job that wrote it."""
        return self.spark.read.schema(_INDEX).parquet(f"{self.path}/index")

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

        Filters on ``doc_id`` are pushed down to the page indexes, and ``token_ids`` is only read if selected.
        """
        return self._placed(self.shards())

    def token_range(self, start: int, end: int) -> DataFrame:
        """Return :meth:`documents` trimmed to the token range ``[start, end)``, reading only the overlapping pages."""
        shard_offset = F.col("tokens_before")
        overlapping_shards = self.index().filter(
            (shard_offset < end) & (shard_offset + F.col("shard_tokens") > start)
        )
        shard = F.struct("shard", "tokens_before")
        first, last = overlapping_shards.agg(F.min(shard), F.max(shard)).first()
        if first is None or start >= end:
            return self.documents().limit(0)
        df = self.shards().filter(
            F.col("shard").between(first.shard, last.shard)
            & (
                (F.col("shard") > first.shard)
                | (F.col("shard_end") > start - first.tokens_before)
            )
            & (
                (F.col("shard") < last.shard)
                | (F.col("shard_start") < end - last.tokens_before)
            )
        )
        slice_start = F.greatest("start", F.lit(start))
        slice_length = (
            F.least(F.col("start") + F.col("n_tokens"), F.lit(end)) - slice_start
        )
        ids = F.slice(
            "token_ids",
            (slice_start - F.col("start") + 1).cast("int"),
            slice_length.cast("int"),
        )
        return (
            self._placed(df)
            .select("doc_id", slice_start, slice_length, ids)
            .toDF(*_DOCUMENT_COLUMNS)
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        index = self.index()
        can_broadcast = index.count() <= _MOST_BROADCAST_SHARDS
        joined = (
            df.join(F.broadcast(index), "shard")
            if can_broadcast
            else lookup_join(df, index, "shard", how="inner")
        )
        return joined.withColumn(
            "start", F.col("tokens_before") + F.col("shard_start")
        ).select(*_DOCUMENT_COLUMNS)
