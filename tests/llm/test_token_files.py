"""Tests for token files: lossless round trip, Parquet layout and selective reads."""

from __future__ import annotations

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from seriescast.llm import queries, token_files
from seriescast.llm.token_files import StorageLayout, write_tokens
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    encode_text,
    random_text,
    with_clashing_columns,
)
from tests.support import get_executed_plan, values

PARQUET_ENCODINGS = {"dictionary": "RLE_DICTIONARY", "delta": "DELTA_BINARY_PACKED"}
SMALL_PAGES = {"row_group_bytes": 32_000, "page_bytes": 4000, "page_rows": 8}


def test_round_trip_preserves_token_ids_and_offsets(spark, corpus_dir, corpus):
    expected, start = [], 0
    for doc_id, text in corpus.items():
        ids = np.array(encode_text(text, 2), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert values(queries.token_file_round_trip(spark, corpus_dir)) == expected


@pytest.mark.parametrize(("encoding", "stored_as"), PARQUET_ENCODINGS.items())
def test_applies_storage_layout_and_reads_token_ranges(
    cluster, tmp_path, encoding, stored_as
):
    texts = [random_text(seed, 80) for seed in range(800)]
    docs_df = documents(cluster, reversed(list(enumerate(texts))))
    corpus = write_tokens(
        docs_df, str(tmp_path), end_id=2, layout=StorageLayout(encoding, **SMALL_PAGES)
    )
    footers = [
        pq.read_metadata(path) for path in Path(tmp_path, "shards").glob("part-*")
    ]
    assert len(footers) == 4 and all(footer.num_row_groups > 1 for footer in footers)
    ids_column = footers[0].row_group(0).column(footers[0].num_columns - 1)
    assert (
        stored_as in ids_column.encodings
        and ids_column.has_column_index
        and ids_column.has_offset_index
    )

    all_tokens = [token for text in texts for token in encode_text(text, 2)]
    for start, end in (
        (0, 1),
        (1000, len(all_tokens) - 1000),
        (len(all_tokens) - 5, len(all_tokens) + 5),
        (50, 50),
    ):
        chunks = values(corpus.token_range(start, end), "start", "token_ids")
        assert [token for _, ids in chunks for token in ids] == all_tokens[start:end]

    sizes_df = corpus.documents().filter("doc_id = 5").select("start", "n_tokens")
    assert "token_ids" not in get_executed_plan(
        sizes_df
    ) and "EqualTo(doc_id,5)" in get_executed_plan(sizes_df)


def test_writes_edge_case_and_duplicate_rows_in_order(cluster, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(0, 100_000)], -2),
        (1, "one"),
        (1, "another"),
        (None, "nameless"),
    ]
    docs_df = with_clashing_columns(documents(cluster, rows), "start", "token_ids")
    stored = values(
        write_tokens(docs_df, str(tmp_path), end_id=2).documents(),
        "start",
        "doc_id",
        "token_ids",
    )
    starts, doc_ids, ids = zip(*stored)
    assert Counter(zip(doc_ids, map(tuple, ids))) == Counter(
        (doc_id, tuple(encode_text(text, 2))) for doc_id, text in rows
    )
    assert doc_ids == (None, *sorted(doc_ids[1:]))
    assert list(starts) == [0, *np.cumsum(list(map(len, ids)))[:-1]]


@pytest.mark.parametrize("text", ["'the same words'", "'text ' || id"])
def test_skewed_doc_id_is_distributed_across_shards(cluster, tmp_path, text):
    docs_df = cluster.range(0, 1600, 1, 16).selectExpr(
        "if(id % 10 = 0, id, 800) AS doc_id", f"{text} AS text"
    )
    corpus = write_tokens(docs_df, str(tmp_path), end_id=2)
    assert max(Counter(values(corpus.shards(), "shard")).values()) < 600
    starts, lengths, doc_ids = zip(
        *values(corpus.documents(), "start", "n_tokens", "doc_id")
    )
    assert list(doc_ids) == sorted(row.doc_id for row in docs_df.collect())
    assert list(starts) == [0, *np.cumsum(lengths)[:-1]]


def test_index_over_broadcast_limit_returns_same_documents(
    cluster, tmp_path, monkeypatch
):
    corpus = write_tokens(
        documents(cluster, enumerate(EDGE_CASE_TEXTS)), str(tmp_path), end_id=2
    )
    baseline_df = corpus.documents()
    monkeypatch.setattr(token_files, "_MOST_BROADCAST_SHARDS", 1)
    assert "Broadcast" in get_executed_plan(
        baseline_df
    ) and "Broadcast" not in get_executed_plan(corpus.documents())
    assert values(corpus.documents()) == values(baseline_df)


def test_empty_input_writes_empty_corpus_and_overwrite_fails(spark, tmp_path):
    assert (
        write_tokens(documents(spark, []), str(tmp_path), end_id=2)
        .documents()
        .collect()
        == []
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(documents(spark, [(1, "late")]), str(tmp_path), end_id=2)
