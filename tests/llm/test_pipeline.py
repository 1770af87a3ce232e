"""End-to-end tests for the pipeline stages on the provided corpus and on edge-case rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import corpus_pipeline
from seriescast.llm.boilerplate import MIN_SITES
from seriescast.llm.queries import read_table
from seriescast.sources.parquet import materialize
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    encode_text,
    random_text,
    with_clashing_columns,
    split_words,
)
from tests.llm.test_jaccard import brute_force_groups


def collect_stage_results(docs: DataFrame) -> list[list]:
    results, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(docs.sparkSession, docs, ""))
        results.append(docs.collect())
    return results


def assert_packs_every_token(rows: list, pieces: list) -> None:
    expected_counts = Counter()
    packed_counts = Counter()
    for row in rows:
        expected_counts[row.doc_id] += len(encode_text(row.text, 0))
    for piece in pieces:
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == expected_counts

    token_ids = {row.doc_id: np.array(encode_text(row.text, 0), "<u4") for row in rows}
    assert all(
        piece.ids
        == token_ids[piece.doc_id][piece.start : piece.start + piece.length].tobytes()
        for piece in pieces
    )


def test_each_stage_produces_expected_output(cluster, corpus_dir, corpus):
    filtered, stripped, deduped, mixed, pieces = collect_stage_results(
        read_table(cluster, corpus_dir, "documents")
    )
    assert 0.7 * len(corpus) < len(filtered) < 0.9 * len(corpus) and all(
        row.text == corpus[row.doc_id] for row in filtered
    )

    line_sources = defaultdict(set)
    for row in filtered:
        for line in row.text.split("\n"):
            line_sources[line].add(row.source)
    expected = {
        row.doc_id: "\n".join(
            x for x in row.text.split("\n") if len(line_sources[x]) < MIN_SITES
        )
        for row in filtered
    }
    assert (
        {row.doc_id: row.text for row in stripped}
        == expected
        != {row.doc_id: row.text for row in filtered}
    )
    assert all(row.n_chars == len(row.text) for row in stripped)

    groups = brute_force_groups({row.doc_id: row.text for row in stripped}, 5, 80)
    assert (
        sorted(row.doc_id for row in deduped)
        == sorted({row[2] for row in groups})
        != [row[0] for row in groups]
    )

    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows) for rows in (deduped, mixed)
    )
    assert set(mixed) <= set(deduped) and words_after == pytest.approx(
        1.5 * words_before, rel=0.02
    )

    assert_packs_every_token(mixed, pieces)
    phases = [
        piece.phase for piece in sorted(pieces, key=lambda piece: piece.sequence_id)
    ]
    assert phases == sorted(phases) and len(set(phases)) > 1


def test_sequences_follow_training_order_regardless_of_file_splits(
    spark, corpus_dir, tmp_path
):
    mixed = corpus_pipeline.mix_sources(
        spark, read_table(spark, corpus_dir, "documents"), ""
    ).toArrow()
    layouts = []
    for rows_per_file in len(mixed), 100:
        (input_dir := tmp_path / str(rows_per_file)).mkdir()
        for file_index, start in enumerate(range(0, len(mixed), rows_per_file)):
            pq.write_table(
                mixed.slice(start, rows_per_file),
                input_dir / f"part-{file_index}.parquet",
            )
        pieces = (
            corpus_pipeline.pack_sequences(
                spark, spark.read.parquet(str(input_dir)), ""
            )
            .drop("ids")
            .toPandas()
        )
        layouts.append(pieces.sort_values(["sequence_id", "offset"], ignore_index=True))
    assert layouts[0].equals(layouts[1])
    assert (
        pieces.doc_id.tolist()
        == mixed["doc_id"].take(pieces.place.tolist()).to_pylist()
    )
    assert pieces.place.corr(pieces.sequence_id.rank()) > 0.98
    assert not pieces.duplicated(["sequence_id", "doc_id", "piece"]).any()
    assert pieces.sequence_id.nunique() < 1.02 * pieces.length.sum() / 2048


def test_heavily_duplicated_document_does_not_prevent_banner_removal_from_others(
    cluster,
):
    # The banner is synthetic test data.
    banner = "Accept all cookies"
    article = random_text(0, 80, letters=(3, 10))
    expected = [f"{article}\n{banner}"] * 30 + [
        random_text(seed, 80, letters=(3, 10)) for seed in range(1, 61)
    ]
    texts = [
        f"{text}\n{banner}" if 30 <= doc_id < 50 else text
        for doc_id, text in enumerate(expected)
    ]
    rows = [
        (doc_id if doc_id % 7 else None, text, "en", f"source {doc_id % 20}")
        for doc_id, text in enumerate(texts)
    ]
    stripped = corpus_pipeline.strip_boilerplate(cluster, documents(cluster, rows), "")
    assert Counter(row.text for row in stripped.collect()) == Counter(expected)


def test_each_stage_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (doc_id, random_text(doc_id, 80), "en", f"source {doc_id % 3}")
        for doc_id in range(12)
    ]
    rows += [
        *rows[:2],
        (None, random_text(50, 80)),
        (60, random_text(60, 100_000)),
        *enumerate(EDGE_CASE_TEXTS, 70),
    ]
    docs = with_clashing_columns(
        documents(spark, rows), "position", "phase", "n_removed_lines", "length"
    )
    docs = materialize(docs.withColumn("n_chars", F.length("text").cast("long")))
    input_rows = docs.collect()
    nonblank_rows = [row for row in docs.collect() if split_words(row.text)]
    filtered, stripped, deduped, mixed, pieces = (
        stage(spark, docs, "").collect() for _, stage in corpus_pipeline.STAGES
    )
    assert Counter(filtered) == Counter(
        row for row in input_rows if len(split_words(row.text)) >= 50
    )
    assert Counter(stripped) == Counter(nonblank_rows)
    assert Counter(deduped) == Counter(set(input_rows))
    assert mixed and set(mixed) <= set(nonblank_rows)
    assert_packs_every_token(input_rows, pieces)


def test_cli_checkpoints_each_stage_and_writes_sequences_in_training_order(
    spark, corpus_dir, tmp_path
):
    corpus_pipeline.main(
        ["--documents", f"{corpus_dir}/documents.parquet", "--output", str(tmp_path)]
    )
    mixed, sequences = (
        pq.read_table(tmp_path / name).to_pydict()
        for name in ("4-mix_sources", "6-sequences")
    )
    written_tokens = np.frombuffer(b"".join(sequences["ids"]), "<u4").tolist()
    assert Counter(written_tokens) == Counter(
        token for text in mixed["text"] for token in encode_text(text, 0)
    )
    assert (
        sequences["sequence_id"] == sorted(set(sequences["sequence_id"]))
        and max(sequences["length"]) == 2048
    )


def test_empty_corpus_returns_no_pieces(spark, corpus_dir, tmp_path):
    read_table(spark, corpus_dir, "documents").limit(0).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
