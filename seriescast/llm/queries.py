"""Predefined corpus queries with the signature ``query(spark, data_dir) -> DataFrame``.

Each applies one operator to a full table in ``data_dir`` and summarizes large outputs as counts and digests so that
runs can be compared. The ``*_SQL`` constants are independent DuckDB reference implementations used by the tests.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.llm import (
    boilerplate,
    chat,
    curriculum,
    decontamination,
    jaccard,
    neighbours,
    packing,
    pii,
    quality,
    resampling,
    search,
    secret_scan,
    token_files,
)
from seriescast.llm.automaton import Rule
from seriescast.llm.pii_examples import generate_examples
from seriescast.llm.tagger import Tagger
from seriescast.llm.tasks import map_batches
from seriescast.llm.terms import TERM_PATTERN
from seriescast.schemas import LONG, schema
from seriescast.sources.files import create_scratch_folder
from seriescast.sources.inputs import Inputs


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``benchmark``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(Inputs(spark, data_dir).path(name))


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing lines that appear in ten or more sources."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return boilerplate.remove_boilerplate(docs)


TEXTS_WITHOUT_BOILERPLATE_SQL = f"""
WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
          FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents))
), spread AS (
    SELECT content, content <> '' AND count(DISTINCT source) >= {boilerplate.MIN_SITES} AS shared
    FROM lines GROUP BY content
), cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT shared), '') AS text,
           count(*) FILTER (shared) AS n_removed_lines
    FROM lines JOIN spread USING (content) GROUP BY doc_id
)
SELECT doc_id, source, cleaned.text, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, queries=vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it passes the thresholds for its language and source."""
    results = quality.judge_quality(read_table(spark, data_dir, "documents"))
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(*columns, "failed_signals")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = packing.tokenize_and_split(
        read_table(spark, data_dir, "documents"), end_id=0
    )
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in each document using the pattern rules and a tagger trained with context from this corpus."""
    docs = read_table(spark, data_dir, "documents")
    detections = pii.find_personal_data(docs, Tagger.train(generate_examples(docs)))
    kinds = F.lit([rule.kind for rule in pii.RULES])
    ranked_spans = F.transform(
        F.concat("rule_spans", "learned_spans"),
        lambda span: F.struct(
            F.array_position(kinds, span.kind).alias("rank"), span.alias("span")
        ),
    )
    return _build_span_report(
        detections,
        pii.RULES,
        base=F.col("rule_spans"),
        spans=F.sort_array(ranked_spans)["span"],
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations into windows, parse them back, and return counts and digests per conversation."""
    windows = chat.parse_windows(chat.format_conversations(turns))
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    part = F.struct(
        "first_turn",
        F.array_join(lines, "").alias("turns"),
        F.array_join("targets", "").alias("targets"),
    )
    parts = F.sort_array(F.collect_list(part))
    return windows.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sha2(F.array_join(parts["turns"], ""), 256).alias("turns_sha256"),
        F.length(F.array_join(parts["targets"], "")).cast("long").alias("loss_chars"),
        F.sha2(F.array_join(parts["targets"], ""), 256).alias("loss_sha256"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.count("*").alias("n_windows"),
        F.max("n_tokens").alias("max_window_tokens"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tokenized corpus to Parquet, then read back every document's position, length and checksum."""
    corpus = token_files.write_tokens(
        read_table(spark, data_dir, "documents"), create_scratch_folder(spark), end_id=2
    )
    return map_batches(
        corpus.documents(),
        _compute_checksums,
        schema(doc_id=LONG, start=LONG, n_tokens=LONG, ids_crc32=LONG),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect passwords, keys and tokens in each document."""
    detections = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    core_spans = F.filter(
        "spans",
        lambda span: span.kind.isin([rule.kind for rule in secret_scan.CORE_RULES]),
    )
    return _build_span_report(
        detections, secret_scan.CORE_RULES, base=core_spans, spans=F.col("spans")
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words a three-tier source mix takes from each document, ordered by first use."""
    docs = read_table(spark, data_dir, "documents")
    plan = curriculum.plan_mix(docs, curriculum.assign_schedules_round_robin(docs))
    position_cols = [
        F.array_min("positions").alias("first_position"),
        F.array_max("positions").alias("last_position"),
    ]
    summary = plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", *position_cols
    )
    return summary.orderBy(F.asc_nulls_last("first_position"), "doc_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using 90% Jaccard similarity on three-word shingles."""
    return jaccard.similar_groups(
        read_table(spark, data_dir, "documents"),
        jaccard.SimilarityConfig(n=3, percent=90),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams and a digest of the matched item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


_TERMS_SQL = f"""regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '{TERM_PATTERN}'
)"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_TERMS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_TERMS_SQL} AS words, least(len(words), 10) AS n FROM benchmark),
windows AS (
    SELECT item_id, n, unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS run
    FROM items WHERE n > 0
), places AS (
    SELECT doc_id, i, list(word) OVER (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM docs)
), runs AS (
    SELECT doc_id, i, array_to_string(ahead[:n], ' ') AS run
    FROM places JOIN (SELECT DISTINCT n FROM windows) ON n <= len(ahead)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(i, i + n)) AS word FROM runs JOIN windows USING (run)) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""


def best_matching_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all documents and return the top ten by BM25 score for each benchmark item."""
    index = search.build_index(
        read_table(spark, data_dir, "documents"),
        f"{create_scratch_folder(spark)}/index",
    )
    return index.search(read_table(spark, data_dir, "benchmark"), k=10)


BEST_MATCHING_DOCUMENTS_SQL = f"""
WITH docs AS (SELECT doc_id, {_TERMS_SQL} AS words, len(words) AS n FROM documents),
corpus AS (SELECT count(*) AS n_docs, sum(n)::BIGINT AS n_terms FROM docs WHERE n > 0),
postings AS (
    SELECT doc_id, n, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT doc_id, n, unnest(words) AS term FROM docs) GROUP BY doc_id, n, term
), scores AS (
    SELECT item_id, doc_id, sum(
        floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n * n_docs // n_terms)))
    )::BIGINT AS score
    FROM (SELECT DISTINCT item_id, unnest({_TERMS_SQL}) AS term FROM benchmark) JOIN postings USING (term), corpus
    GROUP BY item_id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def importance_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to the benchmark and rank the 5% selected by importance resampling."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return resampling.importance_ranks(docs, benchmark).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def _build_span_report(
    detections: DataFrame, rules: Sequence[Rule], base: Column, spans: Column
) -> DataFrame:
    """Return per-rule counts and a digest of ``base`` spans, plus ``spans`` as comma-separated ``kind:start:end``."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans_col: Column) -> Column:
        return F.array_join(
            F.transform(
                spans_col,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    counts = [count_spans(rule.kind) for rule in rules]
    return detections.select(
        "doc_id",
        *counts,
        F.sha2(format_spans(base), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def _compute_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    for batch in batches:
        ids, offsets = (
            batch["token_ids"].values.to_numpy().view("<u4"),
            batch["token_ids"].offsets.to_pylist(),
        )
        checksums = [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)]
        yield [
            batch["doc_id"],
            batch["start"],
            batch["token_ids"].value_lengths(),
            checksums,
        ]
