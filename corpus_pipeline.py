"""Pipeline that turns raw documents into token ids packed into training sequences.

Each stage has the signature ``stage(spark, docs, sf_dir) -> DataFrame``. Its output is materialized as Parquet and read
back as the next stage's ``docs``, so losing an executor never recomputes an earlier stage. All stages but the last
preserve the input columns, regardless of their names. Empty input gives empty output, and texts are never truncated.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.llm import boilerplate, curriculum, jaccard, packing, quality
from seriescast.llm.frames import unpack_row, pack_row
from seriescast.llm.queries import read_table
from seriescast.llm.stages import run_stages
from seriescast.llm.texts import WORD_PATTERN
from seriescast.session import build_session
from seriescast.sources.parquet import materialize_chain


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    A null language or source forms its own group, thresholds are inclusive, and duplicate rows get the same result.
    """
    return quality.keep_good_quality(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and update ``n_chars``. Mirrored documents are left to the next stage.

    Documents with no words after cleaning are dropped. Null sources are not counted, a line whose source count
    equals the threshold is removed, and duplicate rows get the same result.
    """
    packed_df = _pack_passthrough_columns(docs)
    cleaned_df = boilerplate.remove_boilerplate(packed_df, spare_mirrors=True).filter(
        F.col("text").rlike(WORD_PATTERN)
    )
    return unpack_row(
        cleaned_df, text=F.col("text"), n_chars=F.length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster linked by at least 80% Jaccard similarity on five-word shingles.

    Texts without words match nothing and are kept. Null ids sort last, ties on id are broken by a hash of the
    text, and duplicate rows are reduced to one.
    """
    return jaccard.keep_one_per_group(docs, jaccard.SimilarityConfig(n=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents according to the curriculum, up to twice each, and return them in training order.

    Texts without words are dropped and a null source is treated as its own source. Duplicate rows are sampled
    separately, and ties on position are broken by id.
    """
    packed_df = _pack_passthrough_columns(docs)
    plan = curriculum.plan_mix(
        packed_df,
        curriculum.assign_schedules_round_robin(packed_df),
        whole_documents=True,
    )
    return unpack_row(curriculum.apply_mix_plan(packed_df, plan), text=F.col("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the pieces of every row, including duplicates, into 2,048-token sequences. Null text yields only the EOS id.

    The stored row order is the training order. A row's position (``place``) distinguishes repeats of a document and
    breaks ties. A sequence never spans more than one ``phase``, and sequence ids follow the training order. Each piece
    carries its token ``ids``, which :func:`seriescast.llm.packing.assemble_sequences` concatenates.
    """
    pieces = packing.pack_in_order(
        packing.assign_phases(docs), end_id=0, phase="phase", keep=["place"]
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select the operator's input columns and pack the rest into a struct so its output cannot overwrite them."""
    return docs.select(
        "doc_id", "source", "text", pack_row().withField("text", F.lit("")).alias("row")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all :data:`STAGES` to the ``documents`` table in ``sf_dir``, freeing scratch space after each stage."""
    steps = (partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES)
    return materialize_chain(read_table(spark, sf_dir, "documents"), steps)


def build_corpus(
    spark: SparkSession, documents_path: str, output_dir: str
) -> DataFrame:
    """Like :func:`run_pipeline`, but write every stage's output and the assembled ``sequences`` to ``output_dir``.

    When restarted, an interrupted run resumes after its last completed stage.
    """
    stages = {name: partial(stage, spark, sf_dir="") for name, stage in STAGES}
    return run_stages(
        spark,
        documents_path,
        stages | {"sequences": _assemble_in_training_order},
        output_dir,
    )


def _assemble_in_training_order(pieces: DataFrame) -> DataFrame:
    """Assemble sequences with one range repartition, which co-locates their pieces and preserves training order."""
    return packing.assemble_sequences(
        pieces.repartitionByRange("sequence_id")
    ).sortWithinPartitions("sequence_id")


def main(argv: Sequence[str] | None = None) -> None:
    """Turn raw documents into training sequences, keeping the result of every stage."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--documents",
        required=True,
        help="Parquet data with doc_id, text, lang and source",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="a new folder, or that of a stopped run to go on with",
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("seriescast").setLevel(logging.INFO)
    build_corpus(build_session(), args.documents, args.output)


if __name__ == "__main__":
    main()
