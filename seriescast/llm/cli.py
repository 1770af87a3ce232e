"""Clean, deduplicate, mix, tokenize and pack a text corpus. Each command reads Parquet and writes a new folder."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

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
from seriescast.llm.pii_examples import generate_examples, sample_labelled_examples
from seriescast.llm.tagger import Tagger
from seriescast.session import build_session
from seriescast.sources import files

Command = Callable[..., None]

# Omitted options are not forwarded, so the operator's own defaults apply.
_OPTIONS = {
    "--input": {"required": True, "help": "Parquet data to read"},
    "--output": {"required": True, "help": "new folder for the result"},
    "--min-words": {"type": int, "help": "reject documents with fewer words"},
    "--reach": {
        "type": float,
        "help": "interquartile ranges that a signal may lie beyond its group's quartiles",
    },
    "--report": {
        "action": "store_true",
        "help": "write the findings for every document, not the documents kept",
    },
    "--min-sites": {
        "type": int,
        "help": "remove the lines that so many distinct sites have",
    },
    "--site": {"help": "column that names a document's site"},
    "--spare-mirrors": {
        "action": "store_true",
        "help": "let copies of one document keep lines that are mostly theirs",
    },
    "--shingle-words": {"type": int, "dest": "n", "help": "words in a shingle"},
    "--percent": {
        "type": int,
        "help": "least Jaccard similarity of two linked documents",
    },
    "--labelled": {
        "help": "Parquet data of text and spans to train on (default: generated examples)"
    },
    "--redact": {
        "action": "store_true",
        "help": "also write each text with its findings blanked out",
    },
    "--schedules": {
        "help": "Parquet data of source and weights (default: three tiers, taken in turn)"
    },
    "--total-share": {
        "type": float,
        "help": "size of the mix as a multiple of the corpus",
    },
    "--max-epochs": {"type": int, "help": "most times that a document is taken"},
    "--seed": {"type": int, "help": "seed of the random order or draw"},
    "--whole-documents": {
        "action": "store_true",
        "help": "miss a source's target rather than cut its last document",
    },
    "--end-id": {
        "type": int,
        "required": True,
        "help": "token id that ends every document",
    },
    "--tokenizer": {
        "dest": "tokenizer_path",
        "help": "tokenizer file (default: byte_bpe_50k.json in TOKENIZER_DIR)",
    },
    "--specials-as-text": {
        "action": "store_true",
        "help": "encode a special token that a text spells as plain text",
    },
    "--capacity": {"type": int, "help": "most tokens in a sequence"},
    "--encoding": {
        "choices": ("dictionary", "delta"),
        "help": "how Parquet stores the ids",
    },
    "--budget": {"type": int, "help": "most tokens in a window"},
    "--history-turns": {
        "type": int,
        "help": "most earlier turns that a window repeats",
    },
    "--queries": {
        "required": True,
        "help": "Parquet data of vec_id and embedding to find neighbours for",
    },
    "--neighbours": {"type": int, "dest": "k", "help": "neighbours for each query"},
    "--relaxation": {"type": float, "help": "1 searches exactly; more prunes harder"},
    "--benchmark": {
        "required": True,
        "help": "Parquet data of item_id and text that training must not see",
    },
    "--window-words": {
        "type": int,
        "help": "consecutive words of an item that count as a leak",
    },
    "--cut-spans": {
        "action": "store_true",
        "help": "cut the leaked passages out, and keep their documents",
    },
    "--items": {
        "required": True,
        "help": "Parquet data of item_id and text to search for",
    },
    "--results": {"type": int, "dest": "k", "help": "documents for each item"},
    "--target": {
        "required": True,
        "help": "Parquet data of text that the drawn documents should resemble",
    },
    "--draw-percent": {
        "type": float,
        "dest": "percent",
        "help": "share of the long enough documents to draw",
    },
}

_commands: dict[str, tuple[Command, tuple[str, ...]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _commands[name] = (handler, ("--input", "--output", *options))
        return handler

    return register


@_register_command("quality", "--min-words", "--reach", "--report")
def _run_quality(docs: DataFrame, output: str, report: bool = False, **rules) -> None:
    """Drop documents that are short, repetitive, or outliers for their language and source."""
    operator = quality.judge_quality if report else quality.keep_good_quality
    operator(docs, quality.QualityRules(**rules)).write.parquet(output)


@_register_command("boilerplate", "--min-sites", "--site", "--spare-mirrors")
def _run_boilerplate(docs: DataFrame, output: str, **options) -> None:
    """Remove boilerplate lines shared by many sites."""
    boilerplate.remove_boilerplate(docs, **options).write.parquet(output)


@_register_command("near-duplicates", "--shingle-words", "--percent", "--report")
def _run_near_duplicates(
    docs: DataFrame, output: str, report: bool = False, **similarity
) -> None:
    """Deduplicate documents, keeping one per group of exact and near duplicates."""
    operator = jaccard.similar_groups if report else jaccard.keep_one_per_group
    operator(docs, jaccard.SimilarityConfig(**similarity)).write.parquet(output)


@_register_command("personal-data", "--labelled", "--redact")
def _run_personal_data(
    docs: DataFrame, output: str, labelled: str | None = None, **options
) -> None:
    """Train a PII tagger, then detect email addresses, IP addresses, card numbers and phone numbers."""
    examples = (
        sample_labelled_examples(docs.sparkSession.read.parquet(labelled))
        if labelled
        else generate_examples(docs)
    )
    pii.find_personal_data(docs, Tagger.train(examples), **options).write.parquet(
        output
    )


@_register_command("secrets", "--redact")
def _run_secrets(docs: DataFrame, output: str, **options) -> None:
    """Find passwords, keys and tokens."""
    secret_scan.find_secrets(docs, **options).write.parquet(output)


@_register_command(
    "mix", "--schedules", "--total-share", "--max-epochs", "--seed", "--whole-documents"
)
def _run_mix(
    docs: DataFrame, output: str, schedules: str | None = None, **options
) -> None:
    """Sample documents according to each source's weight schedule and write them in training order."""
    weights = (
        docs.sparkSession.read.parquet(schedules)
        if schedules
        else curriculum.assign_schedules_round_robin(docs)
    )
    curriculum.apply_mix_plan(
        docs, curriculum.plan_mix(docs, weights, **options)
    ).write.parquet(output)


@_register_command(
    "pack", "--end-id", "--tokenizer", "--specials-as-text", "--capacity"
)
def _run_pack(
    docs: DataFrame, output: str, capacity: int = packing.CAPACITY, **options
) -> None:
    """Tokenize the documents and pack them into training sequences."""
    chunks = packing.tokenize_and_split(docs, capacity=capacity, **options)
    packing.assemble_sequences(packing.pack(chunks, capacity)).write.parquet(output)


@_register_command(
    "tokens", "--end-id", "--tokenizer", "--specials-as-text", "--encoding"
)
def _tokens(
    docs: DataFrame,
    output: str,
    encoding: str = token_files.StorageLayout.encoding,
    **options,
) -> None:
    """Tokenize the documents into indexed files that support random access by token range."""
    token_files.write_tokens(
        docs, output, layout=token_files.StorageLayout(encoding=encoding), **options
    )


@_register_command("chat", "--budget", "--history-turns")
def _run_chat(turns: DataFrame, output: str, **options) -> None:
    """Format conversations as windows within a token budget, with loss masks."""
    chat.format_conversations(turns, **options).write.parquet(output)


@_register_command("neighbours", "--queries", "--neighbours", "--relaxation")
def _run_neighbours(vectors: DataFrame, output: str, queries: str, **options) -> None:
    """Find each query's nearest neighbours by maximum inner product."""
    neighbours.nearest_neighbours(
        vectors, vectors.sparkSession.read.parquet(queries), **options
    ).write.parquet(output)


@_register_command(
    "decontaminate", "--benchmark", "--window-words", "--cut-spans", "--report"
)
def _run_decontaminate(
    docs: DataFrame,
    output: str,
    benchmark: str,
    cut_spans: bool = False,
    report: bool = False,
    **matching,
) -> None:
    """Drop documents that overlap a benchmark, or remove only the overlapping spans."""
    decontaminate = (
        decontamination.remove_contaminated_spans
        if cut_spans
        else decontamination.drop_contaminated
    )
    operator = decontamination.find_contamination if report else decontaminate
    items = docs.sparkSession.read.parquet(benchmark)
    operator(docs, items, decontamination.MatchConfig(**matching)).write.parquet(output)


@_register_command("index")
def _run_index(docs: DataFrame, output: str) -> None:
    """Build an index for the 'search' command."""
    search.build_index(docs, output)


@_register_command("search", "--items", "--results")
def _run_search(blocks: DataFrame, output: str, items: str, **options) -> None:
    """Search the input index for each item, ranking documents by BM25."""
    search.SearchIndex(blocks).search(
        blocks.sparkSession.read.parquet(items), **options
    ).write.parquet(output)


@_register_command("resample", "--target", "--draw-percent", "--min-words", "--seed")
def _run_resample(docs: DataFrame, output: str, target: str, **draw) -> None:
    """Sample documents that resemble a target corpus."""
    resampling.resample(
        docs, docs.sparkSession.read.parquet(target), resampling.SamplingConfig(**draw)
    ).write.parquet(output)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, failing fast if the output path already exists."""
    parser = argparse.ArgumentParser(prog="seriescast.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(
                option, default=argparse.SUPPRESS, **_OPTIONS[option]
            )
    args = vars(parser.parse_args(argv))
    spark, handler = build_session(), args.pop("run")
    if files.exists(spark, args["output"]):
        parser.error(f"{args['output']} exists already")
    handler(spark.read.parquet(args.pop("input")), **args)
