"""Command-line interface: ``python -m tidewatch.llm <command> INPUT OUTPUT``.

The input is a Parquet file or directory, and the output is a new directory.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tidewatch.llm.chat import WindowBudget, format_conversations
from tidewatch.llm.decontamination import flag_contamination
from tidewatch.llm.fingerprints import with_fingerprints
from tidewatch.llm.level_packing import pack_by_level, assemble_padded_sequences
from tidewatch.llm.lexical_search import Bm25Params, search
from tidewatch.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from tidewatch.llm.packing import assemble_sequences, pack_documents
from tidewatch.llm.periodic_runs import RepetitionThresholds, collapse_runs
from tidewatch.llm.suffix_dedup import remove_repeated_strings
from tidewatch.llm.token_counts import count_tokens
from tidewatch.llm.token_files import write_token_files
from tidewatch.llm.toxicity import score_toxicity, train_toxicity_model
from tidewatch.llm.unit_dedup import remove_repeated_units
from tidewatch.session import build_session

Action = Callable[[DataFrame, argparse.Namespace], DataFrame | None]

_COMMANDS: dict[str, tuple[Action, dict[str, object]]] = {}


def _register_command(name: str, **options: object) -> Callable[[Action], Action]:
    """Register a subcommand. Each option maps to its default, or to its type if it is required."""

    def register(action: Action) -> Action:
        _COMMANDS[name] = action, options
        return action

    return register


@_register_command("score-toxicity", labels=str)
def _score_toxicity(rows: DataFrame, given: argparse.Namespace) -> DataFrame:
    """Train a toxicity model on the labelled documents and score all documents."""
    labels = rows.sparkSession.read.parquet(given.labels)
    return score_toxicity(rows, train_toxicity_model(rows, labels))


@_register_command("drop-near-duplicates", shingle_words=5, threshold=0.8)
def _drop_near_duplicates(rows: DataFrame, given: argparse.Namespace) -> DataFrame:
    """Keep one document from each cluster of near duplicates."""
    return drop_near_duplicates(
        rows, SimilarityConfig(given.shingle_words, given.threshold)
    )


@_register_command("cut-repeated-strings", min_bytes=400)
def _remove_repeated_strings(rows: DataFrame, given: argparse.Namespace) -> DataFrame:
    """Remove all occurrences of long substrings that appear more than once."""
    return remove_repeated_strings(rows, given.min_bytes).drop("kept_bytes")


@_register_command("cut-repeated-passages", unit="sentence", min_words=25)
def _remove_repeated_passages(rows: DataFrame, given: argparse.Namespace) -> DataFrame:
    """Deduplicate sentences, lines or paragraphs, keeping the first occurrence."""
    return remove_repeated_units(rows, given.unit, given.min_words).drop("kept_bytes")


@_register_command("flag-contamination", benchmark=str)
def _flag_contamination(rows: DataFrame, given: argparse.Namespace) -> DataFrame:
    """Flag documents that overlap a benchmark item."""
    return flag_contamination(rows, rows.sparkSession.read.parquet(given.benchmark))


@_register_command("collapse-runs", min_words=6, min_copies=4)
def _collapse_runs(rows: DataFrame, given: argparse.Namespace) -> DataFrame:
    """Collapse consecutive repeats of a word sequence into a single copy."""
    return collapse_runs(rows, RepetitionThresholds(given.min_words, given.min_copies))


@_register_command("search", items=str, top=10, k1_tenths=12, b_percent=75)
def _search(rows: DataFrame, given: argparse.Namespace) -> DataFrame:
    """Rank documents by BM25 score for each query in a table."""
    queries = rows.sparkSession.read.parquet(given.items)
    return search(
        rows, queries, given.top, Bm25Params(given.k1_tenths, given.b_percent)
    )


@_register_command("fingerprint")
def _fingerprint(rows: DataFrame, _: argparse.Namespace) -> DataFrame:
    """Add the fingerprint of each document's paragraphs."""
    return with_fingerprints(rows)


@_register_command("count-tokens", tokenizer=str, limit=512)
def _count_tokens(rows: DataFrame, given: argparse.Namespace) -> DataFrame:
    """Add each document's byte and token counts."""
    return count_tokens(rows, given.tokenizer, given.limit)


@_register_command("format-chats", max_tokens=1024, history_turns=2, history_tokens=384)
def _format_chats(rows: DataFrame, given: argparse.Namespace) -> DataFrame:
    """Write conversations as training windows with loss masks."""
    budget = WindowBudget(given.max_tokens, given.history_turns, given.history_tokens)
    return format_conversations(rows, budget)


@_register_command("pack", tokenizer=str, end_id=int, max_tokens=2048)
def _pack(rows: DataFrame, given: argparse.Namespace) -> DataFrame:
    """Write documents as packed sequences of token ids."""
    return assemble_sequences(
        pack_documents(rows, given.tokenizer, given.end_id, given.max_tokens)
    )


@_register_command(
    "pack-by-level", tokenizer=str, end_id=int, pad_id=int, max_tokens=1024
)
def _pack_sum_of_squares(rows: DataFrame, given: argparse.Namespace) -> DataFrame:
    """Write documents as padded sequences of token ids, splitting a few to reduce padding."""
    segments = pack_by_level(rows, given.tokenizer, given.end_id, given.max_tokens)
    return assemble_padded_sequences(segments, given.pad_id, given.max_tokens)


@_register_command("write-tokens", tokenizer=str, end_id=int)
def _write_tokens(rows: DataFrame, given: argparse.Namespace) -> None:
    """Write documents as binary token files with random access."""
    write_token_files(rows, given.output, given.tokenizer, given.end_id)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog=__package__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (action, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        subparser.add_argument("input", help="Parquet file or folder")
        subparser.add_argument("output", help="new folder")
        for option, value in options.items():
            flag = f"--{option.replace('_', '-')}"
            if isinstance(value, type):
                subparser.add_argument(flag, type=value, required=True)
            else:
                subparser.add_argument(
                    flag, type=type(value), default=value, help=f"default {value}"
                )

    args = parser.parse_args(argv)
    result = args.action((spark or build_session()).read.parquet(args.input), args)
    if result is not None:
        result.write.parquet(args.output)
