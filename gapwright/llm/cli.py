"""Apply a corpus operator to a Parquet table and write the result to a new directory."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame

from gapwright.llm.fingerprints import sketch_documents
from gapwright.llm.language_id import (
    TrainingConfig,
    fit_language_model,
    identify_languages,
)
from gapwright.llm.line_dedup import remove_repeated_lines
from gapwright.llm.neighbours import find_nearest_neighbours
from gapwright.llm.packing import pack_documents
from gapwright.llm.piece_sampling import sample_segmentations
from gapwright.llm.simhash import drop_near_duplicates
from gapwright.llm.substring_dedup import remove_repeated_passages
from gapwright.llm.token_counts import count_tokens
from gapwright.llm.token_files import write_token_files
from gapwright.session import build_session


def _label_languages(
    documents: DataFrame, max_examples: int = TrainingConfig.max_examples
) -> DataFrame:
    """Train on rows that have a ``lang``, then add ``lang_pred`` and ``score`` to every row."""
    return identify_languages(
        documents, fit_language_model(documents, TrainingConfig(max_examples))
    )


def _search_neighbours(vectors: DataFrame, queries_path: str, k: int = 5) -> DataFrame:
    """Search for the ``k`` nearest neighbours of each row in the Parquet table at ``queries_path``."""
    return find_nearest_neighbours(
        vectors, vectors.sparkSession.read.parquet(queries_path), k
    )


# Operator parameters annotated as int, float or str are exposed as command-line options.
COMMANDS = {
    "language_id": _label_languages,
    "line_dedup": remove_repeated_lines,
    "simhash": drop_near_duplicates,
    "substring_dedup": remove_repeated_passages,
    "fingerprints": sketch_documents,
    "neighbours": _search_neighbours,
    "token_counts": count_tokens,
    "piece_sampling": sample_segmentations,
    "packing": pack_documents,
    "token_files": write_token_files,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    name, input_path, output_path = map(options.pop, ("command", "input", "output"))
    operator = COMMANDS[name]
    df = build_session().read.parquet(input_path)
    if operator is write_token_files:
        operator(df, output_path, **options)
    else:
        operator(df, **options).write.parquet(output_path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gapwright.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, operator in COMMANDS.items():
        docstring = inspect.getdoc(operator)
        command = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0],
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.add_argument("--input", required=True, help="Parquet file or folder")
        command.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        for parameter in inspect.signature(operator, eval_str=True).parameters.values():
            if parameter.annotation in (int, float, str) and parameter.name != "path":
                _add_option(command, parameter)
    return parser


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    option_type = parameter.annotation
    if (default := parameter.default) is parameter.empty:
        command.add_argument(flag, type=option_type, required=True)
    else:
        command.add_argument(
            flag, type=option_type, default=default, help="default: %(default)s"
        )
