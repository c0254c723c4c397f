"""Command-line interface for the corpus queries."""

import argparse
import inspect
from collections.abc import Sequence

from cardsieve.llm import queries
from cardsieve.session import build_session

QUERIES = (
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.toxicity_scores,
    queries.main_texts,
    queries.url_verdicts,
    queries.secret_spans,
    queries.language_model_scores,
    queries.source_mix,
    queries.packed_pieces,
)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per query."""
    parser = argparse.ArgumentParser(
        prog="cardsieve.llm", description="Preparing text corpora."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        description = inspect.getdoc(query)
        name = query.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its full result as Parquet."""
    args = build_parser().parse_args(argv)
    args.query(build_session(), args.data_dir).write.parquet(args.output)
