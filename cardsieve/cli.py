"""Command-line interface. Exits with 0 on success, 1 on job failure and 2 on a usage error."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from cardsieve.commands import COMMANDS, MONITORS
from cardsieve.session import build_session
from cardsieve.sources.bus import SOURCE_KINDS

log = logging.getLogger("cardsieve")

PREVIEW_ROWS = 50

# argparse settings for each command parameter. Parameters without a default are required.
OPTIONS = {
    "source": {"help": "folder of Parquet files to read, or host:port/topic for Kafka"},
    "source_kind": {"choices": SOURCE_KINDS, "help": "what the source holds"},
    "monitor": {
        "choices": MONITORS,
        "help": "the last two read transactions, not deliveries",
    },
    "reviews": {"help": "folder of analysts' reviews"},
    "bus": {"help": "folder to publish deliveries to"},
    "location": {"help": "folder that holds the Bronze, Silver and Gold tables"},
    "target": {"help": "folder to write the result to"},
    "dead_letters": {"help": "folder of the dead letters"},
    "transactions": {"help": "Parquet table of clean transactions"},
    "staged": {"help": "Parquet table of untyped Silver rows"},
    "boxes": {"help": "Parquet table of geofences"},
    "load": {"help": "name of this load; one that is complete is not written again"},
    "lateness": {"type": int, "help": "seconds that the stream waits for late rows"},
    "correct_every": {
        "type": int,
        "help": "seconds for which late rows' corrections are gathered",
    },
    "once": {
        "action": "store_true",
        "help": "stop when all that has arrived is processed",
    },
    "finish": {
        "action": "store_true",
        "help": "like --once, and then close all open windows",
    },
    "dates": {"type": date.fromisoformat, "nargs": "+", "help": "UTC event dates"},
    "first": {"type": date.fromisoformat, "help": "first UTC publish date"},
    "last": {"type": date.fromisoformat, "help": "last UTC publish date"},
    "as_of": {
        "type": date.fromisoformat,
        "help": "date to count back from, by default today",
    },
    "start": {
        "type": datetime.fromisoformat,
        "help": "first hour, in UTC unless it has an offset",
    },
    "end": {"type": datetime.fromisoformat, "help": "hour after the last"},
    "grain": {
        "choices": ("window", "transaction"),
        "help": "count every row, or every payment",
    },
    "card_id": {"help": "the card, exactly as stored"},
    "name": {"help": "name of the query"},
    "data_dir": {"help": "folder of the datasets"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per command and one option per parameter."""
    parser = argparse.ArgumentParser(
        prog="cardsieve", description="Card-payment risk monitoring."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        help_text = inspect.getdoc(command)
        signature = inspect.signature(command)
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for parameter in list(signature.parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **OPTIONS[parameter.name],
            )
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--output", help="write the whole result to this new folder"
            )
    return parser


def _output_result(result: DataFrame | str | None, output_path: str | None) -> None:
    if output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        result.show(PREVIEW_ROWS, truncate=60)
    elif result:
        print(result)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    output_path = arguments.pop("output", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        _output_result(command(build_session(), **arguments), output_path)
    except Exception:
        log.exception("%s failed", command.__name__)
        return 1
    return 0
