"""Command-line interface to refresh a warehouse, query it, or run a predefined query."""

import argparse
import logging
from collections.abc import Sequence

from channelhouse.cli import jobs, questions, streams


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = argparse.ArgumentParser(prog="channelhouse", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default what spark-submit sets"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    for module in (jobs, streams, questions):
        module.add_commands(commands)
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("channelhouse").setLevel(logging.INFO)
    try:
        return options.run(options) or 0
    except ValueError as error:
        raise SystemExit(str(error)) from error
