"""Command-line interface: ``python -m shoplens COMMAND --help``."""

import argparse
import logging
from collections.abc import Sequence

from shoplens.cli import batch, streams
from shoplens.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        "shoplens", description="Recommendations and activity analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (*batch.commands, *streams.commands):
        command.add_to(subparsers)
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shoplens").setLevel(logging.INFO)
    return options.run(build_session(), options) or 0
