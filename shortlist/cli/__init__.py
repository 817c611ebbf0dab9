"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

from shortlist.cli.commands import COMMANDS
from shortlist.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. The parsed namespace exposes the command handler as ``run``."""
    parser = argparse.ArgumentParser(
        prog="shortlist",
        description="Rank job applicants and monitor the model that ranks them.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for handler, option_groups in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for group in option_groups:
            for flag, kwargs in group.items():
                subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shortlist").setLevel(logging.INFO)
    options.run(build_session(f"shortlist {options.job}"), options)
