"""CLI entry point: argument parsing and command dispatch."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from tillworks.cli import explore, lake, streaming, warehouse
from tillworks.cli.options import add_option, build_command_kwargs
from tillworks.operators.constraints import ConstraintError
from tillworks.session import get_session

log = logging.getLogger("tillworks")

COMMANDS = (*lake.COMMANDS, *warehouse.COMMANDS, *streaming.COMMANDS, *explore.COMMANDS)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    parser = build_parser()
    args, unknown_args = parser.parse_known_args(argv)
    options = vars(args)
    command = options.pop("command")
    # Managed Spark services pass their own options to the batch job that they launch.
    if unknown_args and command is not lake.daily_sales:
        parser.error(f"unrecognized arguments: {' '.join(unknown_args)}")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = get_session(f"tillworks {command.__name__}")
    try:
        return command(spark, **build_command_kwargs(command, options)) or 0
    except (ConstraintError, FileExistsError, FileNotFoundError) as exc:
        log.error("%s", exc)
        return 1


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand for each entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(
        "tillworks", description="Sales pipelines on Apache Spark."
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        description = inspect.getdoc(command)
        subparser = subcommands.add_parser(
            name,
            help=description.partition("\n")[0],
            description=description,
            allow_abbrev=False,
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            add_option(subparser, parameter)
    return parser
