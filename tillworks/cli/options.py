"""CLI option definitions and argument parsing for command parameters."""

import argparse
import inspect
from collections.abc import Callable
from dataclasses import fields, is_dataclass, replace
from datetime import date
from decimal import Decimal, InvalidOperation
from pathlib import Path
from typing import Any

from tillworks.catalogue import discover_queries
from tillworks.cli.streaming import EXTRA_OUTPUTS


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _parse_metric(text: str) -> tuple[str, Decimal | None]:
    name, value = _parse_setting(text)
    try:
        return name, None if value == "null" else Decimal(value)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(
            f"{value!r} is neither a number nor null"
        ) from None


_KEY_VALUE_ARGS = {"nargs": "+", "metavar": "NAME=VALUE"}

_OPTIONS: dict[str, dict[str, Any]] = {
    "source": {"help": "a transaction CSV file, or a folder of them"},
    "multi_line": {
        "help": "allow line breaks in quoted fields",
        "action": "store_true",
    },
    "strict": {
        "help": "fail if a line has too few or too many fields",
        "action": "store_true",
    },
    "any_header": {
        "help": "skip line 1 of each file whatever it holds",
        "action": "store_true",
    },
    "output": {"help": "the folder to write to"},
    "lake": {"help": "the root folder of the lake"},
    "warehouse": {"help": "the root folder of the warehouse"},
    "pending": {"help": "a Parquet table with the columns of the transaction fact"},
    "load": {
        "help": "a name for this load; under a new one, the same rows are judged again"
    },
    "checks": {
        "help": "a local JSON list of objects with name, sql and expected",
        "type": Path,
    },
    "transaction_id": {"help": "the id to look up, exactly as it was delivered"},
    "times": {"help": "how often it should be staged", "type": int},
    "rows_per_file": {"help": "the most rows in a compacted file", "type": int},
    "as_of": {
        "help": "the day to look back from; by default today",
        "type": date.fromisoformat,
    },
    "expect": {
        "help": "figures to expect in place of the source's",
        "type": _parse_metric,
        **_KEY_VALUE_ARGS,
    },
    "feed": {"help": "a file of events, or a folder in which such files appear"},
    "feed_format": {
        "help": "JSON lines, or Parquet with arrival_seq, arrived_at and payload",
        "choices": ("jsonl", "parquet"),
    },
    "interval": {
        "help": "keep running, and look for new input this often, e.g. '30 seconds'"
    },
    "batch_files": {"help": "the most files to take in one batch", "type": int},
    "remember_hours": {
        "help": "forget ids after at least this many hours",
        "type": int,
    },
    "lateness_hours": {
        "help": "how far arrival times may step back, if further",
        "type": int,
    },
    "also": {
        "help": "further outputs to keep",
        "nargs": "+",
        "choices": tuple(EXTRA_OUTPUTS),
    },
    "system": {
        "help": "a name for the source system, under which its bookmark is kept"
    },
    "cursor": {"help": "a column of the source that is never null and never falls"},
    "until": {"help": "the last value of the cursor to pull"},
    "connections": {
        "help": "how many ranges of the cursor to read at once",
        "type": int,
    },
    "connector": {
        "help": "a Spark data source such as jdbc, or api for numbered pages of JSON"
    },
    "settings": {
        "help": "the connector's options, such as its url",
        "type": _parse_setting,
        **_KEY_VALUE_ARGS,
    },
    "statement": {"help": "a Spark SQL query"},
    "script": {"help": "a local file of Spark SQL statements", "type": Path},
    "name": {
        "help": "one of %(choices)s",
        "metavar": "NAME",
        "choices": discover_queries(),
    },
    "data": {"help": "the folder of a sales dataset"},
    "rows": {"help": "how many rows to show", "type": int},
}

# Flag aliases, including those commonly used in job definitions for managed Spark services.
_ALIASES = {
    "source": ["--SOURCE_PATH"],
    "output": ["--OUTPUT_PATH"],
    "feed": ["--input"],
}


def add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add the CLI option for a command parameter. Parameters without a default are required.

    A parameter whose default is a dataclass expands to one option per field.
    """
    if is_dataclass(parameter.default):
        for field in inspect.signature(type(parameter.default)).parameters.values():
            add_option(parser, field)
        return
    name = parameter.name
    is_required = parameter.default is parameter.empty
    flags = ["--" + name.replace("_", "-"), *_ALIASES.get(name, ())]
    parser.add_argument(
        *flags, required=is_required, default=argparse.SUPPRESS, **_OPTIONS[name]
    )


def build_command_kwargs(
    command: Callable[..., Any], options: dict[str, Any]
) -> dict[str, Any]:
    """Convert parsed options to command kwargs, grouping dataclass fields into instances."""
    kwargs = dict(options)
    for name, parameter in inspect.signature(command).parameters.items():
        if is_dataclass(parameter.default):
            provided_fields = [
                field.name
                for field in fields(parameter.default)
                if field.name in options
            ]
            kwargs[name] = replace(
                parameter.default, **{key: kwargs.pop(key) for key in provided_fields}
            )
    return kwargs
