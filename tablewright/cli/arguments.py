"""Argument definitions shared by the CLI commands."""

import argparse
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from tablewright.errors import DataError
from tablewright.sources.inputs import MAX_BATCH_BYTES

Args = argparse.Namespace
# Maps each command name to its handler and the names of the arguments it accepts.
Commands = dict[str, tuple[Callable[[SparkSession, Args], DataFrame], Sequence[str]]]

Settings = TypeVar("Settings")


def parse_job_settings(
    settings_cls: type[Settings], values: Mapping[str, Any]
) -> Settings:
    """Build a job's settings dataclass from parsed JSON. Raises DataError on unknown keys."""
    field_names = [field.name for field in fields(settings_cls)]
    if unknown_keys := [name for name in values if name not in field_names]:
        raise DataError(
            f"There are no settings {unknown_keys}; choose from {field_names}"
        )
    return settings_cls(**values)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    if not value:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


_COMMON_ARGUMENTS = {
    "--output": {
        "required": True,
        "help": "folder for the outputs; a rerun replaces them",
    },
    "--name": {"required": True, "help": "name of the dataset in the output folder"},
    "--model": {"required": True, "help": "folder of a saved model"},
    "--settings": {
        "type": json.loads,
        "default": {},
        "help": "the job's settings, as JSON",
    },
}

BATCH_ARGUMENTS = _COMMON_ARGUMENTS | {
    "input": {
        "help": "Parquet table, headed CSV file or folder, or table:NAME in the catalog"
    },
    "inputs": {"nargs": "+", "type": _parse_key_value, "metavar": "NAME=INPUT"},
    "delivery": {"help": "rows to add, given like the input"},
    "--schema": {
        "help": "columns to read, as in 'id long, name string'; by default inferred"
    },
    "--multiline": {
        "action": "store_true",
        "help": "allow line breaks in quoted CSV fields",
    },
    "--rename": {
        "nargs": "+",
        "type": _parse_key_value,
        "default": [],
        "metavar": "OLD=NEW",
    },
    "--lowercase": {
        "action": "store_true",
        "help": "lowercase the names of the other columns",
    },
    "--key": {
        "help": "column that identifies a row; by default a leading id, else the row number"
    },
    "--list-dummies": {
        "action": "store_true",
        "help": "list true dummies, with no column each",
    },
    "--clean": {
        "action": "store_true",
        "help": "also clean the rows, and write them as CSV",
    },
}

STREAM_ARGUMENTS = _COMMON_ARGUMENTS | {
    "input": {"help": "folder that the files arrive in"},
    "--output": {
        "required": True,
        "help": "folder for results and progress; a rerun resumes",
    },
    "--schema": {
        "required": True,
        "help": "columns to read, as in 'id long, name string'",
    },
    "--columns": {
        "nargs": "+",
        "required": True,
        "help": "columns whose values to count",
    },
    "--interval": {
        "help": "keep running, as in '1 minute'; by default end once caught up"
    },
    "--max-bytes": {
        "type": int,
        "default": MAX_BATCH_BYTES,
        "help": "most input for one batch",
    },
}
