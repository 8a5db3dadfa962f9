"""Ingest, score and report on running telemetry with Spark."""

import argparse
import inspect
import logging
import signal
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from stridelake import commands
from stridelake.plans.index import PLANS, get_public_functions
from stridelake.session import build_session
from stridelake.streaming.table_jobs import TABLE_JOBS

_MAX_DISPLAY_ROWS = 40

# argparse settings for each command parameter.
_OPTIONS = {
    "landing": {
        "help": "folder of landed JSON payloads, with a subfolder for each kind"
    },
    "whole_files": {
        "action": "store_true",
        "help": "a payload fills a whole file, not one line",
    },
    "events": {"help": "folder of raw events as JSON lines"},
    "topics": {"help": "folder of the three topics, or kafka://host:port"},
    "resend_to": {"help": "folder for the repaired messages, or kafka://host:port"},
    "batch_limit": {
        "type": int,
        "help": "the most messages of a broker, or files of a folder, in one batch",
    },
    "tables": {"help": "folder of the Parquet input tables"},
    "training_file": {
        "help": "CSV file or folder with a header, the six features and heart_rate"
    },
    "model": {"help": "folder of the saved model"},
    "scorer": {
        "help": "folder of the saved model, or 'elevation-rule' for the rule of thumb"
    },
    "output": {"help": "folder of the tables that the jobs maintain"},
    "progress": {
        "help": "folder in which streaming queries save how far they have come"
    },
    "once": {"action": "store_true", "help": "work off the waiting input and stop"},
    "label": {
        "help": "name of this load; a load that is repeated under its name counts once"
    },
    "session_id": {"help": "the one session to read (default: all)"},
    "since": {
        "type": datetime.fromisoformat,
        "help": "start of the range in ISO-8601, UTC unless it names a zone",
    },
    "until": {
        "type": datetime.fromisoformat,
        "help": "end of the range, likewise; both ends are included",
    },
    "days": {"type": int, "help": "how far to look back (default: %(default)s)"},
    "stored": {
        "help": "folder of one stored table, such as OUTPUT/history, or of a model"
    },
}
# These parameters are positional arguments with a fixed set of choices.
_CHOICES = {
    "plan": PLANS,
    "view": commands.VIEWS,
    "job": {name: job.start for name, job in TABLE_JOBS.items()},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    with build_session(
        f"stridelake {args.command.__name__}", settings=dict(args.set)
    ) as spark:
        # PySpark's signal handler cancels running jobs, so streaming queries would fail instead of stopping cleanly.
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, signal.default_int_handler)
        try:
            execute(spark, args)
        except KeyboardInterrupt:
            sys.exit("Stopped. It is safe to run the command again.")


def execute(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a command. If it returns a DataFrame, write it to Parquet with `--save` or show the first rows."""
    result_df = args.command(
        spark,
        **{name: getattr(args, name) for name in _get_command_parameters(args.command)},
    )
    if result_df is None:
        return
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=False)


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="stridelake", description=__doc__)
    parser.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in get_public_functions(commands).items():
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_options(subparser, command)
    return parser.parse_args(argv)


def _get_command_parameters(command: Callable) -> dict[str, inspect.Parameter]:
    return {
        name: parameter
        for name, parameter in inspect.signature(command).parameters.items()
        if name != "spark"
    }


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    for name, parameter in _get_command_parameters(command).items():
        if name in _CHOICES:
            parser.add_argument(
                name,
                choices=_CHOICES[name],
                metavar=name.upper(),
                help="one of those below",
            )
            parser.epilog = _format_choices(_CHOICES[name])
        else:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}", **kwargs, **_OPTIONS[name]
            )
    if inspect.signature(command).return_annotation is not None:
        parser.add_argument(
            "--save",
            help="new folder for the whole result as Parquet (default: print its start)",
        )
    parser.set_defaults(command=command)


def _format_choices(choices: Mapping[str, Callable]) -> str:
    return "\n".join(
        f"{name}\n    {inspect.getdoc(choice).splitlines()[0]}"
        for name, choice in choices.items()
    )
