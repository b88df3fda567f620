"""Command-line interface: ``python -m chaincrew <job> --data-dir ... --output-dir ...``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields

from chaincrew.catalog import get_jobs
from chaincrew.session import build_session
from chaincrew.settings import ProductOptions
from chaincrew.sources.workspace import delete_intermediates
from chaincrew.streaming.runner import TriggerConfig


def season_range(text: str) -> list[int]:
    """Parse ``2014-2022`` or ``2022`` into a list of seasons."""
    first, _, last = text.partition("-")
    seasons = list(range(int(first), int(last or first) + 1))
    if not seasons:
        raise argparse.ArgumentTypeError(
            "the first season must not come after the last"
        )
    return seasons


def setting(text: str) -> tuple[str, str]:
    """Parse a ``key=value`` argument."""
    key, value = text.split("=", 1)
    return key, value


# CLI options keyed by job parameter name. A job only exposes those in its signature.
_OPTIONS = {
    "output_dir": (
        "--output-dir",
        {"required": True, "help": "folder for the job's tables"},
    ),
    "seasons": (
        "--seasons",
        {"type": season_range, "help": "a range such as 2014-2022"},
    ),
    "season": (
        "--season",
        {"type": int, "help": "the season to refresh, tune on or score from"},
    ),
    "penalty": ("--penalty", {"type": float, "help": "ridge penalty"}),
    "last_week": (
        "--last-week",
        {"type": int, "help": "the last week whose results are known"},
    ),
    "pace": (
        "--every",
        {
            "type": lambda interval: TriggerConfig(interval=interval),
            "metavar": "INTERVAL",
            "help": "keep running and look for new files this often, such as '30 seconds'",
        },
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="chaincrew", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, function in get_jobs().items():
        doc = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(function=function)
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the landed feeds"
        )
        subparser.add_argument(
            "--save", help="write the result to this new folder, not the screen"
        )
        subparser.add_argument(
            "--conf",
            type=setting,
            action="append",
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for parameter in inspect.signature(function).parameters:
            if parameter in _OPTIONS:
                flag, kwargs = _OPTIONS[parameter]
                subparser.add_argument(flag, dest=parameter, **kwargs)
            elif parameter == "options":
                _add_product_options(subparser)
    return parser


def _add_product_options(parser: argparse.ArgumentParser) -> None:
    for option in fields(ProductOptions):
        kwargs = (
            {"action": "store_true"} if option.type is bool else {"type": option.type}
        )
        parser.add_argument(
            f"--{option.name.replace('_', '-')}", **kwargs, **option.metadata
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = vars(build_parser().parse_args(argv))
    function = args.pop("function")
    result_path = args.pop("save", None)
    if option_names := args.keys() & {option.name for option in fields(ProductOptions)}:
        args["options"] = ProductOptions(
            **{name: args.pop(name) for name in option_names}
        )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("chaincrew").setLevel(logging.INFO)
    spark = build_session(settings=dict(args.pop("conf", [])))
    try:
        result_df = function(spark, **args)
        if result_path:
            result_df.write.parquet(result_path)
        else:
            result_df.show(60, truncate=30)
    finally:
        delete_intermediates(spark)
