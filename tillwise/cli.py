"""Command-line interface with one subcommand per query or job and one option per parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from tillwise.catalog import discover_jobs
from tillwise.rules import Rules
from tillwise.session import build_session
from tillwise.sources.files import FORMATS
from tillwise.sources.releases import Release, publish_tables
from tillwise.sources.schemas import FEEDS
from tillwise.streaming.runner import Pace


def _parse_rule(text: str) -> tuple[str, float]:
    name, _, value = text.partition("=")
    rule_types = {field.name: field.type for field in fields(Rules)}
    if name not in rule_types:
        raise argparse.ArgumentTypeError(f"the rules are {', '.join(rule_types)}")
    return name, rule_types[name](value)


def _parse_feed_file(text: str) -> tuple[str, str]:
    feed, _, path = text.partition("=")
    if feed not in FEEDS or not path:
        raise argparse.ArgumentTypeError(
            f"expected FEED=FILE with one of {', '.join(FEEDS)}"
        )
    return feed, path


_DATE_ARG_KWARGS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "source": {"help": "the folder that holds the feeds"},
    "output": {"required": True, "help": "the location at which to publish"},
    "run_date": {
        **_DATE_ARG_KWARGS,
        "help": "reports end the day before (default: today)",
    },
    "lookback_days": {"type": int, "help": "how many days to cover"},
    "start_date": {
        **_DATE_ARG_KWARGS,
        "help": "with --end-date, replaces the lookback",
    },
    "end_date": {
        **_DATE_ARG_KWARGS,
        "help": "with --start-date, replaces the lookback",
    },
    "period_days": {"type": int, "help": "the length of each compared period"},
    "test_days": {
        "type": int,
        "help": "how many recent days the model does not learn from",
    },
    "min_share": {"type": float, "help": "the least share of all impressions"},
    "feed": {"choices": FEEDS, "metavar": "FEED", "help": "the feed to write"},
    "file_format": {"choices": FORMATS, "help": "the format of the published files"},
    "marts": {
        "help": "the output of build_marts (default: build them from the source)"
    },
    "responses": {"help": "the folder that holds the new fetch (default: the source)"},
    "reports": {
        "help": "the reports to audit (default: write them to the output first)"
    },
    "attempt_limit": {
        "type": int,
        "help": "the attempt after which a fetch is not retried",
    },
    "compact": {
        "action": "store_true",
        "help": "rewrite the feeds without replaced rows",
    },
    "require_all": {
        "action": "store_true",
        "help": "fail if any store lacks aligned weeks",
    },
    "store_id": {"type": int, "help": "the store that the files belong to"},
    "files": {
        "type": _parse_feed_file,
        "nargs": "+",
        "metavar": "FEED=FILE",
        "help": "what to import",
    },
    "rules": {
        "type": _parse_rule,
        "nargs": "+",
        "metavar": "NAME=VALUE",
        "help": "changed thresholds",
    },
    "buckets": {"type": int, "help": "how many parts the stored tables have"},
    "files_per_batch": {
        "type": int,
        "help": "the most files that one micro-batch reads",
    },
    "every_seconds": {
        "type": int,
        "help": "keep running (default: stop when caught up)",
    },
}
_RATE_LIMIT_FIELDS = [field.name for field in fields(Pace)]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand, then print its output table paths or a preview of its result."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)
    args = vars(_build_parser().parse_args(argv))
    name = args.pop("command")
    spark = build_session(args.pop("master"))
    if name == "tables":
        _print_tables(Release(spark, args["output"]))
        return

    job = discover_jobs()[name]
    parameters = inspect.signature(job).parameters
    args = {
        "run_date": date.today(),
        **args,
        "rules": Rules(**dict(args.get("rules", ()))),
        "files": dict(args.get("files", ())),
        "pace": Pace(**{option: args.get(option) for option in _RATE_LIMIT_FIELDS}),
    }
    result = job(
        spark, **{key: value for key, value in args.items() if key in parameters}
    )
    if "output" not in args:
        result.show(truncate=60)
    elif "output" in parameters:
        _print_tables(Release(spark, args["output"]))
    else:
        file_format = args.get("file_format", "parquet")
        _print_tables(
            publish_tables(spark, args["output"], {name: result}, file_format)
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwise", description="Growth analytics for stores."
    )
    parser.add_argument(
        "--master", help="the Spark master (default: that of spark-submit)"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    tables_parser = subparsers.add_parser(
        "tables", help="List the folders of the tables at a location."
    )
    tables_parser.add_argument("--output", required=True, help="the location to list")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            help=description.partition("\n")[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        for option, kwargs in _get_job_options(job).items():
            job_parser.add_argument(f"--{option.replace('_', '-')}", **kwargs)
    return parser


def _get_job_options(job: Callable) -> dict[str, dict]:
    _, *parameters = inspect.signature(job).parameters.values()
    options = {
        option: {"required": parameter.default is parameter.empty, **_OPTIONS[option]}
        for parameter in parameters
        for option in (
            _RATE_LIMIT_FIELDS if parameter.name == "pace" else [parameter.name]
        )
    }
    if "output" not in options:
        options["output"] = {
            "help": "where to publish the result (default: show its first rows)"
        }
        options["file_format"] = _OPTIONS["file_format"]
    return options


def _print_tables(release: Release) -> None:
    for name in sorted(release.tables):
        for path in release.paths(name):
            print(name, path, sep="\t")
    for path in release.superseded():
        print("(superseded)", path, sep="\t")
