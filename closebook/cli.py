"""Command-line interface: one subcommand per report or job, with its parameters as options."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from closebook.catalog import REPORTS
from closebook.jobs.histories import with_stored_histories
from closebook.session import get_session
from closebook.sources.book import Book
from closebook.streaming.feed import Feed


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, deriving subcommands and options from report signatures."""
    parser = argparse.ArgumentParser(
        prog="closebook", description="Brokerage P&L reporting."
    )
    subparsers = parser.add_subparsers(dest="report", required=True, metavar="REPORT")
    for name, report in REPORTS.items():
        description = inspect.getdoc(report)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument("source", help="folder that holds the input tables")
        command.add_argument(
            "--histories", help="store whose nightly histories to read instead"
        )
        command.add_argument(
            "--output", help="new folder for the result; without it, print some"
        )
        command.add_argument(
            "--format", default="parquet", help="Spark format of the output"
        )
        for parameter in list(inspect.signature(report).parameters.values())[2:]:
            _add_option(command, parameter)
    return parser


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    if parameter.name == "store":
        command.add_argument(
            flag, required=True, help="folder in which the job keeps its tables"
        )
    elif parameter.name == "feed":
        command.add_argument(
            flag, help="folder in which the feed arrives; without it, replay"
        )
        command.add_argument(
            "--files-per-batch", type=int, default=Feed.files_per_batch
        )
        command.add_argument(
            "--interval", help='keep polling the feed, such as "1 minute"'
        )
    elif parameter.name == "quotes":
        command.add_argument(
            flag, help="folder in which quotes arrive; without it, replay"
        )
    elif parameter.name == "as_of":
        command.add_argument(flag, type=date.fromisoformat, help="default: today")
    elif parameter.annotation == date | None:
        command.add_argument(
            flag, type=date.fromisoformat, help="default: counted from today"
        )
    elif parameter.annotation is bool:
        command.add_argument(flag, action="store_true")
    else:
        command.add_argument(
            flag,
            type=parameter.annotation,
            default=parameter.default,
            help="default: %(default)s",
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one report or job, and write or print its result."""
    options = vars(build_parser().parse_args(argv))
    report = REPORTS[options.pop("report")]
    output_path = options.pop("output")
    output_format = options.pop("format")
    if "feed" in options:
        trigger_args = options.pop("files_per_batch"), options.pop("interval")
        for name in ("feed", "quotes"):
            if options.get(name):
                options[name] = Feed(options[name], *trigger_args)

    book = Book.from_folder(get_session(), options.pop("source"))
    if history_store := options.pop("histories"):
        book = with_stored_histories(book, history_store)
    result_df = report(book.spark, book, **options)
    if output_path:
        result_df.write.format(output_format).option("header", True).save(output_path)
    else:
        result_df.show(truncate=False)
