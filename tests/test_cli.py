"""Tests for the command-line interface."""

import pytest

from closebook.catalog import REPORTS
from closebook.cli import build_parser, main
from tests.books import add_file, change, trade, write_book
from tests.comparison import assert_rows


def test_help_lists_every_report():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in REPORTS)


def test_stream_processes_available_files_and_writes_output(spark, tmp_path):
    book = write_book(tmp_path / "book")
    feed_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    add_file(feed_dir, "trade_changes", [change(trade(1, 5.0), 1)] * 2)
    options = [
        f"--feed={feed_dir}",
        f"--store={tmp_path}",
        f"--output={output_dir}",
        "--format=csv",
    ]
    main(["stream_change_archive", book, *options])

    assert_rows(
        spark.read.csv(str(output_dir), header=True),
        [("2024-01-30", "1", "1", "0", "5.0")],
    )
