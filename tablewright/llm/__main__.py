"""Command-line interface that writes a corpus report as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tablewright.llm import queries
from tablewright.session import build_session


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    reports = {
        name: function.__doc__
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
    }
    parser = argparse.ArgumentParser(
        prog="tablewright.llm",
        epilog="\n".join(f"{name}\n    {summary}" for name, summary in reports.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("report", choices=reports, metavar="REPORT")
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and pages"
    )
    parser.add_argument("output", help="a new folder for the result")
    return parser.parse_args(argv)


def main() -> None:
    options = parse_arguments()
    spark = build_session(f"tablewright {options.report}")
    getattr(queries, options.report)(spark, options.data_dir).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
