"""Run a corpus report on a data folder, and write it to a new folder as Parquet."""

import inspect
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from pyspark.sql import SparkSession

from trastienda.llm.queries import REPORTS
from trastienda.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    reports_help = "\n".join(
        f"{name}: {inspect.getdoc(report)}" for name, report in REPORTS.items()
    )
    parser = ArgumentParser(
        prog="python -m trastienda.llm",
        description=__doc__,
        epilog=reports_help,
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument("report", choices=REPORTS, metavar="REPORT")
    parser.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    parser.add_argument(
        "--master", help="Spark's master, such as local[8], outside spark-submit"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    REPORTS[args.report](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
