"""Run one corpus operator over a folder of tables: ``python -m coppice.llm <name> <in> <out>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from coppice.llm import queries
from coppice.session import get_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="coppice.llm",
        description=__doc__,
        formatter_class=argparse.RawDescriptionHelpFormatter,
        epilog="\n".join(
            f"{n}\n    {f.__doc__.splitlines()[0]}" for n, f in QUERIES.items()
        ),
    )
    parser.add_argument("name", choices=QUERIES, metavar="name")
    parser.add_argument("data_dir", help="the folder that holds <table>.parquet")
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    parser.add_argument(
        "--master", help="Spark master; by default what spark-submit was given"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or get_session(args.master)
    QUERIES[args.name](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
