"""The command line: ``python -m coppice <command>``, for the forest dataset."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from coppice import tables
from coppice.models.export import export_pipeline
from coppice.operators import drift, registry
from coppice.operators.feed import END_OF_FEED_STATUSES
from coppice.plans import curate, ingest, serve, train
from coppice.queries import feed, features, layers, runs, scoring, streams, training
from coppice.queries import registry as registry_queries
from coppice.session import get_session
from coppice.sources import text_files
from coppice.sources.http import HttpTransport
from coppice.sources.lake import Lake
from coppice.spec import FOREST
from coppice.streaming import decisions, jobs

_TABLES = tables.lake_tables(FOREST)
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        feed,
        layers,
        features,
        training,
        runs,
        registry_queries,
        scoring,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}


def _poll(lake: Lake, args: argparse.Namespace) -> None:
    """Ask the feed for each open group's current batch, and land every response."""
    transport = HttpTransport(args.url)
    if args.every:
        jobs.start_feed_polling(
            lake, args.landing, args.groups, transport, args.every
        ).awaitTermination()
    else:
        ingest.poll_open_feeds(lake, args.landing, args.groups, transport)


def _cycle(lake: Lake, args: argparse.Namespace) -> None:
    """Ingest and curate the newly landed responses; if a batch is new, train and promote."""
    job = jobs.curate_feed if args.no_training else jobs.retrain_from_feed
    responses = text_files.stream_landed(lake.spark, args.landing)
    job(
        lake, responses, FOREST, stop_on=args.stop_on, every=args.every
    ).awaitTermination()


def _retrain(lake: Lake, args: argparse.Namespace) -> None:
    """Train, register and promote if the curated table has a batch that was not trained on."""
    for status in train.retraining_report(
        lake, lake.read(tables.curated(FOREST)), FOREST
    ):
        print(json.dumps(status._asdict()))


def _reopen(lake: Lake, args: argparse.Namespace) -> None:
    """Forget that the feeds of some groups have ended."""
    ingest.reopen_feeds(lake, args.groups)


def _adopt(lake: Lake, args: argparse.Namespace) -> None:
    """Start a table of the lake from existing Parquet data, which stays where it is."""
    with lake.transaction() as tx:
        tx.adopt(_TABLES[args.table], args.parquet)


def _repair(lake: Lake, args: argparse.Namespace) -> None:
    """Remove double loads from the raw table, and curate every batch that is behind."""
    curate.repair_double_loads(lake, FOREST)
    curate.curate_new(lake, FOREST)
    curate.recover(lake, FOREST)


def _compact(lake: Lake, args: argparse.Namespace) -> None:
    """Rewrite a table that many small writes have left in pieces."""
    with lake.transaction() as tx:
        tx.compact(_TABLES[args.table], everything=True)


def _score(lake: Lake, args: argparse.Namespace) -> None:
    """Score a Parquet table of plots into the lake's scored table."""
    served = serve.load_model(lake, FOREST, args.model, args.version, args.stage)
    if served is None:
        raise SystemExit("no such model is saved")
    serve.score_table(lake, lake.spark.read.parquet(args.parquet), served, FOREST)


def _export(lake: Lake, args: argparse.Namespace) -> None:
    """Write a saved model as a standard Spark ML pipeline that scores raw rows by itself."""
    served = serve.load_model(lake, FOREST, args.model, args.version, args.stage)
    if served is None:
        raise SystemExit("no such model is saved")
    export_pipeline(lake.spark, served.model, FOREST, args.folder)


def _decide(lake: Lake, args: argparse.Namespace) -> None:
    """Log for each newly landed response whether it brings a new batch, without storing rows."""
    responses = text_files.stream_landed(lake.spark, args.landing)
    stored = lake.read(tables.raw(FOREST))
    decisions.process_available_responses(
        lake, responses, stored, args.stop_on
    ).awaitTermination()


def _drift(lake: Lake, args: argparse.Namespace) -> None:
    """Show the raw batches and columns that depart most from the curated history."""
    raw, curated = (lake.read(table(FOREST)) for table in (tables.raw, tables.curated))
    _write_or_show(
        drift.compute_batch_drift(raw, curated, FOREST).orderBy(
            "distance", ascending=False
        ),
        args,
    )


def _answer(lake: Lake, args: argparse.Namespace) -> None:
    """Respond to the single and list requests of a Parquet table that have no response yet."""
    served = serve.load_model(lake, FOREST, args.model, args.version, args.stage)
    calls = lake.spark.read.schema(tables.score_requests(FOREST).schema).parquet(
        args.parquet
    )
    serve.serve_single_requests(lake, calls, served, FOREST)
    serve.serve_batch_requests(lake, calls, served, FOREST)


def _show(lake: Lake, args: argparse.Namespace) -> None:
    """Print the first rows of a table of the lake, or export all of it."""
    _write_or_show(lake.read(_TABLES[args.table]), args)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="coppice", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default what spark-submit was given"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(run: Callable) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        sub.add_argument("lake", help="the lake's folder")
        sub.set_defaults(run=run)
        return sub

    poll = command(_poll)
    cycle = command(_cycle)
    reopen = command(_reopen)
    for sub in (poll, cycle):
        sub.add_argument("landing", help="the folder of landed responses")
        sub.add_argument(
            "--every", help='keep running at this interval, such as "6 minutes"'
        )
    for sub in (poll, reopen):
        sub.add_argument("--groups", type=int, nargs="+", required=True)
    poll.add_argument("--url", required=True, help="the feed's base address")
    cycle.add_argument("--no-training", action="store_true", help="stop after curating")
    decide = command(_decide)
    decide.add_argument("landing", help="the folder of landed responses")
    for sub in (cycle, decide):
        sub.add_argument(
            "--stop-on",
            nargs="+",
            default=END_OF_FEED_STATUSES,
            help="the kinds of body that end a feed",
        )

    adopt = command(_adopt)
    compact = command(_compact)
    show = command(_show)
    for sub in (adopt, compact, show):
        sub.add_argument(
            "table", choices=_TABLES, metavar="table", help=", ".join(_TABLES)
        )
    adopt.add_argument("parquet")
    command(_repair)
    command(_retrain)

    for run, path in ((_score, "parquet"), (_answer, "parquet"), (_export, "folder")):
        sub = command(run)
        sub.add_argument(path)
        sub.add_argument(
            "--model", help="a registered name; by default the default model"
        )
        sub.add_argument("--version", type=int)
        sub.add_argument(
            "--stage", default=registry.PRODUCTION, help="empty for the latest"
        )

    query = commands.add_parser(
        "query",
        help="Run a ready-made query over a folder of tables.",
        formatter_class=argparse.RawDescriptionHelpFormatter,
        epilog="\n".join(
            f"{n}\n    {f.__doc__.splitlines()[0]}" for n, f in QUERIES.items()
        ),
    )
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("data_dir", help="the folder that holds <table>.parquet")
    for sub in (show, query, command(_drift)):
        sub.add_argument("--rows", type=int, default=20, help="how many rows to print")
        sub.add_argument(
            "--output", help="write all rows to this new folder as Parquet instead"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or get_session(args.master)
    if args.command == "query":
        _write_or_show(QUERIES[args.name](spark, args.data_dir), args)
    else:
        args.run(Lake(spark, args.lake), args)
    return 0
