"""Streaming jobs. Each consumes a streaming DataFrame and keeps lake tables up to date.

No job sets a watermark: late rows are never dropped, so per-key state is retained indefinitely. A
lake supports one writer at a time; give each job its own lake, or restart any job that fails with
a commit conflict.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import size
from pyspark.sql.streaming import StreamingQuery

from coppice import tables
from coppice.models.candidates import CANDIDATES, FitFunction
from coppice.models.store import ModelVersion
from coppice.operators import curation, feed, metrics, promotion, requests
from coppice.operators import runs as run_history
from coppice.plans import curate, serve
from coppice.plans.cycle import run_cycle
from coppice.plans.ingest import ingest, poll_open_feeds
from coppice.session import checkpoint
from coppice.sources.http import Transport
from coppice.sources.lake import Lake, Transaction
from coppice.spec import DatasetSpec
from coppice.streaming import sink

# The feed advances to its next batch every five minutes.
POLL_INTERVAL = "6 minutes"


def start_feed_polling(
    lake: Lake,
    landing_dir: str,
    groups: Sequence[int],
    transport: Transport,
    every: str | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Poll the open feeds on every trigger and write the responses to ``landing_dir``.

    This job only reads the lake's tables.
    """
    ticks_df = (
        lake.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )

    def poll_feeds(*_) -> None:
        poll_open_feeds(lake, landing_dir, groups, transport)

    return sink.start(lake, "polls", ticks_df, poll_feeds, every=every)


def curate_feed(
    lake: Lake,
    responses: DataFrame,
    spec: DatasetSpec,
    stop_on: Sequence[str] = feed.END_OF_FEED_STATUSES,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest each new batch into the raw table, then load it into the curated table.

    Seen batches and ended groups are tracked in lake tables, and both steps are idempotent, so
    stopping at any point neither loses nor duplicates rows.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        ingest(lake, batch_df, spec, stop_on)
        curate.curate_new(lake, spec)

    return sink.start(lake, "feed", responses, process_batch, every=every)


def retrain_from_feed(
    lake: Lake,
    responses: DataFrame,
    spec: DatasetSpec,
    candidates: Mapping[str, FitFunction] = CANDIDATES,
    stop_on: Sequence[str] = feed.END_OF_FEED_STATUSES,
    every: str | None = None,
) -> StreamingQuery:
    """Like ``curate_feed``, but also train, register and promote whenever a new batch arrives."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        run_cycle(lake, batch_df, spec, candidates, stop_on)

    return sink.start(lake, "feed", responses, process_batch, every=every)


def update_batch_counts(
    lake: Lake, raw_df: DataFrame, spec: DatasetSpec, every: str | None = None
) -> StreamingQuery:
    """Maintain the raw and complete row counts of every batch."""

    def upsert_counts(tx: Transaction, updates_df: DataFrame) -> None:
        tx.upsert(tables.BATCH_COUNTS, updates_df)

    counts_df = curation.batch_counts(raw_df, spec)
    return sink.start_exactly_once(
        lake, "batch_counts", counts_df, upsert_counts, "update", every
    )


def update_run_metrics(
    lake: Lake, predictions_df: DataFrame, spec: DatasetSpec, every: str | None = None
) -> StreamingQuery:
    """Maintain each run's metrics. The state is its confusion matrix, which aggregates exactly."""
    confusion_table = tables.confusion_counts(spec)

    def upsert_metrics(tx: Transaction, updates_df: DataFrame) -> None:
        previous_write = tx.last_write(confusion_table)
        tx.upsert(confusion_table, updates_df)
        updated_runs_df = (
            tx.read(confusion_table, since=previous_write).select("run_id").distinct()
        )
        confusion_df = tx.read(confusion_table).join(updated_runs_df, "run_id", "semi")
        metrics_df = metrics.compute_weighted_metrics(
            confusion_df, spec.label, ["run_id"], weight="n_rows"
        )
        tx.upsert(tables.RUN_METRICS, metrics_df)

    counts_df = metrics.compute_confusion_counts(predictions_df, spec.label, ["run_id"])
    return sink.start_exactly_once(
        lake, "run_metrics", counts_df, upsert_metrics, "update", every
    )


def track_production_models(
    lake: Lake, runs_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the Production run for every model name as finished runs arrive.

    The state is each cycle's best run so far. A later candidate can replace it, so promotions are
    recomputed from the cycle leaders for every model name that gained or lost a cycle. A replaced
    leader therefore has no effect on the result.
    """
    leaders_table = tables.CYCLE_LEADERS

    def update_production(tx: Transaction, updates_df: DataFrame) -> None:
        previous_df = tx.read(leaders_table)
        previous_write = tx.last_write(leaders_table)
        tx.upsert(leaders_table, updates_df)
        updates_df = tx.read(leaders_table, since=previous_write)
        replaced_df = previous_df.join(updates_df, list(leaders_table.key), "semi")
        affected_models_df = checkpoint(
            updates_df.union(replaced_df).select("model_name").distinct()
        )
        replayed_df = promotion.replay(
            tx.read(leaders_table).join(affected_models_df, "model_name", "semi")
        )
        tx.replace(
            tables.PRODUCTION_MODELS,
            affected_models_df,
            promotion.production_summary(replayed_df),
        )

    leaders_df = run_history.select_cycle_winners(
        run_history.get_candidate_runs(runs_df)
    )
    return sink.start_exactly_once(
        lake, "production", leaders_df, update_production, "update", every
    )


def score_request_stream(
    lake: Lake,
    requests_df: DataFrame,
    model: ModelVersion | Callable[[], ModelVersion],
    spec: DatasetSpec,
    every: str | None = None,
) -> StreamingQuery:
    """Score every valid record exactly once, however late a duplicate request arrives.

    ``model`` is either a fixed model or a callable invoked before each micro-batch. With a
    ``serve.ProductionModel`` the stream picks up promotions. If that has no model, the stream stops
    and scores the pending requests when it is restarted.
    """

    def score_batch(tx: Transaction, batch_df: DataFrame) -> None:
        # Checkpoint first: evaluating a stateful micro-batch twice would update its state twice.
        serve.serve_records(
            tx, checkpoint(batch_df), model() if callable(model) else model, spec
        )

    non_empty_df = requests_df.filter(size("records") > 0).select(
        "request_id", "records"
    )
    deduplicated_df = requests.deduplicate_requests(non_empty_df)
    return sink.start_exactly_once(
        lake, "answers", deduplicated_df, score_batch, every=every
    )
