"""Tests for streaming failures and restarts. Stream/batch parity is tested separately against SQL."""

from __future__ import annotations

from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from coppice import FOREST, tables
from coppice.models import store
from coppice.queries.common import RAW, REQUESTS, STORED_MODELS
from coppice.queries.feed_sql import CURATED_FEED_ROWS
from coppice.sources.frames import read_table
from coppice.sources.lake import Lake
from coppice.streaming import jobs
from coppice.streaming.replay import replay
from tests.builders import (
    FAST_BASELINE,
    make_table_df,
    make_learnable_envelope,
    make_plot_row,
    make_record,
    make_request,
    make_response,
    run,
)


def _with_injected_failure(monkeypatch, start_query, target, attr_name, replacement):
    """Wrap ``start_query`` so each micro-batch first fails with ``attr_name`` patched, then reruns unpatched."""

    def fail_then_restart(stream_df):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(target, attr_name, replacement)
            start_query(stream_df).awaitTermination()
        return start_query(stream_df)

    return fail_then_restart


def fail_after_commit(monkeypatch, start_query):
    """Inject a failure between the lake commit and Spark's checkpoint, so Spark replays the micro-batch."""
    original_transaction = Lake.transaction

    @contextmanager
    def commit_then_fail(self):
        with original_transaction(self) as tx:
            yield tx
        raise InterruptedError

    return _with_injected_failure(
        monkeypatch, start_query, Lake, "transaction", commit_then_fail
    )


def test_replayed_micro_batch_is_not_double_counted(spark, lake, monkeypatch):
    micro_batches = [
        [make_plot_row(1, time=5), make_plot_row(2, slope=None, time=5)],
        [make_plot_row(3, time=1), make_plot_row(4, batch=2)],
    ]
    start_query = fail_after_commit(
        monkeypatch, lambda s: jobs.update_batch_counts(lake, s, FOREST)
    )
    replay((make_table_df(spark, RAW, rows) for rows in micro_batches), start_query)
    counts_df = lake.read(tables.BATCH_COUNTS).select(
        "batch", "raw_rows", "complete_rows", "reloaded"
    )
    assert sorted(counts_df.collect()) == [(1, 3, 2, True), (2, 1, 1, False)]


def test_deduplicates_requests_across_micro_batches(spark, odd_dir, lake, monkeypatch):
    models_df = read_table(spark, odd_dir, STORED_MODELS)
    served_model = store.load_version(
        models_df, FOREST, FOREST.model_name("random_forest"), 2
    )
    duplicate = make_request(5, [make_record(), make_record(hillshade_3pm=256)])
    start_query = fail_after_commit(
        monkeypatch, lambda s: jobs.score_request_stream(lake, s, served_model, FOREST)
    )
    replay(
        (
            make_table_df(spark, REQUESTS, rows)
            for rows in [
                [duplicate, duplicate],
                [duplicate, make_request(1, [make_record()])],
            ]
        ),
        start_query,
    )
    scored_df = lake.read(tables.RECORD_ANSWERS).select("request_id", "record_index")
    assert sorted(scored_df.collect()) == [(1, 0), (5, 0)]
    assert lake.read(tables.REJECTED_RECORDS).collect() == [
        (5, 1, "hillshade_3pm:out_of_range")
    ]


def test_superseded_run_is_removed_from_production_models(spark, lake):
    micro_batches = [
        [run("a", 1, "logistic_regression", 0.7)],
        [run("b", 1, "random_forest", 0.9)],
    ]
    replay(
        (make_table_df(spark, tables.TRAINING_RUNS, rows) for rows in micro_batches),
        lambda s: jobs.track_production_models(lake, s),
    )
    assert lake.read(tables.PRODUCTION_MODELS).collect() == [
        ("forest_cover_random_forest", 1, 1, "b", 0.9)
    ]


def test_retrains_once_per_new_feed_batch(spark, lake):
    responses = [
        [make_response(response_id, make_learnable_envelope(batch))]
        for response_id, batch in enumerate([5, 5, 1])
    ]
    micro_batches = (
        make_table_df(spark, tables.FEED_RESPONSES, rows) for rows in responses
    )
    replay(
        micro_batches, lambda s: jobs.retrain_from_feed(lake, s, FOREST, FAST_BASELINE)
    )
    batch_counts = sorted(
        row.params["n_batches"] for row in lake.read(tables.TRAINING_RUNS).collect()
    )
    assert batch_counts == ["1", "2"]
    assert lake.read(tables.MODEL_VERSIONS).filter("stage = 'Production'").count() == 1
