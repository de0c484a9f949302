"""Queries that backfill the streaming jobs from stored tables, with a restart halfway through."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from coppice import tables
from coppice.models.model import GRADIENT_BOOSTING, LOGISTIC_REGRESSION
from coppice.operators.requests import RECORD_KEY
from coppice.plans import release, serve
from coppice.queries.common import (
    CURATED,
    PREDICTIONS,
    RAW,
    REQUESTS,
    STORED_MODELS,
    shallow_clone_lake,
)
from coppice.session import new_scratch_path
from coppice.sources.frames import read_table
from coppice.sources.lake import Lake
from coppice.spec import FOREST
from coppice.streaming import decisions, jobs
from coppice.streaming.replay import split_into_ordered_slices, replay

_PROMOTED_AT = datetime(2026, 3, 16, tzinfo=UTC)


def stream_feed_to_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole feed into an empty lake and return the curated table."""
    lake = Lake.scratch(spark)
    responses = read_table(spark, data_dir, tables.FEED_RESPONSES)
    replay(
        split_into_ordered_slices(responses, "received_at"),
        lambda s: jobs.curate_feed(lake, s, FOREST),
    )
    return lake.read(CURATED).select("batch", "row_pos", "response_id", *FOREST.values)


def stream_ingest_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed response's ingest decision, based on end-of-feed and batch state."""
    lake = Lake.scratch(spark)
    raw = read_table(spark, data_dir, RAW)
    slices = split_into_ordered_slices(
        read_table(spark, data_dir, tables.FEED_RESPONSES), "received_at"
    )
    replay(slices, lambda s: decisions.process_available_responses(lake, s, raw))
    return lake.read(tables.RESPONSE_DECISIONS)


def stream_batch_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw rows and return the row counts per batch."""
    lake = Lake.scratch(spark)
    raw = read_table(spark, data_dir, RAW)
    replay(
        split_into_ordered_slices(raw, "id"),
        lambda s: jobs.update_batch_counts(lake, s, FOREST),
    )
    return lake.read(tables.BATCH_COUNTS)


def stream_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all holdout predictions and return each run's metrics."""
    lake = Lake.scratch(spark)
    predictions = read_table(spark, data_dir, PREDICTIONS)
    replay(
        split_into_ordered_slices(predictions, "record_id"),
        lambda s: jobs.update_run_metrics(lake, s, FOREST),
    )
    return lake.read(tables.RUN_METRICS)


def stream_promotion_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full run history and return the Production run for each model name."""
    lake = Lake.scratch(spark)
    runs = read_table(spark, data_dir, tables.TRAINING_RUNS)
    replay(
        split_into_ordered_slices(runs, "started_at"),
        lambda s: jobs.track_production_models(lake, s),
    )
    return lake.read(tables.PRODUCTION_MODELS)


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all requests and return the Production logistic regression model's predictions."""
    lake = shallow_clone_lake(spark, data_dir, tables.MODEL_VERSIONS, STORED_MODELS)
    if served_model := serve.load_model(
        lake, FOREST, FOREST.model_name(LOGISTIC_REGRESSION)
    ):
        slices = split_into_ordered_slices(
            read_table(spark, data_dir, REQUESTS), "received_at"
        )
        replay(
            slices, lambda s: jobs.score_request_stream(lake, s, served_model, FOREST)
        )
    return lake.read(tables.RECORD_ANSWERS).drop("model_version")


def stream_score_across_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream while hot-swapping the oldest gradient boosting version for the latest."""
    model_lake = shallow_clone_lake(spark, data_dir, STORED_MODELS)
    output_lake = Lake.scratch(spark)
    model_name = FOREST.model_name(GRADIENT_BOOSTING)
    stored_models = model_lake.read(STORED_MODELS).filter(
        col("model_name") == model_name
    )
    oldest_version, latest_version = stored_models.agg(
        F.min("model_version"), F.max("model_version")
    ).first()
    if oldest_version is not None:
        release.register_saved(model_lake, stored_models)
        release.move_to_production(model_lake, model_name, oldest_version)
        requests = read_table(spark, data_dir, REQUESTS)
        landing_path = new_scratch_path(spark, "requests")
        requests.filter(col("received_at") < lit(_PROMOTED_AT)).write.parquet(
            landing_path
        )
        request_stream = spark.readStream.schema(REQUESTS.schema).parquet(landing_path)
        production_model = serve.ProductionModel(model_lake, FOREST, model_name)
        query = jobs.score_request_stream(
            output_lake, request_stream, production_model, FOREST, every="1 second"
        )
        try:
            query.processAllAvailable()
            release.move_to_production(model_lake, model_name, latest_version)
            requests.write.mode("append").parquet(landing_path)
            query.processAllAvailable()
        finally:
            query.stop()
    return output_lake.read(tables.RECORD_ANSWERS).select(
        *RECORD_KEY,
        "model_used",
        "model_version",
        "prediction",
        "prediction_label",
        "confidence",
    )
