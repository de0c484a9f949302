"""Serving queries: validate requests, and score requests or whole tables with stored models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice import tables
from coppice.models import store
from coppice.models.model import GRADIENT_BOOSTING, RANDOM_FOREST
from coppice.operators import registry, requests
from coppice.plans import evaluate, serve
from coppice.queries.common import (
    CURATED,
    RAW,
    REQUESTS,
    SCORED,
    STORED_MODELS,
    shallow_clone_lake,
)
from coppice.sources.frames import read_table
from coppice.sources.lake import Lake
from coppice.spec import FOREST

_SMALL_SHARD_NODES = 4_000


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REQUESTS, spread_by="request_id")


def _create_serving_lake(spark: SparkSession, data_dir: str) -> Lake:
    return shallow_clone_lake(spark, data_dir, tables.MODEL_VERSIONS, STORED_MODELS)


def validate_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's validation errors and quarantine the invalid records."""
    report = requests.build_validation_report(_read_requests(spark, data_dir), FOREST)
    with Lake.scratch(spark).transaction() as tx:
        tx.append(tables.REJECTED_RECORDS, report.filter("NOT valid"))
    return report


def predict_single_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score single-record requests with the default Production model."""
    lake = _create_serving_lake(spark, data_dir)
    served_model = serve.load_model(lake, FOREST)
    serve.serve_single_requests(
        lake, _read_requests(spark, data_dir), served_model, FOREST
    )
    return lake.read(tables.SINGLE_RESPONSES)


def predict_batch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score batch requests with the Production random forest; reject any with an invalid record."""
    lake = _create_serving_lake(spark, data_dir)
    served_model = serve.load_model(lake, FOREST, FOREST.model_name(RANDOM_FOREST))
    serve.serve_batch_requests(
        lake, _read_requests(spark, data_dir), served_model, FOREST
    )
    return lake.read(tables.BATCH_RESPONSES)


def score_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole raw layer with the Production gradient boosting model."""
    lake = _create_serving_lake(spark, data_dir)
    if served_model := serve.load_model(
        lake, FOREST, FOREST.model_name(GRADIENT_BOOSTING)
    ):
        serve.score_table(
            lake, read_table(spark, data_dir, RAW, spread_by="id"), served_model, FOREST
        )
    return lake.read(SCORED).drop(FOREST.label)


def score_oversized_ensembles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the latest ensemble per model name as small shards and score the raw layer with them."""
    ensembles = read_table(spark, data_dir, STORED_MODELS).filter(store.has_trees())
    latest_versions = ensembles.groupBy("model_name").agg(
        F.max("model_version").alias("model_version")
    )
    lake = Lake.scratch(spark)
    with lake.transaction() as tx:
        latest_ensembles = ensembles.join(
            latest_versions, list(registry.VERSION_KEY), "semi"
        )
        store.save_sharded_models(tx, latest_ensembles, FOREST, _SMALL_SHARD_NODES)
    serve.score_with_sharded_models(lake, read_table(spark, data_dir, RAW), FOREST)
    return lake.read(tables.ENSEMBLE_ANSWERS)


def score_with_loaded_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay past requests, scoring each with the model its server had loaded at request time."""
    loads, versions, stored_models = (
        read_table(spark, data_dir, table)
        for table in (tables.MODEL_LOADS, tables.MODEL_VERSIONS, STORED_MODELS)
    )
    return serve.replay_traffic(
        _read_requests(spark, data_dir), loads, versions, stored_models, FOREST
    )


def rescore_production_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate Production models on current curated data, alongside their logged run metrics."""
    versions, stored_models, runs = (
        read_table(spark, data_dir, table)
        for table in (tables.MODEL_VERSIONS, STORED_MODELS, tables.TRAINING_RUNS)
    )
    curated = read_table(spark, data_dir, CURATED, spread_by="id")
    return evaluate.rescore_production(curated, versions, stored_models, runs, FOREST)


def sampled_accuracy_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stored model's accuracy from a sample of 1,000 curated rows."""
    curated, stored_models = (
        read_table(spark, data_dir, table) for table in (CURATED, STORED_MODELS)
    )
    return evaluate.estimate_accuracy(curated, stored_models, FOREST)
