"""Queries on registered model versions, their stages and model load requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.operators import registry, runs
from coppice.operators.registry import VERSION_KEY
from coppice.queries.common import PREDICTIONS, STORED_MODELS, shallow_clone_lake
from coppice.sources.frames import read_table
from coppice.spec import FOREST
from coppice.tables import MODEL_LOADS, MODEL_VERSIONS, RELEASE_DECISIONS, TRAINING_RUNS


def register_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all model versions from a shallow clone of the registry, with an ``is_new`` flag."""
    lake = shallow_clone_lake(spark, data_dir, TRAINING_RUNS, MODEL_VERSIONS)
    return lake.read(MODEL_VERSIONS, flag="is_new").select(
        *VERSION_KEY, "run_id", "stage", "is_new"
    )


def latest_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each model in each stage."""
    return registry.get_latest_versions(read_table(spark, data_dir, MODEL_VERSIONS))


def champion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's Production version with the metrics logged by its training run."""
    versions_df = read_table(spark, data_dir, MODEL_VERSIONS)
    return registry.get_champions(
        versions_df, read_table(spark, data_dir, TRAINING_RUNS)
    )


def list_registered_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the registered models, indicating which are servable and which is the default."""
    return registry.list_models(
        read_table(spark, data_dir, MODEL_VERSIONS), FOREST.model_prefix
    )


def _read_resolved_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    loads_df, versions_df, models_df = (
        read_table(spark, data_dir, table)
        for table in (MODEL_LOADS, MODEL_VERSIONS, STORED_MODELS)
    )
    return registry.resolve_loads(loads_df, versions_df, models_df)


def resolve_model_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each load request to a model version and report whether it could be loaded."""
    resolved_df = _read_resolved_loads(spark, data_dir)
    return resolved_df.select(
        "load_id", "resolved_by", "status", "model_version", "run_id"
    )


def loaded_models_by_server(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the models loaded on each server after all load requests, and which one is active."""
    return registry.get_loaded_models(_read_resolved_loads(spark, data_dir))
