"""Queries for profiling, splitting and extracting features from the curated training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from coppice import tables
from coppice.operators import drift, features, history, requests, sampling
from coppice.queries.common import CURATED, RAW, REQUESTS
from coppice.sources.frames import read_table
from coppice.sources.lake import Lake
from coppice.spec import FOREST


def _saved(df: DataFrame, table: tables.Table) -> DataFrame:
    lake = Lake.scratch(df.sparkSession)
    with lake.transaction() as tx:
        tx.append(table, df)
    return lake.read(table)


def training_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a training run's dataset parameters and whether a stratified split is possible."""
    return history.compute_training_profile(
        read_table(spark, data_dir, CURATED), FOREST
    )


def history_growth_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative training dataset parameters after each batch."""
    return history.compute_growth_profile(read_table(spark, data_dir, CURATED), FOREST)


def retrain_due_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the batches and rows curated since each model family was last trained."""
    runs_df = read_table(spark, data_dir, tables.TRAINING_RUNS)
    return history.compute_retraining_backlog(
        runs_df, read_table(spark, data_dir, CURATED)
    )


def batch_drift_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-column drift between each raw batch and the curated history."""
    raw_df, curated_df = (
        read_table(spark, data_dir, table) for table in (RAW, CURATED)
    )
    return drift.compute_batch_drift(raw_df, curated_df, FOREST)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact 80/20 train/test split used for training, stratified by class."""
    labels_df = read_table(spark, data_dir, CURATED).select("id", FOREST.label)
    return sampling.stratified_split(labels_df, FOREST.label)


def approx_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an approximate 80/20 hash split whose assignments stay stable as rows are added."""
    return sampling.hash_split(
        read_table(spark, data_dir, CURATED).select("id", FOREST.label)
    )


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the mean and standard deviation of each measure."""
    scaler_df = features.fit_scaler(
        read_table(spark, data_dir, CURATED), FOREST.measures
    )
    return _saved(scaler_df, tables.SCALER)


def scaler_statistics_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative scaler statistics after each batch."""
    return history.fit_cumulative_scalers(read_table(spark, data_dir, CURATED), FOREST)


def standard_scale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw measures to z-scores using a scaler fitted on the curated history."""
    scaler_df = features.fit_scaler(
        read_table(spark, data_dir, CURATED), FOREST.measures
    )
    raw_df = read_table(spark, data_dir, RAW).select("id", *FOREST.measures)
    return features.standardise(raw_df, scaler_df, FOREST.measures)


def one_hot_encode_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's one-hot indices, using the vocabulary of the curated history."""
    vocabulary_df = features.fit_indicators(
        read_table(spark, data_dir, CURATED), FOREST.categories
    )
    raw_df = read_table(spark, data_dir, RAW)
    area_slot = col("wilderness_area_slot")
    soil_slot = col("soil_type_slot")
    return features.with_indicator_slots(
        raw_df, vocabulary_df, FOREST.categories
    ).select(
        "id",
        lit(vocabulary_df.count()).alias("width"),
        area_slot.alias("area_slot"),
        soil_slot.alias("soil_slot"),
        (area_slot.isNotNull().cast("int") + soil_slot.isNotNull().cast("int")).alias(
            "n_ones"
        ),
    )


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the preprocessor, and apply the saved copy to every valid scoring record."""
    preprocessor_df = features.fit_features(
        read_table(spark, data_dir, CURATED), FOREST
    )
    requests_df = read_table(spark, data_dir, REQUESTS).select("request_id", "records")
    valid_df = requests.explode_records(
        requests.deduplicate_requests(requests_df), FOREST
    ).filter(col("errors") == "")
    return features.to_sparse_features(
        valid_df, _saved(preprocessor_df, tables.FEATURES), FOREST, requests.RECORD_KEY
    )


def scale_embedding_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise embedding vectors, treating each dimension as a feature."""
    embeddings_df = read_table(spark, data_dir, tables.EMBEDDINGS)
    return features.standardise_vectors(embeddings_df, "vec_id", "embedding")
