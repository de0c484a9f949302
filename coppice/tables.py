"""Definitions and schemas of all tables that the jobs read or write."""

from __future__ import annotations

from dataclasses import dataclass

from coppice.spec import DatasetSpec


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    Attributes:
        schema: The schema as a Spark DDL string.
        key: Key columns used to match rows for upserts and deletes.
        cluster_by: An integer column that readers filter on; files are bucketed and sorted by it.
        unique: A column that uniquely identifies rows within one ``cluster_by`` value.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    cluster_by: str | None = None
    unique: str | None = None


def _value_columns_ddl(spec: DatasetSpec) -> str:
    types = dict.fromkeys(spec.measures, "double") | dict.fromkeys(
        spec.categories, "string"
    )
    types |= dict.fromkeys(spec.integers, "int")
    return ", ".join(f"{name} {types[name]}" for name in spec.values)


def _build_layer_table(spec: DatasetSpec, layer: str, timestamp_col: str) -> Table:
    lineage_ddl = "response_id bigint, row_pos int"
    schema = f"id bigint, {_value_columns_ddl(spec)}, batch bigint, {timestamp_col} timestamp, {lineage_ddl}"
    return Table(
        f"{spec.name}_{layer}", schema, key=("batch",), cluster_by="batch", unique="id"
    )


def raw(spec: DatasetSpec) -> Table:
    """Return the table of all ingested rows, including those with missing values.

    The lineage columns are null for rows that did not come from the feed.
    """
    return _build_layer_table(spec, "raw", "ingested_at")


def curated(spec: DatasetSpec) -> Table:
    """Return the table of raw rows with no missing values, used as the training history."""
    return _build_layer_table(spec, "curated", "processed_at")


FEED_RESPONSES = Table(
    "feed_responses",
    "response_id bigint, poll_id bigint, group_number bigint, attempt int, received_at timestamp, "
    "http_status int, body string",
)
INGEST_LOG = Table(
    "ingest_log",
    "response_id bigint, group_number bigint, received_at timestamp, status string, "
    "batch bigint, n_rows bigint, outcome string, logged_at timestamp",
)
RESPONSE_DECISIONS = Table(
    "response_decisions",
    "response_id bigint, group_number bigint, batch bigint, decision string, "
    "first_response_id bigint",
)
FEED_ENDS = Table(
    "feed_ends",
    "group_number bigint, ended_at timestamp, end_response_id bigint, end_reason string",
    key=("group_number",),
)
QUARANTINE = Table(
    "quarantine",
    "response_id bigint, row_pos int, column_name string, batch bigint, reason string, "
    "cells array<string>",
)
CURATION_LOG = Table(
    "curation_log",
    "load_day date, batch bigint, new_rows bigint, raw_rows bigint, curated_rows bigint",
)
BATCH_COUNTS = Table(
    "batch_counts",
    "batch bigint, raw_rows bigint, complete_rows bigint, first_ingested_at timestamp, "
    "last_ingested_at timestamp, reloaded boolean",
    key=("batch",),
)

TRAINING_RUNS = Table(
    "training_runs",
    "run_id string, model_prefix string, cycle_id bigint, candidate_order int, model_type string, "
    "started_at timestamp, status string, params map<string,string>, metrics map<string,double>",
    key=("run_id",),
)
EXPERIMENTS = Table("experiments", "experiment string, created_at timestamp")
TRAINING_CYCLES = Table(
    "training_cycles",
    "model_prefix string, cycle_id bigint, history_digest string, started_at timestamp, "
    "n_batches bigint, max_batch bigint, audit_sample string",
)
CYCLE_BATCHES = Table(
    "cycle_batches", "model_prefix string, cycle_id bigint, batch bigint, n_rows bigint"
)
TRAINED_BATCHES = Table(
    "trained_batches", "model_prefix string, batch bigint", ("model_prefix",)
)
MODEL_VERSIONS = Table(
    "model_versions",
    "model_name string, model_version bigint, run_id string, stage string, created_at timestamp, "
    "decision_tag string",
    key=("model_name", "model_version"),
)
PROMOTION_DECISIONS = Table(
    "promotion_decisions",
    "model_prefix string, cycle_id bigint, run_id string, model_name string, model_version bigint, "
    "new_acc double, prod_version bigint, prod_acc double, outcome string, tag string",
)
RELEASE_DECISIONS = Table(
    "release_decisions",
    "model_prefix string, cycle_id bigint, n_candidates bigint, run_id string, model_name string, "
    "new_acc double, prod_version bigint, prod_acc double, promote boolean",
    key=("model_prefix", "cycle_id"),
)
CYCLE_LEADERS = Table(
    "cycle_leaders",
    "model_prefix string, cycle_id bigint, run_id string, model_name string, "
    "started_at timestamp, new_acc double",
    key=("model_prefix", "cycle_id"),
)
PRODUCTION_MODELS = Table(
    "production_models",
    "model_name string, n_wins bigint, n_promotions bigint, prod_run_id string, prod_acc double",
    key=("model_name",),
)
RUN_METRICS = Table(
    "run_metrics",
    "run_id string, n_rows bigint, accuracy double, f1_score double, precision_score double, "
    "recall_score double",
    key=("run_id",),
)
FEATURES = Table(
    "features",
    "feature_index int, feature_name string, source string, category string, mean double, "
    "scale double",
)
SCALER = Table(
    "scaler",
    "feature_name string, feature_index int, n_rows bigint, mean double, std double, scale double",
)


def holdout_predictions(spec: DatasetSpec) -> Table:
    schema = f"run_id string, record_id bigint, {spec.label} int, prediction int"
    return Table("holdout_predictions", schema)


def confusion_counts(spec: DatasetSpec) -> Table:
    schema = f"run_id string, {spec.label} int, prediction int, n_rows bigint"
    return Table("confusion_counts", schema, key=("run_id", spec.label, "prediction"))


def vocabulary_column(category: str) -> str:
    """Return the name of the stored-model column that lists the known values of ``category``."""
    return f"{category}s"


def stored_models(spec: DatasetSpec) -> Table:
    """Return the table with one row per saved model, including its preprocessing parameters.

    See ``coppice.models.model``.
    """
    vocabulary_ddl = "".join(
        f"{vocabulary_column(name)} array<string>, " for name in spec.categories
    )
    node_type = "struct<feature:int,threshold:double,left_node:int,right_node:int,leaf:array<double>>"
    return Table(
        "stored_models",
        "model_name string, model_version bigint, model_type string, classes array<int>, "
        f"means array<double>, scales array<double>, {vocabulary_ddl}intercepts array<double>, "
        f"weights array<array<double>>, trees array<array<{node_type}>>, "
        "packed_trees array<binary>, n_packed_nodes bigint, pipeline string, "
        "shards struct<folder:string,n_trees:int,n_nodes:bigint>, vocabulary string",
    )


def score_requests(spec: DatasetSpec) -> Table:
    fields = [f"{name}:double" for name in spec.measures]
    fields += [f"{name}:string" for name in spec.categories]
    return Table(
        "score_requests",
        "request_id bigint, server_id bigint, received_at timestamp, endpoint string, "
        f"records array<struct<{','.join(fields)}>>",
    )


MODEL_LOADS = Table(
    "model_loads",
    "load_id bigint, server_id bigint, requested_at timestamp, model_name string, "
    "version_text string, stage string",
)
SINGLE_RESPONSES = Table(
    "single_responses",
    "request_id bigint, status string, prediction int, prediction_label string, "
    "confidence double, model_used string, scored_at timestamp",
)
BATCH_RESPONSES = Table(
    "batch_responses",
    "request_id bigint, record_index int, prediction int, prediction_label string, "
    "model_used string, scored_at timestamp",
)
RECORD_ANSWERS = Table(
    "record_answers",
    "request_id bigint, record_index int, prediction int, prediction_label string, "
    "confidence double, model_used string, model_version bigint",
)
REJECTED_REQUESTS = Table("rejected_requests", "request_id bigint, reason string")
REJECTED_RECORDS = Table(
    "rejected_records", "request_id bigint, record_index int, errors string"
)


def scored_rows(spec: DatasetSpec) -> Table:
    return Table(
        f"{spec.name}_scored",
        f"id bigint, batch bigint, {spec.label} int, prediction int, prediction_label string, "
        "confidence double, model_used string, model_version bigint",
    )


ENSEMBLE_ANSWERS = Table(
    "ensemble_answers",
    "model_name string, id bigint, model_version bigint, n_trees int, prediction int, "
    "confidence double",
)
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<float>")


def lake_tables(spec: DatasetSpec) -> dict[str, Table]:
    """Return the tables that jobs maintain in a lake, keyed by name."""
    managed_tables = [
        raw(spec),
        curated(spec),
        INGEST_LOG,
        RESPONSE_DECISIONS,
        FEED_ENDS,
        QUARANTINE,
        BATCH_COUNTS,
        CURATION_LOG,
        TRAINING_RUNS,
        EXPERIMENTS,
        TRAINING_CYCLES,
        CYCLE_BATCHES,
        TRAINED_BATCHES,
        MODEL_VERSIONS,
        stored_models(spec),
        PROMOTION_DECISIONS,
        RELEASE_DECISIONS,
        CYCLE_LEADERS,
        PRODUCTION_MODELS,
        confusion_counts(spec),
        RUN_METRICS,
        scored_rows(spec),
        ENSEMBLE_ANSWERS,
        SINGLE_RESPONSES,
        BATCH_RESPONSES,
        RECORD_ANSWERS,
        REJECTED_REQUESTS,
        REJECTED_RECORDS,
    ]
    return {table.name: table for table in managed_tables}
