"""Serve scoring requests and batch-score tables with saved models."""

from __future__ import annotations

from datetime import UTC, datetime
from itertools import batched, chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, size, when

from coppice import tables
from coppice.models import shards, store
from coppice.models.scoring import (
    feature_columns,
    with_prediction,
    with_routed_prediction,
)
from coppice.models.store import ModelVersion
from coppice.operators import registry, requests
from coppice.session import checkpoint
from coppice.sources.frames import conform_to_schema
from coppice.sources.lake import Lake, Transaction
from coppice.spec import DatasetSpec

_MAX_CONCURRENT_MODELS = 4


def load_model(
    lake: Lake,
    spec: DatasetSpec,
    name: str | None = None,
    version: int | None = None,
    stage: str | None = registry.PRODUCTION,
) -> ModelVersion | None:
    """Load a model by name and version or stage, or the default model if no name is given."""
    snapshot = lake.snapshot()
    versions_df = snapshot.read(tables.MODEL_VERSIONS)
    models_df = snapshot.read(tables.stored_models(spec))
    if name is None:
        return store.load_default(versions_df, models_df, spec)
    return store.load(versions_df, models_df, spec, name, version, stage)


def _score_rows(
    df: DataFrame, served_model: ModelVersion, spec: DatasetSpec
) -> DataFrame:
    return with_prediction(df, served_model.model, spec).withColumns(
        {
            "model_used": lit(served_model.name),
            "model_version": lit(served_model.version),
        }
    )


def score_table(
    lake: Lake, df: DataFrame, served_model: ModelVersion, spec: DatasetSpec
) -> None:
    """Score ``df`` and overwrite the scored table; rows missing a measure get a null prediction."""
    with lake.transaction() as tx:
        tx.overwrite(tables.scored_rows(spec), _score_rows(df, served_model, spec))


def score_with_sharded_models(lake: Lake, df: DataFrame, spec: DatasetSpec) -> None:
    """Overwrite the ensemble table with each sharded model's predictions.

    Rows with a missing measure are skipped.
    """
    features_df = df.select(
        "id", *(c.alias(name) for name, c in feature_columns(df, spec).items())
    )
    features_df = features_df.dropna(subset=spec.measures)
    with lake.transaction() as tx:
        sharded_models_df = tx.read(tables.stored_models(spec)).filter(
            col("shards").isNotNull()
        )
        tx.overwrite(tables.ENSEMBLE_ANSWERS, features_df.limit(0))
        models = chain.from_iterable(store.load_in_groups(sharded_models_df, spec))
        for model_group in batched(models, _MAX_CONCURRENT_MODELS):
            for name, version, model in model_group:
                scored_df = shards.with_prediction_struct(
                    features_df, feature_columns(features_df, spec), model
                )
                model_cols = lit(name).alias("model_name"), lit(version).alias(
                    "model_version"
                )
                tx.append(
                    tables.ENSEMBLE_ANSWERS,
                    scored_df.select("id", *model_cols, "_answer.*"),
                )
            tx.wait()


def _get_pending_requests(
    tx: Transaction, requests_df: DataFrame, endpoint: str, *output_tables: tables.Table
) -> DataFrame:
    """Return the endpoint's requests not yet in any of ``output_tables``, including duplicates."""
    requests_df = requests_df.filter(col("endpoint") == endpoint).select(
        "request_id", "records"
    )
    for table in output_tables:
        requests_df = requests_df.join(
            tx.read(table).select("request_id").distinct(), "request_id", "anti"
        )
    return requests_df


def serve_single_requests(
    lake: Lake,
    requests_df: DataFrame,
    served_model: ModelVersion | None,
    spec: DatasetSpec,
    now: datetime | None = None,
) -> None:
    """Write one response per single-record request: ``ok``, ``invalid`` or ``no_model``."""
    with lake.transaction() as tx:
        is_valid = requests.rejection_reason(spec).isNull() & (size("records") == 1)
        validated_df = _get_pending_requests(
            tx, requests_df, "single", tables.SINGLE_RESPONSES
        ).select(
            "request_id",
            when(is_valid, "ok" if served_model else "no_model")
            .otherwise("invalid")
            .alias("status"),
            when(is_valid, get("records", 0)).alias("record"),
        )
        responses_df = requests.deduplicate_requests(validated_df)
        if served_model:
            responses_df = _score_rows(
                responses_df.select("request_id", "status", "record.*"),
                served_model,
                spec,
            )
            responses_df = responses_df.withColumn(
                "model_used", when(col("status") == "ok", served_model.name)
            )
        timestamped_df = responses_df.withColumn(
            "scored_at", lit(now or datetime.now(UTC))
        )
        tx.append(tables.SINGLE_RESPONSES, timestamped_df)


def serve_batch_requests(
    lake: Lake,
    requests_df: DataFrame,
    served_model: ModelVersion | None,
    spec: DatasetSpec,
    now: datetime | None = None,
) -> None:
    """Score every record of each batch request, or reject the whole request with a reason."""
    with lake.transaction() as tx:
        reason = requests.rejection_reason(spec)
        if not served_model:
            reason = coalesce(reason, lit("no_model"))
        pending_df = _get_pending_requests(
            tx, requests_df, "batch", tables.BATCH_RESPONSES, tables.REJECTED_REQUESTS
        )
        # Duplicates get the same validation result, so only accepted requests' records are shuffled.
        rejected_df = (
            pending_df.select("request_id", reason.alias("reason")).dropna().distinct()
        )
        tx.append(tables.REJECTED_REQUESTS, rejected_df)
        if served_model:
            accepted_df = requests.deduplicate_requests(
                pending_df.filter(reason.isNull())
            )
            scored_df = _score_rows(
                requests.explode_records(accepted_df, spec), served_model, spec
            )
            timestamped_df = scored_df.withColumn(
                "scored_at", lit(now or datetime.now(UTC))
            )
            tx.append(tables.BATCH_RESPONSES, timestamped_df)


def serve_records(
    tx: Transaction,
    requests_df: DataFrame,
    served_model: ModelVersion,
    spec: DatasetSpec,
) -> None:
    """Score valid records and reject invalid ones, independently of the rest of their request."""
    records_df = requests.explode_records(requests_df, spec)
    is_valid = col("errors") == ""
    tx.append(
        tables.RECORD_ANSWERS,
        _score_rows(records_df.filter(is_valid), served_model, spec),
    )
    tx.append(tables.REJECTED_RECORDS, records_df.filter(~is_valid))


def replay_traffic(
    requests_df: DataFrame,
    loads_df: DataFrame,
    versions_df: DataFrame,
    models_df: DataFrame,
    spec: DatasetSpec,
) -> DataFrame:
    """Score each fully valid request with its server's active model at request time, if any."""
    successful_loads_df = registry.resolve_loads(
        loads_df, versions_df, models_df
    ).filter(col("status") == "loaded")
    active_loads_df = requests.join_loads_as_of(requests_df, successful_loads_df)
    valid_df = requests_df.filter(requests.rejection_reason(spec).isNull()).select(
        "request_id", "records"
    )
    routed_df = checkpoint(
        requests.deduplicate_requests(valid_df).join(active_loads_df, "request_id")
    )

    schema = (
        "request_id bigint, record_index int, load_id bigint, model_used string, "
        "model_version bigint, prediction int, prediction_label string, confidence double"
    )
    result_df = conform_to_schema(
        requests.explode_records(routed_df.filter("load_id IS NULL"), spec), schema
    )
    join_keys = list(registry.VERSION_KEY)
    used_models_df = models_df.join(
        routed_df.select(*join_keys).distinct(), join_keys, "semi"
    )
    for model_group in store.load_in_groups(used_models_df, spec):
        group_requests_df = routed_df.join(
            store.build_position_lookup(requests_df.sparkSession, model_group),
            join_keys,
        )
        records_df = requests.explode_records(group_requests_df, spec)
        models = [entry.model for entry in model_group]
        scored_df = with_routed_prediction(records_df, models, col("position"), spec)
        # Checkpoint each group so that only one group's models are in use at a time.
        predictions_df = conform_to_schema(
            scored_df.withColumnRenamed("model_name", "model_used"), schema
        )
        result_df = result_df.union(checkpoint(predictions_df))
    return result_df


class ProductionModel:
    """Cache a model's Production version, reloading it only when that version changes."""

    def __init__(self, registry_lake: Lake, spec: DatasetSpec, name: str):
        self._lake = registry_lake
        self._spec = spec
        self._name = name
        self._registry_write: int | None = None
        self._served: ModelVersion | None = None

    def __call__(self) -> ModelVersion:
        """Return the current Production version, re-reading the registry only after a write."""
        snapshot = self._lake.snapshot()
        latest_write = snapshot.last_write(tables.MODEL_VERSIONS)
        if self._served is None or latest_write != self._registry_write:
            version = registry.find_version(
                snapshot.read(tables.MODEL_VERSIONS), self._name
            )
            if self._served is None or self._served.version != version:
                models_df = snapshot.read(tables.stored_models(self._spec))
                self._served = store.load_version(
                    models_df, self._spec, self._name, version
                )
            self._registry_write = latest_write
        if self._served is None:
            raise LookupError(f"{self._name} has no saved model in Production")
        return self._served
