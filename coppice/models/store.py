"""Save models to and load models from the ``stored_models`` table."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    expr,
    lit,
    posexplode,
    sha2,
    struct,
    to_json,
)

from coppice import tables
from coppice.models import shards, vocabulary
from coppice.models.model import Model
from coppice.operators import registry
from coppice.operators.bounded import collect_at_most
from coppice.sources import files
from coppice.sources.frames import create_local_df
from coppice.sources.lake import Transaction
from coppice.spec import DatasetSpec

MAX_MODELS = 100_000
MAX_GROUP_BYTES = 256 << 20


class ModelVersion(NamedTuple):
    name: str
    version: int
    model: Model


def to_dataframe(
    spark: SparkSession, model_version: ModelVersion, spec: DatasetSpec
) -> DataFrame:
    row = model_version.model.to_arrow(spec, model_version.name, model_version.version)
    return spark.createDataFrame(row, tables.stored_models(spec).schema)


def save(tx: Transaction, model_version: ModelVersion, spec: DatasetSpec) -> None:
    """Save a model to the lake.

    Artifacts stored in folders are copied to the lake first; the executors copy the tabular ones.
    Only the ``stored_models`` row references the copies, so a partial save is never visible.
    """
    spark, model = tx.spark, model_version.model
    if model.pipeline:
        folder = _new_folder_path(tx, "pipelines")
        files.copy(spark, model.pipeline, folder)
        model = replace(model, pipeline=folder)
    if model.shards:
        folder = _new_folder_path(tx, "tree_shards")
        shards.write(shards.read(spark, model.shards.folder), folder)
        model = replace(model, shards=model.shards._replace(folder=folder))
    if model.vocabulary:
        folder = _new_folder_path(tx, "vocabularies")
        vocabulary.write(vocabulary.read(spark, model.vocabulary), folder)
        model = replace(model, vocabulary=folder)
    tx.append(
        tables.stored_models(spec),
        to_dataframe(spark, model_version._replace(model=model), spec),
    )


def has_trees() -> Column:
    """Return whether a ``stored_models`` row has trees, either plain, packed or sharded."""
    return (
        (F.size("trees") > 0)
        | (col("n_packed_nodes") > 0)
        | (col("shards.n_trees") > 0)
    )


def save_sharded_models(
    tx: Transaction,
    stored: DataFrame,
    spec: DatasetSpec,
    max_nodes: int = shards.MAX_NODES,
) -> None:
    """Shard the tree ensembles in ``stored`` on the executors and save them to the lake."""
    stored = stored.filter(has_trees())
    key_cols = list(registry.VERSION_KEY)
    for group in load_in_groups(stored.filter(col("shards").isNotNull()), spec):
        for entry in group:
            save(
                tx,
                entry._replace(model=shards.reshard(tx.spark, entry.model, max_nodes)),
                spec,
            )

    model_key = concat(lit("m"), sha2(to_json(struct(*key_cols)), 256))
    unsharded_df = stored.filter(col("shards").isNull()).withColumn("model", model_key)
    tree_cols = [
        coalesce(name, array()).alias(name) for name in ("trees", "packed_trees")
    ]
    trees_df = unsharded_df.select(
        "model", "classes", posexplode(arrays_zip(*tree_cols))
    ).select(
        "model",
        F.size("classes").alias("n_classes"),
        col("pos").alias("number"),
        col("col.trees").alias("nodes"),
        col("col.packed_trees").alias("packed"),
    )
    folder = _new_folder_path(tx, "tree_shards")
    shards.write(shards.build_shards(trees_df, max_nodes), folder, by=["model"])
    counts_df = (
        shards.read(tx.spark, folder, by="model string")
        .groupBy("model")
        .agg(*shards.shard_count_aggregates())
    )
    partition_path = concat(lit(f"{folder}/model="), "model").alias("folder")
    metadata_df = unsharded_df.drop("trees", "packed_trees", "n_packed_nodes").join(
        counts_df, "model"
    )
    shard_cols = {
        "trees": array(),
        "shards": struct(partition_path, "n_trees", "n_nodes"),
    }
    tx.append(tables.stored_models(spec), metadata_df.withColumns(shard_cols))


def _new_folder_path(tx: Transaction, artifact_type: str) -> str:
    return f"{tx.root}/{artifact_type}/{uuid.uuid4().hex}"


def _collect_models(stored: DataFrame, spec: DatasetSpec) -> list[ModelVersion]:
    arrow_table = stored.toArrow()
    keys = zip(
        arrow_table["model_name"].to_pylist(), arrow_table["model_version"].to_pylist()
    )
    models = [
        ModelVersion(name, version, Model.from_arrow(arrow_table.slice(index, 1), spec))
        for index, (name, version) in enumerate(keys)
    ]
    return sorted(models, key=lambda model_version: model_version[:2])


def load_version(
    stored: DataFrame, spec: DatasetSpec, name: str, version: int
) -> ModelVersion | None:
    """Load a specific model version, or return None if it has no stored model."""
    condition = (col("model_name") == name) & (col("model_version") == version)
    return next(iter(_collect_models(stored.filter(condition), spec)), None)


def load(
    versions_df: DataFrame,
    stored: DataFrame,
    spec: DatasetSpec,
    name: str,
    version: int | None = None,
    stage: str | None = registry.PRODUCTION,
) -> ModelVersion | None:
    """Load the named model by version, by stage, or at its latest version.

    Returns None if the requested model is missing; there is no fallback.
    """
    resolved_version = registry.find_version(versions_df, name, version, stage)
    return (
        None
        if resolved_version is None
        else load_version(stored, spec, name, resolved_version)
    )


def load_default(
    versions_df: DataFrame, stored: DataFrame, spec: DatasetSpec
) -> ModelVersion | None:
    """Load the default model, which is used when the caller does not specify one."""
    default = registry.find_default_model(versions_df, spec.model_prefix)
    return None if default is None else load_version(stored, spec, *default)


def load_in_groups(
    stored: DataFrame, spec: DatasetSpec, max_bytes: int = MAX_GROUP_BYTES
) -> Iterator[list[ModelVersion]]:
    """Yield all models in ``stored`` in groups of up to ``max_bytes``, with at least one per group.

    Sizes are estimated on the executors. Callers make one pass over their data per group.
    """
    vocab_size = " + ".join(
        ["0", *(f"size({tables.vocabulary_column(c)})" for c in spec.categories)]
    )
    n_nodes = "aggregate(trees, coalesce(n_packed_nodes, 0L), (total, tree) -> total + size(tree))"
    size = expr(
        f"({n_nodes} + {vocab_size} + size(means)) * (size(classes) + 4) * 8"
    ).alias("n_bytes")
    sizes = collect_at_most(
        stored.select(*registry.VERSION_KEY, size), MAX_MODELS, "saved models"
    )

    groups, remaining_bytes = [], 0
    for name, version, n_bytes in sorted(sizes):
        if not groups or n_bytes > remaining_bytes:
            groups.append([])
            remaining_bytes = max_bytes
        groups[-1].append({"model_name": name, "model_version": version})
        remaining_bytes -= n_bytes
    for group in groups:
        keys_df = create_local_df(
            stored.sparkSession, group, "model_name string, model_version bigint"
        )
        yield _collect_models(
            stored.join(keys_df, list(registry.VERSION_KEY), "semi"), spec
        )


def build_position_lookup(spark: SparkSession, group: list[ModelVersion]) -> DataFrame:
    """Build a lookup table from each model's name and version to its ``position`` in the group."""
    rows = (
        {"model_name": entry.name, "model_version": entry.version, "position": position}
        for position, entry in enumerate(group)
    )
    return create_local_df(
        spark, rows, "model_name string, model_version bigint, position int"
    )
