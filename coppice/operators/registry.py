"""Queries on the model registry, which has one row per model name and version."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    lower,
    regexp_replace,
    struct,
    when,
)

from coppice.functions.text import ascii_lower
from coppice.operators import runs as run_history
from coppice.operators.ordered import with_row_number

PRODUCTION = "Production"
ARCHIVED = "Archived"
UNSTAGED = "None"
VERSION_KEY = ("model_name", "model_version")


def is_production() -> Column:
    return col("stage") == PRODUCTION


def assign_next_versions(
    runs: DataFrame, versions: DataFrame, now: datetime
) -> DataFrame:
    """Build registry rows for unregistered finished runs, continuing each model's version sequence."""
    unregistered = (
        run_history.filter_finished_runs(runs)
        .select(run_history.model_name().alias("model_name"), "run_id", "started_at")
        .join(
            versions.select("model_name", "run_id").distinct(),
            ["model_name", "run_id"],
            "anti",
        )
    )
    max_versions = versions.groupBy("model_name").agg(
        F.max("model_version").alias("highest")
    )
    numbered = with_row_number(
        unregistered, ["model_name"], ["started_at", "run_id"], "position"
    )
    return numbered.join(max_versions, "model_name", "left").select(
        "model_name",
        (coalesce("highest", lit(0)) + col("position")).alias("model_version"),
        "run_id",
        lit(UNSTAGED).alias("stage"),
        lit(now).alias("created_at"),
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version per model and stage, flagging each model's latest overall."""
    latest_in_stage = F.max(struct("model_version", "run_id", "created_at"))
    max_version = F.max("model_version").over(Window.partitionBy("model_name"))
    return (
        versions.groupBy("model_name", "stage")
        .agg(latest_in_stage.alias("highest"), count("*").alias("n_versions"))
        .select("model_name", "stage", "highest.*", "n_versions")
        .withColumn("is_newest", col("model_version") == max_version)
    )


def get_champions(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each model's latest Production version, if any, with that run's logged metrics."""
    champion = F.max(when(is_production(), struct("model_version", "run_id")))
    models = versions.groupBy("model_name").agg(
        count_if(is_production()).alias("n_production"),
        champion["model_version"].alias("prod_version"),
        champion["run_id"].alias("run_id"),
    )
    run_metrics = runs.select("run_id", "metrics", lit(True).alias("found"))
    return models.join(run_metrics, "run_id", "left").select(
        *models.columns,
        col("found").isNotNull().alias("run_found"),
        *run_history.metric_columns(),
    )


def find_default_model(versions: DataFrame, name_hint: str) -> tuple[str, int] | None:
    """Return the name and version of the model to serve when none is specified.

    Selects the first Production model whose lowercased name contains ``name_hint``, falling back to
    the first Production model by name, and returns its latest Production version.
    """
    matches_hint = lower("model_name").contains(name_hint)
    ranked = versions.filter(is_production()).orderBy(
        ~matches_hint, "model_name", desc("model_version")
    )
    row = ranked.select(*VERSION_KEY).first()
    return None if row is None else tuple(row)


def find_version(
    versions: DataFrame,
    name: str,
    version: int | None = None,
    stage: str | None = PRODUCTION,
) -> int | None:
    """Look up a model's ``version`` if given, else its latest in ``stage`` if given, else its latest."""
    matches = versions.filter(col("model_name") == name)
    if version is not None:
        matches = matches.filter(col("model_version") == version)
    elif stage:
        matches = matches.filter(col("stage") == stage)
    return matches.agg(F.max("model_version")).first()[0]


def list_models(versions: DataFrame, name_hint: str) -> DataFrame:
    """List the registered models, numbered by name in code-point order, and flag the default."""
    models = versions.groupBy("model_name").agg(
        count("*").alias("n_versions"), bool_or(is_production()).alias("servable")
    )
    default_name, _ = find_default_model(versions, name_hint) or (None, None)
    return with_row_number(models, [], ["model_name"], "list_position").select(
        "model_name",
        "list_position",
        "n_versions",
        "servable",
        col("model_name").eqNullSafe(default_name).alias("is_default"),
    )


def get_loaded_models(resolved_loads: DataFrame) -> DataFrame:
    """Return the last loaded version per server and model, flagging the one being served.

    Expects the output of ``resolve_loads``.
    """
    latest_load = F.max(
        struct(col("requested_at").alias("loaded_at"), "load_id", "model_version")
    )
    loaded_models = (
        resolved_loads.filter(col("status") == "loaded")
        .groupBy("server_id", "model_name")
        .agg(latest_load.alias("last"), count("*").alias("n_loads"))
    )
    current_loads = loaded_models.groupBy("server_id").agg(
        F.max("last").alias("current")
    )
    return loaded_models.join(current_loads, "server_id").select(
        "server_id",
        "model_name",
        "last.model_version",
        "last.load_id",
        "last.loaded_at",
        "n_loads",
        (col("last") == col("current")).alias("is_current"),
    )


def resolve_loads(
    loads: DataFrame, versions: DataFrame, stored_models: DataFrame
) -> DataFrame:
    """Resolve each load request to a model version and add its load status.

    A request resolves by version if it has one, otherwise by stage (case-insensitive, Production
    if null), or to the latest version if the stage is empty. Each version is exploded into those
    three lookup keys and the highest is kept per key, so one equi-join handles all three cases.
    """

    def build_lookup_key(kind: str, value: Column) -> Column:
        return struct(lit(kind).alias("resolved_by"), value.alias("_address"))

    lookup_keys = array(
        build_lookup_key("version", col("model_version").cast("string")),
        build_lookup_key("stage", ascii_lower(col("stage"))),
        build_lookup_key("latest", lit("")),
    )
    version_lookup = (
        versions.join(
            stored_models.select(*VERSION_KEY, lit(True).alias("_saved")),
            list(VERSION_KEY),
            "left",
        )
        .select(*VERSION_KEY, "run_id", "_saved", inline(lookup_keys))
        .groupBy("model_name", "resolved_by", "_address")
        .agg(F.max(struct("model_version", "run_id", "_saved")).alias("_target"))
    )

    version_text = col("version_text")
    stage = col("stage")
    normalized_version = when(
        version_text.rlike(r"\A[0-9]+\z"),
        regexp_replace(version_text, r"\A0+(?=[0-9])", ""),
    )
    requested_key = (
        when(
            version_text != "",
            build_lookup_key("version", coalesce(normalized_version, lit(""))),
        )
        .when(stage == "", build_lookup_key("latest", lit("")))
        .otherwise(
            build_lookup_key("stage", ascii_lower(coalesce(stage, lit(PRODUCTION))))
        )
    )
    status = (
        when(col("_target").isNull(), "not_found")
        .when(col("_target._saved"), "loaded")
        .otherwise("no_artifact")
    )
    return (
        loads.withColumn("_asked", requested_key)
        .select(*loads.columns, "_asked.*")
        .join(version_lookup, ["model_name", "resolved_by", "_address"], "left")
        .select(
            *loads.columns,
            "resolved_by",
            status.alias("status"),
            "_target.model_version",
            "_target.run_id",
        )
    )
