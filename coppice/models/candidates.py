"""Train multiple classifiers on a shared train/test split and evaluate them on the holdout set."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml.param import Params
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from coppice.models.boosting import fit_gradient_boosting
from coppice.models.forest import fit_random_forest
from coppice.models.logistic import fit_logistic_regression
from coppice.models.model import (
    GRADIENT_BOOSTING,
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
    Model,
)
from coppice.models.scoring import predict_with_all_models
from coppice.models.training_set import TrainingSet, training_set
from coppice.operators.metrics import METRIC_COLUMNS, compute_weighted_metrics
from coppice.operators.sampling import (
    class_sizes,
    stratified_split,
    allocate_training_quotas,
)
from coppice.session import run_concurrently
from coppice.spec import DatasetSpec

FitFunction = Callable[[TrainingSet], Model]

# Order matters: it breaks ties in accuracy. Candidates are named after their model type; to try
# one type with different hyperparameters, use "<model_type>:<label>".
CANDIDATES: Mapping[str, FitFunction] = {
    LOGISTIC_REGRESSION: fit_logistic_regression,
    RANDOM_FOREST: fit_random_forest,
    GRADIENT_BOOSTING: fit_gradient_boosting,
}
BASELINE: Mapping[str, FitFunction] = {LOGISTIC_REGRESSION: fit_logistic_regression}

# Tree scoring costs far more than a shuffle, so small holdouts are repartitioned across all cores.
_SMALL_DATA_ROWS_PER_CORE = 1_000_000


def get_model_type(candidate_name: str) -> str:
    return candidate_name.partition(":")[0]


def get_hyperparameters(
    fit_fn: FitFunction, include_estimator_defaults: bool = True
) -> dict[str, str]:
    """Return a candidate's scalar hyperparameters, including defaults and estimator params."""
    params = {}
    for arg in getattr(fit_fn, "args", ()):
        if isinstance(arg, Params):
            params["estimator"] = type(arg).__name__
            for param, value in arg.extractParamMap().items():
                if include_estimator_defaults or arg.isSet(param):
                    params[param.name] = value
    params |= {
        name: param.default
        for name, param in inspect.signature(fit_fn).parameters.items()
    }
    return {
        name: str(v) for name, v in params.items() if isinstance(v, int | float | str)
    }


@dataclass(frozen=True)
class FitResult:
    """Fitted models by candidate name, and all ``rows`` with their train/test ``split`` column."""

    models: Mapping[str, Model]
    rows: DataFrame
    spec: DatasetSpec
    class_sizes: Mapping[int, int]

    @property
    def n_rows(self) -> int:
        return sum(self.class_sizes.values())

    @property
    def n_test_rows(self) -> int:
        return self.n_rows - sum(allocate_training_quotas(self.class_sizes).values())

    def holdout_metrics(self) -> dict[str, dict[str, float]]:
        """Return each candidate's test set metrics, keyed by the metric names that runs log."""
        test_df = self.rows.filter(col("split") == "test")
        label_col = self.spec.label
        n_cores = test_df.sparkSession.sparkContext.defaultParallelism
        if self.n_test_rows < n_cores * _SMALL_DATA_ROWS_PER_CORE:
            test_df = test_df.repartition(n_cores, "id")
        predictions_df = predict_with_all_models(
            test_df, list(self.models.values()), self.spec, [label_col]
        )
        names = list(self.models)
        return {
            names[row.position]: {
                key: row[column] for key, column in METRIC_COLUMNS.items()
            }
            for row in compute_weighted_metrics(
                predictions_df, label_col, ["position"]
            ).collect()
        }


def fit_candidates(
    curated_df: DataFrame,
    spec: DatasetSpec,
    candidates: Mapping[str, FitFunction] = CANDIDATES,
    on_fitted: Callable[[FitResult], None] | None = None,
) -> FitResult | None:
    """Split and preprocess the data once, then fit all candidates concurrently.

    Returns None if there are no training rows. Models are not refit on the full dataset, so the
    model that is evaluated is the one that is kept.

    Args:
        on_fitted: Called with a single-model result as soon as each candidate is fitted, even if
            another candidate has failed.
    """
    class_counts = class_sizes(curated_df, spec.label)
    quotas = allocate_training_quotas(class_counts)
    if not any(quotas.values()):
        return None
    result = FitResult(
        {},
        stratified_split(curated_df, spec.label, sizes=class_counts),
        spec,
        class_counts,
    )
    if not candidates:
        return result

    def fit_candidate(name: str, train_set: TrainingSet) -> Model:
        model = candidates[name](train_set)
        if on_fitted:
            on_fitted(replace(result, models={name: model}))
        return model

    with training_set(
        result.rows.filter(col("split") == "train"), spec, quotas
    ) as train_set:
        fit_tasks = [partial(fit_candidate, name, train_set) for name in candidates]
        models = run_concurrently(curated_df.sparkSession, fit_tasks)
    return replace(result, models=dict(zip(candidates, models)))


def fit_on_all_rows(
    curated_df: DataFrame, spec: DatasetSpec, fit_fn: FitFunction
) -> Model | None:
    """Fit one model on the full dataset with no holdout, or return None if the table is empty."""
    class_counts = class_sizes(curated_df, spec.label)
    if not class_counts:
        return None
    with training_set(curated_df, spec, class_counts) as train_set:
        return fit_fn(train_set)
