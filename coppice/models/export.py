"""Export any model as a standard Spark ML pipeline, for jobs that do not depend on this library.

::

    export_pipeline(spark, model, FOREST, "/models/cover")
    PipelineModel.load("/models/cover").transform(raw_rows_or_stream)

The pipeline includes scaling, one-hot encoding, the classifier and the class names, and produces
the same predictions as the model. See ``coppice.models.stages`` for its input and output columns.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import SparkSession

from coppice.models import mllib_files, shards, stages
from coppice.models.model import RANDOM_FOREST, Model
from coppice.session import run_concurrently
from coppice.spec import DatasetSpec


def export_pipeline(
    spark: SparkSession, model: Model, spec: DatasetSpec, path: str
) -> None:
    """Save the model as a ``PipelineModel``. ``path`` must not already exist."""
    to_pipeline_model(spark, model, spec).save(path)


def to_pipeline_model(
    spark: SparkSession, model: Model, spec: DatasetSpec
) -> PipelineModel:
    """Convert the model to a pipeline of built-in Spark ML stages.

    The stages are held in a single process, so a model too large for that raises an error.
    """
    if model.pipeline:
        return PipelineModel.load(model.pipeline)
    if model.vocabulary:
        raise ValueError(
            "a model whose vocabulary is a table does not fit in a pipeline"
        )
    model = shards.load_into_memory(spark, model)
    if model.weights is not None:
        regression = mllib_files.softmax_regression(
            spark, model.intercepts, model.weights
        )
        classifier_stages = stages.build_classifier_stages(
            regression, model.has_probabilities
        )
    elif _is_mllib_forest_compatible(model):
        forest = mllib_files.random_forest(spark, model.trees, model.preprocessor.width)
        classifier_stages = stages.build_classifier_stages(forest)
    else:
        classifier_stages = _build_per_class_ensembles(spark, model)
    return stages.build_pipeline(spark, model, spec, classifier_stages)


def _is_mllib_forest_compatible(model: Model) -> bool:
    """Check that the model matches MLlib's random forest: no intercepts, every leaf sums to 1."""
    if model.model_type != RANDOM_FOREST or not model.trees or model.intercepts.any():
        return False
    leaf_sums = (tree.leaf[tree.is_leaf].sum(axis=1) for tree in model.trees)
    return all(np.abs(sums - 1).max() < 1e-6 for sums in leaf_sums)


def _build_per_class_ensembles(spark: SparkSession, model: Model) -> list[Transformer]:
    """Build one additive regression tree ensemble per class, skipping trees that contribute 0."""
    score_exprs = list(map(stages.number, model.intercepts))
    loaders = {}
    for class_index in range(len(model.classes)):
        if trees := [
            tree for tree in model.trees if tree.leaf[tree.is_leaf, class_index].any()
        ]:
            output_col, n_features = f"__leaves_{class_index}", model.preprocessor.width
            loaders[output_col] = partial(
                mllib_files.summed_trees, spark, trees, class_index, n_features
            )
            score_exprs[class_index] += f" + {output_col}"
    ensembles = run_concurrently(spark, loaders.values())
    return [
        *(
            stage.setPredictionCol(output_col)
            for stage, output_col in zip(ensembles, loaders)
        ),
        stages.build_score_stage(
            score_exprs, softmax=model.model_type != RANDOM_FOREST
        ),
    ]
