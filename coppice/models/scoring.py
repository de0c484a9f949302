"""Score batch or streaming DataFrames with fitted models.

An in-memory model is applied in one narrow stage, with no shuffle. Small linear models are inlined
as column expressions and run in the JVM. Trees are too large for code generation, so they are
broadcast and evaluated on Arrow batches. Larger models stay in their tables and are combined with
the input through a shuffle (``shards``) or a join (``vocabulary``).
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    exp,
    explode,
    expr,
    from_json,
    get,
    greatest,
    inline,
    lit,
    try_element_at,
    when,
)

from coppice.functions.text import class_name
from coppice.models import shards, stages, vocabulary
from coppice.models.model import LOGISTIC_REGRESSION, RANDOM_FOREST, Model
from coppice.operators.features import measure
from coppice.session import ship_package
from coppice.sources.frames import has_column
from coppice.spec import DatasetSpec

MAX_BROADCAST_MODEL_BYTES = 1 << 30
_MAX_INLINE_WEIGHTS = 2000


def with_prediction(df: DataFrame, model: Model, spec: DatasetSpec) -> DataFrame:
    """Add ``prediction``, ``prediction_label`` and ``confidence`` (the prediction's probability).

    All three are null for rows with a missing measure. Categorical columns may be null or absent.
    ``confidence`` is always null if the model does not produce probabilities.
    """
    if model.pipeline:
        scored_df = stages.with_answer(df, feature_columns(df, spec), model.pipeline)
        return _expand_prediction_struct(scored_df, df.columns, spec)
    if model.shards and not df.isStreaming:
        return _expand_prediction_struct(
            shards.with_prediction_struct(df, feature_columns(df, spec), model),
            df.columns,
            spec,
        )
    # A stream cannot be partitioned into blocks. Use ``foreachBatch`` for models of any size.
    model = shards.load_into_memory(df.sparkSession, model)
    is_linear = (
        model.weights is not None
        and not model.trees
        and model.model_type != RANDOM_FOREST
    )
    if model.vocabulary or (is_linear and model.weights.size <= _MAX_INLINE_WEIGHTS):
        return _expand_prediction_struct(
            _score_with_linear_model(df, model, spec), df.columns, spec
        )
    return with_routed_prediction(df, [model], lit(0), spec)


def with_class_contributions(
    df: DataFrame, model: Model, spec: DatasetSpec, label: Column
) -> DataFrame:
    """Add logistic regression predictions, plus the probability and weights of class ``label``.

    Extends ``with_prediction`` with ``class_probability``, which is 0 if the class is unknown to
    the model, and a ``<column>_weight`` per categorical column: the contribution of the row's value
    to that class's score, or null if either the value or the class is unknown.
    """
    if model.model_type != LOGISTIC_REGRESSION:
        raise ValueError(f"a {model.model_type} has no weights of a softmax")
    class_index = array_position(lit(list(model.classes)), label).cast("int") - 1
    score = get(array(*(f"_s{k}" for k in range(len(model.classes)))), class_index)
    ratio_to_top_class = coalesce(exp(score - col("_top")), lit(0.0))
    output_cols = {"class_probability": ratio_to_top_class * col("_answer.confidence")}
    output_cols |= {
        f"{name}_weight": get(f"_w{i}", class_index)
        for i, name in enumerate(spec.categories)
    }
    scored_df = _score_with_linear_model(df, model, spec).withColumns(output_cols)
    return _expand_prediction_struct(scored_df, [*df.columns, *output_cols], spec)


def with_routed_prediction(
    df: DataFrame, models: Sequence[Model], model_index: Column, spec: DatasetSpec
) -> DataFrame:
    """Like ``with_prediction``, but score each row with the model at its ``model_index``.

    Rows with a null index get null predictions.
    """
    external_indices = [
        index for index, model in enumerate(models) if not model.is_in_memory
    ]
    if not external_indices:
        return _score_with_broadcast_models(df, models, model_index, spec)
    remaining_df = df.filter(~coalesce(model_index.isin(external_indices), lit(False)))
    scored_dfs = [
        with_prediction(df.filter(model_index == index), models[index], spec)
        for index in external_indices
    ]
    return reduce(
        DataFrame.union,
        scored_dfs,
        _score_with_broadcast_models(remaining_df, models, model_index, spec),
    )


def feature_columns(df: DataFrame, spec: DatasetSpec) -> dict[str, Column]:
    """Return the measures as doubles and the categories as strings, with missing values as null."""
    return dict(
        zip(spec.features, [*map(measure, spec.measures), *_category_columns(df, spec)])
    )


def _score_with_broadcast_models(
    df: DataFrame, models: Sequence[Model], model_index: Column, spec: DatasetSpec
) -> DataFrame:
    total_bytes = sum(model.n_bytes for model in models)
    if total_bytes > MAX_BROADCAST_MODEL_BYTES:
        raise ValueError(
            f"{total_bytes:,} bytes of models are too much to copy to every executor"
        )
    ship_package(df.sparkSession)
    broadcast_models = df.sparkSession.sparkContext.broadcast(list(models))

    def predict(model_indices: pa.Array, *columns: pa.Array) -> pa.Array:
        return _answer(broadcast_models.value, model_indices, columns)

    predict_udf = arrow_udf(predict, "prediction int, confidence double")
    input_cols = feature_columns(df, spec).values()
    return _expand_prediction_struct(
        df.withColumn("_answer", predict_udf(model_index, *input_cols)),
        df.columns,
        spec,
    )


def _answer(
    models: Sequence[Model], model_indices: pa.Array, columns: Sequence[pa.Array]
) -> pa.Array:
    model_indices = model_indices.fill_null(-1).to_numpy()
    prediction = np.zeros(len(model_indices), np.int32)
    confidence = np.zeros(len(model_indices))
    is_scorable = model_indices >= 0
    for column in columns:
        if pa.types.is_floating(column.type):
            is_scorable &= column.is_valid().to_numpy(zero_copy_only=False)
    for index in np.unique(model_indices[is_scorable]):
        model, row_indices = models[index], np.flatnonzero(
            is_scorable & (model_indices == index)
        )
        probabilities = model.probabilities(
            [column.take(row_indices) for column in columns]
        )
        prediction[row_indices] = np.take(model.classes, probabilities.argmax(axis=0))
        confidence[row_indices] = (
            probabilities.max(axis=0) if model.has_probabilities else np.nan
        )
    is_confidence_null = ~is_scorable | np.isnan(confidence)
    fields = [
        pa.array(prediction, mask=~is_scorable),
        pa.array(confidence, mask=is_confidence_null),
    ]
    return pa.StructArray.from_arrays(fields, ["prediction", "confidence"])


def _category_columns(df: DataFrame, spec: DatasetSpec) -> list[Column]:
    columns = (
        col(name) if has_column(df, name) else lit(None) for name in spec.categories
    )
    return [column.cast("string") for column in columns]


def _score_with_linear_model(
    df: DataFrame, model: Model, spec: DatasetSpec
) -> DataFrame:
    preprocessor = model.preprocessor
    weights = model.weights
    input_cols = {
        f"_z{i}": (measure(name) - preprocessor.means[i]) / preprocessor.scales[i]
        for i, name in enumerate(spec.measures)
    }
    for i, category_col in enumerate(_category_columns(df, spec)):
        if model.vocabulary:
            vocabulary_df = vocabulary.read(df.sparkSession, model.vocabulary)
            df = vocabulary.with_weights(df, vocabulary_df, i, category_col, f"_w{i}")
            continue
        category_weights = weights[
            :, preprocessor.offsets[i] : preprocessor.offsets[i + 1]
        ].T.tolist()
        weights_json = json.dumps(
            dict(zip(preprocessor.vocabularies[i], category_weights))
        )
        weights_map = from_json(lit(weights_json), "map<string,array<double>>")
        input_cols[f"_w{i}"] = try_element_at(weights_map, category_col)

    score_cols = {}
    for k, intercept in enumerate(model.intercepts.tolist()):
        coefficients = weights[k, : len(spec.measures)].tolist()
        terms = [
            f"{intercept!r}D",
            *(f"{w!r}D * _z{i}" for i, w in enumerate(coefficients)),
        ]
        terms += [f"coalesce(_w{i}[{k}], 0D)" for i in range(len(spec.categories))]
        score_cols[f"_s{k}"] = expr(" + ".join(terms))
    when_clauses = " ".join(
        f"WHEN {score} THEN {label}" for score, label in zip(score_cols, model.classes)
    )
    softmax_denominator = " + ".join(f"exp({score} - _top)" for score in score_cols)
    confidence = (
        f"1 / ({softmax_denominator})" if model.has_probabilities else "double(NULL)"
    )
    prediction_struct = expr(
        f"struct(CASE _top {when_clauses} END AS prediction, {confidence} AS confidence)"
    )
    return (
        df.withColumns(input_cols)
        .withColumns(score_cols)
        .withColumn("_top", greatest(lit(None), *score_cols))
        .withColumn("_answer", prediction_struct)
    )


def _expand_prediction_struct(
    scored_df: DataFrame, passthrough_cols: Sequence[str], spec: DatasetSpec
) -> DataFrame:
    prediction = col("prediction")
    # Filters on a generator's output are not pushed down, so the struct is evaluated only once.
    return scored_df.select(*passthrough_cols, inline(array("_answer"))).select(
        *passthrough_cols,
        prediction,
        when(prediction.isNotNull(), class_name(prediction, spec)).alias(
            "prediction_label"
        ),
        "confidence",
    )


def predict_with_all_models(
    df: DataFrame,
    models: Sequence[Model],
    spec: DatasetSpec,
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Score every row with every model in a single scan.

    Returns ``passthrough_cols``, ``position`` (the model index), ``prediction`` and ``confidence``.
    """
    input_df = df.select(*dict.fromkeys([*passthrough_cols, *spec.features]))
    if len(models) == 1:
        scored_df = with_prediction(
            input_df.withColumn("position", lit(0)), models[0], spec
        )
    else:
        exploded_df = input_df.withColumn(
            "position", explode(lit(list(range(len(models)))))
        )
        scored_df = with_routed_prediction(exploded_df, models, col("position"), spec)
    return scored_df.select(*passthrough_cols, "position", "prediction", "confidence")
