"""Spark ML pipeline stages for scaling, one-hot encoding and class name lookup.

Only built-in Spark stages are used, so a saved pipeline can be loaded with ``PipelineModel.load``
from any language without this library installed. Every stage operates row by row, so pipelines can
also score streams.

A complete pipeline has three parts:

1. The feature stages (``build_feature_stages``) turn raw columns into the ``features`` vector.
2. The classifier stages compute the predicted class index and the probability of every class.
3. A final stage looks up the class name and drops the intermediate columns.

The pipeline accepts any DataFrame with the measure and category columns, and adds ``prediction``,
``prediction_label``, ``confidence`` and ``probabilities``, a map keyed by class. All are null for a
row with a null or NaN measure; null and unseen categories are encoded as all zeros. As with any
MLlib classifier, the input must not already contain these columns, nor ``features``,
``rawPrediction`` or ``probability``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct

from coppice.functions.text import UNKNOWN_CLASS
from coppice.models.model import Model, Preprocessor
from coppice.sources.frames import create_empty_df
from coppice.spec import DatasetSpec

FEATURES_COL = "features"
_COMPLETE = "__complete"
_POSITION = "__position"
_CHANCES = "__chances"
_VOTES = "__votes"
_BINARY_CHANCES = "__binary_chances"


def build_feature_stages(
    spark: SparkSession, preprocessor: Preprocessor, spec: DatasetSpec
) -> list[Transformer]:
    """Build stages that standardise measures and one-hot encode categories. No data is read."""
    # Scale in SQL: MLlib's scaler uses the sample standard deviation; its assembler rejects nulls.
    measure_exprs = [f"nanvl(double({_name(name)}), NULL)" for name in spec.measures]
    scaled_exprs = {
        f"__scaled_{i}": f"coalesce(({expr} - {number(mean)}) / {number(scale)}, 0D)"
        for i, (expr, mean, scale) in enumerate(
            zip(measure_exprs, preprocessor.means, preprocessor.scales)
        )
    }
    is_complete_expr = f"array_size(array_compact(array({', '.join(measure_exprs)}))) = {len(measure_exprs)}"

    # Prefix each value with its column name, because MLlib rejects empty one-hot feature names.
    vocabularies = {
        name: vocab
        for name, vocab in zip(spec.categories, preprocessor.vocabularies)
        if vocab
    }
    labels = [
        [f"{name}={value}" for value in vocab] for name, vocab in vocabularies.items()
    ]
    category_exprs = {
        f"__category_{i}": f"{_sql_string_literal(f'{name}=')} || string({_name(name)})"
        for i, name in enumerate(vocabularies)
    }
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in category_exprs]
        for suffix in ("index", "indicators")
    )
    stages = [
        build_sql_transformer(
            {_COMPLETE: is_complete_expr} | scaled_exprs | category_exprs
        )
    ]
    stages += [
        StringIndexerModel.from_labels(*args, "keep")
        for args in zip(labels, category_exprs, index_cols)
    ]
    if vocabularies:
        # The encoder drops the last category, which is the indexer's bucket for unseen values.
        stages.append(OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols))
    stages.append(
        VectorAssembler(
            inputCols=[*scaled_exprs, *one_hot_cols], outputCol=FEATURES_COL
        )
    )
    return Pipeline(stages=stages).fit(_empty_input_df(spark, spec)).stages


def supports_probabilities(classifier: Transformer) -> bool:
    return getattr(classifier, "stages", [classifier])[-1].hasParam("probabilityCol")


def build_classifier_stages(
    classifier: Transformer, has_probabilities: bool = True
) -> list[Transformer]:
    """Build the stages for a fitted MLlib classifier, which must use its default column names."""
    probabilities_expr = (
        _vector_to_array_sql("probability")
        if has_probabilities
        else "CAST(NULL AS array<double>)"
    )
    return [
        classifier,
        build_sql_transformer(
            {_POSITION: "int(prediction)", _CHANCES: probabilities_expr}
        ),
    ]


def build_one_vs_rest_stages(binary_models: Sequence[Transformer]) -> list[Transformer]:
    """Build stages from one binary model per class, whose outputs form ``binary_probabilities``."""
    output_cols = [f"__binary_{k}" for k in range(len(binary_models))]
    binary_stages = [
        model.copy()
        .setPredictionCol("")
        .setRawPredictionCol("")
        .setProbabilityCol(output_col)
        for model, output_col in zip(binary_models, output_cols)
    ]
    positive_probs_expr = _sql_array(
        f"{_vector_to_array_sql(output_col)}[1]" for output_col in output_cols
    )
    return [
        *binary_stages,
        build_sql_transformer(
            {_BINARY_CHANCES: positive_probs_expr}, *_normalize_votes(_BINARY_CHANCES)
        ),
    ]


def build_score_stage(score_exprs: Sequence[str], softmax: bool) -> Transformer:
    """Build a stage that predicts from per-class SQL scores, normalized by softmax or their sum."""
    projections = [{_VOTES: _sql_array(score_exprs)}]
    if softmax:
        exp_scores = "transform(__scores, score -> exp(score - array_max(__scores)))"
        projections = [{"__scores": _sql_array(score_exprs)}, {_VOTES: exp_scores}]
    return build_sql_transformer(*projections, *_normalize_votes(_VOTES))


def _normalize_votes(votes_col: str) -> list[dict[str, str]]:
    """Normalize an array by its sum (uniform if 0) and take the argmax; ties go to the first."""
    probability_expr = f"coalesce(try_divide(vote, __total), 1D / size({votes_col}))"
    return [
        {"__total": f"aggregate({votes_col}, 0D, (total, vote) -> total + vote)"},
        {_CHANCES: f"transform({votes_col}, vote -> {probability_expr})"},
        {_POSITION: f"int(array_position({_CHANCES}, array_max({_CHANCES}))) - 1"},
    ]


def build_pipeline(
    spark: SparkSession,
    model: Model,
    spec: DatasetSpec,
    classifier_stages: Sequence[Transformer],
) -> PipelineModel:
    """Chain the model's preprocessing, ``classifier_stages`` and a final class lookup stage."""
    stages = [
        *build_feature_stages(spark, model.preprocessor, spec),
        *classifier_stages,
    ]
    columns = PipelineModel(stages).transform(_empty_input_df(spark, spec)).columns
    intermediate_cols = [name for name in columns if name not in spec.features]

    classes = _sql_array(f"int({label})" for label in model.classes)
    class_names = _sql_array(
        _sql_string_literal(spec.class_names.get(label, UNKNOWN_CLASS))
        for label in model.classes
    )
    output_exprs = {
        "prediction": f"get({classes}, {_POSITION})",
        "prediction_label": f"get({class_names}, {_POSITION})",
        "confidence": f"get({_CHANCES}, {_POSITION})",
        "probabilities": f"map_from_arrays({classes}, {_CHANCES})",
    }
    if _BINARY_CHANCES in intermediate_cols:
        output_exprs["binary_probabilities"] = (
            f"map_from_arrays({classes}, {_BINARY_CHANCES})"
        )
    select_list = ", ".join(
        f"if({_COMPLETE}, {expr}, NULL) AS {name}"
        for name, expr in output_exprs.items()
    )
    statement = f"SELECT * EXCEPT ({', '.join(map(_name, intermediate_cols))}), {select_list} FROM __THIS__"
    return PipelineModel([*stages, SQLTransformer(statement=statement)])


def with_answer(
    df: DataFrame, features: Mapping[str, Column], pipeline_path: str
) -> DataFrame:
    """Add an ``_answer`` prediction struct from a saved pipeline, avoiding column name clashes."""
    feature_cols = (column.alias(name) for name, column in features.items())
    scored_df = PipelineModel.load(pipeline_path).transform(
        df.select(struct("*").alias("_row"), *feature_cols)
    )
    return scored_df.select(
        "_row.*", struct("prediction", "confidence").alias("_answer")
    )


def build_sql_transformer(*projections: Mapping[str, str]) -> SQLTransformer:
    """Build a stage that adds SQL-derived columns. Each projection may reference earlier ones."""
    statement = "__THIS__"
    for index, projection in enumerate(projections):
        select_list = ", ".join(
            f"{expr} AS {name}" for name, expr in projection.items()
        )
        statement = (
            f"SELECT *, {select_list} FROM {f'({statement})' if index else statement}"
        )
    return SQLTransformer(statement=statement)


def number(value: float) -> str:
    return f"double('{float(value)!r}')"


def _sql_string_literal(value: str) -> str:
    return "'{}'".format(value.replace("\\", "\\\\").replace("'", "\\'"))


def _name(column: str) -> str:
    return f"`{column.replace('`', '``')}`"


def _sql_array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def _vector_to_array_sql(vector_col: str) -> str:
    """Return SQL that converts a dense vector to an array.

    Spark SQL has no function for this, so parse the vector's string form, which is lossless.
    """
    return f"CAST(split(btrim(string({vector_col}), '[]'), ',') AS array<double>)"


def _empty_input_df(spark: SparkSession, spec: DatasetSpec) -> DataFrame:
    column_types = dict.fromkeys(spec.measures, "double") | dict.fromkeys(
        spec.categories, "string"
    )
    return create_empty_df(
        spark,
        ", ".join(f"{_name(name)} {dtype}" for name, dtype in column_types.items()),
    )
