from __future__ import annotations

import math
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql.functions import col, count, create_map, expr, lit, xxhash64
from coppice.operators import features, metrics, sampling
from coppice.queries import features as feature_queries
from coppice.sources.frames import create_local_df, read_table
from tests.comparison import rows_of


@given(st.dictionaries(st.integers(-9, 9), st.integers(1, 10**13), max_size=12))
def test_quotas_are_proportional_and_sum_to_train_size(sizes):
    quotas = sampling.allocate_training_quotas(sizes)
    total = sum(sizes.values())
    train_size = total - (total + 4) // 5
    assert sum(quotas.values()) == train_size
    assert all(
        0 <= quotas[c] - train_size * sizes[c] // total <= 1 and quotas[c] <= sizes[c]
        for c in sizes
    )


def test_quotas_use_largest_remainder_with_ties_broken_by_class():
    assert sampling.allocate_training_quotas({1: 50, 2: 30, 3: 21}) == {
        1: 39,
        2: 24,
        3: 17,
    }
    assert sampling.allocate_training_quotas({4: 1, 2: 1, 3: 1}) == {2: 1, 3: 1, 4: 0}


def test_stratified_split_matches_per_class_window_ranking(spark, as_on_a_cluster):
    df = spark.range(-5, 300_000).selectExpr(
        "id", "int(if(id < 0, id, if(id % 3 = 0, 1, 2))) AS label"
    )
    quotas = sampling.allocate_training_quotas(sampling.class_sizes(df, "label"))
    rank_sql = (
        "row_number() OVER (PARTITION BY label ORDER BY xxhash64('split:42', id) DESC)"
    )
    quota = create_map(*(lit(n) for pair in quotas.items() for n in pair))[col("label")]
    split_df = sampling.stratified_split(df.repartition(7), "label")
    comparison_df = split_df.withColumn(
        "agrees", (expr(rank_sql) <= quota) == (col("split") == "train")
    )
    assert comparison_df.groupBy("agrees").count().collect() == [(True, 300_005)]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "empty_dir"])
def test_curated_split_has_exact_sizes(spark, request, folder):
    rows = rows_of(
        feature_queries.stratified_split(spark, request.getfixturevalue(folder))
    )
    train_counts = Counter(row["cover_type"] for row in rows if row["split"] == "train")
    assert train_counts == Counter(
        sampling.allocate_training_quotas(Counter(row["cover_type"] for row in rows))
    )
    assert len(rows) - train_counts.total() == math.ceil(len(rows) / 5)


def test_hash_split_is_stable_and_approximately_stratified(spark, medium_dir):
    full_df = feature_queries.approx_stratified_split(spark, medium_dir)
    subset_df = sampling.hash_split(
        full_df.filter("cover_type = 2").drop("split").repartition(3)
    )
    assert subset_df.exceptAll(full_df).isEmpty()
    for _, n_rows, n_test in (
        full_df.rollup("cover_type")
        .agg(count("*"), expr("count_if(split = 'test')"))
        .collect()
    ):
        assert abs(n_test - n_rows / 5) <= 2.5 * math.sqrt(n_rows) + 2


def test_sample_selects_lowest_hashes_regardless_of_partitioning(spark):
    df = spark.range(20_000)
    expected = df.orderBy(xxhash64(lit("sample:42"), "id")).limit(100).collect()
    assert sorted(sampling.sample_rows(df.repartition(5), 100).collect()) == sorted(
        expected
    )
    assert sampling.sample_rows(spark.range(7), 100).count() == 7


def test_scaling_uses_population_stddev(spark):
    df = create_local_df(
        spark, [{"x": x, "flat": 0.1} for x in (1, 2, 3, None)], "x int, flat double"
    )
    scaled_df = features.standardise(
        df, features.fit_scaler(df, ["x", "flat"]), ["x", "flat"]
    )
    assert [row.x for row in scaled_df.collect()] == pytest.approx(
        [-1.224745, 0, 1.224745, None]
    )
    assert {row.flat for row in scaled_df.collect()} == {0.0}


def test_unseen_and_null_categories_have_no_one_hot_index(spark):
    def make_category_df(*values):
        return create_local_df(
            spark, [{"kind": value} for value in values], "kind string"
        )

    indicators = features.fit_indicators(
        make_category_df("b", "a", "b", None), ["kind"]
    )
    encoded_df = features.with_indicator_slots(
        make_category_df("a", "b", "z", None), indicators, ["kind"]
    )
    assert dict(encoded_df.collect()) == {"a": 0, "b": 1, "z": None, None: None}


def test_metrics_match_mllib(spark):
    pairs = [(1, 1), (1, 1), (1, 2), (2, 2), (2, 1), (3, 1), (2, 4)]
    df = create_local_df(
        spark,
        [{"label": a, "prediction": b} for a, b in pairs],
        "label double, prediction double",
    )
    actual = metrics.compute_weighted_metrics(df, "label").first()
    mllib_metric_names = {"accuracy": "accuracy", "f1_score": "f1"}
    mllib_metric_names |= {
        "precision_score": "weightedPrecision",
        "recall_score": "weightedRecall",
    }
    for column, metric_name in mllib_metric_names.items():
        assert actual[column] == pytest.approx(
            MulticlassClassificationEvaluator(metricName=metric_name).evaluate(df)
        )
