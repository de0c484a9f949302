from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, repeat, spark_partition_id

from coppice.operators.bounded import collect_at_most, broadcast_if_small
from coppice.operators.ordered import with_row_number, with_preceding_aggregates
from coppice.session import checkpoint_with_summary
from coppice.sources.frames import create_local_df
from tests.comparison import assert_same_rows, rows_of


@pytest.mark.parametrize("by", [["key"], []])
def test_running_aggregates_match_python_reference(spark, as_on_a_cluster, by):
    rng = random.Random(5)
    rows = [
        {
            "key": rng.choice(["hot"] * 6 + ["a", "b", "z"]),
            "time": rng.choice([0] * 5 + list(range(9))),
            "id": i,
            "value": rng.choice([None, rng.randrange(-50, 500)]),
        }
        for i in range(400)
    ]
    expected, values_by_key = [], {}
    for row in sorted(rows, key=lambda row: (row["time"], row["id"])):
        preceding_values = values_by_key.setdefault(row["key"] if by else None, [])
        expected.append(
            row
            | {
                "total": sum(preceding_values),
                "highest": max(preceding_values, default=None),
            }
        )
        preceding_values += [] if row["value"] is None else [row["value"]]

    df = create_local_df(spark, rows, "key string, time int, id int, value bigint")
    value_col = col("value")
    actual_df = with_preceding_aggregates(
        df, by, ["time", "id"], {"total": value_col}, {"highest": value_col}
    )
    assert_same_rows(rows_of(actual_df), expected)


def test_row_number_spreads_skewed_key_across_partitions(spark, as_on_a_cluster):
    numbered_df = with_row_number(
        spark.range(4000).withColumn("key", lit("hot")), ["key"], ["id"], "n"
    )
    assert numbered_df.where("n != id + 1").count() == 0
    assert (
        len(
            numbered_df.select(spark_partition_id(), "n").toPandas().iloc[:, 0].unique()
        )
        > 1
    )


def test_lookup_is_broadcast_only_below_size_threshold(spark, as_on_a_cluster):
    df = spark.range(1000)
    lookup_df = spark.range(100).withColumn("text", repeat(lit("x"), 100))
    for max_bytes, expect_broadcast in [(20_000, True), (10_000, False)]:
        joined_df = df.join(broadcast_if_small(lookup_df, max_bytes), "id")
        assert (
            "BroadcastHashJoin"
            in joined_df._jdf.queryExecution().executedPlan().toString()
        ) is expect_broadcast
        assert joined_df.count() == 100


@pytest.mark.parametrize("n_rows, total", [(0, None), (100, 4950)])
def test_checkpoint_and_summary_run_in_single_job(spark, n_rows, total):
    sc = spark.sparkContext
    job_group = f"summary-{n_rows}"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        checkpointed_df, summary = checkpoint_with_summary(
            spark.range(n_rows), n=count("*"), total=F.sum("id")
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert (summary.n, summary.total, checkpointed_df.count()) == (
        n_rows,
        total,
        n_rows,
    )
    assert len(sc.statusTracker().getJobIdsForGroup(job_group)) <= 1


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_at_most(spark.range(4), 3, "rows")
