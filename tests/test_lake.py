from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from coppice import session
from coppice.sources.frames import create_local_df
from coppice.sources.lake import ConcurrentModificationError, Lake
from coppice.tables import Table

CLUSTERED_TABLE = Table(
    "rows", "batch bigint, value string", key=("batch",), cluster_by="batch"
)
UNCLUSTERED_TABLE = Table("notes", "batch bigint, value string", key=("batch",))


def _make_df(spark, *pairs):
    return create_local_df(
        spark, ({"batch": b, "value": v} for b, v in pairs), CLUSTERED_TABLE.schema
    )


def _content(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_unwritten_table_reads_as_empty(lake):
    assert lake.read(CLUSTERED_TABLE).columns == ["batch", "value"]
    assert lake.read(CLUSTERED_TABLE, only=[1]).isEmpty()


def test_replace_deletes_matching_keys_even_without_replacement_rows(spark, lake):
    with lake.transaction() as tx:
        tx.append(
            CLUSTERED_TABLE, _make_df(spark, (1, "a"), (1, "b"), (2, "c"), (-3, "d"))
        )
    with lake.transaction() as tx:
        tx.replace(
            CLUSTERED_TABLE,
            _make_df(spark, (1, ""), (2, "")),
            _make_df(spark, (1, "new")),
        )
        tx.append(CLUSTERED_TABLE, _make_df(spark, (1, "later")))
        assert _content(tx.read(CLUSTERED_TABLE, only=[1])) == [
            (1, "later"),
            (1, "new"),
        ]
    with lake.transaction() as tx:
        tx.upsert(CLUSTERED_TABLE, _make_df(spark, (-3, "e")))
    assert _content(lake.read(CLUSTERED_TABLE)) == [(-3, "e"), (1, "later"), (1, "new")]
    assert _content(lake.read(CLUSTERED_TABLE, only=[-3, 2])) == [(-3, "e")]


def test_writes_are_invisible_to_readers_until_commit(spark, lake):
    with lake.transaction() as tx:
        tx.append(CLUSTERED_TABLE, _make_df(spark, (1, "old")))
    old_snapshot_df = lake.read(CLUSTERED_TABLE)
    with lake.transaction() as tx:
        tx.upsert(CLUSTERED_TABLE, _make_df(spark, (1, "new")))
        tx.append(UNCLUSTERED_TABLE, _make_df(spark, (1, "note")))
        tx.wait()
        assert (
            _content(lake.read(CLUSTERED_TABLE)) == [(1, "old")]
            and lake.read(UNCLUSTERED_TABLE).isEmpty()
        )
    assert _content(lake.read(CLUSTERED_TABLE)) == [(1, "new")]
    assert _content(old_snapshot_df) == [(1, "old")]


def test_failed_write_rolls_back_transaction(spark, lake):
    with pytest.raises(PySparkException), lake.transaction() as tx:
        tx.append(CLUSTERED_TABLE, _make_df(spark, (1, "a")))
        tx.append(
            UNCLUSTERED_TABLE,
            spark.range(1).select(raise_error("made to fail").alias("value")),
        )
        tx.marks["progress"] = 1
    assert lake.read(CLUSTERED_TABLE).isEmpty() and lake.snapshot().marks == {}


def test_concurrent_transactions_reject_second_commit(spark, lake):
    with pytest.raises(ConcurrentModificationError), lake.transaction() as slow_tx:
        slow_tx.append(CLUSTERED_TABLE, _make_df(spark, (5, "slow")))
        with Lake(spark, lake.root).transaction() as fast_tx:
            fast_tx.append(CLUSTERED_TABLE, _make_df(spark, (5, "fast")))
    assert _content(lake.read(CLUSTERED_TABLE)) == [(5, "fast")]


def test_new_lake_instance_reads_latest_commit(spark, lake):
    for commit_number in range(1, 23):
        with lake.transaction() as tx:
            tx.marks["number"] = commit_number
        assert Lake(spark, lake.root).snapshot().marks == {"number": commit_number}


def test_external_files_are_never_modified(spark, lake, tmp_path):
    source_dir = tmp_path / "source"
    _make_df(spark, (1, "a"), (2, "b")).write.parquet(str(source_dir))
    original_files = {path: path.read_bytes() for path in source_dir.iterdir()}
    with lake.transaction() as tx:
        tx.adopt(CLUSTERED_TABLE, str(source_dir))
        tx.adopt(UNCLUSTERED_TABLE, str(tmp_path / "missing"))
        tx.upsert(CLUSTERED_TABLE, _make_df(spark, (1, "new")))
    assert _content(lake.read(CLUSTERED_TABLE, flag="own")) == [
        (1, "new", True),
        (2, "b", False),
    ]
    assert _content(lake.read(CLUSTERED_TABLE, since=0)) == [(1, "new")]
    assert {path: path.read_bytes() for path in source_dir.iterdir()} == original_files


def test_compaction_preserves_rows_without_marking_them_as_new(spark, lake):
    for value in "abc":
        with lake.transaction() as tx:
            tx.upsert(CLUSTERED_TABLE, _make_df(spark, (1, value), (ord(value), value)))
    expected = _content(lake.read(CLUSTERED_TABLE))
    last_write = lake.snapshot().last_write(CLUSTERED_TABLE)
    with lake.transaction() as tx:
        tx.compact(CLUSTERED_TABLE)
    assert _content(lake.read(CLUSTERED_TABLE)) == expected
    assert (
        len(
            {
                Path(file).parent.parent
                for file in lake.read(CLUSTERED_TABLE).inputFiles()
            }
        )
        == 1
    )
    assert lake.read(CLUSTERED_TABLE, since=last_write).isEmpty()


def test_incremental_read_returns_only_new_rows_after_compaction(spark, lake):
    for batch in (1, 2, 3):
        with lake.transaction() as tx:
            tx.append(CLUSTERED_TABLE, _make_df(spark, (batch, "x")))
            tx.marks[f"after {batch}"] = tx.last_write(CLUSTERED_TABLE)
            tx.compact(CLUSTERED_TABLE)
    assert _content(
        lake.read(CLUSTERED_TABLE, since=lake.snapshot().marks["after 1"])
    ) == [(2, "x"), (3, "x")]


@pytest.mark.parametrize("small_bytes", [1 << 26, 0])
def test_auto_compaction_bounds_data_directory_count(
    spark, lake, monkeypatch, small_bytes
):
    monkeypatch.setattr("coppice.sources.lake.MAX_SMALL_WRITES", 3)
    monkeypatch.setattr("coppice.sources.lake._SMALL_BYTES", small_bytes or 5_000)
    expected = {batch: f"{batch * 7919 % 10_007:x}" * 3 for batch in range(3_000)}
    with lake.transaction() as tx:
        tx.append(UNCLUSTERED_TABLE, _make_df(spark, *expected.items()))
    for cycle in range(7):
        with lake.transaction() as tx:
            tx.replace(
                UNCLUSTERED_TABLE,
                _make_df(spark, (cycle, ""), (cycle + 1, "")),
                _make_df(spark, (cycle + 1, "new")),
            )
            tx.append(CLUSTERED_TABLE, _make_df(spark, (cycle, "x")))
        expected |= {cycle + 1: "new"}
        del expected[cycle]
        assert all(
            len(lake.snapshot()._parts(table)) <= 4
            for table in (CLUSTERED_TABLE, UNCLUSTERED_TABLE)
        )
    assert _content(lake.read(UNCLUSTERED_TABLE)) == sorted(expected.items())
    assert lake.read(CLUSTERED_TABLE).count() == 7
    # Compaction skips the initial write when it exceeds the small-write threshold.
    assert (lake.snapshot()._parts(UNCLUSTERED_TABLE)[0]["number"] == 1) == (
        not small_bytes
    )


def test_rows_scanned_are_proportional_to_batch_size(spark, lake):
    with lake.transaction() as tx:
        tx.append(
            CLUSTERED_TABLE,
            spark.range(200_000).selectExpr("id % 400 AS batch", "string(id) AS value"),
        )
        tx.compact(CLUSTERED_TABLE, everything=True)
    batch_df = lake.read(CLUSTERED_TABLE, only=[123])
    assert len(batch_df.collect()) == 500
    scan = batch_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 2_000


def test_single_batch_read_prunes_to_one_bucket(spark, lake):
    with lake.transaction() as tx:
        tx.append(
            CLUSTERED_TABLE, _make_df(spark, *((batch, "x") for batch in range(40)))
        )
    plan = (
        lake.read(CLUSTERED_TABLE, only=[11])
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "PartitionFilters: [isnotnull(bucket" in plan and "= 3)" in plan
    assert "EqualTo(batch,11)" in plan


def test_tuning_defaults_do_not_override_explicit_session_config(spark):
    skew_key, limit_key = session._TUNING_CONF
    external_session = spark.newSession()
    external_session.conf.unset(skew_key)
    external_session.conf.set(limit_key, "5000")
    session.apply_tuning_defaults(external_session)
    assert (
        external_session.conf.get(skew_key),
        external_session.conf.get(limit_key),
    ) == ("true", "5000")


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert session.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
