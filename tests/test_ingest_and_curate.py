from __future__ import annotations

import pytest
from coppice.queries import feed
from tests.builders import timestamp_at, make_table_df
from tests.comparison import assert_same_rows, rows_of


def _collect_sorted_tuples(df, *columns) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns).collect()))


def _seed_table(lake, table, rows):
    with lake.transaction() as tx:
        tx.append(table, make_table_df(lake.spark, table, rows))


def test_ids_are_deterministic_on_replay(spark, small_dir):
    first_run, second_run = (
        rows_of(feed.ingest_feed_to_raw(spark, small_dir)) for _ in range(2)
    )
    assert len({row.pop("ingested_at") for row in second_run}) == 1
    assert len({row["id"] for row in first_run}) == len(first_run) > 0
    assert_same_rows(first_run, second_run)
