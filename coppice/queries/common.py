"""Forest table definitions and a helper for shallow-cloning them into a scratch lake."""

from __future__ import annotations

from pyspark.sql import SparkSession

from coppice import tables
from coppice.sources.frames import table_path
from coppice.sources.lake import Lake
from coppice.spec import FOREST

RAW = tables.raw(FOREST)
CURATED = tables.curated(FOREST)
PREDICTIONS = tables.holdout_predictions(FOREST)
STORED_MODELS = tables.stored_models(FOREST)
REQUESTS = tables.score_requests(FOREST)
SCORED = tables.scored_rows(FOREST)


def shallow_clone_lake(
    spark: SparkSession, data_dir: str, *source_tables: tables.Table
) -> Lake:
    """Create a scratch lake that references the given tables in ``data_dir``.

    No data is copied, and writes to the new lake leave the source files unchanged.
    """
    lake = Lake.scratch(spark)
    with lake.transaction() as tx:
        for table in source_tables:
            tx.adopt(table, table_path(data_dir, table))
    return lake
