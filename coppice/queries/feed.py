"""Queries on feed responses and their ingestion into the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, size

from coppice.operators import drift, feed, rows
from coppice.plans.ingest import ingest, new_rows
from coppice.queries.common import RAW, shallow_clone_lake
from coppice.session import checkpoint, new_scratch_path
from coppice.sources import text_files
from coppice.sources.frames import read_table
from coppice.sources.lake import Lake
from coppice.spec import FOREST
from coppice.tables import FEED_RESPONSES, QUARANTINE


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED_RESPONSES, spread_by="response_id")


def _load_response_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the responses and checkpoint them to avoid recomputation on repeated reads."""
    return checkpoint(feed.classify_responses(_read_responses(spark, data_dir)))


def ingest_feed_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the first delivery of each new batch to the raw table and return the new rows."""
    lake = shallow_clone_lake(spark, data_dir, RAW)
    ingest(lake, _read_responses(spark, data_dir), FOREST)
    appended_df = lake.read(RAW, since=0)
    return appended_df.select(
        "batch", "row_pos", "response_id", "id", *FOREST.values, "ingested_at"
    )


def poll_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's outcome, failure count and total backoff time."""
    return feed.resolve_poll_outcomes(read_table(spark, data_dir, FEED_RESPONSES))


def read_landed_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write responses as JSON Lines, read them back and count the copies of each distinct row."""
    landing_dir = new_scratch_path(spark, "landing")
    text_files.land_responses(_read_responses(spark, data_dir), landing_dir)
    landed_df = text_files.read_landed(spark, landing_dir)
    return landed_df.groupBy(*landed_df.columns).agg(count("*").alias("copies"))


def triage_feed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response as failed, malformed, empty or containing a batch."""
    return feed.classify_responses(_read_responses(spark, data_dir)).drop("received_at")


def feed_end_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's end-of-feed marker and count the deliveries dropped after it."""
    return feed.summarize_feed_ends(_load_response_headers(spark, data_dir))


def skip_ingested_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delivery as new, already ingested or duplicate, and flag late arrivals."""
    return feed.classify_deliveries(
        _load_response_headers(spark, data_dir), read_table(spark, data_dir, RAW)
    )


def feed_response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run ingestion and return the outcome the ingest log would record for each response."""
    headers_df = _load_response_headers(spark, data_dir)
    outcomes_df = feed.with_outcome(
        headers_df, feed.find_feed_ends(headers_df), read_table(spark, data_dir, RAW)
    )
    return outcomes_df.select(
        "response_id", "group_number", "status", "batch", "outcome"
    )


def feed_batch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing batch numbers for each group."""
    return feed.find_batch_gaps(_load_response_headers(spark, data_dir))


def unnest_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the delivered batches into rows with named columns, parsing numbers leniently."""
    parsed_df = rows.with_values(
        rows.delivered_cells(_read_responses(spark, data_dir)), FOREST
    )
    n_cells = size("cells").alias("n_cells")
    return parsed_df.select("response_id", "row_pos", "batch", n_cells, *FOREST.values)


def coerce_numeric_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parsed, missing and unparseable numeric cells for each group."""
    return rows.coercion_report(
        rows.delivered_cells(_read_responses(spark, data_dir)), FOREST
    )


def quarantine_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine delivered rows that violate the raw table's schema, recording every violation."""
    typed_df = rows.with_typed_values(
        rows.delivered_cells(_read_responses(spark, data_dir)), FOREST
    )
    lake = Lake.scratch(spark)
    with lake.transaction() as tx:
        tx.append(QUARANTINE, rows.violations(typed_df))
    return lake.read(QUARANTINE).drop("cells")


def usable_rows_by_cover_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the usable training rows in each feed batch by cover type."""
    headers_df = _load_response_headers(spark, data_dir)
    first_deliveries_df = feed.with_outcome(
        headers_df, feed.find_feed_ends(headers_df)
    ).filter(col("outcome") == "new")
    return rows.usable_rows_by_class(
        new_rows(_read_responses(spark, data_dir), first_deliveries_df, FOREST), FOREST
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and cell types observed in each group's feed, including undeclared ones."""
    return drift.profile_feed_schema(_read_responses(spark, data_dir), FOREST)
