"""DuckDB reference SQL for the raw and curated layer queries."""

from coppice.queries.feed_sql import (
    COMPLETE_ROW_PREDICATE,
    COVER_NAME_EXPR,
    VALUE_COLUMNS,
)
from coppice.spec import FOREST

# Excludes ``processed_at``, which is set to the run timestamp for replaced rows.
CURATED_ROWS = f"""
SELECT batch, id, {VALUE_COLUMNS}, true AS replaced FROM forest_raw WHERE {COMPLETE_ROW_PREDICATE}
UNION ALL
SELECT batch, id, {VALUE_COLUMNS}, false FROM forest_curated ANTI JOIN forest_raw USING (batch)
"""

RECOVERED_BATCHES = f"""
WITH stored AS (
    SELECT batch, count(*) AS raw_rows, count(*) FILTER ({COMPLETE_ROW_PREDICATE}) AS complete_rows,
           max(ingested_at) AS ingested_at
    FROM forest_raw GROUP BY batch
),
kept AS (
    SELECT batch, count(*) AS n, max(processed_at) AS processed_at FROM forest_curated GROUP BY batch
)
SELECT batch,
       CASE WHEN n IS NULL THEN 'never_curated' WHEN processed_at < ingested_at THEN 'stale'
            ELSE 'current' END AS state,
       raw_rows, coalesce(n, 0) AS rows_before,
       CASE WHEN state = 'current' THEN n ELSE complete_rows END AS rows_after
FROM stored LEFT JOIN kept USING (batch)
"""

REPAIRED_BATCHES = """
SELECT batch, count(DISTINCT ingested_at) AS n_loads, min(ingested_at) AS kept_at,
       count(*) FILTER (kept) AS kept_rows, min(id) FILTER (kept) AS min_id,
       max(id) FILTER (kept) AS max_id, count(*) FILTER (NOT kept) AS removed_rows
FROM (SELECT *, ingested_at = min(ingested_at) OVER (PARTITION BY batch) AS kept FROM forest_raw)
GROUP BY batch
"""

LATEST_BATCH = f"""
SELECT id, batch, {VALUE_COLUMNS}, ingested_at FROM forest_raw
WHERE batch = (SELECT batch FROM forest_raw ORDER BY ingested_at DESC, batch DESC LIMIT 1)
"""

_RECONCILIATION_SQL = f"""
counts AS (
    SELECT batch,
           (SELECT count(*) FROM forest_raw r WHERE r.batch = b.batch) AS raw_rows,
           (SELECT count(*) FROM forest_raw r WHERE r.batch = b.batch AND {COMPLETE_ROW_PREDICATE}) AS complete_rows,
           (SELECT count(*) FROM curated c WHERE c.batch = b.batch) AS curated_rows,
           (SELECT count(*) FROM forest_raw r SEMI JOIN curated USING (batch, id)
            WHERE r.batch = b.batch AND {COMPLETE_ROW_PREDICATE}) AS matched_rows
    FROM (SELECT batch FROM forest_raw UNION SELECT batch FROM curated) b
)
SELECT *, complete_rows / nullif(raw_rows, 0) AS kept_share,
       complete_rows = curated_rows AND curated_rows = matched_rows AS in_sync
FROM counts
"""

RECONCILED_BATCHES = f"WITH curated AS (FROM forest_curated), {_RECONCILIATION_SQL}"

RECONCILED_AFTER_RECOVERY = f"""
WITH behind AS (SELECT batch FROM ({RECOVERED_BATCHES}) WHERE state <> 'current'),
curated AS (
    SELECT batch, id FROM forest_curated ANTI JOIN behind USING (batch)
    UNION ALL
    SELECT batch, id FROM forest_raw SEMI JOIN behind USING (batch) WHERE {COMPLETE_ROW_PREDICATE}
),
{_RECONCILIATION_SQL}
"""

_MISSING_PREDICATES = {
    name: f"({name} IS NULL"
    + (f" OR isnan({name}::DOUBLE))" if name in FOREST.measures else ")")
    for name in FOREST.values
}
_MISSING_COUNT_EXPR = " + ".join(
    f"{is_missing}::INTEGER" for is_missing in _MISSING_PREDICATES.values()
)

MISSING_VALUES = " UNION ALL ".join(
    f"""
    SELECT batch, '{name}' AS column_name, count(*) AS batch_rows,
           count(*) FILTER ({is_missing}) AS missing_rows,
           count(*) FILTER ({is_missing} AND {_MISSING_COUNT_EXPR} = 1) AS sole_cause_rows,
           count(*) FILTER (NOT ({COMPLETE_ROW_PREDICATE})) AS dropped_rows
    FROM forest_raw GROUP BY batch"""
    for name, is_missing in _MISSING_PREDICATES.items()
)

CLASS_BALANCE = f"""
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY wilderness_area) AS share
FROM (SELECT wilderness_area, {COVER_NAME_EXPR} AS cover_name, count(*) AS n_rows,
             count(DISTINCT batch) AS n_batches
      FROM forest_raw GROUP BY ALL)
"""

BATCH_COUNTS = f"""
SELECT batch, count(*) AS raw_rows, count(*) FILTER ({COMPLETE_ROW_PREDICATE}) AS complete_rows,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       count(DISTINCT ingested_at) > 1 AS reloaded
FROM forest_raw GROUP BY batch
"""

DAILY_CURATION = f"""
WITH days AS (
    SELECT CAST(timezone('UTC', ingested_at::TIMESTAMPTZ) AS DATE) AS load_day, batch,
           count(*) AS new_rows, count(*) FILTER ({COMPLETE_ROW_PREDICATE}) AS complete_rows
    FROM forest_raw GROUP BY ALL
)
SELECT load_day, batch, new_rows,
       CAST(sum(new_rows) OVER so_far AS BIGINT) AS raw_rows,
       CAST(sum(complete_rows) OVER so_far AS BIGINT) AS curated_rows
FROM days WINDOW so_far AS (PARTITION BY batch ORDER BY load_day)
"""
