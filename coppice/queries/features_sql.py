"""DuckDB reference SQL for the training history and feature queries."""

from coppice.queries.scoring_sql import RECORDS_CTE
from coppice.spec import FOREST

_ARRIVALS_CTE = """
arrivals AS (
    SELECT batch, row_number() OVER (ORDER BY min(processed_at), batch) AS position
    FROM forest_curated GROUP BY batch
),
histories AS (
    SELECT upto.batch AS last_batch, upto.position, c.*
    FROM forest_curated c JOIN arrivals own USING (batch)
    JOIN arrivals upto ON own.position <= upto.position
)"""


def _scale_sql(name: str) -> str:
    return f"CASE WHEN min({name}) = max({name}) THEN 1.0::DOUBLE ELSE stddev_pop({name}) END"


TRAINING_PROFILE = f"""
WITH classes AS (SELECT count(*) AS n FROM forest_curated GROUP BY cover_type)
SELECT {len(FOREST.features)} AS n_features_raw, count(DISTINCT cover_type) AS n_classes,
       count(*) - ceil(count(*) / 5)::BIGINT AS train_samples,
       ceil(count(*) / 5)::BIGINT AS test_samples,
       count(DISTINCT batch) AS n_batches, max(batch) AS max_batch,
       (SELECT min(n) FROM classes) AS smallest_class_rows,
       (SELECT min(n) FROM classes) >= 2 AND least(train_samples, test_samples) >= n_classes AS splittable
FROM forest_curated HAVING count(*) > 0
"""

HISTORY_GROWTH = f"""
WITH {_ARRIVALS_CTE}
SELECT last_batch AS batch, position AS n_batches, max(histories.batch) AS max_batch,
       count(*) AS n_rows, count(DISTINCT cover_type) AS n_classes,
       count(*) - ceil(count(*) / 5)::BIGINT AS train_samples,
       ceil(count(*) / 5)::BIGINT AS test_samples,
       {len(FOREST.measures)} + count(DISTINCT wilderness_area) + count(DISTINCT soil_type) AS n_features,
       last_batch < max(histories.batch) AS late
FROM histories GROUP BY last_batch, position
"""

RETRAINING_DUE = """
WITH families AS (
    SELECT model_prefix, max(started_at) FILTER (status = 'FINISHED') AS last_trained_at
    FROM training_runs GROUP BY model_prefix
),
batches AS (SELECT max(processed_at) AS processed_at, count(*) AS n FROM forest_curated GROUP BY batch)
SELECT model_prefix, last_trained_at, count(n) AS new_batches,
       coalesce(sum(n), 0)::BIGINT AS new_rows, count(n) > 0 AS due
FROM families LEFT JOIN batches ON last_trained_at IS NULL OR processed_at > last_trained_at
GROUP BY ALL
"""

SCALER = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS feature_name, {index} AS feature_index, count(*) AS n_rows,
           avg({name}) AS mean, stddev_pop({name}) AS std, {_scale_sql(name)} AS scale
    FROM forest_curated HAVING count(*) > 0"""
    for index, name in enumerate(FOREST.measures)
)

SCALER_BY_BATCH = f"WITH {_ARRIVALS_CTE} " + " UNION ALL ".join(f"""
    SELECT last_batch AS batch, '{name}' AS feature_name, position AS n_batches, count(*) AS n_rows,
           avg({name}) AS mean, {_scale_sql(name)} AS scale
    FROM histories GROUP BY last_batch, position""" for name in FOREST.measures)

SCALED_ROWS = "SELECT id, {} FROM forest_raw".format(
    ", ".join(
        f"(if(isnan({name}::DOUBLE), NULL, {name}) - (SELECT avg({name}) FROM forest_curated))"
        f" / (SELECT {_scale_sql(name)} FROM forest_curated) AS {name}"
        for name in FOREST.measures
    )
)

_INDICATORS_CTE = """
indicators AS (
    SELECT *, (row_number() OVER (ORDER BY source = 'soil_type', category) - 1)::INTEGER AS slot
    FROM (SELECT 'wilderness_area' AS source, wilderness_area AS category FROM forest_curated
          UNION SELECT 'soil_type', soil_type FROM forest_curated)
)"""

INDICATOR_SLOTS = f"""
WITH {_INDICATORS_CTE}
SELECT id, (SELECT count(*) FROM indicators)::INTEGER AS width, a.slot AS area_slot,
       s.slot AS soil_slot, (a.slot IS NOT NULL)::INTEGER + (s.slot IS NOT NULL)::INTEGER AS n_ones
FROM forest_raw
LEFT JOIN indicators a ON a.source = 'wilderness_area' AND a.category = wilderness_area
LEFT JOIN indicators s ON s.source = 'soil_type' AND s.category = soil_type
"""

FEATURE_ENTRIES = (
    f"""
WITH {RECORDS_CTE}, {_INDICATORS_CTE}, scaler AS ({SCALER}), valid AS (FROM checked WHERE errors = '')
"""
    + " UNION ALL ".join(f"""
    SELECT request_id, record_index, feature_index, feature_name, ({name} - mean) / scale AS feature_value
    FROM valid JOIN scaler ON feature_name = '{name}'""" for name in FOREST.measures)
    + "".join(
        f"""
    UNION ALL
    SELECT request_id, record_index, {len(FOREST.measures)} + slot, source || '=' || category, 1
    FROM valid JOIN indicators ON source = '{name}' AND category = {name}"""
        for name in FOREST.categories
    )
)

SCALED_EMBEDDINGS = """
WITH elements AS (
    SELECT vec_id, (generate_subscripts(embedding, 1) - 1)::INTEGER AS feature_index,
           unnest(embedding)::DOUBLE AS value
    FROM embeddings
),
finite AS MATERIALIZED (FROM elements WHERE isfinite(value))
SELECT vec_id, feature_index,
       (value - avg(value) OVER position)
       / CASE WHEN min(value) OVER position = max(value) OVER position THEN 1
              ELSE stddev_pop(value) OVER position END AS scaled_value
FROM finite WINDOW position AS (PARTITION BY feature_index)
"""


def _drift_sql(name: str) -> str:
    """Build SQL comparing a column's distribution in each batch with the curated history.

    The comparison covers every value in either dataset, using the Kolmogorov-Smirnov statistic
    for measures and total variation distance for other columns.
    """
    if name in FOREST.measures:
        is_present = f"{name} IS NOT NULL AND NOT isnan({name}::DOUBLE)"
        gap_expr = "sum(n) OVER upto / n_values - sum(n_known) OVER upto / n_history"
        distance_expr = "max(abs(gap))"
        is_unseen = "value NOT BETWEEN (SELECT min(value) FROM known) AND (SELECT max(value) FROM known)"
    else:
        is_present = f"{name} IS NOT NULL"
        gap_expr = "n / n_values - n_known / n_history"
        distance_expr = "sum(abs(gap)) / 2"
        is_unseen = "n_known = 0"
    return f"""(
WITH known AS (SELECT {name} AS value FROM forest_curated WHERE {is_present}),
sizes AS (
    SELECT batch, count(*) FILTER ({is_present}) AS n_values, (SELECT count(*) FROM known) AS n_history
    FROM forest_raw GROUP BY batch
),
pooled AS (
    SELECT batch, value, sum(n) AS n, sum(n_known) AS n_known
    FROM (SELECT batch, {name} AS value, 1 AS n, 0 AS n_known FROM forest_raw WHERE {is_present}
          UNION ALL SELECT batch, value, 0, 1 FROM sizes, known)
    GROUP BY ALL
),
gaps AS (
    SELECT *, {gap_expr} AS gap, coalesce({is_unseen}, true) AS unseen
    FROM sizes LEFT JOIN pooled USING (batch) WINDOW upto AS (PARTITION BY batch ORDER BY value)
)
SELECT batch, '{name}' AS column_name, n_values,
       CASE WHEN n_values > 0 AND n_history > 0 THEN {distance_expr} END AS distance,
       coalesce(sum(n) FILTER (unseen), 0)::BIGINT AS n_unseen
FROM gaps GROUP BY batch, n_values, n_history
)"""


BATCH_DRIFT = " UNION ALL ".join(map(_drift_sql, FOREST.values))
