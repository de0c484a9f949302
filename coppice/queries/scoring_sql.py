"""DuckDB SQL for validating requests and routing them to models."""

from coppice.queries.registry_sql import RESOLVED_LOADS
from coppice.spec import FOREST


def _validation_error_sql(name: str) -> str:
    cases = f"WHEN {name} IS NULL THEN 'missing' WHEN NOT isfinite({name}) THEN 'not_finite'"
    if name in FOREST.integer_measures:
        cases += f" WHEN {name} <> floor({name}) THEN 'not_integer'"
        cases += f" WHEN {name} NOT BETWEEN 0 AND 255 THEN 'out_of_range'"
    return f"'{name}:' || CASE {cases} END"


RECORDS_CTE = f"""
calls AS (SELECT DISTINCT ON (request_id) * FROM score_requests),
listed AS (
    SELECT * EXCLUDE (records), (generate_subscripts(records, 1) - 1)::INTEGER AS record_index,
           unnest(records) AS item
    FROM calls
),
checked AS (
    SELECT *, concat_ws(',', {", ".join(map(_validation_error_sql, FOREST.measures))}) AS errors
    FROM (SELECT * EXCLUDE (item), item.* FROM listed)
)"""

VALIDATED_RECORDS = f"""
WITH {RECORDS_CTE}
SELECT request_id, record_index, errors = '' AS valid, errors,
       bool_and(errors = '') OVER (PARTITION BY request_id) AS request_valid
FROM checked
"""

# As-of join the records of fully valid requests to the active model. Predictions are not included.
ROUTED_RECORDS = f"""
WITH {RECORDS_CTE},
loaded AS (
    SELECT * FROM model_loads JOIN ({RESOLVED_LOADS}) USING (load_id) WHERE status = 'loaded'
    QUALIFY row_number() OVER (PARTITION BY server_id, requested_at ORDER BY load_id DESC) = 1
),
accepted AS (FROM checked QUALIFY bool_and(errors = '') OVER (PARTITION BY request_id))
SELECT request_id, record_index, load_id, model_name AS model_used, model_version
FROM accepted a ASOF LEFT JOIN loaded l ON a.server_id = l.server_id AND received_at >= requested_at
"""
