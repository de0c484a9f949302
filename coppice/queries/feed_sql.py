"""DuckDB reference SQL for the feed queries, written for clarity rather than scalability."""

from coppice.spec import FOREST

COVER_NAME_EXPR = "CASE cover_type {} ELSE 'Unknown' END".format(
    " ".join(
        f"WHEN {class_id} THEN '{name}'"
        for class_id, name in FOREST.class_names.items()
    )
)
VALUE_COLUMNS = ", ".join(FOREST.values)
COMPLETE_ROW_PREDICATE = " AND ".join(
    f"{name} IS NOT NULL"
    + (f" AND NOT isnan({name}::DOUBLE)" if name in FOREST.measures else "")
    for name in FOREST.values
)

_CLASSIFIED_RESPONSES_CTE = """
documents AS (
    SELECT DISTINCT response_id, group_number, received_at, coalesce(http_status < 400, false) AS answered,
           CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM feed_responses
),
numbered AS (
    SELECT *, CASE WHEN regexp_full_match(doc ->> '$.batch_number', ' *[+-]?[0-9]+ *')
                   THEN TRY_CAST(trim(doc ->> '$.batch_number') AS INTEGER)::BIGINT END AS number
    FROM documents
),
kinds AS (
    SELECT *, CASE
        WHEN NOT answered THEN 'failed'
        WHEN doc IS NULL THEN 'invalid_json'
        WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
        WHEN json_type(doc, '$.data') NOT IN ('NULL', 'ARRAY') THEN 'bad_data'
        WHEN len(list_filter(json_type(doc, '$.data[*]'), lambda t: t <> 'ARRAY')) > 0 THEN 'bad_data'
        WHEN coalesce(json_array_length(doc, '$.data'), 0) = 0 THEN 'empty'
        WHEN number IS NULL THEN 'bad_batch'
        ELSE 'ok' END AS status
    FROM numbered
),
triaged AS (
    SELECT response_id, group_number, received_at, status, doc,
           CASE WHEN status = 'ok' THEN number END AS batch,
           row_number() OVER (ORDER BY received_at, response_id) AS arrival
    FROM kinds
),
ends AS (
    SELECT * FROM triaged WHERE status IN ('empty', 'invalid_json')
    QUALIFY row_number() OVER (PARTITION BY group_number ORDER BY arrival) = 1
),
winners AS (
    SELECT t.response_id, t.batch FROM triaged t LEFT JOIN ends e USING (group_number)
    WHERE t.status = 'ok' AND (e.arrival IS NULL OR t.arrival < e.arrival)
    QUALIFY row_number() OVER (PARTITION BY t.batch ORDER BY t.arrival) = 1
)"""


def _cell_sql(name: str) -> str:
    return f"cells[{FOREST.values.index(name) + 1}]"


def _parse_number_sql(name: str) -> str:
    decimal_pattern = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
    cast_expr = f"TRY_CAST(trim({_cell_sql(name)}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({_cell_sql(name)}, {decimal_pattern}) AND isfinite({cast_expr}) THEN {cast_expr} END"


_PARSED_COLUMNS = ", ".join(
    f"{_parse_number_sql(n) if n in FOREST.numerics else _cell_sql(n)} AS {n}"
    for n in FOREST.values
)
_ROUNDED_COLUMNS = ", ".join(
    f"TRY_CAST(round({name}) AS INTEGER) AS {name}" for name in FOREST.integers
)
_CHECKS = [
    ("row", "too_many_cells", f"len(cells) > {len(FOREST.values)}"),
    *(
        (n, "int_overflow", f"round({n}) NOT BETWEEN -2147483648 AND 2147483647")
        for n in FOREST.integers
    ),
    *(
        (n, "too_long", f"length({n}) > {FOREST.max_category_length}")
        for n in FOREST.categories
    ),
]
_VIOLATIONS = " UNION ALL ".join(
    f"SELECT response_id, row_pos, '{name}' AS column_name, batch, '{reason}' AS reason "
    f"FROM named WHERE {violation_predicate}"
    for name, reason, violation_predicate in _CHECKS
)
_ROWS_CTE = f"""{_CLASSIFIED_RESPONSES_CTE},
listed AS (
    SELECT response_id, group_number, batch, json_extract(doc, '$.data[*]') AS data
    FROM triaged WHERE status = 'ok'
),
cells AS (
    SELECT response_id, group_number, batch, row_pos, json_extract_string(item, '$[*]') AS cells
    FROM (SELECT * EXCLUDE (data), (generate_subscripts(data, 1) - 1)::INTEGER AS row_pos,
                 unnest(data) AS item
          FROM listed)
),
named AS MATERIALIZED (SELECT *, {_PARSED_COLUMNS} FROM cells),
violations AS ({_VIOLATIONS}),
fitting AS MATERIALIZED (SELECT * FROM named ANTI JOIN violations USING (response_id, row_pos)),
stored AS (SELECT * REPLACE ({_ROUNDED_COLUMNS}) FROM fitting SEMI JOIN winners USING (response_id))"""

CLASSIFIED_RESPONSES = f"""
WITH {_CLASSIFIED_RESPONSES_CTE}
SELECT response_id, group_number, status, batch,
       CASE WHEN status = 'ok' THEN json_array_length(doc, '$.data')::BIGINT END AS n_rows
FROM triaged
"""

FEED_ENDS = f"""
WITH {_CLASSIFIED_RESPONSES_CTE}
SELECT group_number, e.arrival IS NOT NULL AS ended, e.response_id AS end_response_id,
       e.received_at AS ended_at, e.status AS end_reason,
       count(*) FILTER (t.status <> 'failed' AND coalesce(t.arrival < e.arrival, true)) AS n_before,
       count(*) FILTER (t.status <> 'failed' AND t.arrival > e.arrival) AS n_after,
       count(*) FILTER (t.status = 'ok' AND t.arrival > e.arrival) AS lost_deliveries
FROM triaged t LEFT JOIN ends e USING (group_number)
GROUP BY ALL
"""

DELIVERY_DECISIONS = f"""
WITH {_CLASSIFIED_RESPONSES_CTE}
SELECT response_id, batch, first(response_id) OVER same_batch AS first_response_id,
       CASE WHEN batch IN (SELECT batch FROM forest_raw) THEN 'stored'
            WHEN row_number() OVER same_batch = 1 THEN 'new' ELSE 'repeat' END AS decision,
       max(batch) OVER (PARTITION BY group_number ORDER BY arrival) > batch AS late
FROM triaged WHERE status = 'ok'
WINDOW same_batch AS (PARTITION BY batch ORDER BY arrival)
"""

RESPONSE_OUTCOMES = f"""
WITH {_CLASSIFIED_RESPONSES_CTE}
SELECT t.response_id, group_number, t.status, t.batch,
       CASE WHEN t.status = 'failed' THEN 'failed'
            WHEN t.arrival = e.arrival THEN 'end_of_feed'
            WHEN t.arrival > e.arrival THEN 'after_end'
            WHEN t.status <> 'ok' THEN 'malformed'
            WHEN t.batch IN (SELECT batch FROM forest_raw) THEN 'stored'
            WHEN t.response_id IN (SELECT response_id FROM winners) THEN 'new'
            ELSE 'repeat' END AS outcome
FROM triaged t LEFT JOIN ends e USING (group_number)
"""

BATCH_GAPS = f"""
WITH {_CLASSIFIED_RESPONSES_CTE}
SELECT group_number, batch + 1 AS first_missing, next_batch - 1 AS last_missing,
       next_batch - batch - 1 AS n_missing
FROM (SELECT *, lead(batch) OVER (PARTITION BY group_number ORDER BY batch) AS next_batch
      FROM triaged WHERE status = 'ok')
WHERE next_batch > batch + 1
"""

POLL_OUTCOMES = """
WITH attempts AS (
    SELECT DISTINCT group_number, poll_id, attempt, response_id, http_status,
           coalesce(http_status < 400, false) AS answered
    FROM feed_responses WHERE attempt BETWEEN 1 AND 3
),
ordered AS (
    SELECT *, row_number() OVER earlier AS position,
           count(*) FILTER (NOT answered) OVER earlier AS failures,
           bool_or(attempt = 3) OVER (PARTITION BY group_number, poll_id) AS exhausted
    FROM attempts
    WINDOW earlier AS (PARTITION BY group_number, poll_id ORDER BY attempt, response_id)
)
SELECT group_number, poll_id,
       CASE WHEN answered THEN 'answered' WHEN exhausted THEN 'failed' ELSE 'unfinished' END AS outcome,
       response_id, attempt, http_status, failures, [0, 2, 5][attempt] AS waited_seconds
FROM ordered
QUALIFY row_number() OVER (
    PARTITION BY group_number, poll_id
    ORDER BY answered DESC, CASE WHEN answered THEN position ELSE -position END) = 1
"""

RESPONSE_DUPLICATE_COUNTS = (
    "SELECT *, count(*) AS copies FROM feed_responses GROUP BY ALL"
)

DELIVERED_ROWS = f"""
WITH {_ROWS_CTE}
SELECT response_id, row_pos, batch, len(cells)::INTEGER AS n_cells, {VALUE_COLUMNS} FROM named
"""

COERCED_CELLS = f"WITH {_ROWS_CTE} " + " UNION ALL ".join(f"""
    SELECT group_number, '{name}' AS column_name, count({name}) AS n_parsed,
           count(*) FILTER ({_cell_sql(name)} IS NULL) AS n_absent,
           count(*) FILTER ({_cell_sql(name)} IS NOT NULL AND {name} IS NULL) AS n_junk,
           min({name}) AS min_value, max({name}) AS max_value
    FROM named GROUP BY group_number""" for name in FOREST.numerics)

ROW_VIOLATIONS = f"WITH {_ROWS_CTE} SELECT * FROM violations"

USABLE_ROWS = f"""
WITH {_ROWS_CTE}
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY batch) AS share
FROM (SELECT batch, {COVER_NAME_EXPR} AS cover_name, count(*) AS n_rows
      FROM stored WHERE {COMPLETE_ROW_PREDICATE} GROUP BY ALL)
"""

# Excludes the id and ingestion timestamp, which the job assigns.
APPENDED_ROWS = f"""
WITH {_ROWS_CTE}
SELECT batch, row_pos, response_id, {VALUE_COLUMNS} FROM stored ANTI JOIN forest_raw USING (batch)
"""

CURATED_FEED_ROWS = f"""
WITH {_ROWS_CTE}
SELECT batch, row_pos, response_id, {VALUE_COLUMNS} FROM stored WHERE {COMPLETE_ROW_PREDICATE}
"""

RESPONSE_DECISIONS = f"""
WITH {_CLASSIFIED_RESPONSES_CTE},
decided AS (
    SELECT t.response_id, t.group_number, t.batch, w.response_id AS winner, CASE
        WHEN t.status = 'failed' THEN 'failed'
        WHEN t.arrival > e.arrival THEN 'after_end'
        WHEN t.arrival = e.arrival THEN 'end'
        WHEN t.status <> 'ok' THEN 'malformed'
        WHEN t.batch IN (SELECT batch FROM forest_raw) THEN 'stored'
        WHEN t.response_id = w.response_id THEN 'new'
        ELSE 'repeat' END AS decision
    FROM triaged t LEFT JOIN ends e ON e.group_number = t.group_number
                   LEFT JOIN winners w ON w.batch = t.batch
)
SELECT response_id, group_number, batch, decision,
       CASE WHEN decision IN ('new', 'repeat') THEN winner END AS first_response_id
FROM decided
"""

FEED_SCHEMA_PROFILE = f"""
WITH {_CLASSIFIED_RESPONSES_CTE},
objects AS (FROM triaged WHERE status NOT IN ('failed', 'invalid_json', 'not_object')),
delivered AS (
    SELECT response_id, group_number, received_at, unnest(json_extract(doc, '$.data[*]')) AS item
    FROM objects WHERE status = 'ok'
),
cells AS (
    SELECT * EXCLUDE (item, types), generate_subscripts(types, 1) - 1 AS position, unnest(types) AS type
    FROM (SELECT *, json_type(item, '$[*]') AS types FROM delivered)
),
keys AS (
    SELECT * EXCLUDE (names, types), generate_subscripts(names, 1) AS position,
           unnest(names) AS name, unnest(types) AS type
    FROM (SELECT response_id, group_number, received_at, json_keys(doc) AS names,
                 json_type(doc, '$.*') AS types FROM objects)
),
observed AS (
    SELECT response_id, group_number, received_at, 'cell' AS place, position::VARCHAR AS field, type,
           position < {len(FOREST.values)} AS declared
    FROM cells
    UNION ALL
    SELECT response_id, group_number, received_at, 'key', name, type, name IN ('batch_number', 'data')
    FROM keys QUALIFY position = max(position) OVER (PARTITION BY response_id, name)
)
SELECT group_number, place, field,
       CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END AS json_type,
       declared, count(*) AS n_values, count(DISTINCT response_id) AS n_responses,
       min(received_at) AS first_seen_at
FROM observed GROUP BY ALL
"""
