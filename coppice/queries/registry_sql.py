"""DuckDB SQL for the model registry queries."""

from coppice.queries.runs_sql import RUNS_CTE, WEIGHTED_METRICS

_CHAMPIONS_CTE = f"""{RUNS_CTE},
incumbents AS (
    SELECT v.model_name, model_version AS prod_version, run_id AS prod_run_id, accuracy AS prod_acc
    FROM model_versions v LEFT JOIN runs USING (run_id) WHERE stage = 'Production'
    QUALIFY row_number() OVER (PARTITION BY v.model_name ORDER BY model_version DESC) = 1
)"""

_DECISION_TAG_EXPR = """CASE WHEN new_acc <= prod_acc
               THEN printf('NO_PROMOTE new_acc=%.4f <= prod_acc=%.4f', new_acc, prod_acc)
               ELSE printf('PROMOTED new_acc=%.4f', new_acc) END"""

REGISTERED_VERSIONS = f"""
WITH {RUNS_CTE}
SELECT model_name, model_version, run_id, stage, false AS is_new FROM model_versions
UNION ALL
SELECT model_name,
       (SELECT coalesce(max(model_version), 0) FROM model_versions v WHERE v.model_name = r.model_name)
       + row_number() OVER (PARTITION BY model_name ORDER BY started_at, run_id),
       run_id, 'None', true
FROM runs r ANTI JOIN model_versions USING (model_name, run_id) WHERE status = 'FINISHED'
"""

LATEST_DECISIONS = f"""
WITH {_CHAMPIONS_CTE},
latest AS (
    SELECT model_prefix, first(cycle_id ORDER BY started_at DESC, cycle_id DESC) AS cycle_id
    FROM candidates GROUP BY model_prefix
),
winners AS (
    SELECT model_prefix, cycle_id, run_id, model_name,
           (SELECT max(model_version) FROM model_versions v
            WHERE v.model_name = c.model_name AND v.run_id = c.run_id) AS model_version,
           accuracy AS new_acc
    FROM candidates c JOIN latest USING (model_prefix, cycle_id) WHERE place = 1
)
SELECT winners.*, prod_version, prod_acc,
       CASE WHEN model_version IS NULL THEN 'unregistered' WHEN new_acc <= prod_acc THEN 'kept'
            ELSE 'promoted' END AS outcome,
       CASE WHEN model_version IS NOT NULL THEN {_DECISION_TAG_EXPR} END AS tag
FROM winners LEFT JOIN incumbents USING (model_name)
"""

STAGE_TRANSITIONS = f"""
WITH promoted AS (
    SELECT model_name, max(model_version) AS promoted_version FROM ({LATEST_DECISIONS})
    WHERE outcome = 'promoted' GROUP BY model_name
)
SELECT model_name, model_version, run_id, stage AS old_stage,
       CASE WHEN model_version = promoted_version THEN 'Production'
            WHEN promoted_version IS NOT NULL AND stage = 'Production' THEN 'Archived'
            ELSE stage END AS new_stage,
       new_stage <> stage AS changed
FROM model_versions LEFT JOIN promoted USING (model_name)
"""

HOLDOUT_DECISIONS = f"""
WITH {_CHAMPIONS_CTE}
SELECT model_prefix, cycle_id, count(*) OVER (PARTITION BY model_prefix, cycle_id) AS n_candidates,
       run_id, model_name, m.accuracy AS new_acc, prod_version, prod_acc,
       coalesce(m.accuracy > prod_acc, true) AS promote
FROM runs JOIN ({WEIGHTED_METRICS}) m USING (run_id) LEFT JOIN incumbents USING (model_name)
WHERE status = 'RUNNING'
QUALIFY row_number() OVER (
    PARTITION BY model_prefix, cycle_id ORDER BY m.accuracy DESC, candidate_order, run_id) = 1
"""

# Recurse over cycle winners in order, carrying forward the accuracy of the last promoted run.
REPLAYED_DECISIONS = f"""
WITH RECURSIVE {RUNS_CTE},
winners AS MATERIALIZED (
    SELECT model_prefix, cycle_id, run_id, model_name, accuracy AS new_acc,
           row_number() OVER (PARTITION BY model_name ORDER BY started_at, run_id) AS turn
    FROM candidates WHERE place = 1
),
decided AS (
    SELECT *, NULL::DOUBLE AS prod_acc, true AS promoted FROM winners WHERE turn = 1
    UNION ALL
    SELECT w.*, if(d.promoted, d.new_acc, d.prod_acc), w.new_acc > if(d.promoted, d.new_acc, d.prod_acc)
    FROM decided d JOIN winners w ON w.model_name = d.model_name AND w.turn = d.turn + 1
)
SELECT model_prefix, cycle_id, run_id, model_name, new_acc, prod_acc, promoted, {_DECISION_TAG_EXPR} AS tag,
       CASE WHEN turn = max(turn) FILTER (promoted) OVER (PARTITION BY model_name) THEN 'Production'
            WHEN promoted THEN 'Archived' ELSE 'None' END AS final_stage
FROM decided
"""

PRODUCTION_RUNS = f"""
SELECT model_name, count(*) AS n_wins, count(*) FILTER (promoted) AS n_promotions,
       any_value(run_id) FILTER (final_stage = 'Production') AS prod_run_id,
       any_value(new_acc) FILTER (final_stage = 'Production') AS prod_acc
FROM ({REPLAYED_DECISIONS}) GROUP BY model_name
"""

LATEST_VERSIONS = """
SELECT model_name, stage, model_version, run_id, created_at,
       count(*) OVER (PARTITION BY model_name, stage) AS n_versions,
       model_version = max(model_version) OVER (PARTITION BY model_name) AS is_newest
FROM model_versions
QUALIFY model_version = max(model_version) OVER (PARTITION BY model_name, stage)
"""

CHAMPIONS = f"""
WITH {_CHAMPIONS_CTE},
names AS (
    SELECT model_name, count(*) FILTER (stage = 'Production') AS n_production
    FROM model_versions GROUP BY model_name
)
SELECT names.*, prod_version, prod_run_id AS run_id, r.run_id IS NOT NULL AS run_found,
       accuracy, f1_score, precision_score, recall_score
FROM names LEFT JOIN incumbents USING (model_name) LEFT JOIN runs r ON r.run_id = prod_run_id
"""

MODEL_LIST = """
SELECT model_name, row_number() OVER (ORDER BY model_name) AS list_position, n_versions, servable,
       servable AND row_number() OVER (
           ORDER BY servable DESC, contains(lower(model_name), 'forest_cover') DESC, model_name
       ) = 1 AS is_default
FROM (SELECT model_name, count(*) AS n_versions, bool_or(stage = 'Production') AS servable
      FROM model_versions GROUP BY model_name)
"""

RESOLVED_LOADS = """
WITH asked AS (
    SELECT *, CASE WHEN version_text <> '' THEN 'version' WHEN stage = '' THEN 'latest'
                   ELSE 'stage' END AS resolved_by,
           CASE WHEN regexp_full_match(version_text, '[0-9]+')
                THEN TRY_CAST(version_text AS BIGINT) END AS number
    FROM model_loads
),
matched AS (
    SELECT load_id, max(model_version) AS model_version
    FROM asked a JOIN model_versions v USING (model_name)
    WHERE CASE resolved_by WHEN 'version' THEN model_version = number WHEN 'latest' THEN true
               ELSE lower(v.stage) = lower(coalesce(a.stage, 'Production')) END
    GROUP BY load_id
)
SELECT load_id, resolved_by,
       CASE WHEN m.model_version IS NULL THEN 'not_found' WHEN s.model_name IS NULL THEN 'no_artifact'
            ELSE 'loaded' END AS status,
       m.model_version, run_id
FROM asked a LEFT JOIN matched m USING (load_id)
LEFT JOIN model_versions v ON (v.model_name, v.model_version) = (a.model_name, m.model_version)
LEFT JOIN stored_models s ON (s.model_name, s.model_version) = (a.model_name, m.model_version)
"""

LOADED_MODELS = f"""
SELECT server_id, model_name, model_version, load_id, requested_at AS loaded_at,
       count(*) OVER (PARTITION BY server_id, model_name) AS n_loads,
       row_number() OVER (PARTITION BY server_id ORDER BY requested_at DESC, load_id DESC) = 1 AS is_current
FROM model_loads JOIN ({RESOLVED_LOADS}) USING (load_id) WHERE status = 'loaded'
QUALIFY row_number() OVER (
    PARTITION BY server_id, model_name ORDER BY requested_at DESC, load_id DESC) = 1
"""
