"""DuckDB SQL for the training run queries."""

from coppice.models.model import MODEL_TYPES
from coppice.queries.feed_sql import COVER_NAME_EXPR

RUNS_CTE = """
runs AS (
    SELECT *, model_prefix || '_' || model_type AS model_name,
           if(isnan(metrics['accuracy']), NULL, metrics['accuracy']) AS accuracy,
           if(isnan(metrics['f1_score']), NULL, metrics['f1_score']) AS f1_score,
           if(isnan(metrics['precision']), NULL, metrics['precision']) AS precision_score,
           if(isnan(metrics['recall']), NULL, metrics['recall']) AS recall_score
    FROM training_runs
),
candidates AS (
    SELECT *, row_number() OVER (
        PARTITION BY model_prefix, cycle_id ORDER BY accuracy DESC, candidate_order, run_id) AS place
    FROM runs WHERE status = 'FINISHED' AND accuracy IS NOT NULL
)"""

CLASS_METRICS = f"""
WITH pairs AS (
    SELECT run_id, cover_type AS truth, prediction FROM holdout_predictions
    WHERE cover_type IS NOT NULL AND prediction IS NOT NULL
),
classes AS (SELECT run_id, truth AS cover_type FROM pairs UNION SELECT run_id, prediction FROM pairs),
counts AS (
    SELECT run_id, cover_type, {COVER_NAME_EXPR} AS cover_name,
           count(*) FILTER (truth = cover_type) AS support,
           count(*) FILTER (prediction = cover_type) AS predicted,
           count(*) FILTER (truth = cover_type AND prediction = cover_type) AS correct
    FROM classes JOIN pairs USING (run_id) GROUP BY ALL
)
SELECT *, coalesce(correct / nullif(predicted, 0), 0) AS precision_score,
       coalesce(correct / nullif(support, 0), 0) AS recall_score,
       2 * correct / (predicted + support) AS f1_score
FROM counts
"""

WEIGHTED_METRICS = f"""
SELECT run_id, sum(support)::BIGINT AS n_rows, sum(correct) / sum(support) AS accuracy,
       sum(f1_score * support) / sum(support) AS f1_score,
       sum(precision_score * support) / sum(support) AS precision_score,
       sum(recall_score * support) / sum(support) AS recall_score
FROM ({CLASS_METRICS}) GROUP BY run_id
"""

POOLED_CONFUSION = """
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY model_type, cover_type) AS row_share
FROM (SELECT coalesce(model_type, 'unknown') AS model_type, cover_type, prediction,
             count(*) AS n_rows, count(DISTINCT run_id) AS n_runs
      FROM holdout_predictions LEFT JOIN training_runs USING (run_id)
      WHERE cover_type IS NOT NULL AND prediction IS NOT NULL GROUP BY ALL)
"""

FINISHED_RUNS = f"""
WITH {RUNS_CTE}
SELECT r.run_id,
       model_type || strftime(make_timestamp(epoch_us(started_at)), '%Y%m%d%H%M%S') AS run_name,
       CASE WHEN m.run_id IS NULL THEN status ELSE 'FINISHED' END AS status,
       m.run_id IS NOT NULL AS updated,
       coalesce(m.n_rows::VARCHAR, params['test_samples']) AS test_samples,
       coalesce(m.accuracy, r.accuracy) AS accuracy, coalesce(m.f1_score, r.f1_score) AS f1_score,
       coalesce(m.precision_score, r.precision_score) AS precision_score,
       coalesce(m.recall_score, r.recall_score) AS recall_score
FROM runs r LEFT JOIN ({WEIGHTED_METRICS}) m ON m.run_id = r.run_id AND r.status = 'RUNNING'
"""

CYCLE_WINNERS = f"""
WITH {RUNS_CTE}
SELECT model_prefix, cycle_id, run_id, model_type, accuracy,
       count(*) OVER (PARTITION BY model_prefix, cycle_id) AS n_candidates,
       lead(model_type) OVER standing AS runner_up_type,
       lead(accuracy) OVER standing AS runner_up_accuracy,
       coalesce(lead(accuracy) OVER standing = accuracy, false) AS tied
FROM candidates WINDOW standing AS (PARTITION BY model_prefix, cycle_id ORDER BY place)
QUALIFY place = 1
"""

LEADERBOARD = """
WITH logged AS (
    SELECT *, unnest(map_keys(metrics)) AS metric, unnest(map_values(metrics)) AS value
    FROM training_runs WHERE status = 'FINISHED'
)
SELECT *, rank() OVER (PARTITION BY model_prefix, metric ORDER BY max_value DESC)::INTEGER AS place
FROM (SELECT model_prefix, metric, model_type, count(*) AS n_runs, min(value) AS min_value,
             max(value) AS max_value, first(run_id ORDER BY value DESC, started_at, run_id) AS best_run_id
      FROM logged
      WHERE metric IN ('accuracy', 'f1_score', 'precision', 'recall') AND NOT isnan(value)
      GROUP BY ALL)
"""

_BEST_ACCURACY_PER_TYPE = ", ".join(
    f"max(accuracy) FILTER (status = 'FINISHED' AND model_type = '{model_type}') AS {model_type}"
    for model_type in MODEL_TYPES
)

CYCLE_COMPARISON = f"""
WITH {RUNS_CTE},
cycles AS (
    SELECT *, greatest({", ".join(MODEL_TYPES)}) AS best_accuracy
    FROM (SELECT model_prefix, cycle_id, min(started_at) AS started_at, {_BEST_ACCURACY_PER_TYPE}
          FROM runs GROUP BY model_prefix, cycle_id)
)
SELECT model_prefix, cycle_id, row_number() OVER family AS cycle_no, started_at,
       {", ".join(MODEL_TYPES)}, best_accuracy,
       lag(best_accuracy IGNORE NULLS) OVER family AS previous_best,
       best_accuracy > lag(best_accuracy IGNORE NULLS) OVER family AS improved
FROM cycles WINDOW family AS (PARTITION BY model_prefix ORDER BY started_at, cycle_id)
"""
