"""DuckDB SQL batch queries that reproduce the final output tables of the streaming jobs."""

from cardsieve.defaults import FEATURES
from cardsieve.queries.evaluation_sql import (
    BEST_THRESHOLD_SQL,
    FRAUD_METRICS,
    BINARY_ROWS,
    confusion_counts_sql,
)
from cardsieve.queries.preparation_sql import SEQUENCE_STEPS
from cardsieve.queries.profiling_sql import (
    COLUMN_TYPES_AND_COUNTS_SQL,
    DESCRIBE_NUMERIC_SQL,
)
from cardsieve.queries.searches_sql import TRIALS, BEST_TRIALS
from cardsieve.queries.tracking_sql import EARLY_STOP_REPLAY_SQL
from cardsieve.queries.uploads_sql import UPLOAD_CTES

STREAM_BEST_THRESHOLD_SQL = BEST_THRESHOLD_SQL

STREAM_EARLY_STOP_SQL = EARLY_STOP_REPLAY_SQL

STREAM_FEATURE_PROFILE_SQL = f"""
SELECT column_name AS feature, n_rows, n_rows - n_filled AS n_missing, n_values, mean, std,
       min_value AS data_min, max_value AS data_max
FROM ({DESCRIBE_NUMERIC_SQL}) JOIN ({COLUMN_TYPES_AND_COUNTS_SQL}) USING (column_name) WHERE column_name IN {FEATURES}
"""

STREAM_LATEST_SEQUENCES_SQL = f"""
SELECT account_id, list(txn_id ORDER BY txn_time, txn_id) AS txn_ids,
       list(features ORDER BY txn_time, txn_id) AS model_input, max(txn_time) AS last_txn_time, count(*) = 10 AS is_full
FROM (SELECT * FROM ({SEQUENCE_STEPS})
      QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY txn_time DESC, txn_id DESC) <= 10)
GROUP BY account_id
"""

STREAM_INGEST_UPLOADS_SQL = f"""
WITH {UPLOAD_CTES}
SELECT upload_id, status, len(lines) AS n_lines, coalesce(loaded, 0) AS n_loaded, coalesce(fraud, 0) AS n_fraud,
       n_lines - n_loaded AS n_rejected
FROM files
LEFT JOIN (SELECT upload_id, count(*) AS loaded, count(*) FILTER (label = 1) AS fraud FROM accepted GROUP BY ALL)
USING (upload_id)
"""

STREAM_DAILY_METRICS_SQL = f"""
SELECT *, {FRAUD_METRICS}
FROM (SELECT run_id, (scored_at AT TIME ZONE 'UTC')::DATE AS score_day, {confusion_counts_sql("margin > 0")}
      FROM ({BINARY_ROWS}) WHERE scored_at IS NOT NULL GROUP BY ALL)
"""

STREAM_BEST_TRIAL_SQL = f"""
SELECT study_id, n_trials, n_scored, trial_number AS best_trial_number, objective AS best_value
FROM (SELECT study_id, count(*) AS n_trials, count(objective) AS n_scored FROM ({TRIALS}) GROUP BY ALL)
LEFT JOIN ({BEST_TRIALS}) USING (study_id)
"""

STREAM_RUN_STATE_SQL = """
SELECT run_id, kind, entry_key, entry_id, experiment, text_value,
       CASE WHEN isfinite(num_value) THEN num_value END AS num_value, step, logged_at
FROM run_log
QUALIFY row_number() OVER (PARTITION BY run_id, kind, entry_key ORDER BY logged_at DESC, entry_id DESC) = 1
"""
