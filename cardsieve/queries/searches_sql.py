"""DuckDB SQL equivalents of the exact queries on hyperparameter searches and trial records."""

from cardsieve.schemas import TRIAL_PARAM_TYPES

DOCUMENT = "CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END"


def json_field(path: str, sql_type: str) -> str:
    """Build SQL that extracts and casts a field from the JSON column ``doc``, treating NaN as NULL."""
    cast_expr = f"try_cast(json_extract_string(doc, '$.{path}') AS {sql_type})"
    return (
        f"nullif({cast_expr}, 'NaN'::DOUBLE)"
        if sql_type.upper() == "DOUBLE"
        else cast_expr
    )


TRIALS = "SELECT DISTINCT * REPLACE (CASE WHEN isfinite(objective) THEN objective END AS objective) FROM search_trials"
BEST_TRIALS = f"""
    SELECT study_id, trial_number, objective, params FROM ({TRIALS}) WHERE objective IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY objective DESC, trial_number) = 1"""

_RECORDS = f"SELECT *, {DOCUMENT} AS doc, {json_field('trial_number', 'BIGINT')} AS trial_number FROM trial_docs"
_METRICS = ("val_accuracy", "val_precision", "val_recall", "val_f1", "val_loss")
_PARAM_VALUES = " UNION ALL BY NAME ".join(
    f"""SELECT study_id, trial_number, objective, '{name}' AS param,
               params.{name}{" AS text_value" if sql_type == "string" else "::DOUBLE AS num_value"}
        FROM ({TRIALS}) WHERE objective IS NOT NULL AND params.{name} IS NOT NULL"""
    for name, sql_type in TRIAL_PARAM_TYPES.items()
)

READ_TRIAL_DOCS_SQL = f"""
SELECT doc_id, study_id, doc IS NOT NULL AS readable, trial_number,
       {json_field("tracking_run_id", "VARCHAR")} AS tracking_run_id,
       {", ".join(f"{json_field(f'params.{name}', sql_type)} AS {name}" for name, sql_type in TRIAL_PARAM_TYPES.items())},
       {", ".join(f"{json_field(f'metrics.{name}', 'DOUBLE')} AS {name}" for name in _METRICS)}
FROM ({_RECORDS})
"""

LEARNING_CURVES_SQL = f"""
SELECT doc_id, study_id, trial_number, (generate_subscripts(losses, 1) - 1)::INTEGER AS epoch,
       unnest(losses) AS train_loss, len(losses)::INTEGER AS epochs_trained, losses[-1] AS final_loss
FROM (SELECT *, [nullif(loss::DOUBLE, 'NaN'::DOUBLE)
                 FOR loss IN json_extract_string(doc, '$.metrics.train_losses[*]')] AS losses FROM ({_RECORDS}))
"""

BEST_SO_FAR_SQL = f"""
SELECT study_id, trial_number, objective, max(objective) OVER study AS best_objective,
       coalesce(objective > coalesce(max(objective) OVER (study ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                                     '-inf'::DOUBLE), false) AS is_new_best
FROM ({TRIALS}) WINDOW study AS (PARTITION BY study_id ORDER BY trial_number)
"""

BEST_TRIAL_SQL = f"""
SELECT study_id, trial_number, objective, params, doc_id, {json_field("tracking_run_id", "VARCHAR")} AS tracking_run_id,
       {json_field("metrics.val_f1", "DOUBLE")} AS val_f1,
       coalesce(abs({json_field("metrics.val_accuracy", "DOUBLE")} - objective) <= 1e-9, false) AS record_agrees
FROM ({BEST_TRIALS}) LEFT JOIN ({_RECORDS}) USING (study_id, trial_number)
QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY written_at DESC, doc_id DESC) = 1
"""

STUDY_SUMMARY_SQL = f"""
SELECT counts.*, trial_number AS best_trial_number, objective AS best_value, params AS best_params
FROM (SELECT study_id, count(*) AS n_trials, count(*) FILTER (trial_state = 'COMPLETE') AS n_complete,
             count(*) FILTER (trial_state = 'FAIL') AS n_failed,
             count(*) FILTER (trial_state NOT IN ('COMPLETE', 'FAIL')) AS n_other
      FROM ({TRIALS}) GROUP BY ALL) counts
LEFT JOIN ({BEST_TRIALS}) USING (study_id)
"""

SEARCH_SLICES_SQL = f"""
SELECT study_id, trial_number, param, num_value, text_value, objective,
       max(objective) OVER (PARTITION BY study_id, param, num_value, text_value) AS slice_best
FROM ({_PARAM_VALUES})
"""
