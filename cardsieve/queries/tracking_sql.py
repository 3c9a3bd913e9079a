"""DuckDB SQL equivalents of the experiment tracking queries."""

from cardsieve.operators.registry import ALIASES
from cardsieve.queries.searches_sql import DOCUMENT, json_field
from cardsieve.schemas import TRIAL_PARAM_TYPES

_LATEST_FIRST = "logged_at DESC, entry_id DESC"
_FINITE = "CASE WHEN isfinite(num_value) THEN num_value END"
_EPOCHS = f"""
    SELECT run_id, entry_key LIKE 'val%' AS is_accuracy, regexp_extract(entry_key, '[0-9]+')::INTEGER AS epoch,
           {_FINITE} AS x
    FROM run_log WHERE kind = 'metric' AND regexp_full_match(entry_key, '(train_loss|val_acc)_epoch_[0-9]{{1,9}}')
    QUALIFY row_number() OVER (PARTITION BY run_id, is_accuracy, epoch ORDER BY {_LATEST_FIRST}) = 1"""
_BUNDLES = f"SELECT *, {DOCUMENT} AS doc FROM eval_bundles"
_METRICS = " UNION ALL ".join(
    f"""SELECT bundle_id, model_id, created_at, '{prefix}' || member.key AS metric, member.value::DOUBLE AS metric_value
        FROM ({_BUNDLES}), json_each(doc, '$.{section}') member
        WHERE json_type(doc, '$.{section}') = 'OBJECT' AND member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')"""
    for section, prefix in (
        ("metrics_argmax", ""),
        ("metrics_threshold_sweep", "thresh_"),
    )
)
_LATEST_FILES = f"""
    SELECT *, {DOCUMENT} AS doc FROM model_files
    QUALIFY row_number() OVER (PARTITION BY model_id, file_path ORDER BY modified_at DESC, file_id DESC) = 1"""
_STUDIES = f"SELECT model_id, doc FROM ({_LATEST_FILES}) WHERE file_path = 'study/study_results.json'"
_LISTED_TRIALS = f"""
    SELECT model_id, study_name, (generate_subscripts(trials, 1) - 1)::INTEGER AS entry_no, unnest(trials) AS doc
    FROM (SELECT model_id, {json_field("study_name", "VARCHAR")} AS study_name, json_extract(doc, '$.trials[*]') AS trials
          FROM ({_STUDIES}))"""


def _latest_value(value_expr: str, kind: str, key: str) -> str:
    return f"first({value_expr} ORDER BY {_LATEST_FIRST}) FILTER (kind = '{kind}' AND entry_key = '{key}') AS {key}"


def _setting(json_col: str, path: str, name: str) -> str:
    extract_expr = f"json_extract_string({json_col}, '$.{path}')"
    if name in ("experiment_name", "tracking_run_id"):
        return extract_expr
    return (
        f"try_cast({extract_expr} AS DOUBLE)"
        if name == "dropout"
        else f"trunc(try_cast({extract_expr} AS DOUBLE))::INTEGER"
    )


def _sidecar_setting(name: str) -> str:
    candidate_exprs = [
        *(_setting("section", alias, name) for alias in ALIASES[name]),
        _setting("doc", name, name),
    ]
    return f"coalesce({', '.join(candidate_exprs)}) AS {name}"


def _study_settings(*names: str) -> str:
    return ", ".join(
        f"{_setting('doc', f'best_params.{name}', name)} AS {name}" for name in names
    )


RUN_DASHBOARD_SQL = f"""
SELECT *, CASE WHEN val_f1 IS NOT NULL
               THEN rank() OVER (PARTITION BY experiment ORDER BY val_f1 DESC NULLS LAST) END::INTEGER AS place
FROM (SELECT run_id, first(experiment ORDER BY {_LATEST_FIRST}) AS experiment, count(DISTINCT entry_id) AS n_entries,
             min(logged_at) AS started_at, max(logged_at) AS ended_at, {_latest_value("text_value", "tag", "phase")},
             {", ".join(_latest_value("text_value", "param", key) for key in ("optimizer", "hidden_size", "learning_rate"))},
             {", ".join(_latest_value(_FINITE, "metric", key) for key in ("val_f1", "val_loss"))}
      FROM run_log GROUP BY run_id)
"""

EPOCH_PROGRESS_SQL = f"""
SELECT *, max(val_accuracy) OVER (PARTITION BY run_id ORDER BY epoch) AS best_accuracy
FROM (SELECT run_id, epoch, max(x) FILTER (NOT is_accuracy) AS train_loss, max(x) FILTER (is_accuracy) AS val_accuracy
      FROM ({_EPOCHS}) GROUP BY ALL)
"""

EARLY_STOP_REPLAY_SQL = f"""
WITH RECURSIVE curves AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS turn,
           (count(*) OVER (PARTITION BY run_id))::INTEGER AS epochs_logged
    FROM ({_EPOCHS}) WHERE is_accuracy),
walk AS (
    SELECT DISTINCT run_id, epochs_logged, 0 AS epochs_used, 0::DOUBLE AS best_accuracy, NULL::INTEGER AS best_epoch,
           0 AS stale FROM curves
    UNION ALL
    SELECT walk.run_id, walk.epochs_logged, epochs_used + 1, if(x > best_accuracy, x, best_accuracy),
           if(x > best_accuracy, epoch, best_epoch), if(x > best_accuracy, 0, stale + 1)
    FROM walk JOIN curves ON walk.run_id = curves.run_id AND turn = epochs_used + 1 WHERE stale < 10)
SELECT * EXCLUDE (stale), stale = 10 AS stopped_early FROM walk WHERE stale = 10 OR epochs_used = epochs_logged
"""

READ_EVAL_BUNDLES_SQL = f"""
SELECT bundle_id, model_id, doc IS NOT NULL AS readable, {json_field("dataset", "VARCHAR")} AS dataset,
       {json_field("norm_type", "VARCHAR")} AS norm_type, {json_field("input_size", "INTEGER")} AS input_size,
       {json_field("hparams.hidden_size", "INTEGER")} AS hidden_size, {json_field("hparams.num_layers", "INTEGER")} AS num_layers,
       {json_field("hparams.dropout", "DOUBLE")} AS dropout,
       {json_field("diagnostics.chosen_pos_index", "INTEGER")} AS chosen_pos_index,
       try_cast(json_extract(doc, '$.diagnostics.feature_mismatch.extra') AS VARCHAR[]) AS extra_columns,
       {json_field("metrics_argmax.accuracy", "DOUBLE")} AS accuracy,
       {json_field("metrics_argmax.f1_weighted", "DOUBLE")} AS f1_weighted,
       {json_field("metrics_argmax.roc_auc", "DOUBLE")} AS roc_auc,
       {json_field("metrics_argmax.average_precision", "DOUBLE")} AS average_precision,
       {json_field("metrics_threshold_sweep.best_threshold", "DOUBLE")} AS best_threshold,
       CASE WHEN doc IS NULL THEN NULL WHEN json_type(used) = 'ARRAY' THEN 'list'
            WHEN json_type(used) = 'VARCHAR' THEN 'auto' ELSE 'absent' END AS feature_source,
       CASE WHEN json_type(used) = 'ARRAY' THEN used::VARCHAR[] END AS feature_names
FROM (SELECT *, json_extract(doc, '$.hparams.feature_names_used') AS used FROM ({_BUNDLES}))
"""

APPEND_RUN_LOG_SQL = f"""
WITH runs AS (SELECT * FROM ({_BUNDLES}) WHERE doc IS NOT NULL)
SELECT * FROM (
    SELECT bundle_id, unnest(['tag', 'tag', 'tag', 'param', 'param']) AS kind,
           unnest(['phase', 'dataset', 'norm_type', 'device', 'checkpoint']) AS entry_key,
           unnest(['evaluation', string_split({json_field("dataset", "VARCHAR")}, '/')[-1], {json_field("norm_type", "VARCHAR")},
                   {json_field("device", "VARCHAR")}, string_split({json_field("model_checkpoint", "VARCHAR")}, '/')[-1]])
               AS text_value,
           NULL::DOUBLE AS num_value FROM runs
    UNION ALL SELECT bundle_id, 'param', 'input_size', NULL, {json_field("input_size", "DOUBLE")} FROM runs
    UNION ALL SELECT bundle_id, 'param', name, NULL, try_cast(json_extract_string(doc, '$.hparams.' || name) AS DOUBLE)
              FROM (SELECT *, unnest(['hidden_size', 'num_layers', 'dropout', 'num_classes']) AS name FROM runs)
    UNION ALL SELECT bundle_id, 'metric', metric, NULL, metric_value FROM ({_METRICS}))
WHERE text_value IS NOT NULL OR num_value IS NOT NULL
"""

COMPARE_RUNS_SQL = f"""
SELECT model_id, bundle_id, metric, metric_value,
       metric_value - lag(metric_value) OVER (PARTITION BY model_id, metric ORDER BY created_at, bundle_id) AS change,
       (rank() OVER (PARTITION BY model_id, metric ORDER BY metric_value DESC))::INTEGER AS place
FROM ({_METRICS}) WHERE model_id IS NOT NULL
"""

READ_STUDY_DOCS_SQL = f"""
SELECT model_id, study_name, entry_no, {json_field("number", "BIGINT")} AS trial_number,
       {json_field("state", "VARCHAR")} AS trial_state, {json_field("value", "DOUBLE")} AS objective,
       CASE WHEN json_type(doc, '$.params') = 'OBJECT' THEN struct_pack(
           {", ".join(f"{name} := {json_field(f'params.{name}', sql_type)}" for name, sql_type in TRIAL_PARAM_TYPES.items())}
       ) END AS params
FROM ({_LISTED_TRIALS})
"""

REGISTER_MODELS_SQL = rf"""
WITH files AS ({_LATEST_FILES}),
headers AS (
    SELECT model_id, string_split(string_split_regex(body, '\r?\n')[1], ',') AS header,
           if(list_contains(header, 'Class'), 'Class', header[-1]) AS label_col
    FROM files WHERE file_path = 'data/train.csv' AND string_split_regex(body, '\r?\n')[1] != ''),
saved AS (
    SELECT model_id, first(file_path ORDER BY ends_with(file_path, '_best.pth') DESC, modified_at DESC, file_id DESC)
               AS saved_path
    FROM files WHERE starts_with(file_path, 'models/') AND ends_with(file_path, '.pth') GROUP BY ALL),
fallbacks AS (
    SELECT model_id, file_path
    FROM (SELECT model_id,
                 'trials/' || first(trial_number ORDER BY objective DESC, entry_no) || '/state.pth' AS file_path
          FROM ({READ_STUDY_DOCS_SQL}) WHERE objective IS NOT NULL GROUP BY model_id)
    JOIN files USING (model_id, file_path))
SELECT model_id, label_col, [name FOR name IN header IF name != label_col] AS feature_names, 2 AS num_classes,
       {_study_settings("hidden_size", "num_layers", "dropout")},
       coalesce(saved_path, if(len(json_keys(doc, '$.best_params')) > 0, NULL, file_path)) AS checkpoint_path
FROM headers LEFT JOIN ({_STUDIES}) USING (model_id) LEFT JOIN saved USING (model_id)
LEFT JOIN fallbacks USING (model_id)
"""

DIAGNOSE_EVALUATIONS_SQL = f"""
WITH reports AS (
    SELECT *, {json_field("model_checkpoint", "VARCHAR")} AS used_path
    FROM ({READ_EVAL_BUNDLES_SQL}) JOIN ({_BUNDLES}) USING (bundle_id) WHERE readable),
measures AS (
    SELECT bundle_id, map(list(metric), list(metric_value)) AS m FROM ({_METRICS}) GROUP BY ALL),
models AS (SELECT model_id, feature_names AS pinned, checkpoint_path FROM ({REGISTER_MODELS_SQL})),
studies AS (
    SELECT model_id, max(objective) AS best_value FROM ({READ_STUDY_DOCS_SQL}) WHERE isfinite(objective) GROUP BY ALL)
SELECT bundle_id, model_id,
       CASE WHEN pinned IS NULL THEN 'unregistered' WHEN feature_names IS NULL THEN 'unpinned'
            WHEN feature_names = pinned THEN 'same' WHEN list_sort(feature_names) = list_sort(pinned) THEN 'reordered'
            ELSE 'different' END AS feature_check,
       string_split(used_path, '/')[-1] = string_split(checkpoint_path, '/')[-1] AS same_checkpoint,
       chosen_pos_index = 0 AS inverted,
       CASE WHEN m.support_pos > 0 AND m.support_neg > 0
            THEN (abs(m.recall_macro - 0.5) <= 1e-6)::INTEGER
                 + (abs(m.precision_macro - accuracy / 2) <= 1e-6)::INTEGER = 2
       END AS one_class,
       best_value - accuracy AS val_gap
FROM reports LEFT JOIN measures USING (bundle_id) LEFT JOIN models USING (model_id) LEFT JOIN studies USING (model_id)
"""

RESOLVE_HYPERPARAMETERS_SQL = f"""
WITH candidates AS (
    SELECT model_id, 'sidecar' AS source, {", ".join(map(_sidecar_setting, ALIASES))},
           try_cast(json_extract(doc, '$.feature_names') AS VARCHAR[]) AS feature_names,
           {json_field("label_col", "VARCHAR")} AS label_col
    FROM (SELECT *, CASE WHEN len(json_keys(doc, '$.best_params')) > 0 THEN json_extract(doc, '$.best_params')
                         WHEN len(json_keys(doc, '$.params')) > 0 THEN json_extract(doc, '$.params')
                         ELSE doc END AS section
          FROM ({_LATEST_FILES}) WHERE file_path = 'models/model_info.json')
    UNION ALL BY NAME
    SELECT model_id, 'study' AS source, {_study_settings("hidden_size", "num_layers", "dropout", "num_classes")}
    FROM ({_STUDIES})),
chosen AS (
    SELECT * REPLACE (coalesce(num_classes, 2) AS num_classes,
                      coalesce(experiment_name, 'fraud_detection_evaluation') AS experiment_name)
    FROM candidates WHERE hidden_size IS NOT NULL AND num_layers IS NOT NULL AND dropout IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY source) = 1)
SELECT * REPLACE (coalesce(source, 'none') AS source)
FROM (SELECT DISTINCT model_id FROM model_files) LEFT JOIN chosen USING (model_id)
"""
