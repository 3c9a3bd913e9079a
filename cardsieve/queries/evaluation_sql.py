"""DuckDB SQL reference implementations of the exact evaluation queries."""


def safe_divide(numerator: str, denominator: str) -> str:
    """Build a SQL division expression that returns 0 when the denominator is zero."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def confusion_counts_sql(prediction: str) -> str:
    """Build the TN, FP, FN and TP aggregates for a boolean prediction expression."""
    return f"""
    count(*) FILTER (y_true = 0 AND NOT {prediction}) AS tn, count(*) FILTER (y_true = 0 AND {prediction}) AS fp,
    count(*) FILTER (y_true = 1 AND NOT {prediction}) AS fn, count(*) FILTER (y_true = 1 AND {prediction}) AS tp"""


def _curve_points_sql(source_sql: str, group_by: str = "run_id") -> str:
    return f"""
    SELECT *, (sum(pos) OVER downwards)::BIGINT AS tp, (sum(neg) OVER downwards)::BIGINT AS fp,
           sum(pos) OVER (PARTITION BY {group_by}) AS n_pos, sum(neg) OVER (PARTITION BY {group_by}) AS n_neg
    FROM (SELECT {group_by}, margin, count(*) FILTER (y_true = 1) AS pos, count(*) FILTER (y_true = 0) AS neg
          FROM ({source_sql}) GROUP BY ALL)
    WINDOW downwards AS (PARTITION BY {group_by} ORDER BY margin DESC)"""


def _auc_metrics_sql(source_sql: str, group_by: str = "run_id") -> str:
    return f"""
    SELECT {group_by}, n_pos::BIGINT AS n_pos, n_neg::BIGINT AS n_neg,
           sum(neg * (tp - pos / 2)) / nullif(n_pos * n_neg, 0) AS roc_auc,
           CASE WHEN n_pos * n_neg > 0 THEN sum(pos * tp / (tp + fp)) / n_pos END AS average_precision
    FROM ({_curve_points_sql(source_sql, group_by)}) GROUP BY {group_by}, n_pos, n_neg"""


def _threshold_sweep_sql(source_sql: str) -> str:
    return f"""
    SELECT run_id, step_no, threshold, tp, fp, fn, tn, {_WEIGHTED_F1} AS f1_weighted,
           {safe_divide("tp", "tp + fp")} AS "precision", tp / (tp + fn) AS recall,
           (tp + tn) / (tp + fp + fn + tn) AS accuracy
    FROM (SELECT run_id, step_no, threshold, {confusion_counts_sql("1 / (1 + exp(-margin)) >= threshold")}
          FROM (SELECT *, 0.01::DOUBLE + step_no * (0.98::DOUBLE / 98) AS threshold
                FROM (SELECT *, unnest(range(99))::INTEGER AS step_no FROM ({source_sql})))
          GROUP BY ALL)
    WHERE tp + fn > 0 AND tn + fp > 0"""


def _best(source_sql: str) -> str:
    return f"""
    SELECT run_id, step_no, threshold AS best_threshold, f1_weighted, "precision", recall, accuracy
    FROM ({_threshold_sweep_sql(source_sql)})
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY round(f1_weighted, 13) DESC, step_no) = 1"""


_HAS_VALID_LOGITS = (
    "len(logits) > 0 AND len([x FOR x IN logits IF isfinite(x)]) = len(logits)"
)
_ARGMAX = "(list_position(logits, list_max(logits)) - 1)::INTEGER"
_EXPONENTIALS = "[exp(x::DOUBLE - list_max(logits)::DOUBLE) FOR x IN logits]"
_PROBABILITY = "if(1 / (1 + exp(-margin)) < 1e-300, 0, 1 / (1 + exp(-margin)))"
_WEIGHTED_F1 = f"""
    ((tp + fn) * {safe_divide("2 * tp", "2 * tp + fp + fn")} + (tn + fp) * {safe_divide("2 * tn", "2 * tn + fp + fn")})
    / (tp + fp + fn + tn)"""
_MARGINS = f"""
    SELECT *, logits[2]::DOUBLE - logits[1]::DOUBLE AS margin FROM run_scores WHERE len(logits) = 2 AND {_HAS_VALID_LOGITS}"""

BINARY_ROWS = f"SELECT * FROM ({_MARGINS}) WHERE y_true IN (0, 1)"
FRAUD_METRICS = f"""
    (tp + tn) / (tp + fp + fn + tn) AS accuracy, {safe_divide("tp", "tp + fp")} AS "precision",
    {safe_divide("tp", "tp + fn")} AS recall, {safe_divide("2 * tp", "2 * tp + fp + fn")} AS f1"""

_ORIENTED_SCORES = f"""
    SELECT run_id, txn_id, y_true, (margin > 0)::INTEGER AS y_pred, if(roc_auc < 0.5, 0, 1) AS chosen_pos_index,
           if(roc_auc < 0.5, -margin, margin) AS margin
    FROM ({BINARY_ROWS}) JOIN ({_auc_metrics_sql(BINARY_ROWS)}) USING (run_id)"""
_CLASS_METRICS_CTES = f"""
predictions AS (SELECT run_id, y_true, {_ARGMAX} AS y_pred FROM run_scores WHERE y_true IS NOT NULL AND {_HAS_VALID_LOGITS}),
classes AS (SELECT run_id, y_true AS class FROM predictions UNION SELECT run_id, y_pred FROM predictions),
per_class AS (
    SELECT *, {safe_divide("correct", "called")} AS p, {safe_divide("correct", "support")} AS r, {safe_divide("2 * p * r", "p + r")} AS f
    FROM (SELECT run_id, class, count(*) FILTER (y_true = class) AS support, count(*) FILTER (y_pred = class) AS called,
                 count(*) FILTER (y_true = class AND y_pred = class) AS correct
          FROM classes JOIN predictions USING (run_id) GROUP BY ALL)),
per_run AS (
    SELECT run_id, sum(support)::BIGINT AS n_rows, sum(if(class = 1, support, 0))::BIGINT AS support_pos,
           sum(if(class = 0, support, 0))::BIGINT AS support_neg, sum(correct) / n_rows AS accuracy,
           sum(p * support) / n_rows AS precision_weighted, sum(r * support) / n_rows AS recall_weighted,
           sum(f * support) / n_rows AS f1_weighted,
           avg(p) AS precision_macro, avg(r) AS recall_macro, avg(f) AS f1_macro
    FROM per_class GROUP BY run_id)
"""

CLASS_PROBABILITIES_SQL = f"""
SELECT run_id, txn_id, y_true,
       [if(x / list_sum(weights) < 1e-300, 0, x / list_sum(weights)) FOR x IN weights] AS probabilities,
       CASE WHEN {_HAS_VALID_LOGITS} THEN {_ARGMAX} END AS y_pred
FROM (SELECT *, CASE WHEN {_HAS_VALID_LOGITS} THEN {_EXPONENTIALS} END AS weights FROM run_scores)
"""

FLAG_AT_THRESHOLD_SQL = f"""
SELECT run_id, txn_id, y_true, {_PROBABILITY} AS prob_pos, (margin > 0)::INTEGER AS y_pred
FROM ({_MARGINS}) WHERE prob_pos >= 0.08
"""

WEIGHTED_LOG_LOSS_SQL = f"""
SELECT run_id, count(*) AS n_rows, count(DISTINCT y_true)::INTEGER AS n_classes, avg(loss) AS log_loss,
       sum(weight * loss) / sum(weight) AS weighted_log_loss
FROM (SELECT *, ln(list_sum({_EXPONENTIALS})) + list_max(logits)::DOUBLE - logits[y_true + 1]::DOUBLE AS loss,
             1 / count(*) OVER (PARTITION BY run_id, y_true) AS weight
      FROM run_scores WHERE {_HAS_VALID_LOGITS} AND y_true BETWEEN 0 AND len(logits) - 1)
GROUP BY run_id
"""

CONFUSION_MATRIX_SQL = f"""
WITH {_CLASS_METRICS_CTES}
SELECT run_id, actual, predicted, coalesce(n, 0) AS n_rows, {safe_divide("100 * n", "support")} AS row_percent
FROM (SELECT run_id, class AS actual, support FROM per_class)
JOIN (SELECT run_id, class AS predicted FROM classes) USING (run_id)
LEFT JOIN (SELECT run_id, y_true AS actual, y_pred AS predicted, count(*) AS n FROM predictions GROUP BY ALL)
USING (run_id, actual, predicted)
"""

ARGMAX_METRICS_SQL = f"WITH {_CLASS_METRICS_CTES} SELECT * FROM per_run"

CLASSIFICATION_REPORT_SQL = f"""
WITH {_CLASS_METRICS_CTES}
SELECT run_id, class::VARCHAR AS line, p AS "precision", r AS recall, f AS f1, support FROM per_class
UNION ALL SELECT run_id, 'accuracy', NULL, NULL, accuracy, n_rows FROM per_run
UNION ALL SELECT run_id, 'macro avg', precision_macro, recall_macro, f1_macro, n_rows FROM per_run
UNION ALL SELECT run_id, 'weighted avg', precision_weighted, recall_weighted, f1_weighted, n_rows FROM per_run
"""

ROC_AUC_SQL = (
    f"SELECT run_id, n_pos, n_neg, roc_auc FROM ({_auc_metrics_sql(BINARY_ROWS)})"
)

AVERAGE_PRECISION_SQL = f"SELECT run_id, n_pos, n_neg, average_precision FROM ({_auc_metrics_sql(BINARY_ROWS)})"

POSITIVE_COLUMN_SQL = f"""
SELECT run_id, 1 - roc_auc AS auc_col0, roc_auc AS auc_col1, if(roc_auc < 0.5, 0, 1) AS chosen_pos_index
FROM ({_auc_metrics_sql(BINARY_ROWS)})
"""

ROC_CURVE_SQL = f"""
WITH corners AS (
    SELECT * FROM ({_curve_points_sql(BINARY_ROWS)}) WHERE n_pos * n_neg > 0
    WINDOW downwards AS (PARTITION BY run_id ORDER BY margin DESC)
    QUALIFY coalesce(lead(tp) OVER downwards - tp != tp - lag(tp) OVER downwards
                     OR lead(fp) OVER downwards - fp != fp - lag(fp) OVER downwards, true))
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY margin DESC) AS point_no, {_PROBABILITY} AS threshold,
       tp, fp, fp / n_neg AS fpr, tp / n_pos AS tpr FROM corners
UNION ALL SELECT DISTINCT run_id, 0, NULL, 0, 0, 0, 0 FROM corners
"""

PR_CURVE_SQL = f"""
WITH points AS (SELECT * FROM ({_curve_points_sql(BINARY_ROWS)}) WHERE n_pos * n_neg > 0)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY margin DESC) AS point_no, {_PROBABILITY} AS threshold,
       tp, fp, tp / (tp + fp) AS "precision", tp / n_pos AS recall FROM points
UNION ALL SELECT DISTINCT run_id, 0, NULL, 0, 0, 1, 0 FROM points
"""

THRESHOLD_SWEEP_SQL = _threshold_sweep_sql(BINARY_ROWS)

BEST_THRESHOLD_SQL = _best(BINARY_ROWS)

EVALUATE_RUNS_SQL = f"""
SELECT run_id, tp + fn AS support_pos, tn + fp AS support_neg, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
       {_WEIGHTED_F1} AS f1_weighted, chosen_pos_index, roc_auc, average_precision, best_threshold,
       best.f1_weighted AS f1_at_best, best."precision" AS precision_at_best, best.recall AS recall_at_best,
       best.accuracy AS accuracy_at_best
FROM (SELECT run_id, chosen_pos_index, {confusion_counts_sql("y_pred = 1")} FROM ({_ORIENTED_SCORES}) GROUP BY ALL)
JOIN ({_auc_metrics_sql(_ORIENTED_SCORES)}) USING (run_id) LEFT JOIN ({_best(_ORIENTED_SCORES)}) best USING (run_id)
"""

PREDICTIONS_TABLE_SQL = f"""
SELECT run_id, txn_id, y_true, y_pred, {_PROBABILITY} AS prob_pos, best_threshold,
       (prob_pos >= best_threshold)::INTEGER AS y_pred_at_best_t
FROM ({_ORIENTED_SCORES}) LEFT JOIN ({_best(_ORIENTED_SCORES)}) USING (run_id)
"""

METRICS_BY_CHANNEL_SQL = f"""
WITH scores AS (
    SELECT * FROM ({BINARY_ROWS}) LEFT JOIN (SELECT DISTINCT txn_id, channel FROM card_txns) USING (txn_id))
SELECT counts.*, {FRAUD_METRICS}, roc_auc
FROM (SELECT run_id, channel, {confusion_counts_sql("margin > 0")} FROM scores GROUP BY ALL) counts
JOIN ({_auc_metrics_sql("FROM scores", "run_id, channel")}) areas
ON counts.run_id = areas.run_id AND counts.channel IS NOT DISTINCT FROM areas.channel
"""
