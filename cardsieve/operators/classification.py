"""Classification metrics for any number of classes and runs.

Rows are first counted per run, true class and predicted class. Map-side aggregation lets this scale
to runs of any size, and the remaining steps operate on the small table of counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    format_number,
    format_string,
    lit,
    transform,
    when,
)

from cardsieve.functions import logits
from cardsieve.functions.numeric import is_finite_array, safe_divide_sql

RUN_KEYS = ("run_id",)
CLASS_METRICS = ("precision", "recall", "f1")
AVERAGED_METRICS = tuple(
    f"{name}_{average}" for average in ("weighted", "macro") for name in CLASS_METRICS
)


def with_probabilities(scores: DataFrame) -> DataFrame:
    """Add ``probabilities`` and ``y_pred`` from ``logits``; both are null unless all logits are finite."""
    finite = is_finite_array("logits")
    return scores.withColumns(
        {
            "probabilities": when(finite, logits.softmax("logits")),
            "y_pred": when(finite, logits.argmax("logits")),
        }
    )


def labelled_predictions(scores: DataFrame) -> DataFrame:
    """Filter to rows with a label and finite logits, and add ``y_pred``."""
    valid_df = scores.where(col("y_true").isNotNull() & is_finite_array("logits"))
    return valid_df.withColumn("y_pred", logits.argmax("logits"))


def confusion_counts(predictions: DataFrame, by: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Compute ``n_rows`` for each observed (``actual``, ``predicted``) pair, as input to the downstream metrics."""
    cells = predictions.groupBy(
        *by, expr("y_true AS actual"), expr("y_pred AS predicted")
    )
    # Repartition by run once, so that later aggregations and windows need no further shuffle.
    return cells.agg(expr("count(*) AS n_rows")).repartition(*by)


def counts_from_outcomes(
    outcomes: DataFrame, by: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Unpivot precomputed ``tn``, ``fp``, ``fn`` and ``tp`` columns into the ``confusion_counts`` format."""
    unpivot_sql = "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, n_rows)"
    return outcomes.select(*by, expr(unpivot_sql)).where("n_rows > 0").repartition(*by)


def confusion_matrix(counts: DataFrame, by: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Build the dense confusion matrix over all observed actual or predicted classes, with row percentages."""
    placeholder = "struct(predicted AS actual, predicted, 0L AS n_rows)"
    cells = counts.select(
        *by, expr(f"inline(array(struct(actual, predicted, n_rows), {placeholder}))")
    )
    matrix_rows = cells.groupBy(*by, "actual").agg(
        expr(
            "map_from_entries(collect_list(CASE WHEN n_rows > 0 THEN struct(predicted, n_rows) END)) AS filled"
        ),
        expr("sum(n_rows) AS support"),
    )
    matrix_rows = matrix_rows.withColumn(
        "classes", collect_list("actual").over(Window.partitionBy(*by))
    )
    n_rows = "nvl(try_element_at(filled, predicted), 0)"
    return matrix_rows.withColumn("predicted", explode("classes")).select(
        *by,
        "actual",
        "predicted",
        expr(f"{n_rows} AS n_rows"),
        expr(f"{safe_divide_sql(f'100 * {n_rows}', 'support')} AS row_percent"),
    )


def class_summary(counts: DataFrame, by: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Compute each run's row count, class support, accuracy, ``AVERAGED_METRICS`` and ``report`` lines."""
    agg_exprs = [
        "sum(support) AS n_rows",
        "sum(if(class = 1, support, 0)) AS support_pos",
        "sum(if(class = 0, support, 0)) AS support_neg",
        "sum(correct) / sum(support) AS accuracy",
        *(
            f"sum({name} * support) / sum(support) AS {name}_weighted"
            for name in CLASS_METRICS
        ),
        *(f"avg({name}) AS {name}_macro" for name in CLASS_METRICS),
        "sort_array(collect_list(struct(class, precision, recall, f1, support))) AS classes",
    ]
    runs = _per_class_metrics(counts, by).groupBy(*by).agg(*map(expr, agg_exprs))

    class_line = _report_line_sql(
        "string(one.class)", "one.precision", "one.recall", "one.f1", "one.support"
    )
    summary_lines = [
        _report_line_sql(
            "'accuracy'", "double(NULL)", "double(NULL)", "accuracy", "n_rows"
        ),
        _report_line_sql(
            "'macro avg'", "precision_macro", "recall_macro", "f1_macro", "n_rows"
        ),
        _report_line_sql(
            "'weighted avg'",
            "precision_weighted",
            "recall_weighted",
            "f1_weighted",
            "n_rows",
        ),
    ]
    report_sql = f"concat(transform(classes, one -> {class_line}), array({', '.join(summary_lines)}))"
    return runs.withColumn("report", expr(report_sql)).drop("classes")


def format_report(report_col: str = "report") -> Column:
    """Format the lines in ``report_col`` as a plain-text classification report with four decimal places."""
    line_format = "%12s %10s%10s%10s%10s"

    def format_line(line: Column, index: Column) -> Column:
        metrics = [
            coalesce(format_number(line[name], 4), lit("")) for name in CLASS_METRICS
        ]
        separator = when((index == 0) | (line["line"] == "accuracy"), "\n").otherwise(
            ""
        )
        return concat(
            separator,
            format_string(line_format, line["line"], *metrics, line["support"]),
        )

    header = line_format % ("", "precision", "recall", "f1-score", "support")
    return concat_ws("\n", lit(header), transform(report_col, format_line))


def format_titled_reports(summary: DataFrame, title_col: str) -> DataFrame:
    """Format each ``class_summary`` row as a report titled by ``title_col``, ready to write as text."""
    return summary.select(
        format_string(f"{title_col} %s\n%s\n", title_col, format_report()).alias(
            "value"
        )
    )


def log_loss(scores: DataFrame, by: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Compute each run's mean cross-entropy, both unweighted and with balanced class weights.

    Balancing gives every class the same total weight, so the weighted loss is the mean of the per-class means.
    """
    valid_df = scores.where(
        is_finite_array("logits") & expr("y_true BETWEEN 0 AND size(logits) - 1")
    )
    class_losses = valid_df.groupBy(*by, "y_true").agg(
        expr("count(*) AS n"),
        F.sum(logits.cross_entropy("logits", "y_true")).alias("loss"),
    )
    agg_exprs = (
        "sum(n) AS n_rows",
        "int(count(*)) AS n_classes",
        "sum(loss) / sum(n) AS log_loss",
        "avg(loss / n) AS weighted_log_loss",
    )
    return class_losses.groupBy(*by).agg(*map(expr, agg_exprs))


def _per_class_metrics(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute per-class ``support``, ``correct`` and metrics. Each cell counts for its true and predicted class."""
    contributions_sql = """inline(array(
        struct(actual AS class, n_rows AS support, 0L AS called, if(actual = predicted, n_rows, 0L) AS correct),
        struct(predicted AS class, 0L AS support, n_rows AS called, 0L AS correct)))"""
    return (
        counts.select(*by, expr(contributions_sql))
        .groupBy(*by, "class")
        .agg(
            expr("sum(support) AS support"),
            expr("sum(correct) AS correct"),
            expr(safe_divide_sql("sum(correct)", "sum(called)")).alias("precision"),
            expr(safe_divide_sql("sum(correct)", "sum(support)")).alias("recall"),
            expr(
                safe_divide_sql("2 * sum(correct)", "sum(called) + sum(support)")
            ).alias("f1"),
        )
    )


def _report_line_sql(
    label: str, precision: str, recall: str, f1: str, support: str
) -> str:
    return f"struct({label} AS line, {precision} AS precision, {recall} AS recall, {f1} AS f1, {support} AS support)"
