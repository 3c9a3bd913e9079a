"""Aggregations for histograms and pair plots. Output size is independent of the input row count."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import col, desc, expr, row_number

from cardsieve.functions.numeric import is_finite_sql
from cardsieve.functions.sql_text import array_literal, literal, quoted, text_at
from cardsieve.operators.profiling import feature_moments
from cardsieve.operators.reshape import stack_columns
from cardsieve.runtime.session import create_local_df

MAX_PLOT_COLUMNS = 8
HISTOGRAM_BINS = 50
PAIR_BINS = 20

_HISTOGRAM_SCHEMA = (
    "feature string, bin int, lower_edge double, upper_edge double, n_rows bigint"
)
_PAIR_COUNT_SCHEMA = (
    "feature_1 string, feature_2 string, bin_1 int, bin_2 int, n_rows bigint"
)


def top_variance_columns(
    df: DataFrame, columns: Sequence[str], max_columns: int = MAX_PLOT_COLUMNS
) -> DataFrame:
    """Return ``feature_moments`` for the highest-variance columns, with their rank in ``place``."""
    rank = row_number().over(Window.orderBy(desc("variance"), "column_no"))
    ranked_df = (
        feature_moments(df, columns).where("n_values > 1").withColumn("place", rank)
    )
    return ranked_df.where(col("place") <= max_columns)


def select_plot_columns(
    df: DataFrame, columns: Sequence[str], max_columns: int = MAX_PLOT_COLUMNS
) -> list[Row]:
    """Collect ``top_variance_columns`` in column order, as input for the plotting operators."""
    return sorted(
        top_variance_columns(df, columns, max_columns).collect(),
        key=lambda stats: stats.column_no,
    )


def histograms(
    df: DataFrame, ranges: Sequence[Row], n_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute equal-width histograms, including empty bins. ``ranges`` holds each column's finite min and max."""
    column_stats = [stats for stats in ranges if stats.n_values]
    if not column_stats:
        return create_local_df(df.sparkSession, [], _HISTOGRAM_SCHEMA)
    names = [stats.feature for stats in column_stats]
    min_sql = (
        f"get({array_literal(stats.data_min for stats in column_stats)}, column_no)"
    )
    span_sql = f"get({array_literal(stats.data_max - stats.data_min for stats in column_stats)}, column_no)"
    return (
        stack_columns(df, names)
        .where("value IS NOT NULL")
        .groupBy(
            "column_no", expr(f"{_bin_sql('value', min_sql, span_sql, n_bins)} AS bin")
        )
        .count()
        .groupBy("column_no")
        .agg(expr("map_from_entries(collect_list(struct(bin, count))) AS filled"))
        .withColumn(
            "bin", expr(f"explode(sequence(0, if({span_sql} = 0, 0, {n_bins - 1})))")
        )
        .select(
            text_at(names, "column_no").alias("feature"),
            "bin",
            expr(f"{min_sql} + bin * {span_sql} / {n_bins} AS lower_edge"),
            expr(f"{min_sql} + (bin + 1) * {span_sql} / {n_bins} AS upper_edge"),
            expr("nvl(filled[bin], 0) AS n_rows"),
        )
    )


def pair_counts(
    df: DataFrame, ranges: Sequence[Row], n_bins: int = PAIR_BINS
) -> DataFrame:
    """Compute an ``n_bins`` by ``n_bins`` 2D histogram for each column pair, omitting empty bins."""
    if len(ranges) < 2:
        return create_local_df(df.sparkSession, [], _PAIR_COUNT_SCHEMA)
    pairs = list(combinations(range(len(ranges)), 2))

    def column_bin_sql(stats: Row) -> str:
        min_and_span = literal(stats.data_min), literal(stats.data_max - stats.data_min)
        return f"if({is_finite_sql(stats.feature)}, {_bin_sql(quoted(stats.feature), *min_and_span, n_bins)}, NULL)"

    binned_df = df.selectExpr(
        *(f"{column_bin_sql(stats)} AS b{index}" for index, stats in enumerate(ranges))
    )
    # Encode the pair and both bin indices as a single integer, the cheapest possible grouping key.
    codes_sql = ", ".join(
        f"({index * n_bins} + b{i}) * {n_bins} + b{j}"
        for index, (i, j) in enumerate(pairs)
    )
    counts_df = (
        binned_df.selectExpr(f"explode(array({codes_sql})) AS code")
        .where("code IS NOT NULL")
        .groupBy("code")
        .count()
    )
    return counts_df.withColumn(
        "pair_no", expr(f"int(code div {n_bins * n_bins})")
    ).select(
        text_at([ranges[i].feature for i, _ in pairs], "pair_no").alias("feature_1"),
        text_at([ranges[j].feature for _, j in pairs], "pair_no").alias("feature_2"),
        expr(f"int(code div {n_bins} % {n_bins}) AS bin_1"),
        expr(f"code % {n_bins} AS bin_2"),
        expr("count AS n_rows"),
    )


def _bin_sql(value_sql: str, min_sql: str, span_sql: str, n_bins: int) -> str:
    return f"if({span_sql} = 0, 0, least(int(({value_sql} - {min_sql}) / {span_sql} * {n_bins}), {n_bins - 1}))"
