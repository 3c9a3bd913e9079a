"""Summary statistics with exact quartiles, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

from cardsieve.operators.bins import Histogram
from cardsieve.runtime import settings
from cardsieve.runtime.workspace import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
STATISTICS = ("n_values", "mean", "std", "min_value", *QUARTILES, "max_value")

# Sixteen bins per power of two, so a quartile's bin typically holds about 1% of the values.
_SIGNIFICANT_BITS = 5
_NUM_SUB_BINS = 1024


def summarize(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``STATISTICS`` per group for the ``value`` column, which must be finite or null.

    Quartiles interpolate linearly between the two values around position q * (n - 1). The first pass
    computes the moments and a histogram, and the second selects the rows in the bins containing those values.
    """
    histogram = Histogram(
        df,
        by,
        _SIGNIFICANT_BITS,
        _NUM_SUB_BINS,
        few_rows=settings.hot_group_rows(df.sparkSession),
    )
    coarse_bins = histogram.coarse_bins(
        expr("avg(value) AS centre"), expr("var_pop(value) AS spread")
    )
    coarse_bins = materialize(
        _filter_quartile_bins(_with_group_moments(coarse_bins, by))
    )
    refined_bins = histogram.refined(
        coarse_bins.select(*by, "cell", "n", "low", "high", "below", "n_values"),
        adopt=lambda sub_bins: _filter_quartile_bins(
            _with_cumulative_counts(sub_bins, by)
        ),
    )
    return _aggregate_statistics(
        coarse_bins.unionByName(refined_bins, allowMissingColumns=True), by
    )


def _with_group_moments(bins: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the number of values ``below`` each coarse bin, and its group's count, min, max and moments."""
    cumulative_window = Window.partitionBy(*by).orderBy("cell")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = {
        "below": F.sum("n").over(cumulative_window) - col("n"),
        "n_values": F.sum("n").over(group_window),
        "mean": try_divide(
            expr("sum(n * centre)").over(group_window), F.sum("n").over(group_window)
        ),
        "min_value": F.min("low").over(group_window),
        "max_value": F.max("high").over(group_window),
    }
    sum_of_squares = expr("sum(n * (spread + (centre - mean) * (centre - mean)))").over(
        group_window
    )
    return bins.withColumns(columns).withColumn("squares", sum_of_squares)


def _with_cumulative_counts(sub_bins: DataFrame, by: Sequence[str]) -> DataFrame:
    parent_window = Window.partitionBy(*by, "parent_low").orderBy("low")
    n_below = col("parent_below") + F.sum("n").over(parent_window) - col("n")
    return sub_bins.withColumns({"below": n_below, "n_values": col("parent_n_values")})


def _filter_quartile_bins(bins: DataFrame) -> DataFrame:
    predicates = [
        _contains_quantile_sql(rounding, q)
        for q in QUARTILES.values()
        for rounding in ("floor", "ceil")
    ]
    return bins.where(" OR ".join(["n_values = 0", *predicates]))


def _contains_quantile_sql(rounding: str, q: float) -> str:
    """Return a SQL predicate for whether a bin contains the ``floor`` or ``ceil`` of quantile ``q``'s position."""
    return f"{rounding}({q}D * (n_values - 1)) BETWEEN below AND below + n - 1"


def _quantile_sql(q: float) -> str:
    lower = f"max(CASE WHEN low = high AND {_contains_quantile_sql('floor', q)} THEN low END)"
    upper = f"max(CASE WHEN low = high AND {_contains_quantile_sql('ceil', q)} THEN low END)"
    return f"{lower} + ({upper} - {lower}) * ({q}D * (max(n_values) - 1) % 1)"


def _aggregate_statistics(bins: DataFrame, by: Sequence[str]) -> DataFrame:
    std = """CASE WHEN max(n_values) < 2 THEN NULL
                  WHEN max(min_value) = max(max_value) THEN 0D
                  ELSE sqrt(max(squares) / (max(n_values) - 1)) END"""
    return bins.groupBy(*by).agg(
        expr("max(n_values) AS n_values"),
        expr("max(mean) AS mean"),
        expr(f"{std} AS std"),
        expr("max(min_value) AS min_value"),
        *(expr(f"{_quantile_sql(q)} AS {name}") for name, q in QUARTILES.items()),
        expr("max(max_value) AS max_value"),
    )
