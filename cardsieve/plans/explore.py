"""Exploratory data analysis: profiling, missing values and correlations between columns."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from cardsieve.errors import ConfigurationError, MissingInputError
from cardsieve.operators import correlation, density, distributions, missing, profiling
from cardsieve.operators.inspection import comprehensive_report, statistics_report
from cardsieve.operators.schema import NUMERIC, columns_of_kind
from cardsieve.runtime.session import run_concurrently, create_local_df
from cardsieve.sources.tables import write_table

logger = logging.getLogger(__name__)

Inspection = Callable[[DataFrame], DataFrame]
INSPECTIONS: dict[str, Inspection] = {
    "types": profiling.column_types,
    "summary": statistics_report,
    "comprehensive": comprehensive_report,
}

_HIGH_CORRELATIONS_SCHEMA = """
    feature_1 string, feature_2 string, n_pairs bigint, r double, strength string, direction string, place int
"""


def inspect_table(
    df: DataFrame | None, inspection: str | Inspection = "comprehensive"
) -> DataFrame:
    """Run one of ``INSPECTIONS`` or a custom callable. Log a warning and return no rows if ``df`` is empty."""
    if df is None:
        raise MissingInputError("There is no table to inspect")
    if not callable(inspection) and inspection not in INSPECTIONS:
        raise ConfigurationError(
            f"Unknown inspection '{inspection}'; choose from {', '.join(INSPECTIONS)}"
        )
    build_report = INSPECTIONS.get(inspection, inspection)
    if df.isEmpty():
        logger.warning("The table is empty")
        return build_report(df).limit(0)
    return build_report(df)


def report_missing_values(
    df: DataFrame, output_dir: str, kind: str | None = None
) -> DataFrame:
    """Write the missing-value co-occurrence patterns and return the columns that have missing values."""
    patterns = write_table(missing.missing_sets(df, kind), f"{output_dir}/missing_sets")
    return missing.columns_with_missing_values(patterns, df.schema)


def report_relations(
    df: DataFrame,
    output_dir: str,
    columns: Sequence[str] | None = None,
    threshold: float = correlation.HIGH_CORRELATION,
    max_plot_columns: int = distributions.MAX_PLOT_COLUMNS,
) -> DataFrame:
    """Write the data for a correlation heatmap and a pair plot, and return the highly correlated pairs.

    Uses all numeric columns by default. The pair plot is limited to the top ``max_plot_columns`` by variance.
    """
    spark = df.sparkSession
    numeric_cols = columns_of_kind(df, NUMERIC)
    columns = (
        numeric_cols
        if columns is None
        else [name for name in columns if name in numeric_cols]
    )
    if len(columns) < 2:
        logger.warning(
            "Relations need at least two numeric columns, but there are %d",
            len(columns),
        )
        return create_local_df(spark, [], _HIGH_CORRELATIONS_SCHEMA)

    def write_correlation_matrix() -> DataFrame:
        pairs = correlation.with_significance(
            correlation.column_correlations(df, columns)
        )
        return write_table(correlation.mirrored(pairs), f"{output_dir}/correlations")

    def write_pair_plot_data() -> None:
        plot_cols = distributions.select_plot_columns(df, columns, max_plot_columns)
        plots = {
            "pair_counts": distributions.pair_counts(df, plot_cols),
            "histograms": distributions.histograms(df, plot_cols),
            "density_curves": density.exact_kde_curves(df, plot_cols),
        }
        run_concurrently(
            spark,
            [
                partial(write_table, plot, f"{output_dir}/{name}")
                for name, plot in plots.items()
            ],
        )

    matrix, _ = run_concurrently(
        spark, [write_correlation_matrix, write_pair_plot_data]
    )
    return correlation.high_correlations(matrix, threshold)
