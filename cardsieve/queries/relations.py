"""Queries for feature correlations, feature-label correlations and feature distributions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from cardsieve.defaults import FEATURES, LABEL, MEASURES, MODEL_FEATURES
from cardsieve.operators import correlation, density, distributions, profiling
from cardsieve.plans import explore
from cardsieve.runtime.workspace import resolve_output_dir
from cardsieve.sources.tables import read_table

_PAIR_COLUMNS = ("feature_1", "feature_2", "n_pairs", "r")


def multivariate_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify and rank highly correlated feature pairs, and write the heatmap and pair plot data."""
    report_dir = resolve_output_dir(spark, "relations", output_dir)
    return explore.report_relations(
        read_table(spark, data_dir, "card_txns"), report_dir, MEASURES
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full Pearson correlation matrix of the measures using pairwise-complete rows."""
    pairs = correlation.column_correlations(
        read_table(spark, data_dir, "card_txns"), MEASURES
    )
    return correlation.mirrored(pairs).select(*_PAIR_COLUMNS)


def correlation_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation, p-value and statistical significance for each pair of measures."""
    pairs = correlation.column_correlations(
        read_table(spark, data_dir, "card_txns"), MEASURES
    ).where("i < j")
    return correlation.with_significance(pairs).select(
        *_PAIR_COLUMNS, "p_value", "significant", "significant_r"
    )


def correlation_strength_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlation strength and direction per class to compare fraud with legitimate transactions."""
    labelled_txns = read_table(spark, data_dir, "card_txns").where(
        col(LABEL).isNotNull()
    )
    pairs = correlation.column_correlations(labelled_txns, FEATURES, by=LABEL).where(
        "i < j"
    )
    return correlation.with_strength_and_direction(pairs).select(
        LABEL, *_PAIR_COLUMNS, "strength", "direction"
    )


def wide_vector_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between embedding dimensions."""
    pairs = correlation.vector_correlations(
        read_table(spark, data_dir, "embeddings"), "embedding"
    )
    return pairs.where("i < j").selectExpr(
        "i AS position_1", "j AS position_2", "n_pairs", "r"
    )


def select_by_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by correlation with the fraud label to cross-check ``MODEL_FEATURES``."""
    ranked = correlation.label_correlations(
        read_table(spark, data_dir, "card_txns"), FEATURES, LABEL
    )
    is_selected = expr(f"place <= {len(MODEL_FEATURES)} AND r IS NOT NULL")
    return ranked.withColumns(
        {"selected": is_selected, "in_use": col("feature").isin(*MODEL_FEATURES)}
    )


def top_variance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight highest-variance measures, which are used in the pair plot."""
    top_features = distributions.top_variance_columns(
        read_table(spark, data_dir, "card_txns"), MEASURES
    )
    return top_features.select("feature", "n_values", "variance", "place")


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2D histograms of the eight highest-variance measures, so the pair plot scales to any row count."""
    txns = read_table(spark, data_dir, "card_txns")
    return distributions.pair_counts(
        txns, distributions.select_plot_columns(txns, MEASURES)
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 50 equal-width bins for each feature."""
    txns = read_table(spark, data_dir, "card_txns")
    return distributions.histograms(
        txns, profiling.feature_ranges(txns, FEATURES).collect()
    )


def feature_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact KDE curves of the eight highest-variance measures for the pair plot diagonal."""
    txns = read_table(spark, data_dir, "card_txns")
    return density.exact_kde_curves(
        txns, distributions.select_plot_columns(txns, MEASURES)
    )


def approx_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binned KDE curves per feature and class, accurate to within 1% of the peak density."""
    labelled_txns = read_table(spark, data_dir, "card_txns").where(
        col(LABEL).isNotNull()
    )
    return density.binned_kde_curves(labelled_txns, FEATURES, [LABEL])
