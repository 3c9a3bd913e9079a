"""Profiling queries for the transaction table: data types, missing values, statistics and class balance."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.defaults import FEATURES, LABEL, MEASURES
from cardsieve.functions.numeric import utc_date
from cardsieve.operators import classes, missing, profiling
from cardsieve.plans import explore
from cardsieve.runtime.workspace import resolve_output_dir
from cardsieve.sources.tables import read_table

TEXT_COLUMNS = ("channel", "merchant", "memo")
ID_COLUMNS = ("txn_id", "account_id")


def inspect_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the table's shape and each column's type category, missing values and summary statistics."""
    return explore.inspect_table(
        read_table(spark, data_dir, "card_txns"), "comprehensive"
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, columns and missing values."""
    return profiling.table_shape(read_table(spark, data_dir, "card_txns"))


def column_types_and_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type and non-missing value count."""
    return profiling.column_types(read_table(spark, data_dir, "card_txns"))


def missing_values_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the columns with missing values, and write a report of which are missing together."""
    target_dir = resolve_output_dir(spark, "missing-values", output_dir)
    return explore.report_missing_values(
        read_table(spark, data_dir, "card_txns"), target_dir
    )


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per missingness pattern to identify missing values with a common cause."""
    return missing.missing_patterns(
        missing.missing_sets(read_table(spark, data_dir, "card_txns"))
    )


def missing_map_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing-value rate per UTC day and measure to show when an upstream feed failed."""
    txns = read_table(spark, data_dir, "card_txns").withColumn(
        "txn_day", utc_date("txn_time")
    )
    return missing.missing_heatmap(txns, MEASURES, ["txn_day"])


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each measure."""
    return profiling.describe_numeric(
        read_table(spark, data_dir, "card_txns"), MEASURES
    )


def describe_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature statistics per channel and class to compare fraudulent and legitimate transactions."""
    return profiling.describe_numeric(
        read_table(spark, data_dir, "card_txns"), FEATURES, ["channel", LABEL]
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's quartiles in a single pass, with a relative rank error of at most 0.001."""
    return profiling.approx_quartiles(
        read_table(spark, data_dir, "card_txns"), FEATURES
    )


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the non-null count, distinct count and mode of each text column."""
    return profiling.describe_categorical(
        read_table(spark, data_dir, "card_txns"), TEXT_COLUMNS
    )


def unique_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts for the ID and text columns."""
    return profiling.unique_counts(
        read_table(spark, data_dir, "card_txns"), [*ID_COLUMNS, *TEXT_COLUMNS]
    )


def approx_unique_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts for the ID and text columns without shuffling their values."""
    return profiling.approx_unique_counts(
        read_table(spark, data_dir, "card_txns"), [*ID_COLUMNS, *TEXT_COLUMNS]
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's row count and proportion to show the class imbalance."""
    return classes.class_distribution(read_table(spark, data_dir, "card_txns"))
