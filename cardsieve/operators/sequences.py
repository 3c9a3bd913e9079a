"""Build input sequences for a recurrent model from each account's transaction history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, desc, expr, row_number, struct

from cardsieve.defaults import SEQUENCE_LENGTH
from cardsieve.functions.numeric import all_finite
from cardsieve.operators.ordered import distinct_by_group, ordered_groups
from cardsieve.operators.scaling import Scaler
from cardsieve.operators.schema import require_columns


def with_single_step_input(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Add ``model_input``: the row's scaled features as a sequence of length one."""
    require_columns(df, scaler.features, "features")
    return df.withColumn("model_input", array(scaler.vector("float")))


def build_sequence_steps(
    txns: DataFrame, scaler: Scaler, *extra_cols: str, element_type: str = "float"
) -> DataFrame:
    """Return the transactions that are valid sequence steps, with their scaled ``features``."""
    require_columns(txns, scaler.features, "features")
    valid_txns = txns.where(
        expr("account_id IS NOT NULL AND txn_time IS NOT NULL")
        & all_finite(scaler.features)
    )
    return valid_txns.select(
        "account_id",
        "txn_id",
        "txn_time",
        *extra_cols,
        scaler.vector(element_type).alias("features")
    )


def build_sliding_sequences(
    steps: DataFrame, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return each transaction that ends a complete sequence, with ``first_txn_id`` and ``model_input``.

    Duplicates are counted once. High-volume accounts are split into time ranges that are processed in parallel.
    """
    packed_df = steps.withColumn("_step", struct("txn_id", "features")).drop("features")
    account_groups = ordered_groups(
        packed_df, ["account_id"], ["unix_micros(txn_time)", "txn_id"]
    )
    complete_df = account_groups.with_history("_history", "_step", length).rows.where(
        "_history[0] IS NOT NULL"
    )
    sequences = complete_df.selectExpr(
        "*", "_history[0].txn_id AS first_txn_id", "_history.features AS model_input"
    )
    return sequences.drop("_step", "_history")


def get_latest_steps(steps: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Collect each account's latest ``length`` transactions into a ``steps`` array, oldest first.

    Spark also applies the ``row_number`` limit before the shuffle, so each task shuffles at most
    ``length`` rows even for a high-volume account.
    """
    recency_rank = row_number().over(
        Window.partitionBy("account_id").orderBy(desc("txn_time"), desc("txn_id"))
    )
    ranked_df = distinct_by_group(steps, ["account_id"], "txn_id").withColumn(
        "recency", recency_rank
    )
    latest_df = ranked_df.where(col("recency") <= length)
    sorted_steps = expr(
        "sort_array(collect_list(struct(txn_time, txn_id, features))) AS steps"
    )
    return latest_df.groupBy("account_id").agg(sorted_steps)
