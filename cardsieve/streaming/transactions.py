"""Streaming jobs over card transactions: scoring, feature profiling and the latest sequence per account."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from cardsieve.defaults import (
    FEATURES,
    MODEL_FEATURES,
    OPERATING_THRESHOLD,
    SEQUENCE_LENGTH,
)
from cardsieve.models import scoring
from cardsieve.models.base import Checkpoint
from cardsieve.operators import profiling, sequences
from cardsieve.operators.scaling import Scaler
from cardsieve.operators.schema import require_columns
from cardsieve.runtime.session import create_local_df
from cardsieve.sources.batch_tables import AppendTable, KeyedTable
from cardsieve.streaming.job import StreamJob

_SCORES_SCHEMA = (
    "txn_id bigint, account_id bigint, prob_fraud double, y_pred int, flagged boolean"
)
_PROFILE_SCHEMA = """
    feature string, feature_no int, n_rows bigint, n_missing bigint, n_values bigint,
    mean double, std double, data_min double, data_max double
"""
_ACCOUNT_SEQUENCES_SCHEMA = "account_id bigint, steps array<struct<txn_time: timestamp, txn_id: bigint, features: array<float>>>"


def scores(
    txns: DataFrame,
    checkpoint: Checkpoint,
    output_dir: str,
    threshold: float = OPERATING_THRESHOLD,
) -> StreamJob:
    """Deduplicate and score transactions. Duplicates can arrive arbitrarily late, so state retains every ID seen."""
    require_columns(txns, checkpoint.scaler.features, "features")
    table = AppendTable(txns.sparkSession, f"{output_dir}/scores", _SCORES_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = scoring.score(batch_df, checkpoint)
        flagged = (col("prob_fraud") >= threshold).alias("flagged")
        table.append(
            scored_df.select("txn_id", "account_id", "prob_fraud", "y_pred", flagged),
            batch_id,
        )

    required_columns = dict.fromkeys(
        ["txn_id", "account_id", *checkpoint.scaler.features]
    )
    deduplicated_df = txns.select(*required_columns).dropDuplicates(["txn_id"])
    return StreamJob(
        deduplicated_df, process_batch, table.read, output_dir, large_state=True
    )


def build_feature_profile_job(
    txns: DataFrame, output_dir: str, features: Sequence[str] = FEATURES
) -> StreamJob:
    """Upsert counts, moments, min and max per feature. The result can be passed directly to ``Scaler.from_rows``."""
    spark = txns.sparkSession
    table = KeyedTable(spark, f"{output_dir}/profile", _PROFILE_SCHEMA, ["feature"])
    profile = profiling.feature_moments(txns, features).withColumnRenamed(
        "column_no", "feature_no"
    )
    profile = profile.selectExpr("* EXCEPT (variance)", "sqrt(variance) AS std")

    def read_result() -> DataFrame:
        features_df = create_local_df(
            spark, enumerate(features), "feature_no int, feature string"
        )
        return features_df.join(table.read(), features_df.columns, "left").fillna(
            0, ["n_rows", "n_missing", "n_values"]
        )

    return StreamJob(
        profile, table.upsert, read_result, output_dir, "update", state_partitions=1
    )


def build_latest_sequences_job(
    txns: DataFrame,
    output_dir: str,
    features: Sequence[str] = MODEL_FEATURES,
    length: int = SEQUENCE_LENGTH,
) -> StreamJob:
    """Maintain the latest ``length`` transactions for each account.

    The latest transactions overall are a subset of the per-batch latest, so the table merges the per-batch results
    and a micro-batch never has to read the table.
    """

    def merge_versions(versions: DataFrame) -> DataFrame:
        return sequences.get_latest_steps(
            versions.select("account_id", inline("steps")), length
        )

    table = KeyedTable(
        txns.sparkSession,
        f"{output_dir}/accounts",
        _ACCOUNT_SEQUENCES_SCHEMA,
        ["account_id"],
        combine=merge_versions,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(sequences.get_latest_steps(batch_df, length), batch_id)

    def read_result() -> DataFrame:
        return table.read().selectExpr(
            "account_id",
            "steps.txn_id AS txn_ids",
            "steps.features AS model_input",
            "element_at(steps, -1).txn_time AS last_txn_time",
            f"size(steps) = {length} AS is_full",
        )

    return StreamJob(
        sequences.build_sequence_steps(txns, Scaler.identity(features)),
        process_batch,
        read_result,
        output_dir,
    )
