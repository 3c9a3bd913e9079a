"""Compare models by scoring stored checkpoints on the same data or by evaluating saved run scores."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, inline, lit, struct, when

from cardsieve.defaults import EVALUATION_EXPERIMENT, LABEL
from cardsieve.functions import outcomes
from cardsieve.functions.sql_text import quoted
from cardsieve.models import scoring
from cardsieve.models.base import Checkpoint
from cardsieve.operators import evaluation, ranking
from cardsieve.operators.scaling import Scaler
from cardsieve.operators.schema import NUMERIC, columns_of_kind
from cardsieve.runtime.session import run_concurrently, create_local_df
from cardsieve.runtime.skew import ensure_parallelism
from cardsieve.runtime.workspace import materialize, staged
from cardsieve.sources.model_store import ModelStore, TensorListing
from cardsieve.sources.run_log import RunLog
from cardsieve.sources.tables import write_table

logger = logging.getLogger(__name__)


def compare_checkpoints(
    df: DataFrame, store: ModelStore, label: str = LABEL
) -> DataFrame:
    """Report the status of every stored checkpoint and evaluate the valid ones on the same labelled rows.

    Each pass over the data scores as many checkpoints as fit in memory.
    """
    spark = df.sparkSession
    numeric_cols = columns_of_kind(df, NUMERIC)
    catalog = list(store.catalog())
    scalers = {listing.name: scaler for listing, scaler in catalog}
    status_rows = [
        (
            listing.name,
            listing.norm_type,
            _get_checkpoint_status(listing, scaler, numeric_cols),
        )
        for listing, scaler in catalog
    ]
    valid_listings = [
        listing
        for (listing, _), (*_, status) in zip(catalog, status_rows, strict=True)
        if status == "ok"
    ]

    labelled = ensure_parallelism(df.where(f"{quoted(label)} IN (0, 1)")).withColumn(
        "y_true", F.col(label).cast("int")
    )
    score_batches = [
        create_local_df(spark, [], "y_true int, checkpoint_name string, margin double")
    ]
    for models in store.fetch_in_passes(valid_listings):
        checkpoints = [
            Checkpoint(name, model, scalers[name]) for name, model in models.items()
        ]
        score_batches.append(staged(_compute_margins(labelled, checkpoints)))
    metrics = ranking.compute_auc_metrics(
        reduce(DataFrame.union, score_batches), ["checkpoint_name"]
    )

    statuses = create_local_df(
        spark, status_rows, "checkpoint_name string, norm_type string, status string"
    )
    metric_cols = {
        "n_rows": expr("tn + fp + fn + tp"),
        "accuracy": outcomes.metric_column("accuracy"),
        "f1": outcomes.metric_column("f1"),
        "auc_col1": F.col("roc_auc"),
        "chosen_pos_index": expr("nvl(chosen_pos_index, 1)"),
    }
    joined = statuses.join(metrics, "checkpoint_name", "left").fillna(
        0, outcomes.OUTCOMES
    )
    is_valid = expr("status = 'ok'")
    return joined.select(
        *statuses.columns,
        *(when(is_valid, col).alias(name) for name, col in metric_cols.items()),
    )


def evaluate_runs(scores: DataFrame, output_dir: str, run_log: RunLog) -> DataFrame:
    """Evaluate each binary classification run, write its JSON bundle, and log and return the metrics."""
    metrics = materialize(
        evaluation.evaluate(ranking.ranked_points(ranking.filter_binary_rows(scores)))
    )
    bundles = metrics.select("run_id", *evaluation.bundle_sections())
    tasks = [
        lambda: write_table(bundles, f"{output_dir}/bundles", "json"),
        lambda: run_log.append(evaluation.log_entries(metrics), EVALUATION_EXPERIMENT),
    ]
    run_concurrently(scores.sparkSession, tasks)
    return metrics


def _get_checkpoint_status(
    listing: TensorListing, scaler: Scaler, columns: Sequence[str]
) -> str:
    status = listing.status(scaler.features)
    if status == "ok" and (
        missing := [name for name in scaler.features if name not in columns]
    ):
        logger.warning(
            "Checkpoint '%s' is left out: the table lacks features: %s",
            listing.name,
            ", ".join(missing),
        )
        return "bad_features"
    return status


def _compute_margins(df: DataFrame, checkpoints: Sequence[Checkpoint]) -> DataFrame:
    margin_structs = [
        struct(
            lit(ckpt.name).alias("checkpoint_name"),
            scoring.margin(ckpt).alias("margin"),
        )
        for ckpt in checkpoints
    ]
    return df.select("y_true", inline(array(*margin_structs))).where(
        "margin IS NOT NULL"
    )
