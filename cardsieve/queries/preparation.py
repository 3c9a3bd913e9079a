"""Transaction preprocessing queries: scaling, splitting, sampling, class weighting and sequence building."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.defaults import FEATURES, LABEL, MODEL_FEATURES, TXN_ID
from cardsieve.functions.numeric import vector
from cardsieve.operators import classes, sampling, scaling, schema, sequences
from cardsieve.plans import prepare
from cardsieve.runtime.session import create_local_df
from cardsieve.runtime.workspace import materialize, resolve_output_dir
from cardsieve.sources.model_store import ModelStore
from cardsieve.sources.tables import read_table, write_table

ORDER_RATIOS = sampling.SplitRatios(train=0.6, val=0.1, test=0.1)


def preprocess_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the label and the model features scaled to [0, 1], and write them as CSV alongside the scaler."""
    target_dir = resolve_output_dir(spark, "preprocess", output_dir)
    return prepare.preprocess(
        read_table(spark, data_dir, "card_txns"), target_dir, prepare.PrepareSettings()
    )


def fit_minmax_scaler(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a min-max scaler for downstream jobs, and return each feature's range and scale factor."""
    scaler_df = scaling.fit_scaler_table(
        read_table(spark, data_dir, "card_txns"), FEATURES
    )
    stats = scaler_df.collect()
    ModelStore(spark, resolve_output_dir(spark, "scaler", output_dir)).save_scaler(
        scaling.Scaler.from_rows(stats)
    )
    return create_local_df(spark, stats, scaler_df.schema)


def apply_saved_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each transaction's model input with the active model's saved scaler, in training feature order."""
    txns = read_table(spark, data_dir, "card_txns")
    scaler = ModelStore(spark, data_dir).load_scaler()
    return sequences.with_single_step_input(txns, scaler).select(
        TXN_ID, "model_input", LABEL
    )


def align_to_training_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw columns in the active model's training schema, matching its column order and precision."""
    training_schema = schema.TrainingSchema(
        ModelStore(spark, data_dir).load_scaler().features, LABEL
    )
    return schema.align_to_schema(
        read_table(spark, data_dir, "card_txns"), training_schema, keep=[TXN_ID]
    )


def scaled_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current feature values with each saved scaler's fitted range to detect drift."""
    txns = read_table(spark, data_dir, "card_txns")
    scalers = read_table(spark, data_dir, "saved_scalers")
    return scaling.check_scaler_ranges(txns, scalers, FEATURES)


def stratified_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign labelled transactions to exact-size train, validation and test splits, and write the full rows."""
    split_df = sampling.stratified_split(
        read_table(spark, data_dir, "card_txns"), LABEL, [TXN_ID]
    )
    written_df, _ = prepare.write_splits(
        split_df, f"{resolve_output_dir(spark, 'split', output_dir)}/splits", LABEL
    )
    return written_df.select(TXN_ID, LABEL, "split")


def split_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split orders 6:1:1, stratified by status string; write the splits and return their sizes and class balance."""
    label = "o_orderstatus"
    split_df = sampling.stratified_split(
        read_table(spark, data_dir, "orders"), label, ["o_orderkey"], ORDER_RATIOS
    )
    _, counts = prepare.write_splits(
        split_df, f"{resolve_output_dir(spark, 'split', output_dir)}/splits", label
    )
    return sampling.split_summary(counts.drop("percent")).withColumnRenamed(
        label, "label"
    )


def scale_on_train_only(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale all three splits, fitting only on the training split to avoid leakage; write the splits and scaler."""
    settings = prepare.PrepareSettings(file_format="parquet", fit_on_train=True)
    target_dir = resolve_output_dir(spark, "dataset", output_dir)
    dataset = prepare.prepare(
        read_table(spark, data_dir, "card_txns"), target_dir, settings, keep_whole=False
    )
    return dataset.rows.select(
        TXN_ID, LABEL, "split", vector(MODEL_FEATURES).alias("features")
    )


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random sample of exactly 20% of each class."""
    txns = read_table(spark, data_dir, "card_txns").select(TXN_ID, LABEL, "amount")
    return sampling.stratified_sample(txns, LABEL, [TXN_ID]).rows


def class_weights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return balanced class weights, and write the labelled transactions with their weights."""
    txns = read_table(spark, data_dir, "card_txns")
    weights = materialize(classes.balanced_weights(txns))
    weighted_df = classes.with_weights(
        txns.select(TXN_ID, *MODEL_FEATURES, LABEL), weights
    )
    write_table(
        weighted_df, f"{resolve_output_dir(spark, 'weights', output_dir)}/weighted_rows"
    )
    return weights


def build_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sliding windows of each transaction and its account's previous nine as input for a recurrent model."""
    txns = read_table(spark, data_dir, "card_txns")
    steps = sequences.build_sequence_steps(
        txns, scaling.Scaler.identity(MODEL_FEATURES), LABEL
    )
    return sequences.build_sliding_sequences(steps).select(
        "account_id", TXN_ID, "first_txn_id", LABEL, "model_input"
    )
