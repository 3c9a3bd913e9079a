"""Tests for the data preparation job and its persisted outputs."""

import logging

import numpy as np
import pytest

from cardsieve.defaults import FEATURES, MODEL_FEATURES
from cardsieve.errors import SchemaError
from cardsieve.operators import schema, sequences
from cardsieve.operators.scaling import FeatureRange, Scaler
from cardsieve.queries import preparation
from cardsieve.queries.preparation_sql import PREPROCESS_FEATURES_SQL
from cardsieve.sources.model_store import ModelStore
from cardsieve.sources.tables import read_table, write_table
from tests import brute_force
from tests.support import assert_same_rows, collect_records, stored

SPLITS = ("train", "val", "test")


def test_scaler_is_fit_on_train_split_only(spark, awkward_dir, tmp_path):
    rows = collect_records(
        preparation.scale_on_train_only(spark, awkward_dir, str(tmp_path))
    )
    txns_by_id = {txn["txn_id"]: txn for txn in stored(awkward_dir, "card_txns")}
    raw_features = np.array(
        [[txns_by_id[row["txn_id"]][name] for name in MODEL_FEATURES] for row in rows],
        float,
    )
    raw_features[~np.isfinite(raw_features)] = np.nan
    train_features = raw_features[[row["split"] == "train" for row in rows]]
    train_min = np.nanmin(train_features, axis=0)
    train_max = np.nanmax(train_features, axis=0)
    actual = np.array([row["features"] for row in rows], float)
    assert actual == pytest.approx(
        (raw_features - train_min) / (train_max - train_min), nan_ok=True
    )
    assert np.nanmax(actual) > 1 or np.nanmin(actual) < 0
    assert [
        feature_range.data_min
        for feature_range in ModelStore(spark, str(tmp_path)).load_scaler().ranges
    ] == list(train_min)


def test_refitting_overwrites_saved_scaler(spark, tiny_data_dir, awkward_dir, tmp_path):
    for source_dir in (tiny_data_dir, awkward_dir):
        preparation.fit_minmax_scaler(spark, source_dir, str(tmp_path))
    expected = Scaler.fit(read_table(spark, awkward_dir, "card_txns"), FEATURES)
    assert ModelStore(spark, str(tmp_path)).load_scaler() == expected


def test_class_weights_balance_total_weight_per_class(spark, awkward_dir, tmp_path):
    weights = collect_records(
        preparation.class_weights(spark, awkward_dir, str(tmp_path))
    )
    totals = dict(
        spark.read.parquet(f"{tmp_path}/weighted_rows")
        .groupBy("label")
        .sum("weight")
        .collect()
    )
    assert totals == pytest.approx(
        {
            row["label"]: np.mean([class_row["n_rows"] for class_row in weights])
            for row in weights
        }
    )


def test_schema_alignment_returns_float32_features_in_training_order(
    spark, awkward_dir
):
    def to_float32(value):
        return float(np.float32(value)) if brute_force.is_finite(value) else value

    expected = [
        {
            "txn_id": txn["txn_id"],
            **{name: to_float32(txn[name]) for name in MODEL_FEATURES},
            "label": txn["label"],
        }
        for txn in stored(awkward_dir, "card_txns")
    ]
    assert_same_rows(
        collect_records(preparation.align_to_training_schema(spark, awkward_dir)),
        expected,
    )


def test_training_schema_falls_back_to_last_column_as_label():
    training_schema = schema.TrainingSchema.capture(
        ["id", "b", "a", "outcome"], ignore=["id"]
    )
    assert training_schema == schema.TrainingSchema(("b", "a"), "outcome")
    assert training_schema.mismatch(["a", "c", "outcome"]) == {
        "missing": ["b"],
        "extra": ["c"],
    }


def test_rescaling_prescaled_data_matches_scaling_raw_data(spark):
    raw_df = spark.range(5).selectExpr("double(id) AS a", "3D * id AS b")
    model_scaler = Scaler((FeatureRange("a", 1.0, 3.0), FeatureRange("b", 6.0, 6.0)))
    upstream_scaler = Scaler.fit(raw_df, ["b", "a"])
    assert_same_rows(
        collect_records(
            model_scaler.after(upstream_scaler).transform(
                upstream_scaler.transform(raw_df)
            )
        ),
        collect_records(model_scaler.transform(raw_df)),
    )
    assert model_scaler.after(model_scaler) == Scaler.identity(["a", "b"])


def test_schema_error_lists_missing_scaler_features(spark):
    with pytest.raises(SchemaError, match="features: a, b"):
        sequences.with_single_step_input(
            spark.range(1), Scaler.identity(["a", "id", "b"])
        )
