"""Tests for scoring with saved models, checked against a reference float64 forward pass."""

import json
from collections import defaultdict
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from cardsieve import schemas
from cardsieve.errors import CheckpointError, SizeLimitError
from cardsieve.plans import uploads as upload_plans
from cardsieve.plans.evaluate import evaluate_published
from cardsieve.queries import scoring, uploads
from cardsieve.runtime.session import create_local_df
from cardsieve.sources import model_store
from cardsieve.sources.model_store import ModelStore
from cardsieve.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_records,
    run_sql,
    get_reference_sql,
    stored,
    write_rows,
)

FLOAT32_TOLERANCE = {"rel_tol": 0, "abs_tol": 1e-5}


def prediction_from_margin(margin):
    if margin is None:
        return {"prob_fraud": None, "y_pred": None}
    return {"prob_fraud": float(brute_force.sigmoid(margin)), "y_pred": int(margin > 0)}


def copy_tables(source_dir, target_dir, **transforms):
    """Copy the scoring input tables, applying optional transforms keyed by table name."""
    table_schemas = {"card_txns": schemas.CARD_TXNS_SCHEMA} | schemas.FIXED_SCHEMAS
    for name in ("card_txns", "model_weights", "saved_scalers"):
        write_rows(
            target_dir / f"{name}.parquet",
            table_schemas[name],
            transforms.get(name, list)(stored(source_dir, name)),
        )
    return str(target_dir)


def in_use(checkpoint_name):
    return lambda rows: [
        row | {"checkpoint_name": "best"}
        for row in rows
        if row["checkpoint_name"] == checkpoint_name
    ]


def test_transaction_scores_match_reference_forward_pass(spark, awkward_dir, tmp_path):
    reference_scores = brute_force.score_transactions(awkward_dir)
    expected = [
        {"txn_id": txn["txn_id"], **prediction_from_margin(margin)}
        for txn, margin in reference_scores
    ]
    assert any(margin is None for _, margin in reference_scores)
    actual = collect_records(
        scoring.score_transactions(spark, awkward_dir, str(tmp_path))
    )
    assert_same_rows(actual, expected, **FLOAT32_TOLERANCE)
    assert spark.read.parquet(f"{tmp_path}/scores").count() == len(expected)


def test_sequences_span_block_boundaries_of_skewed_account(
    spark, awkward_dir, as_if_large
):
    tensors = brute_force.load_tensors(awkward_dir)
    scale = brute_force.load_scaler(awkward_dir)
    steps_by_account = defaultdict(dict)
    for txn in stored(awkward_dir, "card_txns"):
        if txn["account_id"] is not None and txn["txn_time"] and scale(txn):
            steps_by_account[txn["account_id"]][txn["txn_time"], txn["txn_id"]] = scale(
                txn
            )
    expected = []
    for account_id, steps in steps_by_account.items():
        sorted_keys = sorted(steps)
        for end in range(10, len(sorted_keys) + 1):
            margin = brute_force.compute_margin(
                tensors, [steps[key] for key in sorted_keys[end - 10 : end]]
            )
            expected.append(
                {
                    "account_id": account_id,
                    "txn_id": sorted_keys[end - 1][1],
                    **prediction_from_margin(margin),
                }
            )
    assert_same_rows(
        collect_records(scoring.score_sequences(spark, awkward_dir)),
        expected,
        **FLOAT32_TOLERANCE,
    )


@pytest.mark.parametrize("extremes", [(1e16, -1e20), (1e300, 1e39), (-300.0, 1e7)])
def test_extreme_inputs_are_not_clipped(spark, data_dir, extremes):
    model = ModelStore(spark, data_dir).load_model()
    tensors = brute_force.load_tensors(data_dir)
    rng = np.random.default_rng(0)
    inputs = rng.permuted(
        np.column_stack([np.tile(extremes, (200, 1)), rng.random((200, 10))]), axis=1
    )
    inputs_df = create_local_df(
        spark, [(features,) for features in inputs.tolist()], "x array<double>"
    ).coalesce(1)
    actual = [
        margin
        for (margin,) in inputs_df.select(
            model.margin([f"x[{index}]" for index in range(12)])
        ).collect()
    ]
    assert actual == pytest.approx(
        [brute_force.compute_margin(tensors, [features]) for features in inputs],
        abs=1e-9,
    )


def test_compare_checkpoints_evaluates_only_valid_checkpoints(
    spark, awkward_dir, as_if_large
):
    actual = collect_by_key(
        scoring.compare_checkpoints(spark, awkward_dir), "checkpoint_name"
    )
    assert {
        name: (row["norm_type"], row["status"]) for name, row in actual.items()
    } == {
        "best": ("layer", "ok"),
        "winter": ("batch", "ok"),
        "plain": ("none", "ok"),
        "unfinished": ("layer", "bad_tensors"),
        "widened": ("layer", "bad_features"),
    }
    for name, row in actual.items():
        metrics = [
            row[column]
            for column in ("n_rows", "accuracy", "f1", "auc_col1", "chosen_pos_index")
        ]
        if row["status"] != "ok":
            assert metrics == [None] * 5
            continue
        y, margins = brute_force.get_labels_and_margins(awkward_dir, name)
        _, fraud_metrics = brute_force.compute_class_metrics(
            **brute_force.compute_confusion_counts(y, margins > 0)
        )
        auc = brute_force.roc_auc(y, margins)
        assert metrics == pytest.approx(
            [
                len(y),
                np.mean((margins > 0) == y),
                fraud_metrics["f1"],
                auc,
                int(auc >= 0.5),
            ]
        )


@pytest.mark.parametrize(
    ("change", "message"),
    [
        (
            lambda rows: [row for row in rows if row["tensor"] != "fc2.bias"],
            "missing tensors: fc2.bias",
        ),
        (
            lambda rows: [*rows, in_use("best")(rows)[0] | {"tensor": "fc4.bias"}],
            "surplus tensors: fc4.bias",
        ),
        (
            lambda rows: [
                row | {"weights": [0.0]} if row["tensor"] == "fc3.bias" else row
                for row in rows
            ],
            "misshapen",
        ),
        (
            lambda rows: [row for row in rows if not row["tensor"].startswith("gru.")],
            "missing tensors: gru",
        ),
        (in_use("widened"), "trained on 14 features but its scaler lists 12"),
        (in_use("absent"), "does not exist"),
    ],
)
def test_invalid_checkpoint_raises_descriptive_error(
    spark, tiny_data_dir, tmp_path, change, message
):
    with pytest.raises(CheckpointError, match=message):
        ModelStore(
            spark, copy_tables(tiny_data_dir, tmp_path, model_weights=change)
        ).load()


def test_loading_oversized_model_raises_size_limit_error(spark, data_dir, monkeypatch):
    monkeypatch.setattr(model_store, "MAX_PARAMETERS", 1000)
    with pytest.raises(SizeLimitError):
        ModelStore(spark, data_dir).load()


def test_compare_checkpoints_skips_oversized_checkpoints(
    spark, tiny_data_dir, monkeypatch, caplog
):
    param_counts = {
        listing.name: listing.n_parameters
        for listing, _ in ModelStore(spark, tiny_data_dir).catalog()
    }
    *others, largest = sorted(("best", "plain", "winter"), key=param_counts.get)
    monkeypatch.setattr(model_store, "MAX_PARAMETERS", param_counts[largest] - 1)
    monkeypatch.setattr(model_store, "MAX_CATALOG_ROWS", 40)
    actual = collect_by_key(
        scoring.compare_checkpoints(spark, tiny_data_dir), "checkpoint_name"
    )
    assert (actual[largest]["status"], actual[largest]["n_rows"]) == ("too_large", None)
    assert (
        all(actual[name]["n_rows"] > 0 for name in others)
        and f"'{largest}' is left out" in caplog.text
    )


@pytest.mark.parametrize("label", [0, None])
def test_probability_metrics_are_null_without_both_classes(
    spark, tiny_data_dir, tmp_path, label
):
    source_dir = copy_tables(
        tiny_data_dir,
        tmp_path,
        card_txns=lambda rows: [row | {"label": label} for row in rows[:20]],
    )
    (summary,) = collect_records(scoring.evaluate_model(spark, source_dir))
    assert (
        summary["n_skipped"] + summary["support_neg"],
        summary["chosen_pos_index"],
    ) == (20, 1)
    assert {
        summary[name]
        for name in ("auc_col0", "roc_auc", "average_precision", "best_threshold")
    } == {None}


def test_sampled_metrics_approximate_full_dataset_metrics(spark, awkward_dir):
    (row,) = collect_records(scoring.sampled_metrics(spark, awkward_dir))
    y, margins = brute_force.get_labels_and_margins(awkward_dir)
    assert row["rows_available"] == len(y)
    for label, count_col, correct_col, incorrect_col in (
        (1, "positives_used", "tp", "fn"),
        (0, "negatives_used", "tn", "fp"),
    ):
        assert (
            row[count_col]
            == row[correct_col] + row[incorrect_col]
            == round(np.sum(y == label) / 5)
        )
        assert abs(
            row[correct_col] / row[count_col]
            - np.mean((margins[y == label] > 0) == label)
        ) <= 2.5 / np.sqrt(row[count_col])


def test_evaluate_uploads_scores_stratified_sample_without_scaling(
    spark, awkward_dir, tmp_path, caplog
):
    report = collect_by_key(
        uploads.evaluate_uploads(spark, awkward_dir, str(tmp_path)), "upload_id"
    )
    tensors = brute_force.load_tensors(awkward_dir)
    lines = run_sql(get_reference_sql(uploads.load_uploads), awkward_dir)
    statuses = {
        row["upload_id"]: row["status"]
        for row in run_sql(get_reference_sql(uploads.check_upload_schemas), awkward_dir)
    }
    assert {upload_id: row["status"] for upload_id, row in report.items()} == statuses
    for upload in stored(awkward_dir, "csv_uploads"):
        row = report[upload["upload_id"]]
        if row["status"] != "ok":
            assert set(list(row.values())[2:]) == {None}
            continue
        percent = (
            upload["sample_percent"]
            if upload["sample_percent"] in range(1, 101)
            else 20
        )
        upload_lines = [
            line for line in lines if line["upload_id"] == upload["upload_id"]
        ]
        y = [line["label"] for line in upload_lines]
        full_counts = brute_force.compute_confusion_counts(
            y,
            [
                brute_force.compute_margin(tensors, [line["features"]]) > 0
                for line in upload_lines
            ],
        )
        assert (row["percent_used"], row["rows_available"]) == (
            percent,
            len(upload_lines),
        )
        assert (
            row["tp"] + row["fn"]
            == row["positives_used"]
            == round(y.count(1) * percent / 100)
        )
        assert (
            row["tn"] + row["fp"]
            == row["rows_used"] - row["positives_used"]
            == round(y.count(0) * percent / 100)
        )
        assert all(row[name] <= count for name, count in full_counts.items())
        assert row["f1"] == pytest.approx(
            brute_force.compute_class_metrics(*(row[name] for name in full_counts))[1][
                "f1"
            ]
        )

    rejected_ids = {
        upload_id for upload_id, status in statuses.items() if status != "ok"
    }
    assert (
        set(collect_by_key(spark.read.parquet(f"{tmp_path}/refused"), "upload_id"))
        == rejected_ids
    )
    assert f"{len(rejected_ids)} uploads were refused" in caplog.text
    confusion_cells = collect_records(
        spark.read.parquet(f"{tmp_path}/confusion_matrices")
    )
    assert sum(cell["n_rows"] for cell in confusion_cells) == sum(
        row["rows_used"] or 0 for row in report.values()
    )
    n_reports = (
        spark.read.text(f"{tmp_path}/classification_reports")
        .where("value LIKE 'upload_id %'")
        .count()
    )
    assert n_reports == sum(bool(row["rows_used"]) for row in report.values())


def test_upload_evaluation_rejects_model_with_mismatched_feature_count(
    spark, data_dir, tmp_path
):
    model = ModelStore(spark, data_dir).load_model("plain")
    with pytest.raises(CheckpointError, match="takes 10 features"):
        upload_plans.evaluate(
            read_table(spark, data_dir, "csv_uploads"), model, str(tmp_path)
        )


def score_upload_lines(source_dir, checkpoint_name, features):
    tensors = brute_force.load_tensors(source_dir, checkpoint_name)
    return [
        {
            "upload_id": upload["upload_id"],
            "checkpoint_name": checkpoint_name,
            "row_no": row_no,
            "label": label,
        }
        | prediction_from_margin(brute_force.compute_margin(tensors, [values]))
        for upload in stored(source_dir, "csv_uploads")
        for row_no, values, label in brute_force.parse_valid_lines(
            upload["body"], features, "Class"
        )
    ]


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_upload_features_are_aligned_per_checkpoint(
    spark, request, tmp_path, caplog, folder
):
    source_dir = request.getfixturevalue(folder)
    expected = []
    feature_ranges = sorted(
        stored(source_dir, "saved_scalers"), key=lambda row: row["feature_no"]
    )
    for name in ("best", "plain", "winter"):
        features = [
            row["feature"].upper()
            for row in feature_ranges
            if row["checkpoint_name"] == name
        ]
        expected += score_upload_lines(source_dir, name, features)
    actual = collect_records(
        uploads.score_uploads_by_model(spark, source_dir, str(tmp_path))
    )
    assert_same_rows(actual, expected, **FLOAT32_TOLERANCE)
    assert (
        "'unfinished' is left out" in caplog.text
        and "'widened' is left out" in caplog.text
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/refused")
    assert not rejected_df.where(
        "status = 'missing_features' AND size(missing) > 0"
    ).isEmpty()


def test_sidecar_metadata_determines_upload_feature_order(
    spark, tiny_data_dir, tmp_path
):
    best_checkpoint = ModelStore(spark, tiny_data_dir).load()
    store = ModelStore(spark, f"{tmp_path}/model")
    reversed_features = best_checkpoint.scaler.features[::-1]
    store.publish(
        best_checkpoint, {"feature_names": reversed_features, "label_col": "label"}
    )
    uploads_df = read_table(spark, tiny_data_dir, "csv_uploads").selectExpr(
        "upload_id", "body", "100 AS sample_percent"
    )
    expected = score_upload_lines(
        tiny_data_dir, "best", [name.upper() for name in reversed_features]
    )
    assert_same_rows(
        collect_records(
            upload_plans.score_by_model(uploads_df, store, f"{tmp_path}/a")
        ),
        expected,
        **FLOAT32_TOLERANCE,
    )
    counts = brute_force.compute_confusion_counts(
        *zip(*((line["label"], line["y_pred"]) for line in expected), strict=True)
    )
    report_df = upload_plans.evaluate_published(uploads_df, store, f"{tmp_path}/b")
    assert report_df.groupBy().sum(*counts).first() == tuple(counts.values())
