"""Tests for the files and tables written by the upload and evaluation queries."""

import json

import pytest
from cardsieve.queries import evaluation, uploads
from cardsieve.sources.tables import read_csv, read_table, write_fragments
from tests.support import assert_same_rows, collect_by_key, collect_records, stored


def test_rejected_lines_are_quarantined_with_text_and_reason(
    spark, awkward_dir, tmp_path
):
    uploads.load_uploads(spark, awkward_dir, str(tmp_path))
    quarantined_rows = collect_records(spark.read.parquet(f"{tmp_path}/quarantine"))
    assert {
        ("1,2", "wrong_cell_count"),
        ("4,,inf", "missing_features"),
        (None, "empty"),
    } <= {(row["line"], row["reason"]) for row in quarantined_rows}


def test_missing_columns_are_reported_per_upload(spark, awkward_dir, tmp_path, caplog):
    uploads.scale_known_columns(spark, awkward_dir, str(tmp_path))
    missing_by_upload = collect_by_key(
        spark.read.parquet(f"{tmp_path}/absent_columns"), "upload_id"
    )
    assert (
        missing_by_upload[5]["absent"] == ["V9"]
        and 0 not in missing_by_upload
        and "lack wanted columns" in caplog.text
    )


def test_evaluate_runs_writes_bundle_and_log_entries_per_run(
    spark, awkward_dir, tmp_path
):
    metrics_by_run = collect_by_key(
        evaluation.evaluate_runs(spark, awkward_dir, str(tmp_path)), "run_id"
    )
    bundles = collect_by_key(spark.read.json(f"{tmp_path}/bundles"), "run_id")
    log_entries = collect_by_key(
        read_table(spark, str(tmp_path), "run_log"), "run_id", "entry_key"
    )
    for run_id, metrics in metrics_by_run.items():
        assert (
            bundles[run_id]["diagnostics"]["chosen_pos_index"]
            == metrics["chosen_pos_index"]
        )
        assert bundles[run_id]["metrics_argmax"]["accuracy"] == metrics["accuracy"]
        assert log_entries[run_id, "accuracy"]["num_value"] == metrics["accuracy"]
        assert (
            bundles[run_id]["metrics_threshold_sweep"]["best_threshold"]
            == metrics["best_threshold"]
        )
        assert (
            log_entries.get((run_id, "thresh_best_threshold"), {}).get("num_value")
            == metrics["best_threshold"]
        )


def test_predictions_table_overwrites_previous_output(
    spark, tiny_data_dir, awkward_dir, tmp_path
):
    evaluation.predictions_table(spark, tiny_data_dir, str(tmp_path))
    predictions_df = evaluation.predictions_table(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        collect_records(read_csv(spark, f"{tmp_path}/predictions")),
        collect_records(predictions_df),
    )


def test_classification_report_writes_text_report_per_run(spark, awkward_dir, tmp_path):
    report_rows = collect_records(
        evaluation.classification_report(spark, awkward_dir, str(tmp_path))
    )
    text = "".join(
        path.read_text() for path in tmp_path.glob("classification_reports/*.txt")
    )
    reports = {int(report.split()[0]): report for report in text.split("run_id ")[1:]}
    assert all(
        f"{row['f1']:.4f}{row['support']:10}" in reports[row["run_id"]]
        for row in report_rows
    )
