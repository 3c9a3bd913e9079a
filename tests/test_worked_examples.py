"""Tests on small tables with hand-computed expected results. All documents and files are synthetic."""

import json

import pytest

from cardsieve import schemas
from cardsieve.queries import uploads
from tests.support import at, write_rows

SIDECAR = "models/model_info.json"
STUDY = "study/study_results.json"


@pytest.fixture
def result(spark, tmp_path):
    """Provide a helper that runs a query on tables given as lists of dicts and returns sorted row tuples."""

    def run_query(query, **tables):
        for name, rows in tables.items():
            write_rows(tmp_path / f"{name}.parquet", schemas.FIXED_SCHEMAS[name], rows)
        return sorted(
            map(
                tuple,
                query(spark, str(tmp_path)).drop("started_at", "ended_at").collect(),
            )
        )

    return run_query


def serialize_body(body):
    return body if body is None or isinstance(body, str) else json.dumps(body)


def model_files(*versions):
    """Build model file rows from (model ID, path, body) tuples ordered oldest to newest."""
    return [
        {
            "file_id": file_id,
            "model_id": model_id,
            "file_path": path,
            "modified_at": at(0),
            "body": serialize_body(body),
        }
        for file_id, (model_id, path, body) in enumerate(versions)
    ]


def eval_bundles(*reports):
    return [
        {
            "bundle_id": bundle_id,
            "model_id": model_id,
            "created_at": at(offset_seconds),
            "body": serialize_body(body),
        }
        for bundle_id, (model_id, offset_seconds, body) in enumerate(reports)
    ]


def test_infers_upload_column_types(result):
    bodies = ['\ufeff"a",b,c,d,a\r\n1,1,-inf,1 ,NaN\n\n+2,,"2e3",2\n', "only", None]
    upload_rows = [
        {"upload_id": upload_id, "body": body} for upload_id, body in enumerate(bodies)
    ]
    assert result(uploads.infer_upload_types, csv_uploads=upload_rows) == [
        (0, 1, "a", "integer", 2, 2),
        (0, 2, "b", "double", 2, 1),
        (0, 3, "c", "double", 2, 2),
        (0, 4, "d", "string", 2, 2),
        (0, 5, "a", "double", 2, 0),
        (1, 1, "only", "string", 0, 0),
    ]
