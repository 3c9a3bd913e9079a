"""Streaming ingestion of uploaded CSV files."""

from pyspark.sql import DataFrame

from cardsieve.operators import uploads
from cardsieve.operators.schema import TrainingSchema
from cardsieve.runtime.session import reused
from cardsieve.sources.batch_tables import AppendTable
from cardsieve.streaming.job import StreamJob

_ROWS_SCHEMA = "upload_id bigint, row_no int, features array<float>, label int"
_QUARANTINE_SCHEMA = "upload_id bigint, row_no int, line string, reason string"
_LEDGER_SCHEMA = "upload_id bigint, status string, n_lines bigint, n_loaded bigint, n_fraud bigint, n_rejected bigint"


def build_ingest_job(
    files: DataFrame, output_dir: str, schema: TrainingSchema = uploads.UPLOAD_SCHEMA
) -> StreamJob:
    """Append valid lines to ``rows``, rejected lines to ``quarantine``, then per-file summaries to ``ledger``."""
    spark = files.sparkSession
    rows_table = AppendTable(spark, f"{output_dir}/rows", _ROWS_SCHEMA)
    quarantine_table = AppendTable(
        spark, f"{output_dir}/quarantine", _QUARANTINE_SCHEMA
    )
    ledger_table = AppendTable(spark, f"{output_dir}/ledger", _LEDGER_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with reused(batch_df) as parsed_df:
            rows_table.append(uploads.accepted_rows(parsed_df), batch_id)
            quarantine_table.append(uploads.rejected_rows(parsed_df), batch_id)
            ledger_table.append(uploads.summarize_ingestion(parsed_df), batch_id)

    lines = uploads.parse_lines(uploads.check_headers(files, schema), schema)
    return StreamJob(lines, process_batch, ledger_table.read, output_dir)
