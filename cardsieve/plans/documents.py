"""Load JSON documents into a typed table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cardsieve.plans.findings import quarantine_rows
from cardsieve.sources.tables import write_table

Reader = Callable[[DataFrame, Sequence[str]], DataFrame]


def load_documents(
    docs: DataFrame, reader: Reader, keep_cols: Sequence[str], output_dir: str
) -> DataFrame:
    """Parse documents with ``reader``, write them to ``records``, and copy malformed ones to ``unreadable``.

    The few malformed documents retain their raw text, so the input is scanned only once.
    """
    records = reader(
        docs.withColumn("unreadable_body", col("body")), [*keep_cols, "unreadable_body"]
    )
    records = records.withColumn(
        "unreadable_body", expr("if(readable, NULL, unreadable_body)")
    )
    written = write_table(records, f"{output_dir}/records")
    unreadable = written.where("NOT readable").selectExpr(
        *keep_cols, "unreadable_body AS body"
    )
    quarantine_rows(unreadable, f"{output_dir}/unreadable", "documents cannot be read")
    return written.drop("unreadable_body")
