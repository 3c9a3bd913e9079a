"""Row-level data quality warnings. There may be millions, so rows go to a table and only a summary is logged."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.sources.tables import write_table

logger = logging.getLogger(__name__)


def quarantine_rows(df: DataFrame, path: str, description: str) -> None:
    """Write ``df`` to ``path`` and log a warning if it has any rows. The first column should be a row identifier."""
    id_col = df.columns[0]
    count, example_id = write_table(df, path).agg(F.count("*"), F.min(id_col)).first()
    if count:
        logger.warning(
            "%d %s, such as %s %s; all are listed in %s",
            count,
            description,
            id_col,
            example_id,
            path,
        )
