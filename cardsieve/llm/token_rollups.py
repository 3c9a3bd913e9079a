"""Token totals by source, language and tokenizer version, updated incrementally from signed deltas.

Totals are additive, so a batch of inserts, deletes and updates is applied by adding its sums to the
previous totals. Cost scales with batch size, and unchanged documents are never recounted.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    expr,
    inline,
    lit,
    map_from_arrays,
    raise_error,
    struct,
    try_element_at,
)

from cardsieve.errors import ConfigurationError, MissingInputError
from cardsieve.functions.shipping import register_module_by_value
from cardsieve.llm.batches import to_list_array, make_text_udf, sanitize_text
from cardsieve.llm.tokenization import SLICE_BYTES, TextEncoder
from cardsieve.runtime import files
from cardsieve.runtime.session import create_local_df

register_module_by_value(__name__)

GROUP_KEYS = ("source", "lang", "tokenizer_version")
MEASURES = ("n_docs", "n_tokens", "n_bytes")
# The sign of each change type in a change feed. An update consists of a pre-image row and a post-image row.
CHANGE_SIGNS = {"insert": 1, "delete": -1, "revise_from": -1, "revise_to": 1}

_TOTALS_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in GROUP_KEYS),
        *(f"{name} bigint" for name in MEASURES),
    ]
)


def count_tokens(
    docs: DataFrame, *encoders: TextEncoder, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the id, ``carry`` columns, group keys and measures per input row and tokenizer, keeping duplicates.

    The texts are read once for all tokenizers. A null text counts as a document with zero tokens, and a null
    source or language is a valid group key.
    """

    def count_batch(texts: pa.Array) -> pa.Array:
        counts = np.stack([encoder.count(texts) for encoder in encoders], axis=1)
        return to_list_array(counts.ravel(), np.arange(len(texts) + 1) * len(encoders))

    versions = lit([encoder.version for encoder in encoders])
    counts = arrays_zip(
        versions,
        make_text_udf(count_batch, "array<bigint>", SLICE_BYTES)(sanitize_text()),
    )
    row = struct(
        *("doc_id", *carry),
        *(expr(f"string({name}) AS {name}") for name in ("source", "lang")),
        expr("1L AS n_docs"),
        expr("bigint(nvl(octet_length(text), 0)) AS n_bytes"),
    )
    doc_counts = docs.select(row.alias("row"), counts.alias("counts"))
    return doc_counts.select(
        "row.*", inline("counts").alias("tokenizer_version", "n_tokens")
    )


def to_signed_deltas(counts: DataFrame) -> DataFrame:
    """Multiply each row's measures by the sign of its ``change``, which must be a key of ``CHANGE_SIGNS``."""
    lookup = try_element_at(
        map_from_arrays(lit(list(CHANGE_SIGNS)), lit(list(CHANGE_SIGNS.values()))),
        "change",
    )
    sign = coalesce(
        lookup, raise_error(concat_ws(" ", lit("Unknown kind of change:"), "change"))
    )
    return counts.select(
        *GROUP_KEYS, *((sign * col(name)).alias(name) for name in MEASURES)
    )


@dataclass(frozen=True)
class TokenRollup:
    """A single-writer store of totals in ``folder``, with one snapshot per committed batch, numbered from 0.

    Each attempt writes its totals to a new directory, then commits by writing a marker file that points to it.
    An attempt that fails before writing the marker does not affect the totals, and commits are idempotent.
    Pass ``commit`` to ``foreachBatch`` to maintain streaming totals with exactly-once semantics.
    """

    spark: SparkSession
    folder: str

    def commit(self, deltas: DataFrame, batch_id: int) -> bool:
        """Apply a batch of signed deltas unless it is already committed. Return whether it was applied.

        Null measures count as 0. Keys whose measures all sum to 0 are dropped.
        """
        if self._stored(batch_id):
            return False
        if batch_id != 0 and not self._stored(batch_id - 1):
            raise ConfigurationError(
                f"Batch {batch_id} must follow batch {batch_id - 1}, which is not committed"
            )
        combined = self.totals(batch_id - 1).unionByName(
            deltas.select(*GROUP_KEYS, *MEASURES)
        )
        totals = combined.groupBy(*GROUP_KEYS).agg(
            *(expr(f"nvl(sum({name}), 0) AS {name}") for name in MEASURES)
        )
        location = f"totals/{batch_id}-{uuid.uuid4().hex}"
        totals.where(" OR ".join(f"{name} != 0" for name in MEASURES)).write.parquet(
            f"{self.folder}/{location}"
        )
        files.write_document(self.spark, self._marker(batch_id), {"totals": location})
        return True

    def totals(self, batch_id: int | None = None) -> DataFrame:
        """Return the totals as of ``batch_id`` (default: the latest). The result is empty before the first batch."""
        batch_id = self.latest_batch() if batch_id is None else batch_id
        if batch_id < 0:
            return create_local_df(self.spark, [], _TOTALS_SCHEMA)
        if not (location := self._stored(batch_id)):
            raise MissingInputError(
                f"Batch {batch_id} is not committed in {self.folder}"
            )
        return self.spark.read.schema(_TOTALS_SCHEMA).parquet(
            f"{self.folder}/{location}"
        )

    def latest_batch(self) -> int:
        """Return the last committed batch id, or -1 if there is none. Binary search avoids listing all commits."""
        low, high = -1, 0
        while self._stored(high):
            low, high = high, 2 * high + 1
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._stored(mid) else (low, mid)
        return low

    def _marker(self, batch_id: int) -> str:
        return f"{self.folder}/commits/{batch_id}.json"

    def _stored(self, batch_id: int) -> str | None:
        return (files.read_document(self.spark, self._marker(batch_id)) or {}).get(
            "totals"
        )
