"""Helpers for processing Arrow batches in size-bounded slices within a task."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from cardsieve.functions.shipping import register_module_by_value

register_module_by_value(__name__)

_UINT64_MASK = (1 << 64) - 1


def sanitize_text(text_col: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(text_col).cast("string")), lit(""))


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_bytes: int
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on slices of non-null strings, expecting one value per string."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_by_bytes(texts, max_bytes)]
        )

    # Mark as nondeterministic so the optimizer does not evaluate it once for a filter and again for the projection.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of non-null strings totalling at most ``max_bytes``. An oversized string gets its own slice."""
    return slice_by_weight(pc.binary_length(texts).to_numpy(), max_bytes)


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield slices of rows totalling at most ``max_weight``. A row over the limit gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, side="right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes in a non-null string or binary array, along with the value offsets."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def splitmix64(values: np.ndarray | int) -> np.ndarray | int:
    """Hash unsigned 64-bit integers with the SplitMix64 output function, which is collision-free."""
    values = (values + 0x9E3779B97F4A7C15) & _UINT64_MASK
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9 & _UINT64_MASK
    values = (values ^ values >> 27) * 0x94D049BB133111EB & _UINT64_MASK
    return values ^ values >> 31
