"""Executor-side partial aggregation for correlation: per-partition moments of every column pair.

With SQL aggregates, k columns would need about 3k**2 buffers, far beyond codegen limits. Four
matrix products per Arrow batch compute the same sums over each pair's pairwise-complete rows.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardsieve.functions.shipping import register_module_by_value

# A spread is a root sum of squares. Unlike the sum itself, it fits in a double whenever the values do.
SCHEMA = "i int, j int, n bigint, mean_i double, mean_j double, spread_i double, spread_j double, r double"

# Recompute a pair if its ratio of centered to raw sum of squares is below this, as it may be rounding noise.
_CANCELLATION_TOLERANCE = 1e-6
# Values whose binary exponent exceeds this in magnitude are squared in extended precision.
_SAFE_EXPONENT = 400

register_module_by_value(__name__)


class Moments(NamedTuple):
    """Pairwise moments as square matrices. Entry (i, j) describes column i over rows where j is also finite."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate rows of ``group`` and ``values`` into one row of moments per group and pair ``i <= j``."""
    totals: dict[pa.Scalar, Moments] = {}
    for batch in batches:
        matrix = _as_matrix(batch["values"])
        groups = pc.dictionary_encode(batch["group"], null_encoding="encode")
        codes = groups.indices.to_numpy()
        for code, group in enumerate(groups.dictionary):
            moments = _compute_moments(matrix[codes == code])
            totals[group] = (
                _merge_moments(totals[group], moments) if group in totals else moments
            )
    for group, (n, mean, squares, products) in totals.items():
        i, j = (index.astype(np.int32) for index in np.triu_indices(len(n)))
        spread = np.sqrt(np.maximum(squares, 0))
        denominator = spread[i, j] * spread[j, i]
        stats = {
            "mean_i": mean[i, j],
            "mean_j": mean[j, i],
            "spread_i": spread[i, j],
            "spread_j": spread[j, i],
        }
        stats["r"] = np.divide(
            products[i, j],
            denominator,
            out=np.zeros_like(denominator),
            where=denominator != 0,
        )
        keys = {
            "group": pa.repeat(group, len(i)),
            "i": i,
            "j": j,
            "n": n[i, j].astype(np.int64),
        }
        yield pa.record_batch(
            keys | {name: values.astype(np.float64) for name, values in stats.items()}
        )


def _as_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert each list to a matrix row, filling null lists, short lists and null elements with NaN."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    matrix = np.full((len(lists), lengths.max(initial=0)), np.nan)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy(
        zero_copy_only=False
    )
    return matrix


def _compute_moments(matrix: np.ndarray) -> Moments:
    is_finite = np.isfinite(matrix)
    if np.abs(np.frexp(matrix)[1]).max(initial=0, where=is_finite) > _SAFE_EXPONENT:
        matrix = matrix.astype(np.longdouble)
    # Shift each column by its first finite value to keep sums small and make constant columns exactly 0.
    shift = np.where(
        is_finite.any(axis=0),
        matrix[is_finite.argmax(axis=0), np.arange(matrix.shape[1])],
        0.0,
    )
    shifted = np.where(is_finite, matrix - shift, 0.0)
    mask = is_finite.astype(np.float64)
    n = mask.T @ mask
    sums = shifted.T @ mask
    raw_squares = (shifted * shifted).T @ mask
    shifted_mean = sums / np.maximum(n, 1)
    mean = shift[:, None] + shifted_mean
    squares = raw_squares - sums * shifted_mean
    products = shifted.T @ shifted - sums * shifted_mean.T
    for i, j in zip(
        *np.nonzero(squares < _CANCELLATION_TOLERANCE * raw_squares), strict=True
    ):
        both_finite = is_finite[:, i] & is_finite[:, j]
        x = matrix[both_finite, i]
        y = matrix[both_finite, j]
        mean[i, j] = x[0] + (x - x[0]).mean()
        squares[i, j] = np.square(x - mean[i, j]).sum()
        products[i, j] = products[j, i] = (x - mean[i, j]) @ (y - y.mean())
    return Moments(n, np.where(n > 0, mean, 0.0), squares, products)


def _merge_moments(left: Moments, right: Moments) -> Moments:
    """Merge moments with the pairwise update of Chan, Golub and LeVeque, zero-padding the smaller matrices."""
    n_columns = max(len(left.n), len(right.n))
    a, b = (
        Moments(*(np.pad(matrix, (0, n_columns - len(matrix))) for matrix in moments))
        for moments in (left, right)
    )
    n = a.n + b.n
    delta = b.mean - a.mean
    weight = b.n / np.maximum(n, 1)
    return Moments(
        n,
        a.mean + delta * weight,
        a.squares + b.squares + delta * delta * a.n * weight,
        a.products + b.products + delta * delta.T * a.n * weight,
    )
