"""Gaussian kernel density estimation (KDE) with Scott's bandwidth, on a uniform grid over each column's range."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr, floor

from cardsieve.functions.numeric import vector
from cardsieve.functions.sql_text import literal, text_at
from cardsieve.operators.profiling import feature_moments
from cardsieve.operators.reshape import stack_columns
from cardsieve.runtime.joins import join_lookup
from cardsieve.runtime.session import create_local_df
from cardsieve.runtime.skew import ensure_parallelism
from cardsieve.runtime.workspace import materialize

CURVE_POINTS = 200
MIN_DENSITY = 1e-12

_CURVE_SCHEMA = (
    "feature string, point_no int, grid_value double, bandwidth double, density double"
)
# Terms below this cannot change any reported density in double precision.
_NEGLIGIBLE_DENSITY = MIN_DENSITY * 1e-16

# Binned KDE: this bin width keeps the error well below 1% of the peak density. Beyond the kernel
# radius (in bandwidths), a value contributes less than 1e-17 of its peak contribution.
_BINS_PER_BANDWIDTH = 12
_BINNED_KERNEL_RADIUS = 9


def exact_kde_curves(
    df: DataFrame, moments: Sequence[Row], n_points: int = CURVE_POINTS
) -> DataFrame:
    """Compute the exact KDE of each non-constant column in ``moments`` (rows from ``feature_moments``).

    Each task sums the kernels for its partition and emits a partial result for every curve.
    """
    column_stats = [stats for stats in moments if stats.variance]
    if not column_stats:
        return create_local_df(df.sparkSession, [], _CURVE_SCHEMA)
    names = [stats.feature for stats in column_stats]
    counts = np.array([stats.n_values for stats in column_stats])
    bandwidths = np.sqrt([stats.variance for stats in column_stats]) * counts**-0.2
    grids = [
        stats.data_min
        + np.arange(n_points) * (stats.data_max - stats.data_min) / (n_points - 1)
        for stats in column_stats
    ]

    def sum_kernels(
        column: np.ndarray, grid: np.ndarray, bandwidth: float
    ) -> np.ndarray:
        values = np.sort(column[np.isfinite(column)])
        radius = bandwidth * math.sqrt(
            max(-2 * math.log(_NEGLIGIBLE_DENSITY * bandwidth), 1)
        )
        starts = np.searchsorted(values, grid - radius)
        ends = np.searchsorted(values, grid + radius, "right")
        sums = np.zeros(n_points)
        for point in np.flatnonzero(ends > starts):
            distance = (values[starts[point] : ends[point]] - grid[point]) / bandwidth
            sums[point] = np.exp(-0.5 * distance * distance).sum()
        return sums

    def compute_partial_curves(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(names), n_points))
        for batch in batches:
            matrix = (
                batch["values"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, len(names))
            )
            sums += list(map(sum_kernels, matrix.T, grids, bandwidths))
        yield pa.record_batch(
            {
                "feature": np.repeat(names, n_points),
                "point_no": np.tile(np.arange(n_points, dtype=np.int32), len(names)),
                "grid_value": np.concatenate(grids),
                "bandwidth": np.repeat(bandwidths, n_points),
                "density": (
                    sums / (counts * bandwidths * math.sqrt(2 * math.pi))[:, None]
                ).ravel(),
            }
        )

    return (
        ensure_parallelism(df.select(vector(names).alias("values")))
        .mapInArrow(compute_partial_curves, _CURVE_SCHEMA)
        .groupBy("feature", "point_no", "grid_value", "bandwidth")
        .agg(expr("sum(density) AS density"))
        .withColumn(
            "density", expr(f"if(density < {literal(MIN_DENSITY)}, 0D, density)")
        )
    )


def binned_kde_curves(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    n_points: int = CURVE_POINTS,
) -> DataFrame:
    """Approximate each group's KDE to within 1% of its peak, at a per-value cost independent of grid size.

    Values are aggregated into narrow bins. Each bin acts as one kernel at its mean, widened by its
    variance, which cancels the binning error up to second order. The grid and bandwidth are exact.
    """
    keys = [*by, "column_no"]
    params_df = feature_moments(df, columns, by).where("variance > 0")
    params_df = params_df.select(
        *keys,
        "n_values",
        "data_min",
        expr("data_max - data_min AS span"),
        expr("sqrt(variance) * pow(n_values, -0.2D) AS bandwidth"),
    )
    long_df = join_lookup(
        stack_columns(df, columns, by).where("value IS NOT NULL"),
        materialize(params_df),
        keys,
    )

    # From here on, positions are offsets from the minimum, measured in bandwidths.
    param_aggregates = [
        expr(f"first({name}) AS {name}") for name in ("data_min", "span", "bandwidth")
    ]
    bins_df = (
        long_df.withColumn("x", expr("(value - data_min) / bandwidth"))
        .groupBy(*keys, floor(col("x") * _BINS_PER_BANDWIDTH))
        .agg(
            *param_aggregates,
            expr("count(*) / first(n_values) AS share"),
            expr("avg(x) AS centre"),
            expr("1 + var_pop(x) AS variance"),
            expr("min(x) = 0 AS is_lowest"),
        )
        .withColumn("step", expr(f"span / {n_points - 1} / bandwidth"))
    )
    # Explode the lowest bin over the whole grid so that points far from all values still get a row.
    first_point_sql = f"greatest(floor((centre - {_BINNED_KERNEL_RADIUS}) / step), 0)"
    last_point_sql = f"if(is_lowest, {n_points - 1}, least(ceil((centre + {_BINNED_KERNEL_RADIUS}) / step), {n_points - 1}))"
    kernel_sql = "exp(-distance * distance / (2 * variance)) / sqrt(2 * pi() * variance) / bandwidth"
    return (
        bins_df.withColumn(
            "point_no",
            expr(f"explode(sequence(int({first_point_sql}), int({last_point_sql})))"),
        )
        .withColumn("distance", expr("centre - point_no * step"))
        .groupBy(*keys, "point_no")
        .agg(*param_aggregates, expr(f"sum(share * {kernel_sql}) AS density"))
        .select(
            *by,
            text_at(columns, "column_no").alias("feature"),
            "point_no",
            expr(f"data_min + point_no * span / {n_points - 1} AS grid_value"),
            "bandwidth",
            "density",
        )
    )
