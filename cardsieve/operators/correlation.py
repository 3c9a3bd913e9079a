"""Pearson correlations with pairwise deletion: each pair uses all rows where both values are finite."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, posexplode, row_number, when

from cardsieve.functions.numeric import finite_or_null, finite_sql, vector
from cardsieve.functions.significance import correlation_p_value
from cardsieve.functions.sql_text import array_literal, text_at
from cardsieve.operators import pair_moments
from cardsieve.runtime.session import create_local_df

# Minimum |r| for each strength category; anything lower is weak.
STRENGTH_THRESHOLDS = {"Very Strong": 0.9, "Strong": 0.7, "Moderate": 0.5}
HIGH_CORRELATION = STRENGTH_THRESHOLDS["Strong"]
SIGNIFICANCE_LEVEL = 0.05

_PAIR_WINDOW = "OVER (PARTITION BY `group`, i, j)"
# Sums of squares neither overflow nor underflow for magnitudes between this limit and its reciprocal.
_SAFE_MAGNITUDE = 1e120


def vector_correlations(
    df: DataFrame, values_col: str, by: str | None = None
) -> DataFrame:
    """Compute ``n_pairs`` and ``r`` for all index pairs ``i <= j`` of an array column, grouped by ``by``.

    Each task pre-aggregates its rows to one record per pair, so the shuffle size is independent of
    the row count. ``r`` is null if there are fewer than two rows or either side is constant.
    """
    group_key = col(by) if by else lit(0)
    vectors_df = df.select(
        group_key.alias("group"), col(values_col).cast("array<double>").alias("values")
    )
    group_type = vectors_df.schema["group"].dataType.simpleString()
    partials_df = vectors_df.mapInArrow(
        pair_moments.partition_moments, f"`group` {group_type}, {pair_moments.SCHEMA}"
    )
    partials_df = partials_df.selectExpr("*", *map(_mean_delta_sql, "ij")).withColumns(
        _rescale_moments("i") | _rescale_moments("j")
    )
    cross_products_sql = "sum(r * spread_i * spread_j + n * gap_i * gap_j)"
    pairs_df = partials_df.groupBy("group", "i", "j").agg(
        expr("sum(n) AS n_pairs"),
        expr(
            f"try_divide({cross_products_sql}, {_root_sum_squares_sql('i')} * {_root_sum_squares_sql('j')}) AS r"
        ),
    )
    clamped_r_sql = "CASE WHEN r IS NULL OR isnan(r) THEN NULL WHEN i = j THEN 1D ELSE greatest(-1D, least(1D, r)) END"
    pairs_df = pairs_df.withColumn("r", expr(clamped_r_sql))
    return pairs_df.withColumnRenamed("group", by) if by else pairs_df.drop("group")


def _mean_delta_sql(side: str) -> str:
    """Build SQL for the partition mean minus the overall mean, for one side of a pair."""
    return f"mean_{side} - try_divide(sum(n * mean_{side}) {_PAIR_WINDOW}, sum(n) {_PAIR_WINDOW}) AS gap_{side}"


def _rescale_moments(side: str) -> dict[str, Column]:
    """Scale one side's spreads and mean deltas by their largest magnitude so that squaring cannot overflow."""
    scale_sql = (
        f"max(greatest(spread_{side}, if(n > 0, abs(gap_{side}), 0))) {_PAIR_WINDOW}"
    )
    return {
        name: expr(f"if(n > 0, try_divide({name}, {scale_sql}), 0)")
        for name in (f"spread_{side}", f"gap_{side}")
    }


def _root_sum_squares_sql(side: str) -> str:
    """Build SQL for one side's root sum of squares; null if it is constant within and across partitions."""
    mean_sql = f"if(n > 0, mean_{side}, NULL)"
    has_variance_sql = f"max(spread_{side}) > 0 OR min({mean_sql}) < max({mean_sql})"
    return f"CASE WHEN {has_variance_sql} THEN sqrt(sum(spread_{side} * spread_{side} + n * gap_{side} * gap_{side})) END"


def column_correlations(
    df: DataFrame, columns: Sequence[str], by: str | None = None
) -> DataFrame:
    """Compute ``vector_correlations`` for ``columns``, adding their names as ``feature_1`` and ``feature_2``."""
    vectors_df = df.select(*([by] if by else []), vector(columns).alias("_values"))
    if by is None:
        # Add an all-null row so that empty input still yields every pair. It does not affect the statistics.
        null_vector = expr(f"array_repeat(double(NULL), {len(columns)})")
        vectors_df = vectors_df.union(
            df.sparkSession.range(0, 1, numPartitions=1).select(null_vector)
        )
    feature_names = {
        "feature_1": text_at(columns, "i"),
        "feature_2": text_at(columns, "j"),
    }
    return vector_correlations(vectors_df, "_values", by).withColumns(feature_names)


def mirrored(pairs_df: DataFrame) -> DataFrame:
    """Expand the upper triangle from ``column_correlations`` into the full symmetric matrix."""
    cells_sql = "struct(i, j, feature_1, feature_2), struct(j AS i, i AS j, feature_2 AS feature_1, feature_1 AS feature_2)"
    other_columns = [
        name
        for name in pairs_df.columns
        if name not in ("i", "j", "feature_1", "feature_2")
    ]
    return pairs_df.select(
        expr(f"inline(array_distinct(array({cells_sql})))"), *other_columns
    )


def with_strength_and_direction(pairs_df: DataFrame) -> DataFrame:
    """Drop pairs with a null ``r`` and add ``strength`` and ``direction`` labels."""
    when_clauses = " ".join(
        f"WHEN abs(r) >= {threshold}D THEN '{strength}'"
        for strength, threshold in STRENGTH_THRESHOLDS.items()
    )
    return pairs_df.where("r IS NOT NULL").selectExpr(
        "*",
        f"CASE {when_clauses} ELSE 'Weak' END AS strength",
        "if(r > 0, 'Positive', 'Negative') AS direction",
    )


def with_significance(
    pairs_df: DataFrame, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Add ``p_value``, ``significant`` and ``significant_r``, without correcting for multiple tests."""
    p_values_df = pairs_df.withColumn("p_value", correlation_p_value("r", "n_pairs"))
    is_significant = coalesce(col("p_value") <= alpha, lit(False))
    return p_values_df.withColumns(
        {"significant": is_significant, "significant_r": when(is_significant, col("r"))}
    )


def high_correlations(
    pairs_df: DataFrame, threshold: float = HIGH_CORRELATION
) -> DataFrame:
    """Return labeled pairs of distinct columns with ``|r| >= threshold``, ranked by descending ``|r|``."""
    high_df = with_strength_and_direction(
        pairs_df.where((col("i") < col("j")) & (F.abs("r") >= threshold))
    )
    rank = row_number().over(Window.orderBy(F.abs("r").desc(), "i", "j"))
    return high_df.select(
        "feature_1",
        "feature_2",
        "n_pairs",
        "r",
        "strength",
        "direction",
        rank.alias("place"),
    )


def label_correlations(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Compute each column's correlation with the label, ranked by descending ``|r|``.

    Runs one aggregation, and repeats it on rescaled values if squaring could overflow or underflow.
    """
    long_df = df.select(
        finite_or_null(label_col).alias("y"),
        posexplode(vector(columns)).alias("i", "x"),
    )
    long_df = long_df.where(f"y IS NOT NULL AND {finite_sql('x')} IS NOT NULL")
    stats = _label_moments(long_df, len(columns))
    scales_by_side = {side: [moments[side] for moments in stats] for side in "xy"}
    if not all(
        1 / _SAFE_MAGNITUDE < scale < _SAFE_MAGNITUDE
        for scales in scales_by_side.values()
        for scale in scales
    ):
        rescaled = {
            side: expr(f"{side} / {array_literal(scales)}[i]")
            for side, scales in scales_by_side.items()
        }
        stats = _label_moments(long_df.withColumns(rescaled), len(columns))

    rows = [
        (i, name, stats[i]["n_pairs"], stats[i]["r"]) for i, name in enumerate(columns)
    ]
    result_df = create_local_df(
        df.sparkSession, rows, "i int, feature string, n_pairs bigint, r double"
    )
    return result_df.withColumn(
        "place", row_number().over(Window.orderBy(F.abs("r").desc_nulls_last(), "i"))
    ).drop("i")


def _label_moments(long_df: DataFrame, n_columns: int) -> list[dict]:
    """Collect ``n_pairs``, ``r`` and the magnitudes of ``x`` and ``y`` for each column index ``i``."""
    # Detect constants by min/max, since merging partial moments can give them a tiny nonzero variance.
    has_variance_sql = "min(x) < max(x) AND min(y) < max(y)"
    r_sql = "greatest(-1D, least(1D, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))))"
    magnitudes = (f"nvl(nullif(max(abs({side})), 0), 1) AS {side}" for side in "xy")
    aggregates = [
        "count(*) AS n_pairs",
        f"CASE WHEN {has_variance_sql} THEN {r_sql} END AS r",
        *magnitudes,
    ]
    stats_by_index = {
        row.i: row.asDict()
        for row in long_df.groupBy("i").agg(*map(expr, aggregates)).collect()
    }
    return [
        stats_by_index.get(i, {"n_pairs": 0, "r": None, "x": 1.0, "y": 1.0})
        for i in range(n_columns)
    ]
