"""Tests that skew-aware operators match native windows and joins and spread hot keys across partitions."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    lit,
    spark_partition_id,
    xxhash64,
)

from cardsieve.operators import ordered, ranking
from cardsieve.runtime import joins, settings, skew
from cardsieve.runtime.session import configured
from tests.support import assert_same_rows, get_physical_plan, collect_records

WINDOW_SPEC = "PARTITION BY key ORDER BY tie, id"
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@pytest.fixture(scope="module")
def table(spark):
    """Return a skewed DataFrame: half the rows have a null key, and half of those share one ``tie`` value."""
    return spark.range(0, 3000, numPartitions=24).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN NULL WHEN id % 3 = 0 THEN 'busy' ELSE string(id % 101) END AS key",
        "CASE WHEN id % 4 = 0 THEN 0D WHEN id % 7 = 0 THEN double('inf') ELSE double(hash(id) % 50) END AS tie",
        "nullif(hash(id, 1) % 1000, 7 * (hash(id, 1) % 1000 div 7)) AS x",
    )


def max_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_measures_match_native_window_functions(table, as_if_large):
    groups = ordered.ordered_groups(table, ["key"], ["tie", "id"])
    assert len(groups.cut_groups) == 2
    cases = {
        "total": (ordered.running_sum("id"), f"sum(id) OVER ({WINDOW_SPEC})"),
        "number": (ordered.row_number(), f"count(*) OVER ({WINDOW_SPEC})"),
        "best": (ordered.running_max("x"), f"max(x) OVER ({WINDOW_SPEC})"),
        "record": (
            ordered.preceding_max("x"),
            f"max(x) OVER ({WINDOW_SPEC} {PRECEDING_ROWS_FRAME})",
        ),
        "whole": (ordered.group_sum("id"), "sum(id) OVER (PARTITION BY key)"),
        "top": (ordered.group_max("x"), "max(x) OVER (PARTITION BY key)"),
        "earlier": (ordered.lag_value("id"), f"lag(id) OVER ({WINDOW_SPEC})"),
        "later": (ordered.following("id"), f"lead(id) OVER ({WINDOW_SPEC})"),
    }
    actual_df = groups.with_measures(
        **{name: measure for name, (measure, _) in cases.items()}
    ).rows
    expected_df = table.withColumns(
        {name: expr(sql) for name, (_, sql) in cases.items()}
    )
    assert_same_rows(collect_records(actual_df), collect_records(expected_df))


def test_rank_handles_ties_across_block_boundaries(table, as_if_large):
    actual_df = (
        ordered.ordered_groups(table, ["key"], ["tie", "id"]).with_rank("place").rows
    )
    expected_df = table.withColumn(
        "place", expr("bigint(rank() OVER (PARTITION BY key ORDER BY tie))")
    )
    assert_same_rows(collect_records(actual_df), collect_records(expected_df))


def test_inverted_points_match_curves_of_negated_margins(table, as_if_large):
    scores_df = table.selectExpr(
        "key", "int(hash(id, 2) % 3 = 0) AS y_true", "tie AS margin"
    )
    points = ranking.curve_points(scores_df, ["key"]).stored()
    assert points.cut_groups
    inverted_points = ranking.invert_curve_points(points)
    recomputed_points = ranking.curve_points(
        scores_df.withColumn("margin", -col("margin")), ["key"]
    )
    for curve_fn in (ranking.roc_curve, ranking.precision_recall_curve):
        assert_same_rows(
            collect_records(curve_fn(inverted_points)),
            collect_records(curve_fn(recomputed_points)),
        )
    assert "Exchange" not in get_physical_plan(
        ranking.precision_recall_curve(inverted_points)
    )


def test_history_deduplicates_rows_and_spans_small_blocks(table, as_if_large):
    duplicated_df = table.union(table.where("id % 5 = 0"))
    groups = ordered.ordered_groups(duplicated_df, ["key"], ["tie", "id"]).where(
        "id % 53 < 2"
    )
    history_col = array(
        *(
            expr(f"lag(id, {offset}) OVER ({WINDOW_SPEC})")
            for offset in range(9, -1, -1)
        )
    )
    expected_df = table.where("id % 53 < 2").withColumn("history", history_col)
    assert_same_rows(
        collect_records(groups.with_history("history", "id", 10).rows),
        collect_records(expected_df),
    )


def test_hot_keys_are_split_across_partitions(spark, table, as_if_large):
    with configured(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        numbered_groups = ordered.ordered_groups(
            table, ["key"], ["tie", "id"]
        ).with_measures(number=ordered.row_number())
        assert max_partition_fraction(numbered_groups.rows.where("number > 0")) < 0.3
        assert (
            max_partition_fraction(
                joins.join_lookup(table, table.select("key").distinct(), ["key"])
            )
            < 0.3
        )


@pytest.mark.parametrize(
    ("order", "heavy", "shuffles"), [("id", False, 1), ("tie", True, 2)]
)
def test_only_skewed_sort_keys_require_extra_shuffle(
    table, as_if_large, order, heavy, shuffles
):
    groups = ordered.ordered_groups(table.withColumn("n", lit(1)), ["key"], [order])
    actual_df = (
        groups.merged([order], F.sum("n").alias("n"))
        .with_measures(groups, total=ordered.running_sum("n"))
        .rows
    )
    assert groups.has_heavy_ties == heavy
    assert (
        get_physical_plan(actual_df).partition("BroadcastExchange")[0].count("Exchange")
        == shuffles
    )
    expected_df = table.groupBy("key", order).agg(count("*").alias("n"))
    expected_df = expected_df.selectExpr(
        "*", f"sum(n) OVER (PARTITION BY key ORDER BY {order}) AS total"
    )
    assert_same_rows(collect_records(actual_df), collect_records(expected_df))


def test_small_tables_are_not_split_into_blocks(table):
    assert ordered.ordered_groups(table, ["key"], ["id"]).cut_groups == ()


@pytest.mark.parametrize("limit", ["0", "1000000"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_is_broadcast_only_within_size_limit(
    spark, table, as_if_large, how, limit
):
    lookup_df = spark.createDataFrame(
        [(None, 1), (None, 2), ("busy", 3), ("5", 4), ("absent", 5)],
        "key string, y int",
    )
    with configured(spark, {settings.MAX_BROADCAST_BYTES: limit}):
        joined_df = joins.join_lookup(table, lookup_df, ["key"], how)
    assert ("broadcast" in joined_df._jdf.queryExecution().analyzed().toString()) == (
        limit != "0"
    )
    renamed_lookup_df = lookup_df.withColumnRenamed("key", "other")
    assert_same_rows(
        collect_records(joined_df),
        collect_records(
            table.join(renamed_lookup_df, expr("key <=> other"), how).drop("other")
        ),
    )


def test_null_safe_join_does_not_match_on_hash_collision(spark):
    left_df = spark.createDataFrame([(None, 1), (1, None)], "a int, b int")
    assert left_df.select(xxhash64("a", "b")).distinct().count() == 1
    assert joins.join_null_safe(
        left_df, left_df.where("a = 1"), ["a", "b"], "inner"
    ).collect() == [(1, None)]


def test_null_safe_join_matches_int_and_bigint_keys_by_value(spark):
    int_df = spark.sql("VALUES (1), (NULL) AS t(a)")
    bigint_df = spark.sql(f"VALUES (1L), ({1 << 40}L) AS t(a)")
    assert joins.join_null_safe(int_df, bigint_df, ["a"], "inner").collect() == [(1,)]


@pytest.mark.parametrize(
    ("row_group_size", "shuffled"), [(10**7, True), (10**4, False)]
)
def test_ensure_parallelism_repartitions_only_unsplittable_input(
    spark, tmp_path, row_group_size, shuffled
):
    path = tmp_path / "a table.parquet"
    n_rows = 300_000 * spark.sparkContext.defaultParallelism
    pq.write_table(
        pa.table({"id": range(n_rows)}),
        path,
        row_group_size=row_group_size,
        compression="none",
    )
    df = spark.read.parquet(str(path))
    assert (skew.ensure_parallelism(df) is not df) == shuffled
