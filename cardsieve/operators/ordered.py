"""Skew-tolerant window functions over groups of any size.

A standard window sends a whole group to one task, which fails when one run, study or account holds
a third of the table. This module range-partitions skewed groups into blocks of consecutive rows.
The window is evaluated per block, then combined with the other blocks' totals, maxima or boundary
rows through a summary table with one row per block. The results are exact::

    studies = ordered_groups(trials, by=["study_id"], order=["trial_number"]).distinct()
    studies.with_measures(best=running_max("objective")).rows
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import batched

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    dense_rank,
    explode,
    expr,
    from_json,
    get,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from cardsieve.runtime import settings
from cardsieve.runtime.joins import join_null_safe
from cardsieve.runtime.skew import find_skewed_groups, group_hash_sql, in_groups_sql
from cardsieve.runtime.workspace import materialize, staged

# Split even mildly skewed groups into several blocks: blocks are hash-partitioned, and small ones balance better.
_MIN_BLOCKS = 4
_BLOCK_COLUMN = "_block"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class BlockWindowFunction:
    """A window function decomposed into four steps for block-wise evaluation.

    ``within_block`` evaluates the function over a single block. ``block_summary`` aggregates a block
    to one value, given the rows' sort key. ``across_blocks`` computes each block's carry-over value
    from the summaries, and ``merge`` combines a row's block-local result with that value.
    """

    within_block: Callable[[WindowSpec], Column]
    block_summary: Callable[[Column], Column]
    across_blocks: Callable[[str, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> BlockWindowFunction:
    """Return the cumulative sum of a non-null value, including the current row."""
    return _frame_aggregate(
        F.sum,
        value,
        _CUMULATIVE_FRAME,
        _PRECEDING_FRAME,
        lambda local, carry: local + zeroifnull(carry),
    )


def row_number() -> BlockWindowFunction:
    """Return the 1-based row number within each group."""
    return running_sum(lit(1))


def running_max(value: Column | str) -> BlockWindowFunction:
    """Return the cumulative maximum, including the current row."""
    return _frame_aggregate(F.max, value, _CUMULATIVE_FRAME, _PRECEDING_FRAME, greatest)


def preceding_max(value: Column | str) -> BlockWindowFunction:
    """Return the cumulative maximum, excluding the current row."""
    return _frame_aggregate(F.max, value, _PRECEDING_FRAME, _PRECEDING_FRAME, greatest)


def group_sum(value: Column | str) -> BlockWindowFunction:
    """Return the sum over the whole group."""
    return _frame_aggregate(
        F.sum,
        value,
        _UNBOUNDED_FRAME,
        _UNBOUNDED_FRAME,
        lambda local, carry: coalesce(carry, local),
    )


def group_count(value: Column | str) -> BlockWindowFunction:
    """Return the number of non-null values in the whole group."""
    return group_sum(isnotnull(value).cast("int"))


def group_max(value: Column | str) -> BlockWindowFunction:
    """Return the maximum over the whole group."""
    return _frame_aggregate(F.max, value, _UNBOUNDED_FRAME, _UNBOUNDED_FRAME, greatest)


def lag_value(value: Column | str) -> BlockWindowFunction:
    """Return the previous row's value, or null for a group's first row. ``value`` must be non-null."""
    return _offset_function(lag, max_by, value)


def following(value: Column | str) -> BlockWindowFunction:
    """Return the next row's value, or null for a group's last row. ``value`` must be non-null."""
    return _offset_function(lead, min_by, value)


def _frame_aggregate(
    agg_fn: Callable,
    value: Column | str,
    row_frame: tuple,
    block_frame: tuple,
    merge_fn: Callable,
) -> BlockWindowFunction:
    return BlockWindowFunction(
        within_block=lambda window: agg_fn(value).over(window.rowsBetween(*row_frame)),
        block_summary=lambda _sort_key: agg_fn(value),
        across_blocks=lambda summary, window: agg_fn(summary).over(
            window.rowsBetween(*block_frame)
        ),
        merge=merge_fn,
    )


def _offset_function(
    offset_fn: Callable, boundary_fn: Callable, value: Column | str
) -> BlockWindowFunction:
    return BlockWindowFunction(
        within_block=lambda window: offset_fn(value).over(window),
        block_summary=lambda sort_key: boundary_fn(value, sort_key),
        across_blocks=lambda summary, window: offset_fn(summary).over(window),
        merge=coalesce,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame with ordered groups, where skewed groups are split into blocks.

    Create one with ``ordered_groups``. Chained operations share a single shuffle of the rows.
    """

    blocked: DataFrame
    by: tuple[str, ...]
    order: tuple[str, ...]
    cut_groups: tuple[int, ...]
    has_heavy_ties: bool

    @property
    def rows(self) -> DataFrame:
        """The current DataFrame, without the internal block column."""
        return self.blocked.drop(_BLOCK_COLUMN)

    def where(self, condition: Column | str) -> OrderedGroups:
        """Filter rows. Subsequent measures use only the matching rows."""
        return replace(self, blocked=self.blocked.where(condition))

    def distinct(self) -> OrderedGroups:
        """Drop duplicate rows."""
        return replace(self, blocked=self._gathered().distinct())

    def merged(self, keys: Sequence[str], *aggregates: Column) -> OrderedGroups:
        """Aggregate tied rows into one. ``keys`` are the columns that the sort order is derived from."""
        return replace(
            self,
            blocked=self._gathered()
            .groupBy(*self.by, _BLOCK_COLUMN, *keys)
            .agg(*aggregates),
        )

    def mirrored(self, **columns: Column) -> OrderedGroups:
        """Reverse each group's sort order by replacing ``columns``. Preserves the blocks and needs no shuffle."""
        return replace(
            self,
            blocked=self.blocked.withColumns(
                columns | {_BLOCK_COLUMN: -col(_BLOCK_COLUMN)}
            ),
        )

    def stored(self) -> OrderedGroups:
        """Materialize the DataFrame for reuse by multiple consumers."""
        return replace(self, blocked=staged(self.blocked))

    def with_measures(
        self,
        summary_source: OrderedGroups | None = None,
        /,
        **measures: BlockWindowFunction,
    ) -> OrderedGroups:
        """Add a column for each measure.

        If merging ties left the block summaries unchanged, pass the unmerged table as
        ``summary_source``. The summaries then come directly from the scan, without a shuffle.
        """
        window = self._window()
        df = self.blocked.withColumns(
            {name: measure.within_block(window) for name, measure in measures.items()}
        )
        if not self.cut_groups:
            return replace(self, blocked=df)

        # Safe to broadcast: one row per block of a split group, and the sample bounds the block count.
        # Without the checkpoint, each additional chained step would double the number of passes.
        carry_df = broadcast(materialize((summary_source or self)._carried(measures)))
        df = join_null_safe(
            df, carry_df, [*self.by, _BLOCK_COLUMN], "left"
        ).withColumns(
            {
                name: measure.merge(col(name), col(f"_carried_{name}"))
                for name, measure in measures.items()
            }
        )
        return replace(
            self, blocked=df.drop(*(f"_carried_{name}" for name in measures))
        )

    def with_rank(
        self, name: str, **extra_measures: BlockWindowFunction
    ) -> OrderedGroups:
        """Add each row's 1-based rank by the first order expression, with gaps after ties as in SQL ``RANK``.

        The other order expressions are only tiebreakers that let large ties be split across blocks.
        ``extra_measures`` are computed alongside the rank.
        """
        rank_key = expr(self.order[0])
        numbered = self.with_measures(
            _position=row_number(), _before=lag_value(rank_key), **extra_measures
        )
        tie_start = when(~rank_key.eqNullSafe(col("_before")), col("_position"))
        ranked = numbered.with_measures(**{name: running_max(tie_start)})
        return replace(self, blocked=ranked.blocked.drop("_position", "_before"))

    def with_history(self, name: str, value_col: str, length: int) -> OrderedGroups:
        """Add an array of the last ``length`` values up to each row, oldest first and left-padded with nulls.

        Duplicate rows are dropped first.
        """
        df = self.blocked.withColumn("_lent", lit(False))
        if self.cut_groups and length > 1:
            df = df.unionByName(self._lent_rows(length - 1))
        if self.has_heavy_ties:
            df = df.distinct()
        # Set the partition count explicitly, because the output is much larger than the shuffled input.
        df = df.repartition(
            settings.shuffle_partitions(df.sparkSession), *self.by, _BLOCK_COLUMN
        ).distinct()
        window = self._window()
        history = array(
            *(
                lag(value_col, offset).over(window)
                for offset in range(length - 1, 0, -1)
            ),
            value_col,
        )
        return replace(
            self, blocked=df.withColumn(name, history).where("NOT _lent").drop("_lent")
        )

    def _gathered(self) -> DataFrame:
        """Repartition by group and block so that merging ties shares the window's shuffle.

        Skipped for heavy ties, which would overload their block. These use a separate shuffle
        with map-side partial aggregation.
        """
        return (
            self.blocked
            if self.has_heavy_ties
            else self.blocked.repartition(*self.by, _BLOCK_COLUMN)
        )

    def _window(self, descending: bool = False) -> WindowSpec:
        sort_keys = [
            expr(sql).desc() if descending else expr(sql) for sql in self.order
        ]
        return Window.partitionBy(*self.by, _BLOCK_COLUMN).orderBy(*sort_keys)

    def _cut_rows(self) -> DataFrame:
        return self.blocked.where(in_groups_sql(self.by, self.cut_groups))

    def _carried(self, measures: dict[str, BlockWindowFunction]) -> DataFrame:
        """For each block of a split group, compute each measure's carry-over from the group's other blocks."""
        sort_key = expr(f"struct({', '.join(self.order)})")
        summaries = [
            measure.block_summary(sort_key).alias(name)
            for name, measure in measures.items()
        ]
        summaries_df = self._cut_rows().groupBy(*self.by, _BLOCK_COLUMN).agg(*summaries)
        window = Window.partitionBy(*self.by).orderBy(_BLOCK_COLUMN)
        carry_columns = [
            measure.across_blocks(name, window).alias(f"_carried_{name}")
            for name, measure in measures.items()
        ]
        return summaries_df.select(*self.by, _BLOCK_COLUMN, *carry_columns)

    def _lent_rows(self, lookback: int) -> DataFrame:
        """Replicate each block's trailing rows to the later blocks whose lookback includes them."""
        df = self._cut_rows().distinct() if self.has_heavy_ties else self._cut_rows()
        # Spark also applies the rank filter before the shuffle, so only the trailing rows are shuffled.
        ranked_df = df.withColumn(
            "_from_end", dense_rank().over(self._window(descending=True))
        )
        trailing_df = (
            ranked_df.where(col("_from_end") <= lookback).drop("_from_end").distinct()
        )
        lookahead_window = (
            Window.partitionBy(*self.by)
            .orderBy(*map(expr, self.order))
            .rowsBetween(1, lookback)
        )
        trailing_df = trailing_df.withColumn(
            "_readers",
            array_remove(
                collect_set(_BLOCK_COLUMN).over(lookahead_window), col(_BLOCK_COLUMN)
            ),
        )
        return (
            trailing_df.withColumn(_BLOCK_COLUMN, explode("_readers"))
            .withColumn("_lent", lit(True))
            .drop("_readers")
        )


def ordered_groups(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    sample_from: DataFrame | None = None,
) -> OrderedGroups:
    """Define the sort order within each group of ``df`` and split skewed groups into blocks.

    ``order`` lists SQL expressions, sorted ascending, that must evaluate to non-null numbers. Rows
    that tie on all of them must be merged before computing a measure. ``sample_from`` is an optional
    DataFrame with the same groups and order values that is cheaper to scan.
    """
    skewed = find_skewed_groups(df if sample_from is None else sample_from, by, order)
    samples_per_block = math.ceil(skewed.threshold / _MIN_BLOCKS)
    boundaries = []
    max_block_samples = 0
    for group, samples in sorted(skewed.samples.items()):
        key_counts = Counter(samples)
        blocks = list(batched(sorted(key_counts), samples_per_block))
        boundaries += [(group, *keys[0]) for keys in blocks[1:]]
        max_block_samples = max(
            max_block_samples,
            *(sum(key_counts[key] for key in keys) for keys in blocks),
        )
    return OrderedGroups(
        blocked=_with_block_index(df, [group_hash_sql(by), *order], boundaries),
        by=tuple(by),
        order=tuple(order),
        cut_groups=tuple(sorted({boundary[0] for boundary in boundaries})),
        has_heavy_ties=max_block_samples > 2 * skewed.threshold,
    )


def distinct_by_group(df: DataFrame, by: Sequence[str], row_id: str) -> DataFrame:
    """Deduplicate like ``df.distinct()``, but keep each group's rows co-located.

    Subsequent aggregations by group then run almost entirely map-side.
    """
    return ordered_groups(df, by, [row_id]).distinct().rows


def _with_block_index(
    df: DataFrame, key_exprs: Sequence[str], boundaries: list[tuple]
) -> DataFrame:
    """Add each row's block index: the number of boundaries at or before its key.

    Uses a binary search with one projection per step.
    """
    if not boundaries:
        # Always zero, but not a literal: the optimizer would prune that from only some keys and shuffle twice.
        return df.withColumn(_BLOCK_COLUMN, expr(f"int({key_exprs[0]} & 0)"))
    fields = [f"k{index}" for index in range(len(key_exprs))]
    fields_sql = ", ".join(
        f"{sql} AS {field}" for sql, field in zip(key_exprs, fields, strict=True)
    )
    keyed_df = df.selectExpr(
        "*", f"struct({fields_sql}) AS _key", f"0 AS {_BLOCK_COLUMN}"
    )
    level_type = ArrayType(keyed_df.schema["_key"].dataType)
    for stride in (1 << bit for bit in reversed(range(len(boundaries).bit_length()))):
        # Encode one level of the search tree as a single literal.
        level_json = json.dumps(
            [
                dict(zip(fields, boundary, strict=True))
                for boundary in boundaries[stride - 1 :: 2 * stride]
            ]
        )
        at_or_after_boundary = get(
            from_json(lit(level_json), level_type), _BLOCK_COLUMN
        ) <= col("_key")
        keyed_df = keyed_df.withColumn(
            _BLOCK_COLUMN,
            2 * col(_BLOCK_COLUMN) + when(at_or_after_boundary, 1).otherwise(0),
        )
    return keyed_df.drop("_key")
