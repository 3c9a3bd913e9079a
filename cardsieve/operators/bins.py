"""Adaptive histograms for computing order statistics without sorting.

The first pass bins values by their most significant bits, so the value range need not be known in advance.
Later passes split selected bins and aggregate only their rows. A bin spans a limited number of
distinct doubles and every split divides that span, so any distribution converges in a few passes.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, first

from cardsieve.runtime.joins import join_lookup, estimate_table_bytes
from cardsieve.runtime.workspace import materialize, staged

_BIN_AGGREGATES = ("count(value) AS n", "min(value) AS low", "max(value) AS high")


@dataclass(frozen=True)
class Histogram:
    """A per-group histogram of the ``value`` column. Each bin has a count ``n``, minimum ``low`` and maximum ``high``.

    Initial bins are keyed by ``cell``, which groups values that are equal when rounded to ``significant_bits``.
    Splitting a bin with at most ``few_rows`` rows gives one bin per distinct value. Larger bins are split
    into about ``parts`` equal-width bins.
    """

    values: DataFrame
    by: Sequence[str]
    significant_bits: int
    parts: int
    few_rows: int

    def coarse_bins(self, *aggregates: Column) -> DataFrame:
        """Compute the initial bins, one per group and cell."""
        return (
            self._with_cell()
            .groupBy(*self.by, "cell")
            .agg(*map(expr, _BIN_AGGREGATES), *aggregates)
        )

    def refined(
        self,
        bins: DataFrame,
        adopt: Callable[[DataFrame], DataFrame],
        is_too_coarse: Column | None = None,
        aggregates: Sequence[Column] = (),
    ) -> DataFrame:
        """Split checkpointed ``bins`` until none matches ``is_too_coarse``, or by default until each has one value.

        ``adopt`` maps child bins to the schema of ``bins``. Its input has each child's count, bounds and
        ``aggregates``, plus the columns of its parent bin, prefixed with ``parent_``.
        """
        must_split = expr("nvl(low < high, false)") & (
            True if is_too_coarse is None else is_too_coarse
        )
        df = self._with_cell()
        while True:
            parents = bins.where(must_split)
            max_bin_rows, size_bytes = parents.agg(
                F.max("n"), estimate_table_bytes(parents)
            ).first()
            if max_bin_rows is None:
                return bins
            matched_df = self._with_parent(df, parents, size_bytes)
            if max_bin_rows > self.few_rows and is_too_coarse is None:
                # More passes will follow, so stage the matching rows to avoid rescanning the full table.
                df = staged(matched_df.select(*df.columns))
                matched_df = self._with_parent(df, parents, size_bytes)
            children = adopt(self._split(matched_df, aggregates))
            bins = bins.where(~must_split).union(children.select(*bins.columns))
            if max_bin_rows <= self.few_rows:
                return bins
            bins = materialize(bins)

    def _with_cell(self) -> DataFrame:
        """Add ``cell`` by rounding each value to its leading bits with Veltkamp splitting, which preserves order."""
        clamped = "(CASE WHEN value > 1e290 THEN 1e290 WHEN value < -1e290 THEN -1e290 ELSE value END)"
        scaled = f"({clamped} * {2 ** (53 - self.significant_bits) + 1}D)"
        # Multiplying by pi repopulates the low bits; without it, all cells collide in the aggregation's hash table.
        return self.values.withColumn(
            "cell", expr(f"({scaled} - ({scaled} - {clamped})) * pi()")
        )

    def _with_parent(
        self, df: DataFrame, parents: DataFrame, size_bytes: int
    ) -> DataFrame:
        """Join each row to the parent bin that contains its value, dropping unmatched rows."""
        keys = [*self.by, "cell"]
        prefixed = parents.withColumnsRenamed(
            {name: f"parent_{name}" for name in parents.columns if name not in keys}
        )
        return join_lookup(df, prefixed, keys, size=size_bytes).where(
            "value BETWEEN parent_low AND parent_high"
        )

    def _split(self, df: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
        equal_width_index = (
            f"floor((value - parent_low) / (parent_high - parent_low) * {self.parts})"
        )
        child_key = expr(f"if(parent_n <= {self.few_rows}, value, {equal_width_index})")
        parent_cols = [
            name
            for name in df.columns
            if name.startswith("parent_") and name != "parent_low"
        ]
        return df.groupBy(*self.by, "cell", "parent_low", child_key).agg(
            *map(expr, _BIN_AGGREGATES),
            *aggregates,
            *(first(name).alias(name) for name in parent_cols),
        )
