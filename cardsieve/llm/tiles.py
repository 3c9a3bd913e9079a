"""Split pairwise comparisons within arbitrarily large buckets into tasks of bounded size.

Members of the same group, such as a connected component, need not be compared. A bucket's largest group (the
core) and its remaining (outer) members are split into blocks separately. Each outer block is paired with every
block to form tiles. Core blocks are never paired with each other, so cost is linear in the size of the core.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, isnotnull, struct, when


def compute_block_counts(
    members: DataFrame, group_col: str, weight: Column, block_weight: int
) -> DataFrame:
    """Return the ``core`` group, ``core_blocks`` and ``outer_blocks`` per ``bucket``. A null group means ungrouped."""
    group_weights = members.groupBy("bucket", group_col).agg(
        F.sum(weight).alias("weight")
    )
    core_weight = when(isnotnull(group_col), col("weight")).otherwise(0)
    return group_weights.groupBy("bucket").agg(
        F.max(struct(core_weight, group_col))[group_col].alias("core"),
        ceil(F.max(core_weight) / block_weight).alias("core_blocks"),
        ceil((F.sum("weight") - F.max(core_weight)) / block_weight).alias(
            "outer_blocks"
        ),
    )


def replicate_to_tiles(members: DataFrame, group_col: str) -> DataFrame:
    """Replicate each ``node`` to every tile (low, high) of its ``block``. Requires ``compute_block_counts`` columns."""
    assigned = members.where("outer_blocks > 0").selectExpr(
        "*",
        f"nvl({group_col} != core, true) AS outsider",
        "if(outsider, pmod(xxhash64(node), outer_blocks), outer_blocks + pmod(xxhash64(node), core_blocks)) AS block",
    )
    paired = assigned.selectExpr(
        "*",
        "explode(sequence(0, outer_blocks + if(outsider, core_blocks, 0) - 1)) AS other",
    )
    return paired.selectExpr(
        "*", "least(block, other) AS low", "greatest(block, other) AS high"
    )
