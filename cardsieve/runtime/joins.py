"""Skew-aware joins that broadcast a table only when it is known to be small."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
    VariantType,
)

from cardsieve.functions.sql_text import quoted
from cardsieve.runtime import settings
from cardsieve.runtime.skew import (
    SHARES_PER_TASK,
    find_skewed_groups,
    group_hash_sql,
    in_groups_sql,
)

_SLOT_BYTES = 16


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, using null-safe equality.

    The lookup table is broadcast if its ``size`` in bytes is within the limit; otherwise both sides are shuffled.
    """
    if size is None:
        size = lookup_df.agg(estimate_table_bytes(lookup_df)).first()[0]
    if size <= settings.max_broadcast_bytes(df.sparkSession):
        return join_null_safe(df, broadcast(lookup_df), on, how)
    return salted_join(df, lookup_df, on, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join, salting the hot keys in ``df`` and replicating the matching lookup rows.

    The salt is derived from the input partition ID, so it is stable across task retries and
    even exact duplicates keep their input distribution.
    """
    hot_keys = find_skewed_groups(df, on).samples
    if not hot_keys:
        return join_null_safe(df, lookup_df, on, how)
    salt_count_sql = f"if({in_groups_sql(on, hot_keys)}, {SHARES_PER_TASK * settings.shuffle_partitions(df.sparkSession)}, 1)"
    salted_df = df.selectExpr("*", f"spark_partition_id() % {salt_count_sql} AS _salt")
    salted_lookup_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {salt_count_sql} - 1)) AS _salt"
    )
    return join_null_safe(salted_df, salted_lookup_df, [*on, "_salt"], how).drop(
        "_salt"
    )


def join_by_id(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str
) -> DataFrame:
    """Join ``df`` to a large lookup table with one row per non-null ``join_key``.

    Joining directly on the column avoids reshuffling a table that is already grouped by it. Rows with
    hot keys skip the shuffle: their matching lookup rows, one per sampled key, are broadcast.
    """
    hot_keys = find_skewed_groups(df, [join_key]).samples
    if not hot_keys:
        return df.join(lookup_df, join_key, how)
    is_hot = expr(in_groups_sql([join_key], hot_keys))
    hot_lookup_df = broadcast(lookup_df.where(is_hot))
    return (
        df.where(~is_hot)
        .join(lookup_df, join_key, how)
        .union(df.where(is_hot).join(hot_lookup_df, join_key, how))
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run an equi-join in which null keys match each other.

    Spark matches a single 64-bit key several times faster than a composite one, so the join key is
    a hash. The original columns are also compared, wrapped in ``least`` to keep them out of the join key.
    """
    aliases = {name: f"_right_{index}" for index, name in enumerate(on)}
    left_types = dict(left.dtypes)
    right_keys_sql = ", ".join(
        f"try_cast({alias} AS {left_types[name]})" for name, alias in aliases.items()
    )
    equality_sql = ", ".join(
        f"{quoted(name)} <=> {alias}" for name, alias in aliases.items()
    )
    condition = expr(
        f"{group_hash_sql(on)} = xxhash64({right_keys_sql}) AND least(true, {equality_sql})"
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def estimate_table_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression for an upper bound on the in-memory size of ``df``."""
    size_exprs = [_bytes_sql(quoted(field.name), field.dataType) for field in df.schema]
    return expr(f"nvl(sum({' + '.join([f'{_SLOT_BYTES}L', *size_exprs])}), 0)")


def _bytes_sql(column_sql: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"{_SLOT_BYTES} + nvl(octet_length({column_sql}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            _bytes_sql(f"{column_sql}.{quoted(field.name)}", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"{_SLOT_BYTES}L * (1 + nvl(array_size({column_sql}), 0))"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StringType
    ):
        return f"{_SLOT_BYTES} + nvl(octet_length(array_join({column_sql}, space({_SLOT_BYTES}), '')), 0)"
    if isinstance(data_type, (ArrayType, MapType, VariantType)):
        raise TypeError(
            f"Cannot bound the size of {column_sql}, which is of type {data_type.simpleString()}"
        )
    return str(_SLOT_BYTES)
