"""Skew-resistant joins, top-1 per key and row numbering."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    max_by,
    min_by,
    row_number,
    shiftright,
    struct,
)

from venuelake.functions.columns import ColumnOrName

# An id's lowest bits are its offset within a block, and the next bits are the block's offset within a zone.
_BLOCK_BITS = 12
_ZONE_BITS = 24


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a lookup table with few rows per key.

    Adaptive query execution broadcasts the lookup table if it is small and otherwise splits skewed
    partitions of ``df``. It only splits when both sides come directly from a shuffle and nothing
    downstream depends on their partitioning, which is not true of a plain join to a ``groupBy`` on the
    same key. Null-safe equality hashes a derived key, so both conditions always hold.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if not nulls_match:
        lookup_df = lookup_df.filter(reduce(and_, map(isnotnull, join_keys)))
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    condition = reduce(
        and_, (col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def with_matches_by_id(df: DataFrame, other_df: DataFrame, name: str) -> DataFrame:
    """Add an array of the ``other_df`` rows that match each row's ``id``, as structs of their remaining columns.

    A single shuffle leaves the result range-partitioned by id, ready to be written. A join would
    hash-partition the ids, requiring a second shuffle to restore the range partitioning.
    """
    structs_df = other_df.filter(isnotnull("id")).select(
        "id", struct(*other_df.drop("id").columns).alias("other row")
    )
    union_df = df.unionByName(structs_df, allowMissingColumns=True).repartitionByRange(
        "id"
    )
    matched_df = union_df.withColumn(
        name, collect_list("other row").over(Window.partitionBy("id"))
    )
    return matched_df.filter(isnull("other row")).drop("other row")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: ColumnOrName, *aggregations: Column
) -> DataFrame:
    """Return each key's row with the lowest ``order_by``, plus per-key aggregations. Uses map-side aggregation."""
    return _aggregate_per_key(df, keys, min_by, order_by, aggregations)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: ColumnOrName, *aggregations: Column
) -> DataFrame:
    """Return each key's row with the highest ``order_by``, plus per-key aggregations. Uses map-side aggregation."""
    return _aggregate_per_key(df, keys, max_by, order_by, aggregations)


def _aggregate_per_key(
    df: DataFrame, keys: Sequence[str], agg_fn, order_by: ColumnOrName, aggregations
) -> DataFrame:
    value_exprs = [
        agg_fn(name, order_by).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*value_exprs, *aggregations)


def with_computed_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column without letting downstream filters re-evaluate it.

    Predicate pushdown through ``withColumn`` inlines the expression into the filter once per reference.
    Filters are not pushed through a generator, so the value is computed once per row.
    """
    return df.select("*", explode(array(expr)).alias(name))


def id_bucket(id_column: ColumnOrName) -> Column:
    """Return the index of the block of consecutive ids that contains an id. A block holds at most 4,096 ids."""
    return shiftright(id_column, _BLOCK_BITS)


def with_row_number(
    df: DataFrame,
    name: str,
    order_by: Sequence[str],
    within: Sequence[str] = (),
    after: int = 0,
) -> DataFrame:
    """Number rows consecutively from ``after + 1`` in the given order, separately for each ``within`` group.

    The first ``order_by`` column must be an integer id with few duplicates, and together the columns must
    uniquely identify a row. Rows are ranked within their id block and offset by a two-level prefix sum of
    block sizes, so no task processes a whole group regardless of the id distribution. The result does not
    depend on partitioning or retries. ``df`` is read twice.
    """
    df = df.withColumn("_block", id_bucket(order_by[0]))
    block_counts_df = (
        df.groupBy(*within, "_block")
        .count()
        .withColumn("_zone", shiftright("_block", _ZONE_BITS))
    )
    zone_counts_df = block_counts_df.groupBy(*within, "_zone").agg(
        F.sum("count").alias("count")
    )
    zone_offsets_df = zone_counts_df.select(
        *within, "_zone", _count_preceding_rows(within, "_zone").alias("_zone_offset")
    )
    # Apply each level's window before joining it to the next so that their shuffles can run in parallel.
    offsets_df = (
        block_counts_df.withColumn(
            "_offset", _count_preceding_rows([*within, "_zone"], "_block")
        )
        .join(zone_offsets_df, [*within, "_zone"])
        .select(
            *within, "_block", (col("_zone_offset") + col("_offset")).alias("_offset")
        )
    )
    ranked_df = df.withColumn(
        name,
        row_number().over(Window.partitionBy(*within, "_block").orderBy(*order_by)),
    )
    numbered_df = ranked_df.join(offsets_df, [*within, "_block"]).withColumn(
        name, col("_offset") + col(name) + after
    )
    return numbered_df.drop("_block", "_offset")


def _count_preceding_rows(partition_by: Sequence[str], order_by: str) -> Column:
    return F.sum("count").over(
        Window.partitionBy(*partition_by).orderBy(order_by)
    ) - col("count")
