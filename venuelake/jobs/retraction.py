"""Retract a broken spider's loads from a catalog, even after they have been merged with valid loads.

Deleting their rows is not enough: a bad row may have survived a merge in place of valid ones, skewed a mean
rating, or displaced another restaurant's menu item. Instead, the tables are restored to their pre-merge state
from the rows that the merges retained, and the remaining rows are merged again. This rewrites all three tables.
"""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from venuelake.jobs import loading, merging
from venuelake.operators import id_ranges
from venuelake.operators.relational import last_per_key, lookup_join, with_matches_by_id
from venuelake.schemas import CATALOG_TABLES
from venuelake.session import run_concurrently
from venuelake.sources.catalog import Catalog, DataDirectory, Snapshot, Transaction
from venuelake.sources.workspace import materialize, new_staging_path, release

# The space in the name prevents collisions with columns added by a payload.
REASON_COLUMN = "withdrawal reason"

# Maps each log of appended menu rows to the column holding the originally referenced parent uuid.
_MENU_LOGS = {
    "loaded_menu_items": loading.NAMED_PARENT,
    "ingested_menu_items": "restaurant_uuid",
}
_CONSUMER_NAME = "retraction"


def retract_loads(
    spark: SparkSession,
    data_dir: str,
    provider: str = "ubereats",
    start_date: date = date(2024, 1, 1),
    end_date: date = date(2024, 3, 23),
) -> DataFrame:
    """Merge the tables, retract the given loads, and return every restaurant present before or after the retraction.

    ``action`` is ``removed``, ``restored`` or ``kept``. The other columns describe the state after the retraction;
    ``restored_menu_rows`` counts the restaurant's menu rows that the initial merge had dropped.
    """
    catalog = Catalog(spark, new_staging_path(spark, "catalog")).adopt(
        data_dir, CATALOG_TABLES
    )
    with catalog.transaction() as changes:
        merging.merge_tables(changes)
    before = catalog.snapshot()
    retract(catalog, provider, start_date, end_date)
    after = catalog.snapshot()

    restored_items = after.read("menu_items").join(
        before.read("menu_items").select("id"), "id", "left_anti"
    )
    restored_counts = restored_items.groupBy(col("restaurant_id").alias("id")).agg(
        count("*").alias("restored_menu_rows")
    )
    remaining = (
        merging.summarize_restaurants(after)
        .join(restored_counts, "id", "left")
        .fillna({"restored_menu_rows": 0})
    )
    previous_ids = before.read("restaurants").select("id", lit(True).alias("was_there"))
    action = (
        when(isnull("merged_rows"), "removed")
        .when(isnull("was_there"), "restored")
        .otherwise("kept")
    )
    return remaining.join(previous_ids, "id", "full").select(
        "id",
        action.alias("action"),
        "uuid",
        "rating",
        "merged_rows",
        "menu_count",
        "restored_menu_rows",
    )


def retract(
    catalog: Catalog,
    provider: str,
    start_date: date,
    end_date: date,
    menus_per_restaurant: bool = False,
) -> None:
    """Retract a provider's loads in an inclusive date range and re-merge the remaining rows, in a single commit.

    This removes the provider's restaurants in the range, their ratings, and the menu rows in the range under any
    of its restaurants. Other menu rows of a retracted restaurant are reassigned to the provider's lowest remaining
    id with the same uuid. Removed rows are archived in ``withdrawn_<table>`` with ``REASON_COLUMN`` set to
    ``withdrawn``, or to ``no_parent_left`` for orphaned menu rows. If there is nothing to retract, no table changes.
    Ids are never reused.

    A menu row loaded after its restaurant was merged away is evaluated against that restaurant, not the survivor.
    """
    with catalog.transaction() as changes:
        parent_lookup, flagged_tables = _flag_retracted_rows(
            changes, provider, start_date, end_date
        )
        retracted_dfs = (
            df.filter(col(REASON_COLUMN).isNotNull()) for df in flagged_tables.values()
        )
        if not all(df.isEmpty() for df in retracted_dfs):
            id_ranges.measure_ids(changes)
            run_concurrently(
                catalog.spark,
                *(
                    partial(_split_retracted_rows, changes, table, df)
                    for table, df in flagged_tables.items()
                ),
            )
            merging.clear_merge_state(changes)
            for derived_table in (
                loading.PARENT_INDEX,
                loading.UPSERTED_PARENTS,
                *merging.INDEXES,
            ):
                changes.drop(derived_table.name)
            for log in filter(changes.has, _MENU_LOGS):
                changes.catch_up(log, _CONSUMER_NAME)
            merging.merge_tables(changes, menus_per_restaurant)
    release(parent_lookup)


def _flag_retracted_rows(
    snapshot: Snapshot, provider: str, start_date: date, end_date: date
) -> tuple[DataFrame, dict]:
    """Return a materialized lookup of the provider's restaurants, and the unmerged tables with ``REASON_COLUMN``."""
    restaurants, menu, ratings = (
        merging.read_unmerged_table(snapshot, table) for table in CATALOG_TABLES
    )
    menu = _restore_original_parents(snapshot, menu, restaurants)
    matches_provider = col("provider") == provider
    in_range = col("scraping_date").between(start_date, end_date)
    provider_rows = restaurants.filter(matches_provider).select(
        "id", "uuid", in_range.eqNullSafe(True).alias("is_withdrawn")
    )
    replacements = (
        provider_rows.filter(~col("is_withdrawn"))
        .groupBy("uuid")
        .agg(F.min("id").alias("heir_id"))
    )
    parent_statuses = lookup_join(provider_rows, replacements, "uuid").select(
        col("id").alias("restaurant_id"),
        struct("is_withdrawn", "heir_id").alias("own restaurant"),
    )
    parent_lookup = materialize(parent_statuses)
    parent = col("own restaurant")

    is_orphaned = parent.is_withdrawn & parent.heir_id.isNull()
    menu_reason = when(parent.isNotNull() & in_range, "withdrawn").when(
        is_orphaned, "no_parent_left"
    )
    parent_id = when(
        parent.is_withdrawn & menu_reason.isNull(), parent.heir_id
    ).otherwise(col("restaurant_id"))
    rating_reason = when(parent.is_withdrawn, "withdrawn")
    flagged_tables = {
        "restaurants": restaurants.withColumn(
            REASON_COLUMN, when(matches_provider & in_range, "withdrawn")
        ),
        "menu_items": lookup_join(menu, parent_lookup, "restaurant_id").withColumns(
            {REASON_COLUMN: menu_reason, "restaurant_id": parent_id}
        ),
        "rating_log": lookup_join(ratings, parent_lookup, "restaurant_id").withColumn(
            REASON_COLUMN, rating_reason
        ),
    }
    return parent_lookup, {
        table: df.drop("own restaurant") for table, df in flagged_tables.items()
    }


def _restore_original_parents(
    snapshot: Snapshot, menu: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Reassign menu rows loaded since the last retraction to the restaurants they originally referenced.

    A row that referenced a merge-generated uuid stays under that survivor.
    """
    logs = {
        log: snapshot.read(
            log, snapshot.backlog(log, _CONSUMER_NAME)
        ).withColumnRenamed(uuid_column, loading.NAMED_PARENT)
        for log, uuid_column in _MENU_LOGS.items()
        if snapshot.has(log) and uuid_column in snapshot.schema(log).names
    }
    upsert_log = loading.UPSERTED_PARENTS.name
    if snapshot.has(upsert_log):
        logs[upsert_log] = snapshot.read(upsert_log)
    if not logs:
        return menu

    columns = ("id", col("restaurant_id").alias("stored_id"), loading.NAMED_PARENT)
    entries = (
        df.select(*columns, lit(log == upsert_log).alias("is_upsert"))
        for log, df in logs.items()
    )
    latest_entries = last_per_key(
        reduce(DataFrame.unionByName, entries), ["id"], "is_upsert"
    )
    original_parents = loading.with_parent_id(
        latest_entries, restaurants, loading.NAMED_PARENT
    ).select(
        "id",
        struct("stored_id", "is_upsert", col("restaurant_id").alias("first_id")).alias(
            "last entry"
        ),
    )
    entry = col("last entry")
    # Upserts before the first merge are not logged, but are detectable when the parent differs from the logged one.
    is_current = entry.is_upsert | (entry.stored_id == col("restaurant_id"))
    # A survivor has the lowest id in its group, so an even lower id with the same uuid must have arrived later.
    parent_id = when(is_current, greatest(entry.first_id, entry.stored_id)).otherwise(
        col("restaurant_id")
    )
    return (
        menu.join(original_parents, "id", "left")
        .withColumn("restaurant_id", parent_id)
        .drop("last entry")
    )


def _split_retracted_rows(changes: Transaction, table: str, judged: DataFrame) -> None:
    """Split retained and retracted rows in one partitioned write, and replace the table with the retained rows.

    Only the columns set during flagging are taken from the joins in ``judged``, so the others are shuffled just once.
    """
    updated_columns = [*merging.MERGED_COLUMNS[table], REASON_COLUMN]
    stored = merging.with_removed_rows(changes, table).drop(*updated_columns)
    matched = with_matches_by_id(
        stored, judged.select("id", *updated_columns), "row verdicts"
    )
    updated = matched.withColumns(
        {name: get("row verdicts", 0)[name] for name in updated_columns}
    ).select(judged.columns)
    written = changes.write(
        table, updated, coalesce(REASON_COLUMN, lit("stays")), rebalance=False
    )
    changes.clear(table)
    for (status,), path in written.paths.items():
        changes.add(
            table if status == "stays" else f"withdrawn_{table}",
            [DataDirectory(path)],
            written.schema,
        )
