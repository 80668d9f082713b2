"""Merge duplicate restaurants and propagate the result to their menus and ratings.

A merge has two passes. Rows with identical coordinates form a *site*; then sites with the same name
and address, ignoring case and accents, form a *venue*. The lowest id survives each pass. Groups are
only ever aggregated and joined back, so even heavily skewed coordinates add no extra cost.

After a merge, rows are unique on both keys, so the next merge regroups only the rows that share a key with a
new or updated row. Indexes locate the affected id ranges, and only those are rewritten.
The pre-image of every updated or deleted row is stored in ``displaced_<table>``, so merges can be rolled back.
"""

import hashlib
import sys
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    count_distinct,
    flatten,
    isnotnull,
    isnull,
    lit,
    md5,
    min_by,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from venuelake.functions import geo, text
from venuelake.operators import graph, id_ranges
from venuelake.operators.buckets import Index, refresh_indexes
from venuelake.operators.id_ranges import EDIT_NO, IS_REMOVED
from venuelake.operators.relational import first_per_key, id_bucket, lookup_join
from venuelake.operators.table_keys import (
    KEY_INDEXES,
    TableKeyIndex,
    folded_name_and_address,
)
from venuelake.schemas import CATALOG_TABLES, SCHEMAS
from venuelake.session import run_concurrently
from venuelake.sources.catalog import Catalog, Snapshot, Transaction
from venuelake.sources.workspace import (
    materialize,
    materialize_with_count,
    new_staging_path,
    release,
)

_MERGES = "merges"

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Groups with more members than this are streamed rather than held in memory.
LARGE_GROUP_THRESHOLD = 100_000

_SITE_KEY = ("latitude", "longitude", "_alone")
_VENUE_KEY = ("_name", "_address")
# Columns that a merge may update in surviving rows.
MERGED_COLUMNS = {
    "restaurants": ("uuid", "rating"),
    "menu_items": ("restaurant_id",),
    "rating_log": ("restaurant_uuid",),
}

# Index of the id map by survivor. Stale entries for survivors that were later removed are never looked up.
ABSORBED_IDS_INDEX = Index(
    "absorbed_ids",
    "survivor_id",
    {"id_map": lambda _, df: df},
    lambda entries: entries.distinct(),
)
INDEXES = (ABSORBED_IDS_INDEX, *(key_index.index for key_index in KEY_INDEXES.values()))


def merge_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge by coordinates, then by name and address. Return the surviving restaurants with their menu sizes."""
    catalog = Catalog(spark, new_staging_path(spark, "catalog")).adopt(
        data_dir, CATALOG_TABLES
    )
    with catalog.transaction() as txn:
        merge_tables(txn)
    return summarize_restaurants(catalog.snapshot())


def incremental_merge(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 4, 1)
) -> DataFrame:
    """Merge the rows loaded before ``cutoff``, then merge the rest incrementally. Return each id's survivor."""
    catalog = Catalog(spark, new_staging_path(spark, "catalog")).adopt(
        data_dir, ["menu_items", "rating_log"]
    )
    restaurants = spark.read.schema(SCHEMAS["restaurants"]).parquet(
        f"{data_dir}/restaurants.parquet"
    )
    is_before_cutoff = coalesce(col("scraping_date") < lit(cutoff), lit(False))
    merge_load(catalog, restaurants.filter(is_before_cutoff), f"rows before {cutoff}")
    merge_load(catalog, restaurants.filter(~is_before_cutoff), f"rows from {cutoff}")

    snapshot = catalog.snapshot()
    survivors = snapshot.read("restaurants").select(
        col("id").alias("survivor_id"),
        col("uuid").alias("survivor_uuid"),
        col("rating").alias("survivor_rating"),
    )
    removed = lookup_join(snapshot.read("id_map"), survivors, "survivor_id")
    remaining = survivors.withColumn("id", col("survivor_id"))
    return remaining.unionByName(removed, allowMissingColumns=True).select(
        "id", *survivors.columns, col("removed_by_merge").alias("removed_in_round")
    )


def geo_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the merge by coordinates to show where different businesses would be merged.

    A ``distinct_names`` count above 1 suggests different businesses at the same coordinates.
    """
    restaurants = spark.read.schema(SCHEMAS["restaurants"]).parquet(
        f"{data_dir}/restaurants.parquet"
    )
    coordinate_cols = ["latitude", "longitude"]
    geocoded = restaurants.filter(geo.has_coordinates())
    name_counts = geocoded.groupBy(*coordinate_cols).agg(
        count_distinct(text.fold("name")).alias("distinct_names")
    )
    return _find_duplicate_groups(geocoded, coordinate_cols).join(
        name_counts, coordinate_cols
    )


def name_address_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of restaurants that share a name and address, ignoring case and accents."""
    restaurants = spark.read.schema(SCHEMAS["restaurants"]).parquet(
        f"{data_dir}/restaurants.parquet"
    )
    keyed = _with_venue_key(
        restaurants.filter(col("name").isNotNull() & col("address").isNotNull())
    )
    return _find_duplicate_groups(keyed, _VENUE_KEY, ["name", "address"]).drop(
        *_VENUE_KEY
    )


def merged_menu_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the menu table after a merge: deduplicated and reassigned to the surviving restaurants."""
    restaurants = spark.read.schema(SCHEMAS["restaurants"]).parquet(
        f"{data_dir}/restaurants.parquet"
    )
    removed = assign_survivors(restaurants).filter(col("id") != col("survivor_id"))
    menu = spark.read.schema(SCHEMAS["menu_items"]).parquet(
        f"{data_dir}/menu_items.parquet"
    )
    deduped = dedup_menu_items(menu)
    reassigned = reassign_menu_items(deduped, removed)
    return reassigned.select(
        "id", "uuid", "restaurant_uuid", "name", "restaurant_id", "moved"
    )


def rekey_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the rating history after a merge, rekeyed to the merged venues' uuids."""
    restaurants = spark.read.schema(SCHEMAS["restaurants"]).parquet(
        f"{data_dir}/restaurants.parquet"
    )
    assignments = materialize(assign_survivors(restaurants))
    ratings = spark.read.schema(SCHEMAS["rating_log"]).parquet(
        f"{data_dir}/rating_log.parquet"
    )
    rekeyed = with_merged_uuids(
        ratings, assignments, build_survivor_updates(assignments)
    )
    return rekeyed.select(
        "id", "uuid", "rating", "restaurant_id", "restaurant_uuid", "survivor_id"
    )


def transitive_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster restaurants by the transitive closure of their duplicate matches."""
    restaurants = spark.read.schema(SCHEMAS["restaurants"]).parquet(
        f"{data_dir}/restaurants.parquet"
    )
    keyed = _with_venue_key(restaurants)
    edges = (
        build_edges_by_key(keyed, ["latitude", "longitude"])
        .union(build_edges_by_key(keyed, _VENUE_KEY))
        .union(build_edges_by_key(keyed, ["provider", "uuid"]))
    )
    clustered = with_clusters(
        restaurants.select("id", "rating"), edges, avg("rating").alias("cluster_rating")
    )
    return clustered.drop("rating")


def merge(catalog: Catalog, menus_per_restaurant: bool = False) -> None:
    """Merge duplicates and atomically commit restaurants, menus, ratings, the id map and indexes for the next merge."""
    with catalog.transaction() as txn:
        merge_tables(txn, menus_per_restaurant)
        refresh_indexes(txn, INDEXES)


def merge_load(catalog: Catalog, restaurants: DataFrame, load_name: str) -> None:
    """Merge restaurant rows with preassigned ids into a merged catalog. Idempotent per ``load_name``."""
    with catalog.transaction() as txn:
        idempotency_key = f"merge of {load_name}"
        if idempotency_key in txn.marks:
            return
        refresh_indexes(txn, INDEXES if _MERGES in txn.marks else ())
        max_id = txn.append("restaurants", restaurants).agg(F.max("id")).first()[0] or 0
        id_ranges.advance_id_sequence(
            txn, "restaurants", max(0, max_id - id_ranges.last_id(txn, "restaurants"))
        )
        merge_tables(txn)
        txn.marks[idempotency_key] = txn.marks[_MERGES]


def merge_tables(txn: Transaction, menus_per_restaurant: bool = False) -> None:
    """Run the merge within an existing transaction.

    Menus and ratings are remapped through the persistent ``id_map``, so references to restaurants removed by an
    earlier merge still resolve to the current survivor. ``former_uuids`` does the same for future menu records.
    """
    menu_consumer = "merge within restaurants" if menus_per_restaurant else "merge"
    consumers = {
        "restaurants": "merge",
        "menu_items": menu_consumer,
        "rating_log": "merge",
    }
    txn.marks[_MERGES] = txn.marks.get(_MERGES, 0) + 1
    if any(txn.backlog(table, consumer) for table, consumer in consumers.items()):
        _MergeOperation(txn, consumers, menus_per_restaurant).run()
    for table, consumer in consumers.items():
        txn.catch_up(table, consumer)


class _MergeOperation:
    """A single merge. Its steps read from the pre-merge snapshot (``before``), so they can run concurrently."""

    def __init__(
        self, txn: Transaction, consumers: dict[str, str], menus_per_restaurant: bool
    ):
        self.changes = txn
        self.before = txn.so_far()
        self.merge_no = txn.marks[_MERGES]
        self.menu_key = ["restaurant_id", "uuid"] if menus_per_restaurant else ["uuid"]
        self.staged: list[DataFrame] = []
        # Unprocessed rows per table. A table that has never been merged has no entry and gets a full scan.
        self.arrivals = {
            table: txn.read(table, txn.backlog(table, consumer))
            for table, consumer in consumers.items()
            if txn.is_followed(table, consumer)
        }

    def run(self) -> None:
        spark = self.changes.spark
        measure_ids = partial(id_ranges.measure_ids, self.changes)
        if self.arrivals:
            # The indexes reference id ranges, so the range width must be known first.
            measure_ids()
        (members, n_members), _ = run_concurrently(spark, self._regroup, measure_ids)
        # Look up the rows previously merged into these members and attach each row's new survivor.
        survivor_remap = members.select(
            col("id").alias("survivor_id"), col("survivor_id").alias("next_id")
        )
        prior_entries = lookup_join(
            ABSORBED_IDS_INDEX.look_up(self.before, survivor_remap),
            survivor_remap,
            "survivor_id",
        )
        steps = [
            lambda: self._edit_menus(members),
            lambda: self._edit_restaurants_and_ratings(
                members, prior_entries, n_members
            ),
        ]
        if n_members:
            steps += [
                lambda: self._extend_id_map(members, prior_entries),
                lambda: self._remember_uuids(members, survivor_remap),
            ]
        run_concurrently(spark, *steps)
        release(members, *self.staged)

    def _regroup(self) -> tuple[DataFrame, int]:
        """Return the :func:`assign_survivors` rows for all members of duplicate groups, and their count."""
        restaurants = self._rows_in_question(
            "restaurants",
            ["name", "address", "rating", "latitude", "longitude"],
            lambda key_index, new_rows: key_index.keys_of(
                new_rows, "point", "spelling"
            ),
        )
        return materialize_with_count(
            assign_survivors(restaurants).filter(col("group_size") > 1)
        )

    def _extend_id_map(self, members: DataFrame, prior_entries: DataFrame) -> None:
        new_entries = _filter_removed_members(members).select(
            "id", "survivor_id", lit(self.merge_no).alias("removed_by_merge")
        )
        self._extend_map("id_map", new_entries, prior_entries, by="id")

    def _remember_uuids(self, members: DataFrame, survivor_remap: DataFrame) -> None:
        uuids = (
            id_ranges.read_matching_ranges(self.before, "restaurants", members)
            .select("id", "uuid")
            .join(members, "id")
        )
        prior_entries = lookup_join(
            id_ranges.read_matching_ranges(
                self.before, "former_uuids", _filter_removed_members(members)
            ),
            survivor_remap,
            "survivor_id",
        )
        self._extend_map(
            "former_uuids",
            uuids.select("uuid", "survivor_id").distinct(),
            prior_entries,
            by="survivor_id",
        )

    def _extend_map(
        self, table: str, new_entries: DataFrame, prior_entries: DataFrame, by: str
    ) -> None:
        """Upsert this merge's entries into a mapping table, remapping prior entries whose survivor it removed."""
        stale = prior_entries.filter(col("next_id") != col("survivor_id"))
        if self.before.has(table) and not stale.isEmpty():
            remapped = stale.withColumn("survivor_id", col("next_id")).select(
                new_entries.columns
            )
            id_ranges.upsert_rows(
                self.changes, table, new_entries.union(remapped), replaced=stale, by=by
            )
        else:
            id_ranges.upsert_rows(
                self.changes, table, new_entries, replaced=None, by=by
            )

    def _with_venue_id(self, df: DataFrame, members: DataFrame) -> DataFrame:
        """Add ``venue_id``, the id that each ``restaurant_id`` resolves to after this merge."""
        prior_id_map = id_ranges.read_matching_ranges(
            self.before, "id_map", df, "restaurant_id"
        )
        df = df.withColumn("venue_id", col("restaurant_id"))
        for id_map in (prior_id_map, _filter_removed_members(members)):
            mapped = lookup_join(
                df,
                id_map.select(col("id").alias("venue_id"), "survivor_id"),
                "venue_id",
            )
            df = mapped.withColumn(
                "venue_id", coalesce("survivor_id", "venue_id")
            ).drop("survivor_id")
        return df

    def _rows_in_question(
        self,
        table: str,
        columns: list[str],
        get_lookup_keys: Callable[[TableKeyIndex, DataFrame], DataFrame],
    ) -> DataFrame:
        """Read ``id`` and ``columns`` for rows matching the new rows' lookup keys, or all rows on the first merge."""
        if table not in self.arrivals:
            return self.before.read(table).select("id", *columns)
        key_index = KEY_INDEXES[table]
        candidates = key_index.rows_with(
            self.before,
            get_lookup_keys(key_index, self.arrivals[table]),
            *key_index.kinds,
        )
        return self._staged(candidates.select("id", *columns))

    def _staged(self, df: DataFrame) -> DataFrame:
        self.staged.append(materialized := materialize(df))
        return materialized

    def _edit_menus(self, members: DataFrame) -> None:
        def get_lookup_keys(key_index: TableKeyIndex, new_rows: DataFrame) -> DataFrame:
            # With per-restaurant dedup, a reassigned item may duplicate one that the survivor already has.
            parents = (
                members
                if "restaurant_id" in self.menu_key
                else _filter_removed_members(members)
            )
            parent_keys = key_index.keys_of(
                parents.select(col("id").alias("restaurant_id")), "parent"
            )
            return key_index.keys_of(new_rows, "uuid", "id without uuid").union(
                parent_keys
            )

        # Compute the edits from just three columns, so the wide rows are only joined by id.
        menu = self._rows_in_question(
            "menu_items", ["uuid", "restaurant_id"], get_lookup_keys
        )
        reassigned = self._with_venue_id(
            menu.withColumn("has_uuid", isnotnull("uuid")), members
        ).withColumns(
            {
                "moved": col("venue_id") != col("restaurant_id"),
                "restaurant_id": col("venue_id"),
            }
        )
        # The uuids account for most of those columns' bytes, so join back only the lowest id per key.
        keyed = (reassigned if "restaurant_id" in self.menu_key else menu).filter(
            col("uuid").isNotNull()
        )
        min_ids = (
            keyed.groupBy(*self.menu_key)
            .agg(F.min("id").alias("id"))
            .select("id")
            .distinct()
        )
        edits = (
            reassigned.join(min_ids.withColumn("is_first", lit(True)), "id", "left")
            .withColumn(IS_REMOVED, col("has_uuid") & isnull("is_first"))
            .filter(col(IS_REMOVED) | col("moved"))
        )
        self._edit_if_any("menu_items", edits)

    def _edit_restaurants_and_ratings(
        self, members: DataFrame, prior_entries: DataFrame, n_members: int
    ) -> None:
        updates = self._staged(build_survivor_updates(members))
        new_values = {
            "uuid": col("merged_uuid"),
            "rating": col("merged_rating"),
            IS_REMOVED: col("id") != col("survivor_id"),
        }
        edits = (
            members.select("id", "survivor_id")
            .join(updates, "id", "left")
            .withColumns(new_values)
        )
        steps = [lambda: self._edit("restaurants", edits)] if n_members else []
        run_concurrently(
            self.changes.spark,
            lambda: self._edit_ratings(members, prior_entries, updates),
            *steps,
        )

    def _edit_ratings(
        self, members: DataFrame, prior_entries: DataFrame, updates: DataFrame
    ) -> None:
        def get_lookup_keys(key_index: TableKeyIndex, new_rows: DataFrame) -> DataFrame:
            affected_ids = members.select("id").union(prior_entries.select("id"))
            return key_index.keys_of(
                new_rows.select("restaurant_id").union(affected_ids), "parent"
            )

        ratings = self._rows_in_question(
            "rating_log", ["restaurant_id", "restaurant_uuid"], get_lookup_keys
        )
        ratings = self._with_venue_id(ratings, members)
        merged_uuids = updates.select(col("id").alias("venue_id"), "merged_uuid")
        if self.before.has("id_map"):
            # A new rating may also belong to a previously merged venue that this merge does not change.
            unchanged_venues = (
                ratings.select("venue_id")
                .distinct()
                .join(merged_uuids, "venue_id", "left_anti")
            )
            index_entries = ABSORBED_IDS_INDEX.look_up(
                self.before,
                unchanged_venues.select(col("venue_id").alias("survivor_id")),
            )
            venue_ids = self._staged(
                index_entries.select(col("survivor_id").alias("id")).distinct()
            )
            restaurants = id_ranges.read_matching_ranges(
                self.before, "restaurants", venue_ids
            )
            merged_uuids = merged_uuids.union(
                restaurants.join(venue_ids, "id", "left_semi").select("id", "uuid")
            )

        stale = lookup_join(ratings, merged_uuids, "venue_id", "inner").filter(
            ~col("restaurant_uuid").eqNullSafe(col("merged_uuid"))
        )
        new_values = {"restaurant_uuid": col("merged_uuid"), IS_REMOVED: lit(False)}
        self._edit_if_any("rating_log", stale.withColumns(new_values))

    def _edit_if_any(self, table: str, edits: DataFrame) -> None:
        """Apply any edits, staging them to find the affected ranges unless the table still needs range partitioning."""
        if any(folder.partition is None for folder in self.before.folders(table)):
            return self._edit(table, edits)
        staged, count = materialize_with_count(
            edits.select("id", IS_REMOVED, *MERGED_COLUMNS[table])
        )
        if count:
            self._edit(table, staged)
        release(staged)

    def _edit(self, table: str, edits: DataFrame) -> None:
        edits = edits.select("id", IS_REMOVED, *MERGED_COLUMNS[table])
        id_ranges.edit_rows(
            self.changes,
            table,
            edits,
            history=f"displaced_{table}",
            edit_no=self.merge_no,
        )


def _filter_removed_members(members: DataFrame) -> DataFrame:
    return members.filter(col("id") != col("survivor_id"))


def with_removed_rows(snapshot: Snapshot, table: str) -> DataFrame:
    """Read a catalog table, including the last version of each row removed by a merge."""
    if not snapshot.has(f"displaced_{table}"):
        return snapshot.read(table)
    removed = (
        snapshot.read(f"displaced_{table}")
        .filter(col(IS_REMOVED))
        .drop(IS_REMOVED, EDIT_NO)
    )
    return snapshot.read(table).unionByName(removed, allowMissingColumns=True)


def read_unmerged_table(snapshot: Snapshot, table: str) -> DataFrame:
    """Reconstruct a catalog table as if no merge had ever run."""
    df = with_removed_rows(snapshot, table)
    columns = MERGED_COLUMNS[table]
    if not snapshot.has(f"displaced_{table}"):
        return df
    # Rows that were removed without ever being updated still have their original values.
    pre_images = snapshot.read(f"displaced_{table}").filter(~col(IS_REMOVED))
    originals = pre_images.groupBy("id").agg(
        min_by(struct(*columns), EDIT_NO).alias("first values")
    )
    original_values = col("first values")
    return (
        df.join(originals, "id", "left")
        .withColumns(
            {
                name: when(original_values.isNull(), col(name)).otherwise(
                    original_values[name]
                )
                for name in columns
            }
        )
        .drop("first values")
    )


def clear_merge_state(txn: Transaction) -> None:
    """Drop the merge mapping and history tables. Call after restoring the catalog tables to their unmerged state."""
    for name in (
        "id_map",
        "former_uuids",
        *(f"displaced_{table}" for table in CATALOG_TABLES),
    ):
        txn.drop(name)


def summarize_restaurants(snapshot: Snapshot) -> DataFrame:
    """Return each restaurant with its source row count (``merged_rows``) and ``menu_count``."""
    output_cols = (
        "id",
        "provider",
        "uuid",
        "name",
        "address",
        "rating",
        "latitude",
        "longitude",
    )
    ids_by_survivor = snapshot.read("id_map").groupBy(col("survivor_id").alias("id"))
    items_by_restaurant = snapshot.read("menu_items").groupBy(
        col("restaurant_id").alias("id")
    )
    return (
        snapshot.read("restaurants")
        .select(*output_cols)
        .join(
            ids_by_survivor.agg((F.count("*") + 1).alias("merged_rows")), "id", "left"
        )
        .join(items_by_restaurant.agg(F.count("*").alias("menu_count")), "id", "left")
        .fillna({"merged_rows": 1, "menu_count": 0})
    )


def _with_venue_key(df: DataFrame) -> DataFrame:
    return df.withColumns(dict(zip(_VENUE_KEY, folded_name_and_address())))


def assign_survivors(restaurants: DataFrame) -> DataFrame:
    """Map each restaurant ``id`` to its ``survivor_id`` and that survivor's ``merged_rating``.

    ``group_size`` is the size of the survivor's last duplicate group (1 if it has no duplicates), and
    ``in_group`` indicates whether this row was a member of that group rather than one from an earlier pass.
    """
    keyed = restaurants.withColumn("_alone", when(~geo.has_coordinates(), col("id")))
    sites = first_per_key(
        keyed.select(*_SITE_KEY, "id", "name", "address", "rating"),
        _SITE_KEY,
        "id",
        F.count("*").alias("site_size"),
        avg("rating").alias("site_rating"),
    )
    sites = materialize(
        _with_venue_key(sites).select(
            *_SITE_KEY,
            *_VENUE_KEY,
            col("id").alias("site_id"),
            "site_size",
            "site_rating",
        )
    )
    venues = sites.groupBy(*_VENUE_KEY).agg(
        F.min("site_id").alias("venue_id"),
        F.count("*").alias("venue_size"),
        avg("site_rating").alias("venue_rating"),
    )
    site_venues = lookup_join(
        sites, venues.filter(col("venue_size") > 1), _VENUE_KEY
    ).drop(*_VENUE_KEY)
    return lookup_join(
        keyed.select("id", *_SITE_KEY),
        site_venues,
        _SITE_KEY,
        "inner",
        nulls_match=True,
    ).select(
        "id",
        coalesce("venue_id", "site_id").alias("survivor_id"),
        coalesce("venue_rating", "site_rating").alias("merged_rating"),
        coalesce("venue_size", "site_size").alias("group_size"),
        (col("venue_id").isNull() | (col("id") == col("site_id"))).alias("in_group"),
    )


def build_survivor_updates(
    assignments: DataFrame, large_group_threshold: int = LARGE_GROUP_THRESHOLD
) -> DataFrame:
    """Return ``(id, merged_uuid, merged_rating)`` for the survivor of each duplicate group.

    The new uuid is the MD5 of the group's ids, sorted ascending and joined by ``", "``. Partial MD5 digests cannot
    be combined, so a large group's ids are concatenated per bucket in parallel, then streamed through the hash.
    """
    members = assignments.filter((col("group_size") > 1) & col("in_group"))
    concatenated_ids = array_join(sort_array(collect_list("id")), ", ")
    is_large = col("group_size") > large_group_threshold
    small_group_uuids = (
        members.filter(~is_large)
        .groupBy("survivor_id")
        .agg(md5(concatenated_ids).alias("merged_uuid"))
    )
    buckets = (
        members.filter(is_large)
        .groupBy("survivor_id", id_bucket("id").alias("block"))
        .agg(concatenated_ids.alias("ids"))
    )
    sorted_buckets = buckets.repartition("survivor_id").sortWithinPartitions(
        "survivor_id", "block"
    )
    large_group_uuids = sorted_buckets.mapInArrow(
        _stream_digests, "survivor_id bigint, merged_uuid string"
    )
    survivors = members.filter(col("id") == col("survivor_id")).join(
        small_group_uuids.unionByName(large_group_uuids), "survivor_id"
    )
    return survivors.select("id", "merged_uuid", "merged_rating")


def _stream_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buckets = (
        bucket
        for batch in batches
        for bucket in zip(batch["survivor_id"].to_pylist(), batch["ids"])
    )
    for survivor_id, group in groupby(buckets, key=lambda bucket: bucket[0]):
        digest = hashlib.md5(usedforsecurity=False)
        for position, (_, ids) in enumerate(group):
            digest.update(b", " if position else b"")
            digest.update(ids.as_buffer())
        yield pa.record_batch(
            {"survivor_id": [survivor_id], "merged_uuid": [digest.hexdigest()]}
        )


def with_survivor_id(df: DataFrame, id_map: DataFrame) -> DataFrame:
    """Add the ``survivor_id`` for each row's ``restaurant_id``, or null if it is not in ``id_map``."""
    return lookup_join(
        df,
        id_map.select(col("id").alias("restaurant_id"), "survivor_id"),
        "restaurant_id",
    )


def reassign_menu_items(menu: DataFrame, id_map: DataFrame) -> DataFrame:
    """Reassign menu items to their restaurant's survivor and flag them ``moved``. ``restaurant_uuid`` is unchanged."""
    new_values = {
        "restaurant_id": coalesce("survivor_id", "restaurant_id"),
        "moved": coalesce(col("survivor_id") != col("restaurant_id"), lit(False)),
    }
    return with_survivor_id(menu, id_map).withColumns(new_values).drop("survivor_id")


def dedup_menu_items(
    menu: DataFrame, partition_cols: Sequence[str] = (), *aggregations: Column
) -> DataFrame:
    """Deduplicate by ``uuid``, keeping the lowest id and counting ``copies``. Rows with a null uuid are all kept.

    Some providers key a dish by name alone, so a global dedup keeps one restaurant's "Fries" and drops all the
    others. Pass ``partition_cols=["restaurant_id"]`` to avoid that.
    """
    keyed = menu.withColumn("_alone", when(col("uuid").isNull(), col("id")))
    deduped = first_per_key(
        keyed,
        [*partition_cols, "uuid", "_alone"],
        "id",
        F.count("*").alias("copies"),
        *aggregations,
    )
    return deduped.drop("_alone")


def with_merged_uuids(
    ratings: DataFrame, id_map: DataFrame, merged_uuids: DataFrame
) -> DataFrame:
    """Set each rating's ``restaurant_uuid`` to its venue's ``merged_uuid``, keeping ``restaurant_id`` for lineage.

    Adds ``survivor_id`` as :func:`with_survivor_id` does. Survivors do not need their own entry in ``id_map``.
    """
    mapped = with_survivor_id(ratings, id_map).withColumn(
        "_venue", coalesce("survivor_id", "restaurant_id")
    )
    joined = lookup_join(
        mapped, merged_uuids.select(col("id").alias("_venue"), "merged_uuid"), "_venue"
    )
    rekeyed = joined.withColumn(
        "restaurant_uuid", coalesce("merged_uuid", "restaurant_uuid")
    )
    return rekeyed.drop("_venue", "merged_uuid")


def _find_duplicate_groups(
    df: DataFrame, key_cols: Sequence[str], survivor_cols: Sequence[str] = ()
) -> DataFrame:
    """Return groups of two or more rows with the same key, with all their ``member_ids``.

    Ids are collected and sorted per bucket in parallel, so each group's final task only concatenates its buckets.
    """
    buckets = df.groupBy(*key_cols, id_bucket("id")).agg(
        F.min("id").alias("id"),
        sort_array(collect_list("id")).alias("ids"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("ratings"),
        *(min_by(name, "id").alias(name) for name in survivor_cols),
    )
    groups = buckets.groupBy(*key_cols).agg(
        F.min("id").alias("survivor_id"),
        *(min_by(name, "id").alias(name) for name in survivor_cols),
        F.sum(size("ids")).alias("members"),
        flatten(sort_array(collect_list("ids"))).alias("member_ids"),
        try_divide(F.sum("rating_sum"), F.sum("ratings")).alias("mean_rating"),
    )
    return groups.filter(col("members") > 1)


def build_edges_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Build edges connecting rows with equal, non-null keys, from each ``id`` to the ``lowest`` id in its group."""
    groups = df.groupBy(*key_cols).agg(
        F.min("id").alias("lowest"), F.count("*").alias("members")
    )
    return lookup_join(
        df.select("id", *key_cols), groups.filter(col("members") > 1), key_cols, "inner"
    ).select("id", "lowest")


def with_clusters(df: DataFrame, edges: DataFrame, *aggregations: Column) -> DataFrame:
    """Add ``cluster_id`` (the lowest id in the row's connected component), ``cluster_size`` and ``aggregations``."""
    with_roots = df.join(graph.find_component_roots(edges), "id", "left")
    members = with_roots.withColumn("cluster_id", coalesce("root", "id")).drop("root")
    clusters = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"), *aggregations
    )
    return lookup_join(members, clusters, "cluster_id")
