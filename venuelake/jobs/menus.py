"""Menu similarity search and cross-provider dish matching."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_overlap,
    bit_xor,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    levenshtein,
    lit,
    lower,
    max_by,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sort_array,
    stack,
    struct,
    transform,
    trim,
    upper,
    when,
    xxhash64,
)

from venuelake.functions import text
from venuelake.functions.columns import let
from venuelake.jobs import merging
from venuelake.jobs.merging import dedup_menu_items
from venuelake.operators import graph
from venuelake.operators.blocking import find_matching_pairs
from venuelake.operators.relational import first_per_key, lookup_join
from venuelake.schemas import SCHEMAS
from venuelake.sources.workspace import materialize

# MinHash LSH bands. Two menus with similarity 0.8 share at least one with probability 1 - (1 - 0.8^5)^16 = 99.8%.
_BANDS = 16
_HASHES_PER_BAND = 5
# A band value shared by more menus than this is a hot key and is split into smaller blocks.
_HOT_BAND_THRESHOLD = 64

# Portion sizes in a dish name: a quantity and unit anywhere, or a size word at either end.
_UNITS = "oz|ounces?|lbs?|kg|g|ml|l|in|inch|pcs?|pieces?|ct"
_SIZE_WORDS = "small|medium|regular|large|extra large|xl|half|full|tray|each"
_PORTION = (
    rf"""(?iU)\(?\b\d++(?:[./]\d++)? ?(?:(?:{_UNITS})\b\.?|")\)?"""
    rf"|\A(?:{_SIZE_WORDS}) | \(?(?:{_SIZE_WORDS})\)?(?=\z| \(?\d)"
)
_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}
# Minimum fraction of the longer name that a typo must leave unchanged, so "pea" does not match "pear".
_MIN_SPELLING_SIMILARITY = 0.9


def dedup_menu_per_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate menu items per restaurant, flagging those that a global dedup would drop."""
    menu = spark.read.schema(SCHEMAS["menu_items"]).parquet(
        f"{data_dir}/menu_items.parquet"
    )
    deduped = dedup_per_restaurant(menu)
    return deduped.select(
        "id", "restaurant_id", "uuid", "name", "copies", "lost_if_global"
    )


def similar_menus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find restaurants with near-duplicate menus, such as missed duplicates, chains and delivery-only copies."""
    menu = spark.read.schema(SCHEMAS["menu_items"]).parquet(
        f"{data_dir}/menu_items.parquet"
    )
    return find_similar_menus(menu)


def match_dishes_across_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one menu per merged venue, deduplicating dishes across provider spellings, portions and keys."""
    restaurants = spark.read.schema(SCHEMAS["restaurants"]).parquet(
        f"{data_dir}/restaurants.parquet"
    )
    venue_map = restaurants.select("id", "provider").join(
        merging.assign_survivors(restaurants), "id"
    )
    menu = spark.read.schema(SCHEMAS["menu_items"]).parquet(
        f"{data_dir}/menu_items.parquet"
    )
    return build_unified_menus(menu, venue_map)


def review_dish_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review label and match result for each reviewed pair of named menu items in the same merged venue."""
    restaurants = spark.read.schema(SCHEMAS["restaurants"]).parquet(
        f"{data_dir}/restaurants.parquet"
    )
    menu = spark.read.schema(SCHEMAS["menu_items"]).parquet(
        f"{data_dir}/menu_items.parquet"
    )
    reviews = spark.read.schema(SCHEMAS["dish_reviews"]).parquet(
        f"{data_dir}/dish_reviews.parquet"
    )
    venue_map = materialize(
        restaurants.select("id", "provider").join(
            merging.assign_survivors(restaurants), "id"
        )
    )

    venues = venue_map.select(
        col("id").alias("restaurant_id"),
        col("survivor_id").alias("venue_id"),
        "provider",
    )
    venue_items = lookup_join(
        menu.select("id", "restaurant_id", col("name").alias("spelling")),
        venues,
        "restaurant_id",
    )
    join_keys = ["venue_id", "provider", "spelling"]
    dishes = lookup_join(
        venue_items,
        dish_spellings(menu, venue_map).select(*join_keys, "dish_id"),
        join_keys,
        "inner",
    )
    for side in ("left", "right"):
        dish_lookup = dishes.select(
            col("id").alias(f"{side}_id"), struct("venue_id", "dish_id").alias(side)
        )
        reviews = lookup_join(reviews, dish_lookup, f"{side}_id", "inner")
    is_matched = col("left.dish_id") == col("right.dish_id")
    return reviews.filter(col("left.venue_id") == col("right.venue_id")).select(
        "review_id", "left_id", "right_id", "same_dish", is_matched.alias("matched")
    )


def dedup_per_restaurant(menu: DataFrame) -> DataFrame:
    """Deduplicate menu items per restaurant. ``lost_if_global`` flags those that a global dedup would drop."""
    deduped = dedup_menu_items(menu, ["restaurant_id"])
    min_ids = menu.groupBy("uuid").agg(F.min("id").alias("_first"))
    return lookup_join(deduped, min_ids, "uuid").select(
        *deduped.columns,
        coalesce(col("_first") < col("id"), lit(False)).alias("lost_if_global"),
    )


def find_similar_menus(
    menu: DataFrame, min_similarity: float = 0.8, min_dishes: int = 5
) -> DataFrame:
    """Return one match per restaurant, if any, whose dish set has a Jaccard similarity of at least ``min_similarity``.

    Menus are summarised with aggregations and compared with joins, so none is ever collected into a list.
    Identical menus are paired by fingerprint, and only one representative enters the search. Candidates come from
    MinHash LSH bands tuned for a threshold of 0.8 or more, and every reported similarity is exact.
    """
    normalized = menu.select(
        col("restaurant_id").alias("id"), text.label_key("name").alias("dish")
    )
    dishes = materialize(normalized.dropna().distinct())
    signatures = materialize(
        _compute_signatures(dishes).filter(col("dishes") >= min_dishes)
    )
    distinct_menus = first_per_key(
        signatures, ["fingerprint"], "id", F.max("id").alias("last_copy")
    )

    group_members = lookup_join(
        signatures,
        distinct_menus.select("fingerprint", col("id").alias("original"), "last_copy"),
        "fingerprint",
    )
    exact_matches = group_members.filter(col("original") != col("last_copy")).select(
        col("id").alias("restaurant_id"),
        "dishes",
        when(col("id") == col("original"), col("last_copy"))
        .otherwise(col("original"))
        .alias("similar_id"),
        lit(1.0).alias("similarity"),
    )

    bands = distinct_menus.select("id", "dishes", explode("bands").alias("block"))
    blocks = _split_hot_bands(bands, dishes, min_similarity)
    both_directions = stack(
        lit(2),
        "left_id",
        "left_dishes",
        "right_id",
        "right_id",
        "right_dishes",
        "left_id",
    )
    similar_pairs = find_matching_pairs(
        blocks,
        lambda pairs: _filter_similar_pairs(pairs, signatures, dishes, min_similarity),
    )
    near_matches = similar_pairs.select(
        both_directions.alias("restaurant_id", "dishes", "similar_id"), "similarity"
    )
    return first_per_key(
        exact_matches.unionByName(near_matches),
        ["restaurant_id"],
        struct(-col("similarity"), "similar_id"),
    )


def _split_hot_bands(
    bands: DataFrame, dishes: DataFrame, min_similarity: float
) -> DataFrame:
    """Build blocks for :func:`find_matching_pairs` from the bands, splitting hot bands by prefix filtering.

    A hot band may be a chain whose menus are similar but below the threshold. With dishes sorted by ascending
    frequency, matching menus share one in both prefixes, and in a shorter prefix of the smaller menu (Xiao et al.,
    "Efficient Similarity Joins for Near Duplicate Detection", 2008), so splitting loses no matching pair.
    """
    bands_with_counts = materialize(
        lookup_join(bands, bands.groupBy("block").count(), "block", "inner")
    )
    is_hot = col("count") > _HOT_BAND_THRESHOLD
    unsplit_blocks = bands_with_counts.filter(~is_hot).select(
        "id", "block", lit(True).alias("seeks"), lit(True).alias("hosts")
    )
    hot_bands = bands_with_counts.filter(is_hot)
    if hot_bands.isEmpty():
        return unsplit_blocks
    hot_band_dishes = lookup_join(
        dishes, hot_bands.select("id", "dishes").distinct(), "id", "inner"
    )
    with_frequency = lookup_join(
        hot_band_dishes,
        hot_band_dishes.groupBy("dish").agg(count("*").alias("menus")),
        "dish",
        "inner",
    )
    frequency_rank = (
        row_number().over(Window.partitionBy("id").orderBy("menus", "dish")) - 1
    )
    # Upper bound on the fraction of the menu that can overlap if this is the first shared dish.
    ranked = with_frequency.select(
        "id", "dish", (1 - frequency_rank / col("dishes") + 1e-9).alias("at_most")
    )
    prefix_dishes = ranked.filter(col("at_most") >= min_similarity)
    in_short_prefix = col("at_most") >= 2 * min_similarity / (1 + min_similarity)
    short_prefix_block = (
        xxhash64("block", "dish", lit("very early")),
        lit(True),
        in_short_prefix,
    )
    long_prefix_block = (
        xxhash64("block", "dish", lit("early")),
        in_short_prefix,
        ~in_short_prefix,
    )
    prefix_blocks = stack(lit(2), *short_prefix_block, *long_prefix_block).alias(
        "block", "seeks", "hosts"
    )
    split_blocks = hot_bands.join(prefix_dishes, "id").select("id", prefix_blocks)
    return unsplit_blocks.unionByName(materialize(split_blocks))


def _filter_similar_pairs(
    pairs: DataFrame, signatures: DataFrame, dishes: DataFrame, min_similarity: float
) -> DataFrame:
    """Return pairs that meet the threshold, with their Jaccard ``similarity``. Pairs are first pruned by size ratio."""
    for side in ("left", "right"):
        sizes = signatures.select(
            col("id").alias(f"{side}_id"), col("dishes").alias(f"{side}_dishes")
        )
        pairs = lookup_join(pairs, sizes, f"{side}_id", "inner")
    size_ratio = least("left_dishes", "right_dishes") / greatest(
        "left_dishes", "right_dishes"
    )
    candidates = pairs.filter(size_ratio >= min_similarity)
    candidate_dishes = lookup_join(
        dishes.withColumnRenamed("id", "left_id"), candidates, "left_id", "inner"
    )
    shared_dishes = lookup_join(
        candidate_dishes,
        dishes.withColumnRenamed("id", "right_id"),
        ["right_id", "dish"],
        "left_semi",
    )
    jaccard = count("*") / (col("left_dishes") + col("right_dishes") - count("*"))
    return (
        shared_dishes.groupBy(*pairs.columns)
        .agg(jaccard.alias("similarity"))
        .filter(col("similarity") >= min_similarity)
    )


def _compute_signatures(dishes: DataFrame) -> DataFrame:
    """Compute each menu's dish count (``dishes``), 128-bit dish set ``fingerprint`` and MinHash ``bands``."""

    def hash_band(band_index: int) -> Column:
        seeds = range(
            band_index * _HASHES_PER_BAND, (band_index + 1) * _HASHES_PER_BAND
        )
        return xxhash64(*(F.min(F.hash(lit(seed), "dish_hash")) for seed in seeds))

    return (
        dishes.withColumn("dish_hash", xxhash64("dish"))
        .groupBy("id")
        .agg(
            count("*").alias("dishes"),
            array(bit_xor("dish_hash"), bit_xor(xxhash64(lit(1), "dish"))).alias(
                "fingerprint"
            ),
            array(*map(hash_band, range(_BANDS))).alias("bands"),
        )
    )


def build_unified_menus(menu: DataFrame, venue_map: DataFrame) -> DataFrame:
    """Build one menu per venue. ``venue_map`` maps each restaurant ``id`` to its ``provider`` and ``survivor_id``.

    Rows are the same dish if their names match after repairing encodings and HTML entities and ignoring case,
    accents, punctuation, word order, plurals and portions, or if two providers' names differ by a single
    typo. Each dish is identified by its lowest menu item id and named after its most common cleaned spelling.
    """
    name_priority = struct(
        ~col("name").isin(upper("name"), lower("name")), "menu_rows", -col("id")
    )
    return (
        dish_spellings(menu, venue_map)
        .groupBy("venue_id", "dish_id")
        .agg(
            max_by("name", name_priority).alias("name"),
            _clean_text(F.max("described").description).alias("description"),
            sort_array(collect_set("portion")).alias("portions"),
            sort_array(collect_set("provider")).alias("providers"),
            F.sum("menu_rows").alias("menu_rows"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def dish_spellings(menu: DataFrame, venue_map: DataFrame) -> DataFrame:
    """Map each distinct ``spelling`` per venue and provider to its ``dish_id``."""
    venues = venue_map.select(
        col("id").alias("restaurant_id"),
        col("survivor_id").alias("venue_id"),
        "provider",
    )
    venue_items = lookup_join(
        menu.filter(text.has_content("name")), venues, "restaurant_id", "inner"
    )
    description_struct = when(
        text.has_content("description"), struct("id", "description")
    )
    spellings = venue_items.groupBy("venue_id", "provider", "name").agg(
        F.min("id").alias("id"),
        count("*").alias("menu_rows"),
        F.max(description_struct).alias("described"),
        F.max("scraping_date").alias("last_seen"),
    )
    spellings = materialize(
        _with_dish_key(spellings.withColumn("spelling", col("name")))
    )

    by_key = spellings.groupBy("venue_id", "dish_key")
    dish_keys = materialize(
        by_key.agg(F.min("id").alias("id"), collect_set("provider").alias("providers"))
    )
    with_roots = dish_keys.join(
        graph.find_component_roots(_find_typo_edges(dish_keys)), "id", "left"
    )
    dish_ids = with_roots.select(
        "venue_id", "dish_key", coalesce("root", "id").alias("dish_id")
    )
    return spellings.join(dish_ids, ["venue_id", "dish_key"])


def _clean_text(raw: Column) -> Column:
    """Repair up to two layers of mojibake, unescape HTML entities and normalize whitespace."""
    cleaned = let(let(raw, text.repair_encoding), text.repair_encoding)
    for entity, character in _ENTITIES.items():
        cleaned = text.replace(cleaned, entity, character)
    return trim(regexp_replace(cleaned, r"(?U)\s+", " "))


def _with_dish_key(spellings: DataFrame) -> DataFrame:
    """Clean ``name``, split out its ``portion`` and add the normalized ``dish_key`` used for matching."""
    cleaned = spellings.withColumn("name", _clean_text(col("name")))
    portion = lower(array_join(regexp_extract_all("name", lit(_PORTION), 0), " "))
    base_name = btrim(
        regexp_replace(regexp_replace("name", _PORTION, " "), " +", " "), lit(" ,-")
    )
    parsed = cleaned.withColumns(
        {
            "name": coalesce(nullif(base_name, lit("")), "name"),
            "portion": nullif(trim(regexp_replace(portion, "[() ]+", " ")), lit("")),
        }
    )
    singular_words = transform(
        text.words("name"),
        lambda word: regexp_replace(word, r"(?<=\p{L}{2}[^s])s\z", ""),
    )
    key = array_join(sort_array(singular_words), " ")
    return parsed.withColumn("dish_key", coalesce(nullif(key, lit("")), "name"))


def _find_typo_edges(dish_keys: DataFrame) -> DataFrame:
    """Return edges between a venue's dish keys that differ by one typo and have no provider in common.

    A typo is a deleted or moved letter. Substitutions are excluded because they more often produce a different
    word, and names with digits are excluded because they denote variants in a product line.
    """
    variants = dish_keys.filter(~col("dish_key").rlike(r"\d")).select(
        "venue_id",
        struct("id", "dish_key", "providers").alias("dish"),
        posexplode(text.typo_keys("dish_key")).alias("pos", "variant"),
    )
    longer = variants.select("venue_id", "variant", col("dish").alias("longer"))
    shorter = variants.filter(col("pos") == 0).select(
        "venue_id", "variant", col("dish").alias("shorter")
    )
    length = F.length("longer.dish_key")
    expected_edit_distance = when(length == F.length("shorter.dish_key"), 2).otherwise(
        1
    )
    return (
        longer.join(shorter, ["venue_id", "variant"])
        .filter(
            levenshtein("longer.dish_key", "shorter.dish_key", 2)
            == expected_edit_distance
        )
        .filter(length - 1 >= _MIN_SPELLING_SIMILARITY * length)
        .filter(~arrays_overlap("longer.providers", "shorter.providers"))
        .select(col("longer.id").alias("one_id"), col("shorter.id").alias("other_id"))
    )
