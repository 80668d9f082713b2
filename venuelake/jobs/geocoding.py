"""Geocoding jobs: select the best result per address, geocode new addresses and backfill missing coordinates."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from venuelake.functions import geo, text
from venuelake.operators import id_ranges
from venuelake.operators import records as feed
from venuelake.operators.buckets import Index
from venuelake.operators.relational import last_per_key, lookup_join, with_row_number
from venuelake.schemas import SCHEMAS
from venuelake.sources.catalog import Catalog, Snapshot, Transaction
from venuelake.sources.geocoder import Service, ask, recorded_service
from venuelake.sources.workspace import (
    materialize,
    materialize_with_count,
    new_staging_path,
    release,
)


def _best_candidates(geocodes: DataFrame) -> DataFrame:
    by_address = geocodes.filter(geo.has_coordinates()).groupBy("address")
    return by_address.agg(
        F.min(struct("rank", "latitude", "longitude")).alias("best")
    ).select("address", "best.*")


BEST_GEOCODE_INDEX = Index(
    "best_points", "address", {"geocodes": lambda _, df: df}, _best_candidates
)
LATEST_REQUEST_INDEX = Index(
    "last_requests",
    "address",
    {"geocoder_requests": lambda _, df: df},
    lambda requests: last_per_key(requests, ["address"], "attempt"),
)


def best_geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best geocode for each address, as used by load jobs."""
    geocodes = spark.read.schema(SCHEMAS["geocodes"]).parquet(
        f"{data_dir}/geocodes.parquet"
    )
    return select_best_geocodes(geocodes)


def geocode_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming restaurant's geocode, falling back to provider coordinates, and the distance between them."""
    records = spark.read.schema(SCHEMAS["spider_records"]).parquet(
        f"{data_dir}/spider_records.parquet"
    )
    geocodes = spark.read.schema(SCHEMAS["geocodes"]).parquet(
        f"{data_dir}/geocodes.parquet"
    )
    incoming = feed.parse(
        records, ["address", "latitude", "longitude"], ["restaurants"]
    )
    geocoded = with_geocode_or_fallback(incoming, geocodes)
    return geocoded.select("record_id", "latitude", "longitude", "source", "offset_m")


def geocode_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses that still need geocoding, deduplicated to avoid paying for the same request twice."""
    restaurants = spark.read.schema(SCHEMAS["restaurants"]).parquet(
        f"{data_dir}/restaurants.parquet"
    )
    geocodes = spark.read.schema(SCHEMAS["geocodes"]).parquet(
        f"{data_dir}/geocodes.parquet"
    )
    records = spark.read.schema(SCHEMAS["spider_records"]).parquet(
        f"{data_dir}/spider_records.parquet"
    )
    return find_pending_addresses(
        feed.parse(records, ["address"], ["restaurants"]), restaurants, geocodes
    )


def backfill_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill coordinates that the geocoder missed at load time, and return the action taken for each row."""
    catalog = Catalog(spark, new_staging_path(spark, "catalog")).adopt(
        data_dir, ["restaurants", "geocodes"]
    )
    return backfill_restaurant_coordinates(catalog).select(
        "id", "latitude", "longitude", "action"
    )


def geocode_new_addresses(
    spark: SparkSession, data_dir: str, service: Service | None = None
) -> DataFrame:
    """Geocode the records' addresses that have never been requested, and return the result for each.

    Without a ``service``, the client replays the data directory's ``geocoder_replies``.
    """
    records = spark.read.schema(SCHEMAS["spider_records"]).parquet(
        f"{data_dir}/spider_records.parquet"
    )
    catalog = Catalog(spark, new_staging_path(spark, "catalog")).adopt(
        data_dir, ["geocodes"]
    )
    return process_backlog(
        catalog, records, service or load_replay_service(spark, data_dir)
    )


def load_replay_service(spark: SparkSession, folder: str) -> Service:
    """Return a geocoding service that replays the responses recorded in a data directory."""
    responses = spark.read.schema(SCHEMAS["geocoder_replies"]).parquet(
        f"{folder}/geocoder_replies.parquet"
    )
    return recorded_service(responses)


def process_backlog(
    catalog: Catalog,
    records: DataFrame,
    service: Service,
    max_requests: int = 3,
    batch_size: int = 50_000,
) -> DataFrame:
    """Geocode addresses from records and from restaurants without coordinates, skipping stored matches and misses.

    Each run allows ``max_requests`` more attempts per address, so a rerun resumes after an outage. Returns each requested
    address with its coordinates, cumulative ``requests`` and a ``status`` of ``found``, ``miss`` or ``failed``.
    """
    snapshot = catalog.snapshot()
    incoming = feed.parse(records, ["address"], ["restaurants"])
    backlog = find_pending_addresses(
        incoming, snapshot.read("restaurants"), snapshot.read("geocodes")
    )
    pending = materialize(backlog.filter(~col("asked_before")).select("address"))
    geocode_addresses(
        catalog, pending, service, max_requests, batch_size, retry_failed=True
    )
    return LATEST_REQUEST_INDEX.look_up(catalog.snapshot(), pending).select(
        "address",
        "latitude",
        "longitude",
        col("attempt").alias("requests"),
        col("outcome").alias("status"),
    )


def geocode_addresses(
    catalog: Catalog,
    addresses: DataFrame,
    service: Service,
    max_requests: int = 3,
    batch_size: int = 50_000,
    retry_failed: bool = False,
) -> None:
    """Call the service for each non-blank ``address`` without a geocode, and append the results to ``geocodes``.

    Failures are retried up to ``max_requests`` attempts in total, or that many more with ``retry_failed``. Results
    are committed in batches of about ``batch_size`` addresses, and committed requests are never resent, so an
    interruption or a lost executor repeats at most part of one batch.
    """
    states = _get_address_states(catalog.snapshot(), addresses)
    request_budget = lit(max_requests) if retry_failed else max_requests - col("made")
    pending = states.filter(col("outcome").isNull()).select(
        "address", "made", request_budget.alias("budget")
    )
    pending, count = materialize_with_count(pending.filter(col("budget") > 0))
    n_batches = math.ceil(count / batch_size)
    batches = pending.withColumn(
        "batch", pmod(xxhash64("address"), lit(max(n_batches, 1)))
    )
    if n_batches > 1:
        # Sort by batch so that each batch reads only its own row groups.
        batches = materialize(batches.orderBy("batch"))
        release(pending)
        pending = batches
    for batch_id in range(n_batches):
        with catalog.transaction() as txn:
            _request_and_save_geocodes(
                txn, batches.filter(col("batch") == batch_id), service
            )
    release(pending)


def geocode_records(
    catalog: Catalog, records: DataFrame, service: Service, max_requests: int = 3
) -> DataFrame:
    """Geocode incoming records (``record_id``, ``address``) as if they were processed sequentially.

    A record makes up to ``max_requests`` requests if its address is still pending. If they all fail, it gets no
    coordinates and the next record with that address retries. Each address is therefore submitted once with
    the combined request budget of its records, and the requests are attributed to those records afterwards.

    Results are committed to ``record_geocodes``, together with the requests, before any row is loaded, so
    replaying a batch sends no new requests. Returns that table's rows for these records, and possibly others.
    """
    record_id_filter = col("record_id") >= lit(
        records.agg(F.min("record_id")).first()[0]
    )
    with catalog.transaction() as txn:
        unseen = records.join(
            txn.read("record_geocodes").filter(record_id_filter),
            "record_id",
            "left_anti",
        )
        states = materialize(
            lookup_join(
                unseen.select("record_id", "address"),
                _get_address_states(txn, unseen),
                "address",
            )
        )
        is_pending = col("made").isNotNull() & col("outcome").isNull()

        budgets = (
            states.filter(is_pending)
            .groupBy("address", "made")
            .agg((F.count("*") * max_requests).alias("budget"))
        )
        latest_requests = last_per_key(
            _request_and_save_geocodes(txn, budgets, service), ["address"], "attempt"
        )
        pending_records = states.filter(is_pending).select(
            "record_id", "address", "made"
        )
        ranked_records = with_row_number(
            pending_records, "turn", ["record_id"], within=["address"]
        )
        # Requests left to attribute to this record and later records with the same address.
        remaining = col("attempt") - col("made") - (col("turn") - 1) * max_requests
        requested = lookup_join(ranked_records, latest_requests, "address").select(
            "record_id",
            when(remaining <= max_requests, col("outcome"))
            .otherwise("failed")
            .alias("outcome"),
            *(
                when(remaining <= max_requests, col(axis)).alias(axis)
                for axis in ("latitude", "longitude")
            ),
            least(greatest(remaining, lit(0)), lit(max_requests))
            .cast("int")
            .alias("requests"),
        )
        skipped = (
            states.filter(~is_pending)
            .fillna({"outcome": "no_address"})
            .withColumn("requests", lit(0))
        )
        txn.append(
            "record_geocodes", requested.union(skipped.select(requested.columns))
        )
    release(states)
    return catalog.read("record_geocodes").filter(record_id_filter)


def _get_address_states(snapshot: Snapshot, df: DataFrame) -> DataFrame:
    """Return each distinct, non-blank ``address`` with its request count (``made``) and coordinates.

    ``outcome`` is ``found`` or ``miss`` from a request, ``known`` for any other stored geocode, or null if pending.
    """
    addresses = df.select("address").filter(text.has_content("address")).distinct()
    requests = LATEST_REQUEST_INDEX.look_up(snapshot, addresses).select(
        "address", "attempt", col("outcome").alias("last")
    )
    latest = col("last")
    outcome = (
        when(latest == "found", latest)
        .when(geo.has_coordinates(), "known")
        .when(latest == "miss", latest)
    )
    return (
        addresses.join(
            BEST_GEOCODE_INDEX.look_up(snapshot, addresses), "address", "left"
        )
        .join(requests, "address", "left")
        .select(
            "address",
            zeroifnull("attempt").alias("made"),
            outcome.alias("outcome"),
            "latitude",
            "longitude",
        )
    )


def _request_and_save_geocodes(
    txn: Transaction, pending: DataFrame, service: Service
) -> DataFrame:
    """Send requests, log them to ``geocoder_requests`` and append matches and misses to ``geocodes``. Returns the requests."""
    requests = txn.append("geocoder_requests", ask(pending, service))
    results = requests.filter(col("outcome") != "failed")
    txn.append(
        "geocodes",
        results.select("address", lit(1).alias("rank"), "latitude", "longitude"),
    )
    return requests


def backfill_restaurant_coordinates(catalog: Catalog) -> DataFrame:
    """Backfill coordinates for restaurants whose address now has a geocode, rewriting only the affected id ranges.

    Returns the table with each row's ``action``: ``kept``, ``filled`` or ``unresolved``.
    """
    with catalog.transaction() as txn:
        missing_coords = txn.read("restaurants").filter(~geo.has_coordinates())
        geocoded = with_geocode(
            missing_coords, BEST_GEOCODE_INDEX.look_up(txn, missing_coords)
        )
        backfilled, count = materialize_with_count(
            geocoded.filter(geo.has_coordinates())
        )
        if count:
            id_ranges.upsert_rows(txn, "restaurants", backfilled, replaced=backfilled)
    flagged = catalog.read("restaurants").join(
        backfilled.select("id", lit(True).alias("was filled")), "id", "left"
    )
    action = (
        when(col("was filled"), "filled")
        .when(geo.has_coordinates(), "kept")
        .otherwise("unresolved")
    )
    return flagged.withColumn("action", action).drop("was filled")


def select_best_geocodes(geocodes: DataFrame) -> DataFrame:
    """Return each address's best-ranked geocode that has both coordinates, breaking ties by the lowest coordinates."""
    return _best_candidates(geocodes).drop("rank")


def with_geocode(df: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Set ``latitude``, ``longitude`` and ``location`` from the single geocode for the exact ``address``, or null if none."""
    joined = lookup_join(
        df.drop("latitude", "longitude"),
        geocodes.select("address", "latitude", "longitude"),
        "address",
    )
    return joined.withColumn("location", geo.location())


def with_geocode_or_fallback(df: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Like :func:`with_geocode` with the best geocode per address, but fall back to the row's coordinates on a miss.

    ``source`` records which coordinates were used, and ``offset_m`` is the distance between the two.
    """
    location = coalesce("answer", geo.location())
    source = (
        when(col("answer").isNotNull(), "geocoder")
        .when(geo.has_coordinates(), "provider")
        .otherwise("none")
    )
    columns = {
        "latitude": location.x,
        "longitude": location.y,
        "location": location,
        "source": source,
        "offset_m": geo.distance_m("answer.x", "answer.y", "latitude", "longitude"),
    }
    points = select_best_geocodes(geocodes).select(
        "address", geo.location().alias("answer")
    )
    return lookup_join(df, points, "address").withColumns(columns).drop("answer")


def find_pending_addresses(
    incoming: DataFrame, restaurants: DataFrame, geocodes: DataFrame
) -> DataFrame:
    """Return distinct addresses with no usable geocode, from incoming restaurants and stored ones without coordinates."""
    new_rows = incoming.select("address", lit(True).alias("incoming"))
    unresolved = restaurants.filter(~geo.has_coordinates()).select(
        "address", lit(True).alias("stored")
    )
    requested = geocodes.select("address", geo.has_coordinates().alias("answered"))
    combined = new_rows.unionByName(unresolved, allowMissingColumns=True).unionByName(
        requested, allowMissingColumns=True
    )
    addresses = (
        combined.filter(text.has_content("address"))
        .groupBy("address")
        .agg(
            F.count("incoming").alias("records"),
            F.count("stored").alias("stored_rows"),
            (F.count("answered") > 0).alias("asked_before"),
            count_if("answered").alias("answers"),
        )
    )
    return addresses.filter(
        (col("answers") == 0) & (col("records") + col("stored_rows") > 0)
    ).drop("answers")
