"""Uber Eats readers for the JSON store feed and for store pages that embed metadata and app state."""

from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_overlap,
    col,
    concat,
    flatten,
    format_string,
    from_json,
    get,
    lit,
    regexp_replace,
    transform,
    try_element_at,
    when,
)

from venuelake.functions import hours, text, urls
from venuelake.functions.columns import let
from venuelake.functions.html_fields import first
from venuelake.functions.strict_json import (
    FLAG,
    NO_LIMIT_OPTIONS,
    NUMBER,
    TEXT,
    TEXTS,
    one_or_many,
)
from venuelake.providers import base

BASE_URL = "https://eats.example"
# Stores that list any of these as a cuisine are classified as shops rather than restaurants.
SHOP_CATEGORIES = ("Convenience", "Retail")

_ADDRESS_FIELDS = (
    "streetAddress",
    "addressLocality",
    "addressRegion",
    "postalCode",
    "addressCountry",
)
_STORE_SCHEMA = {
    "@id": TEXT,
    "servesCuisine": TEXTS,
    "image": TEXTS,
    "aggregateRating": {"ratingValue": NUMBER},
    "geo": {"latitude": NUMBER, "longitude": NUMBER},
    "address": dict.fromkeys(_ADDRESS_FIELDS, TEXT),
    "openingHoursSpecification": [
        {"dayOfWeek": one_or_many(TEXT), "opens": TEXT, "closes": TEXT}
    ],
}
_CATALOG_ITEM_SCHEMA = {
    "uuid": TEXT,
    "title": TEXT,
    "itemDescription": TEXT,
    "imageUrl": TEXT,
}
_SECTION_SCHEMA = {
    "payload": {"standardItemsPayload": {"catalogItems": [_CATALOG_ITEM_SCHEMA]}}
}
_STATE_SCHEMA = {
    "queries": [
        {
            "queryHash": TEXT,
            "state": {"data": {"catalogSectionsMap": {"*": [_SECTION_SCHEMA]}}},
        }
    ]
}


class SuggestReader(base.JsonPageReader):
    kind = "suggest"
    layout = {"data": [{"id": TEXT, "addressLine1": TEXT, "addressLine2": TEXT}]}

    def suggestions(self) -> Column:
        return transform(
            self.body["data"],
            lambda place: base.suggestion(
                (place.addressLine1 == col("entity_key"))
                & place.addressLine2.contains("USA"),
                place.id,
            ),
        )


class ListingReader(base.JsonPageReader):
    kind = "listing"
    _store = {"storeUuid": TEXT, "actionUrl": TEXT, "title": {"text": TEXT}}
    layout = {"data": {"meta": {"hasMore": FLAG}, "feedItems": [{"store": _store}]}}

    def entries(self) -> Column:
        def parse_entry(store: Column, pos: Column) -> Column:
            return when(
                store.present,
                base.entry(
                    pos, store.storeUuid, uuid=store.storeUuid, name=store.title.text
                ),
            )

        return array_compact(transform(self.body["data.feedItems.store"], parse_entry))

    def links(self) -> Column:
        return base.links(
            "detail",
            urls.to_absolute_urls(
                BASE_URL, self.body["data.feedItems.store.actionUrl"]
            ),
        )

    def has_next(self) -> Column:
        return self.body["data.meta.hasMore"]


class DetailReader(base.PageReader):
    kind = "detail"
    selectors = {
        "store_script": first("main[id=main-content] > script"),
        "state_script": first("script[id=__REACT_QUERY_STATE__]"),
    }

    def malformed(self) -> Column:
        return self._store.is_malformed

    def is_shop(self) -> Column:
        return arrays_overlap(self._store["servesCuisine"], lit(list(SHOP_CATEGORIES)))

    def defect(self) -> Column:
        address = concat(*(self._store[f"address.{part}"] for part in _ADDRESS_FIELDS))
        return (
            when(~self._store.is_object, "malformed")
            .when(address.isNull(), "no_address")
            .when(self.is_shop(), "shop")
        )

    def facts(self) -> Column:
        store = self._store
        address_parts = [
            text.null_to_empty(store[f"address.{part}"]) for part in _ADDRESS_FIELDS
        ]
        return base.facts(
            address=base.clean_address(
                format_string("%s, %s, %s %s, %s", *address_parts)
            ),
            rating=store["aggregateRating.ratingValue"],
            types=store["servesCuisine"],
            url=store["@id"],
            images=array_compact(array(try_element_at(store["image"], lit(-1)))),
            latitude=store["geo.latitude"],
            longitude=store["geo.longitude"],
        )

    def hours(self) -> Column:
        def expand_shift_to_days(days: Column, shift: Column) -> Column:
            day_entries = transform(
                days, lambda name: hours.day(hours.day_number(name), array(shift))
            )
            return when(shift.isNotNull(), day_entries)

        def parse_hours_spec(spec: Column) -> Column:
            shift = hours.shift_label(
                hours.clock_label(spec.opens), hours.clock_label(spec.closes)
            )
            return let(shift, lambda label: expand_shift_to_days(spec.dayOfWeek, label))

        day_entries = array_compact(
            transform(self._store["openingHoursSpecification"], parse_hours_spec)
        )
        return hours.build_week_keep_all(flatten(day_entries))

    def menu(self) -> Column:
        state = self.json(
            "state", _unescape_state(self.html("state_script")), _STATE_SCHEMA
        )
        store_queries = F.filter(
            state["queries"], lambda query: query.queryHash.contains("getStoreV1")
        )
        sections = flatten(
            flatten(store_queries.state.data.catalogSectionsMap)["value"]
        )
        items = transform(
            flatten(sections.payload.standardItemsPayload.catalogItems),
            lambda item: base.menu_item(
                uuid=item.uuid,
                restaurant_uuid=col("entity_key"),
                name=item.title,
                description=item.itemDescription,
                images=array_compact(
                    array(when(text.has_content(item.imageUrl), item.imageUrl))
                ),
            ),
        )
        return when(self._store.shape.isNotNull() & ~self.is_shop(), items)

    @cached_property
    def _store(self) -> base.Document:
        return self.json("store", self.html("store_script"), _STORE_SCHEMA)


def _unescape_state(script: Column) -> Column:
    """Decode Unicode escapes by parsing the script as a JSON string, then replace ``%5C`` with a backslash."""
    escaped = text.replace(
        regexp_replace(script, r"\\(?!u[0-9a-fA-F]{4})", "$0$0"), '"', '\\"'
    )
    json_array = concat(lit('["'), escaped, lit('"]'))
    unescaped = from_json(
        json_array,
        "array<string>",
        {**NO_LIMIT_OPTIONS, "allowUnquotedControlChars": "true"},
    )
    return text.replace(get(unescaped, 0), "%5C", "\\")


PROVIDER = base.Provider(
    "ubereats",
    (SuggestReader, ListingReader, DetailReader),
    base.RowGrain.LISTING_ENTRY,
)
