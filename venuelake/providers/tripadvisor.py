"""Tripadvisor readers for HTML listings and for detail pages that embed cached JSON responses."""

from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    flatten,
    get,
    regexp_extract,
    size,
    transform,
    when,
)

from venuelake.functions import hours, text, urls
from venuelake.functions.columns import let
from venuelake.functions.html_fields import every, first
from venuelake.functions.strict_json import FLAG, NUMBER, TEXT, embedded
from venuelake.providers import base

BASE_URL = "https://travel.example"
GALLERY_PAGE_SIZE = 48
UNRATED = -1

_RESTAURANT_SCHEMA = {
    "external_reference": {"id": TEXT},
    "name": TEXT,
    "localizedRealtimeAddress": TEXT,
    "reviewSummary": {"rating": NUMBER},
    "topTags": [{"secondary_name": TEXT, "tag": {"localizedName": TEXT}}],
    "menu": {"has_provider": FLAG},
    "open_hours": {"schedule": {"*": [{"open_time": TEXT, "close_time": TEXT}]}},
}
_MENU_ITEM_SCHEMA = {
    "title": TEXT,
    "description": TEXT,
    "prices": [{"title": TEXT, "unit": TEXT}],
}
_CACHED_RESPONSE_SCHEMA = {
    "RestaurantPresentation_searchRestaurantsByGeo": {
        "restaurants": [_RESTAURANT_SCHEMA]
    },
    "menuResponse": {
        "providerMenu": {"menu": [{"sections": [{"items": [_MENU_ITEM_SCHEMA]}]}]}
    },
}
_MANIFEST_SCHEMA = {
    "urqlCache": {"results": {"*": {"data": embedded(_CACHED_RESPONSE_SCHEMA)}}}
}


class SuggestReader(base.JsonPageReader):
    kind = "suggest"
    _result = {"details": {"localizedName": TEXT, "RESTAURANTS_URL": TEXT}}
    layout = [{"data": {"Typeahead_autocomplete": {"results": [_result]}}}]

    def suggestions(self) -> Column:
        return transform(
            get(self.body.root, 0).data.Typeahead_autocomplete.results.details,
            lambda place: base.suggestion(
                place.localizedName == col("entity_key"),
                urls.absolute(BASE_URL, place.RESTAURANTS_URL),
            ),
        )


class ListingReader(base.PageReader):
    kind = "listing"
    selectors = {
        "cards": every(
            "div[data-test-target=restaurants-list] div[data-test*=_list_item]",
            {"link": first("a", "@href")},
        ),
        "region_tiles": every("div[class=geo_entry]", {"link": first("a", "@href")}),
        "region_list": every("ul[class=geoList] > li > a", "@href"),
        "next_results": first("div[class*=pagination] a[class*=next]", "@href"),
        "next_regions": first("a[class*=sprite-pageNext]", "@href"),
    }

    def entries(self) -> Column:
        return transform(
            self.html("cards"),
            lambda card, pos: base.entry(pos, urls.absolute(BASE_URL, card.link)),
        )

    def links(self) -> Column:
        hrefs = {
            "detail": self.html("cards").link,
            "region": concat(
                array_compact(self.html("region_tiles").link), self.html("region_list")
            ),
            "next": array(self._next_link()),
        }
        return concat(
            *(
                base.links(kind, urls.to_absolute_urls(BASE_URL, paths))
                for kind, paths in hrefs.items()
            )
        )

    def has_next(self) -> Column:
        return self._next_link().isNotNull()

    def _next_link(self) -> Column:
        return coalesce(self.html("next_results"), self.html("next_regions"))


class DetailReader(base.PageReader):
    kind = "detail"
    selectors = {
        "about": first("div:contains(About) ~ div", "own_text"),
        "context_script": first("script:contains(__WEB_CONTEXT__)"),
        "model_script": first("script:contains(page-model)"),
    }

    def malformed(self) -> Column:
        return self._manifest.is_malformed

    def defect(self) -> Column:
        return (
            when(~self._manifest.is_object, "malformed")
            .when(~self._has_session.eqNullSafe(True), "no_session")
            .when(self._restaurant.external_reference.id.isNull(), "no_id")
        )

    def facts(self) -> Column:
        def extract_attributes(restaurant: Column) -> Column:
            rating = restaurant.reviewSummary.rating
            primary_tags = F.filter(
                restaurant.topTags, lambda tag: tag.secondary_name.isNull()
            )
            return base.facts(
                uuid=restaurant.external_reference.id,
                name=restaurant["name"],
                address=base.clean_address(restaurant.localizedRealtimeAddress),
                description=self.html("about"),
                rating=when(rating == UNRATED, 0.0).otherwise(rating),
                types=array_compact(primary_tags.tag.localizedName),
                url=col("final_url"),
            )

        return let(self._restaurant, extract_attributes)

    def hours(self) -> Column:
        def format_shift(shift: Column) -> Column:
            times = (shift.open_time, shift.close_time)
            return hours.shift_label(
                *(hours.clock_label(time, hours.HOUR_MINUTE_SECOND) for time in times)
            )

        def parse_day(day: Column) -> Column:
            label = array_join(transform(day["value"], format_shift), ", ")
            return hours.day(
                hours.day_number(day.key, hours.DAY_ABBREVIATIONS), array(label)
            )

        return hours.build_week_keep_last(
            transform(self._restaurant.open_hours.schedule, parse_day)
        )

    def menu(self) -> Column:
        """Return one menu item per price variant.

        Keys are derived from the name alone, so they are not unique across restaurants.
        """
        menus = flatten(
            self._manifest[
                "urqlCache.results.value.data.menuResponse.providerMenu.menu"
            ]
        )
        items = flatten(flatten(menus.sections)["items"])

        def extract_menu_items(restaurant: Column) -> Column:
            restaurant_uuid = restaurant.external_reference.id
            variants = flatten(
                transform(
                    items, lambda item: _extract_price_variants(item, restaurant_uuid)
                )
            )
            return when(
                self._has_session
                & restaurant_uuid.isNotNull()
                & restaurant.menu.has_provider,
                variants,
            )

        return let(self._restaurant, extract_menu_items)

    @cached_property
    def _manifest(self) -> base.Document:
        source = regexp_extract(
            self.html("context_script"), r"(?s)pageManifest:(.*?)\};", 1
        )
        return self.json("manifest", source, _MANIFEST_SCHEMA)

    @cached_property
    def _has_session(self) -> Column:
        source = regexp_extract(
            self.html("model_script"), r"(?s)\A(?>.*return)(.*); \}\);", 1
        )
        return (
            self.json("model", source, {"session": {"uid": TEXT}})["session.uid"] != ""
        )

    @cached_property
    def _restaurant(self) -> Column:
        """The restaurant the page describes. It is the first in the cached responses; the rest are suggestions."""
        responses = self._manifest[
            "urqlCache.results.value.data.RestaurantPresentation_searchRestaurantsByGeo"
        ]
        return get(flatten(responses.restaurants), 0)


def _extract_price_variants(item: Column, restaurant_uuid: Column) -> Column:
    def build_variant_name(price: Column) -> Column:
        return text.trim(
            array_join(
                array_remove(array(item.title, price.title, price.unit), ""), " "
            )
        )

    def build_menu_item(name: Column) -> Column:
        empty_images = array().cast("array<string>")
        return base.menu_item(
            text.content_key(name),
            restaurant_uuid,
            name,
            item.description,
            empty_images,
        )

    return transform(transform(item.prices, build_variant_name), build_menu_item)


class PhotosReader(base.PageReader):
    kind = "photos"
    selectors = {"images": every("img", "@data-lazyurl")}

    def images(self) -> Column:
        return self.html("images")

    def has_next(self) -> Column:
        return size(self.html("images")) >= GALLERY_PAGE_SIZE


PROVIDER = base.Provider(
    "tripadvisor",
    (SuggestReader, ListingReader, DetailReader, PhotosReader),
    base.RowGrain.DETAIL_PAGE,
    needs_complete_gallery=True,
)
