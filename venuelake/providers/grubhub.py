"""Grubhub JSON API readers. Listings provide restaurant attributes; detail responses add hours and menus."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    flatten,
    format_string,
    get,
    lit,
    size,
    split,
    substring_index,
    transform,
    upper,
    when,
)

from venuelake.functions import hours, text, urls
from venuelake.functions.columns import let
from venuelake.functions.strict_json import NUMBER, TEXT, TEXTS
from venuelake.providers import base

BASE_URL = "https://order.example"
# The API returns times in UTC; labels are formatted at this fixed offset.
UTC_OFFSET_HOURS = -5

_MEDIA_SCHEMA = {"base_url": TEXT, "public_id": TEXT, "format": TEXT}


class SuggestReader(base.JsonPageReader):
    kind = "suggest"
    layout = TEXTS

    def suggestions(self) -> Column:
        return transform(
            self.body.root,
            lambda place: base.suggestion(
                substring_index(place, ",", 1) == col("entity_key"), place
            ),
        )


class GeocodeReader(base.JsonPageReader):
    kind = "geocode"
    layout = [{"latitude": NUMBER, "longitude": NUMBER}]

    def centre(self) -> Column:
        return get(self.body.root, 0).dropFields("present")


class ListingReader(base.JsonPageReader):
    kind = "listing"
    layout = {
        "pager": {"current_page": NUMBER, "total_pages": NUMBER},
        "results": [
            {
                "restaurant_id": TEXT,
                "name": TEXT,
                "description": TEXT,
                "merchant_url_path": TEXT,
                "cuisines": TEXTS,
                "ratings": {"rating_bayesian10_point": NUMBER},
                "media_image": _MEDIA_SCHEMA,
                "address": {
                    "street_address": TEXT,
                    "address_locality": TEXT,
                    "address_region": TEXT,
                    "postal_code": TEXT,
                    "latitude": NUMBER,
                    "longitude": NUMBER,
                },
            }
        ],
    }

    def entries(self) -> Column:
        def parse_entry(result: Column, pos: Column) -> Column:
            path = concat(
                text.null_to_empty(result.merchant_url_path),
                lit("/"),
                result.restaurant_id,
            )
            return base.entry(
                pos,
                result.restaurant_id,
                uuid=result.restaurant_id,
                name=result["name"],
                address=_format_address(result.address),
                description=when(result.description != "null", result.description),
                rating=result.ratings.rating_bayesian10_point,
                types=result.cuisines,
                url=urls.absolute(f"{BASE_URL}/restaurant/", path),
                images=array(text.null_to_empty(_build_media_url(result.media_image))),
                latitude=result.address.latitude,
                longitude=result.address.longitude,
            )

        return transform(self.body["results"], parse_entry)

    def links(self) -> Column:
        return base.links(
            "detail",
            urls.to_absolute_urls(
                f"{BASE_URL}/restaurants/", self.body["results.restaurant_id"]
            ),
        )

    def has_next(self) -> Column:
        return self.body["pager.current_page"] < self.body["pager.total_pages"]


class DetailReader(base.JsonPageReader):
    kind = "detail"
    _item = {
        "uuid": TEXT,
        "id": TEXT,
        "restaurant_id": TEXT,
        "name": TEXT,
        "description": TEXT,
        "media_image": _MEDIA_SCHEMA,
    }
    layout = {
        "restaurant_availability": {
            "available_hours": [{"day_of_week": NUMBER, "time_ranges": TEXTS}]
        },
        "restaurant": {"menu_category_list": [{"menu_item_list": [_item]}]},
    }

    def defect(self) -> Column:
        return when(~self.body.is_object, "malformed")

    def hours(self) -> Column:
        def parse_day(day_hours: Column) -> Column:
            day_no = when(
                day_hours.day_of_week.isin(*range(1, 8)),
                day_hours.day_of_week.cast("int") % 7,
            )
            return hours.day(
                day_no, array_compact(array(local_range(get(day_hours.time_ranges, 0))))
            )

        days = transform(
            self.body["restaurant_availability.available_hours"], parse_day
        )
        return hours.build_week_keep_last(
            F.filter(days, lambda day: size(day.shifts) > 0)
        )

    def menu(self) -> Column:
        return transform(
            flatten(self.body["restaurant.menu_category_list.menu_item_list"]),
            lambda item: base.menu_item(
                uuid=coalesce(item.uuid, item.id),
                restaurant_uuid=item.restaurant_id,
                name=item["name"],
                description=item.description,
                images=array_compact(array(_build_media_url(item.media_image))),
            ),
        )


def local_range(utc_range: Column, offset_hours: int = UTC_OFFSET_HOURS) -> Column:
    """``15:00-03:30`` as ``10am - 10:30PM``. Text without a dash passes through; a broken range is null."""

    def format_time(time: Column) -> Column:
        time_label = hours.clock_label(time, offset_hours=offset_hours)
        return let(
            time_label,
            lambda label: when(label.contains(":"), upper(label)).otherwise(label),
        )

    time_labels = transform(split(utc_range, "-", 2), format_time)
    range_label = let(
        time_labels, lambda labels: hours.shift_label(labels[0], labels[1])
    )
    return when(utc_range.contains("-"), range_label).otherwise(utc_range)


def _build_media_url(media: Column) -> Column:
    return concat(media.base_url, media.public_id, lit("."), media["format"])


def _format_address(address: Column) -> Column:
    parts = ("street_address", "address_locality", "address_region", "postal_code")
    return base.clean_address(
        format_string(
            "%s %s, %s %s", *(text.null_to_empty(address[part]) for part in parts)
        )
    )


PROVIDER = base.Provider(
    "grubhub",
    (SuggestReader, GeocodeReader, ListingReader, DetailReader),
    base.RowGrain.FIRST_LISTING_ENTRY,
)
