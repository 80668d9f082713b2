"""Google Maps readers. All pages are HTML, with no provider ID or menus."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, lit, split, transform, when

from venuelake.functions import hours, text, urls
from venuelake.functions.columns import let
from venuelake.functions.html_fields import every, first
from venuelake.providers import base

# Stripped from hours labels: the narrow no-break space, the en dash, and that space's code point as literal text.
HOURS_NOISE = ("\N{NARROW NO-BREAK SPACE}", "\N{EN DASH}", "u202f")
WEEK_LABEL_PROMPT = "Hide open hours for the week"

_MAP_COORDINATES_PATTERN = rf"\A[^?#]*?/@{text.DECIMAL},{text.DECIMAL}"


class ListingReader(base.PageReader):
    kind = "listing"
    selectors = {
        "cards": every('div[jsaction*="mouseover:pane"]', {"link": first("a", "@href")})
    }

    def entries(self) -> Column:
        return transform(
            self.html("cards"), lambda card, pos: base.entry(pos, card.link)
        )

    def links(self) -> Column:
        return base.links("detail", self.html("cards").link)


class DetailReader(base.PageReader):
    kind = "detail"
    selectors = {
        "name": first("h1"),
        "address": first("button[data-item-id=address]", "@aria-label"),
        "category": first('button[jsaction="pane.rating.category"]'),
        "rating": first(
            'div[jsaction="pane.reviewChart.moreReviews"] div[class=fontDisplayLarge]'
        ),
        "hours_rows": every(
            "table[class*=fontBodyMedium] > tbody > tr",
            {
                "day": first("> td:nth-of-type(1) div"),
                "label": first("> td:nth-of-type(2)", "@aria-label", ""),
            },
        ),
        "week_label": first('div[aria-label*="Hide open hours"]', "@aria-label", ""),
    }

    def defect(self) -> Column:
        return (
            when(self.html("name").isNull(), "no_name")
            .when(self.html("address").isNull(), "no_address")
            .when(self.html("rating").isNull(), "no_rating")
            .when(
                ~text.null_to_empty("final_url").rlike(_MAP_COORDINATES_PATTERN),
                "no_coordinates",
            )
        )

    def facts(self) -> Column:
        coordinates = urls.map_point("final_url")
        return base.facts(
            uuid=text.content_key("entity_key"),
            name=text.trim(self.html("name")),
            address=base.clean_address(self.html("address")),
            rating=text.to_number(self.html("rating")),
            types=array_compact(array(text.trim(self.html("category")))),
            url=col("entity_key"),
            latitude=coordinates.latitude,
            longitude=coordinates.longitude,
        )

    def hours(self) -> Column:
        def parse_day(row: Column) -> Column:
            label = text.replace(text.remove(row.label, *HOURS_NOISE), "to", "-")
            return hours.day(hours.day_number(row.day), array(label))

        return hours.build_week_keep_last(transform(self.html("hours_rows"), parse_day))

    def label_hours(self) -> Column:
        """Parse weekly hours from the one-line summary, keeping only the first shift of each day."""

        def parse_day(fields: Column) -> Column:
            label = text.trim(
                text.replace(text.remove(fields[1], WEEK_LABEL_PROMPT), "to", "-")
            )
            return hours.day(
                hours.day_number(text.trim(fields[0])),
                array(text.remove(label, *HOURS_NOISE)),
            )

        segments = F.filter(
            split(self.html("week_label"), ";"), lambda segment: segment.contains(",")
        )
        return hours.build_week_keep_last(
            transform(segments, lambda segment: let(split(segment, ","), parse_day))
        )


class PhotosReader(base.PageReader):
    kind = "photos"
    selectors = {"styles": every("div[role=img]", "@style")}

    def images(self) -> Column:
        return array_compact(
            transform(
                self.html("styles"), lambda style: urls.full_size(urls.css_image(style))
            )
        )

    def has_next(self) -> Column:
        return lit(False)


PROVIDER = base.Provider(
    "google_restaurant",
    (ListingReader, DetailReader, PhotosReader),
    base.RowGrain.DETAIL_PAGE,
)
