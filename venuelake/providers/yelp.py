"""Yelp readers for JSON search results and HTML business, gallery and menu pages, plus blocked response detection."""

import re
from functools import cache
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    split,
    transform,
    when,
)

from venuelake.functions import hours, text, urls
from venuelake.functions.columns import let
from venuelake.functions.html_fields import BLOCK_TAGS, TAG_ATTRIBUTES, every, first
from venuelake.functions.strict_json import NUMBER, TEXT, TEXTS
from venuelake.providers import base

BASE_URL = "https://reviews.example"
# A search page with more entries than this has a next page.
LAST_PAGE_ENTRIES = 5
# A blocked response has this status code, or one of these elements with exactly this text.
BLOCKED_STATUS = 503
BLOCKED_MESSAGES = {
    "h1": "This page is not available",
    "p": "Oops! Something went wrong. Please try again.",
}

# Patterns for the HTML tokens that can follow a "<".
_COMMENT_PATTERN = r"!--(?s:.*?)(?:-->|\z)"
_SCRIPT_PATTERN = r"(?is:(script|style)[\s/>].*?(?:</\1\s*>|\z))"
_TAG_PATTERN = rf"/?[A-Za-z]{TAG_ATTRIBUTES}>?"
_BLOCK_TAG_PATTERN = rf"(?i:{'|'.join(BLOCK_TAGS)}|html|li|td|th)[\s/>]"
_HEADING_TAG_PATTERN = r"(?i:h1)[\s/>]"


def is_blocked(status: Column, body: Column) -> Column:
    """Check whether a response indicates that the crawler was blocked.

    Nearly every job on captures runs this check, so it uses regexes evaluated in the JVM. A message may be
    split by any markup nested in its element: a paragraph ends at the next block-level tag, and a heading
    ends at its closing tag or, if unclosed, at the end of an enclosing block.
    """
    unclosed = (
        rf"(?!(?:[^<]++|<(?!/?{_HEADING_TAG_PATTERN}))*+</{_HEADING_TAG_PATTERN})"
    )
    end_tags = {
        "h1": rf"</(?:{_HEADING_TAG_PATTERN}|{_BLOCK_TAG_PATTERN}{unclosed})",
        "p": rf"</?{_BLOCK_TAG_PATTERN}",
    }

    prefix_patterns, full_patterns = [], []
    for tag, message in BLOCKED_MESSAGES.items():
        start_tag = rf"(?i:{tag})(?=[\s/>]){TAG_ATTRIBUTES}>"
        inner_markup = (
            rf"(?:(?!{end_tags[tag]})<(?:{_COMMENT_PATTERN}|{_TAG_PATTERN}))*+"
        )
        prefix_patterns.append(start_tag + _build_message_prefix_pattern(message))
        full_patterns.append(
            inner_markup.join(
                [
                    start_tag,
                    *map(_build_character_pattern, message),
                    rf"(?:{end_tags[tag]}|\z)",
                ]
            )
        )

    # The first regex is a cheap prefilter that rules out nearly all pages. The second scans the page token by
    # token to avoid false matches inside comments, scripts and attributes.
    is_candidate = body.rlike(f"<(?:{'|'.join(prefix_patterns)})")
    other_token = rf"[^<]++|<(?!{'|'.join(full_patterns)})(?:{_COMMENT_PATTERN}|{_SCRIPT_PATTERN}|{_TAG_PATTERN})?+"
    has_blocked_message = body.rlike(rf"\A(?:{other_token})*+<")
    return coalesce(
        (status == BLOCKED_STATUS) | (is_candidate & has_blocked_message), lit(False)
    )


def _build_message_prefix_pattern(message: str) -> str:
    """Build a regex matching the full message, or any prefix of it followed by a tag or entity."""
    return (
        f"(?:[<&]|{re.escape(message[0])}{_build_message_prefix_pattern(message[1:])})"
        if message
        else ""
    )


@cache
def _build_character_pattern(character: str) -> str:
    """Build a regex matching a character or its HTML entities. The semicolon is optional for numeric entities."""
    numeric_entity = (
        rf"(?i:&#(?:0*{ord(character)}(?!\d)|x0*{ord(character):x}(?![\da-f]));?+)"
    )
    named_entities = (f"&{name}" for name, value in html5.items() if value == character)
    return f"(?:{'|'.join([re.escape(character), numeric_entity, *named_entities])})"


class ListingReader(base.JsonPageReader):
    kind = "listing"
    _card = {
        "name": TEXT,
        "addressLines": TEXTS,
        "rating": NUMBER,
        "categories": [{"title": TEXT}],
        "businessUrl": TEXT,
    }
    layout = {
        "searchPageProps": {
            "rightRailProps": {"searchMapProps": {"hovercardData": {"*": _card}}}
        }
    }

    def entries(self) -> Column:
        def parse_entry(card_entry: Column, pos: Column) -> Column:
            card = card_entry["value"]
            return base.entry(
                pos,
                card_entry.key,
                uuid=card_entry.key,
                name=card["name"],
                address=base.clean_address(array_join(card.addressLines, " ")),
                rating=card.rating,
                types=array_compact(card.categories.title),
                url=urls.canonicalize_url(BASE_URL, card.businessUrl),
            )

        return transform(self._cards(), parse_entry)

    def links(self) -> Column:
        def build_business_links(detail_urls: Column) -> Column:
            photos = transform(
                detail_urls, lambda url: text.replace(url, "/biz/", "/biz_photos/")
            )
            menus = transform(
                detail_urls, lambda url: text.replace(url, "/biz/", "/menu/")
            )
            return concat(
                base.links("detail", detail_urls),
                base.links("photos", photos),
                base.links("menu", menus),
            )

        paths = self._cards()["value"].businessUrl
        return let(
            transform(paths, lambda path: urls.canonicalize_url(BASE_URL, path)),
            build_business_links,
        )

    def has_next(self) -> Column:
        return size(self._cards()) > LAST_PAGE_ENTRIES

    def _cards(self) -> Column:
        return self.body["searchPageProps.rightRailProps.searchMapProps.hovercardData"]


class DetailReader(base.PageReader):
    kind = "detail"
    selectors = {
        "description": first('meta[property="og:description"]', "@content"),
        "hours_rows": every(
            "tbody > tr",
            {"day": first("> th > p"), "shifts": every("> td > ul > li > p")},
        ),
    }

    def facts(self) -> Column:
        return base.facts(
            description=text.remove(self.html("description"), "Specialties:")
        )

    def hours(self) -> Column:
        def parse_day(row: Column) -> Column:
            day_no = hours.day_number(lower(row.day), hours.DAY_ABBREVIATIONS)
            return hours.day(day_no, transform(row.shifts, short_shift))

        rows = F.filter(self.html("hours_rows"), lambda row: row.day.isNotNull())
        return hours.build_week_keep_last(
            transform(F.slice(rows, 1, len(hours.DAY_NAMES)), parse_day)
        )


def short_shift(shift: Column) -> Column:
    """``11:00 AM - 02:30 AM (Next day)`` as ``11am - 2:30am``. Any other text passes through."""

    def format_time(raw_time: Column) -> Column:
        time = regexp_extract(raw_time, r"\A\d\d?:\d\d [AP]M", 0)
        return when(
            time != "", lower(regexp_replace(time, r"\A0(?=\d:(?!00))|(?::00)? ", ""))
        )

    time_labels = transform(split(shift, " - "), format_time)
    range_label = let(
        time_labels,
        lambda labels: when(size(labels) == 2, hours.shift_label(labels[0], labels[1])),
    )
    return coalesce(range_label, shift)


class PhotosReader(base.PageReader):
    kind = "photos"
    selectors = {
        "images": every("ul img[class=photo-box-img]", "@src"),
        "next_link": first('a[class*="next "]', "@href"),
    }

    def images(self) -> Column:
        return self.html("images")

    def has_next(self) -> Column:
        return self.html("next_link").isNotNull()


class Menu(base.PageReader):
    kind = "menu"
    selectors = {
        "blocks": every(
            "div[class=menu-sections] > div > div[class*=menu-item]",
            {
                "title": first("h4", "markup", ""),
                "description": first("p[class=menu-item-details-description]"),
                "images": every("a[data-analytics-label=biz-photo] > img", "@src"),
            },
        ),
        "sub_menus": every("ul[class=sub-menus] a", "@href"),
    }

    def menu(self) -> Column:
        def build_item(block: Column, name: Column) -> Column:
            uuid = text.content_key(concat("entity_key", name))
            return base.menu_item(
                uuid, col("entity_key"), name, block.description, block.images
            )

        return transform(
            self.html("blocks"),
            lambda block: let(
                _extract_title_text(block.title), lambda name: build_item(block, name)
            ),
        )

    def links(self) -> Column:
        """Extract sub-menu links from the main menu only, since sub-menu pages repeat the same links."""
        submenu_urls = urls.to_absolute_urls(BASE_URL, self.html("sub_menus"))
        return when(col("page_no") == 1, base.links("submenu", submenu_urls))


def _extract_title_text(markup: Column) -> Column:
    """Strip HTML tags and comments from a title.

    HTML entities are left encoded because existing dish keys were derived from the encoded names.
    """
    with_breaks = regexp_replace(markup, r"</[A-Za-z]", "^$0")
    return text.collapse_breaks(
        regexp_replace(with_breaks, f"<(?:{_COMMENT_PATTERN}|{_TAG_PATTERN})", "")
    )


PROVIDER = base.Provider(
    "yelp_com",
    (ListingReader, DetailReader, PhotosReader, Menu),
    base.RowGrain.LISTING_ENTRY,
    needs_complete_gallery=True,
)
