"""Base classes and helpers that providers use to expose their pages to the shared operators."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, transform

from venuelake.functions import strict_json, text
from venuelake.functions.html_fields import Field

ATTRIBUTE_TYPES = {
    "uuid": "string",
    "name": "string",
    "address": "string",
    "description": "string",
    "rating": "double",
    "types": "array<string>",
    "url": "string",
    "images": "array<string>",
    "latitude": "double",
    "longitude": "double",
}
_ATTRIBUTES_SCHEMA = (
    "struct<"
    + ", ".join(f"{name}: {dtype}" for name, dtype in ATTRIBUTE_TYPES.items())
    + ">"
)
_WEEKLY_HOURS_SCHEMA = "array<struct<day_no: int, shifts: array<string>>>"

# Fields that can be extracted from a page. All providers share these types.
PAGE_FIELD_TYPES = {
    # Whether the page's required JSON is missing or invalid.
    "malformed": "boolean",
    # Suggested places for a search term, each flagged by whether it matches the requested place.
    "suggestions": "array<struct<matches: boolean, target: string>>",
    # Centre point of the search area.
    "centre": "struct<latitude: double, longitude: double>",
    # Restaurants on a listing page, each with its detail page key and listing attributes.
    "entries": f"array<struct<pos: int, entity_key: string, facts: {_ATTRIBUTES_SCHEMA}>>",
    "links": "array<struct<link_kind: string, pos: int, url: string>>",
    "has_next": "boolean",
    # Restaurant attributes from a detail page, and the rejection reason if they cannot be loaded.
    "facts": _ATTRIBUTES_SCHEMA,
    "defect": "string",
    "hours": _WEEKLY_HOURS_SCHEMA,
    # Opening hours parsed from the page's one-line summary.
    "label_hours": _WEEKLY_HOURS_SCHEMA,
    "images": "array<string>",
    "menu": """array<struct<
        uuid: string, restaurant_uuid: string, name: string, description: string, images: array<string>>>""",
}


class PageReader:
    """Base class for extracting fields from one kind of page.

    Subclasses define one method for each field in ``PAGE_FIELD_TYPES`` that they support. Each method returns
    a Spark expression over the capture's columns, :meth:`html` and :meth:`json`. An instance is scoped to one
    query plan and tracks the selectors and documents that plan uses, so that only those are parsed.
    """

    kind: ClassVar[str]
    selectors: ClassVar[Mapping[str, Field]] = {}

    def __init__(self, provider: str):
        self.key = f"{provider}_{self.kind}"
        self.applies = (col("provider") == provider) & (col("kind") == self.kind)
        self.used_selectors: dict[str, Field] = {}
        self.used_documents: list[Document] = []

    def html(self, name: str) -> Column:
        """Mark the named entry of ``selectors`` as used and return its extracted column."""
        self.used_selectors[name] = self.selectors[name]
        return col(f"_html.{self.key}.{name}")

    def json(self, name: str, source: Column, layout: strict_json.Layout) -> "Document":
        """Register a JSON document on the page. Reuse the result across fields so that it is parsed only once."""
        self.used_documents.append(Document(f"_{self.key}_{name}", source, layout))
        return self.used_documents[-1]


@dataclass
class Document:
    """A JSON document that is parsed into ``column``. Index it with a dotted path."""

    column: str
    source: Column
    layout: strict_json.Layout
    content_is_used: bool = False
    # Cache parse expressions, which are expensive to build and identical across query plans.
    _built: ClassVar[dict[str, Column]] = {}

    def parsed(self) -> Column:
        if not self.content_is_used:
            return struct(strict_json.shape(self.source).alias("shape"))
        if self.column not in self._built:
            self._built[self.column] = strict_json.parse(self.source, self.layout)
        return self._built[self.column]

    def __getitem__(self, path: str) -> Column:
        self.content_is_used = True
        return col(f"{self.column}.value.{path}")

    @property
    def root(self) -> Column:
        self.content_is_used = True
        return col(f"{self.column}.value")

    @property
    def shape(self) -> Column:
        return col(f"{self.column}.shape")

    @property
    def is_malformed(self) -> Column:
        return self.shape.isNull() | (self.shape == "scalar")

    @property
    def is_object(self) -> Column:
        return self.shape.eqNullSafe("object")


class JsonPageReader(PageReader):
    """Base reader for responses whose entire body is JSON."""

    layout: ClassVar[strict_json.Layout]

    @cached_property
    def body(self) -> Document:
        return self.json("body", col("body"), self.layout)

    def malformed(self) -> Column:
        return self.body.is_malformed


class RowGrain(Enum):
    """The grain of a provider's restaurant rows."""

    DETAIL_PAGE = auto()
    LISTING_ENTRY = auto()
    FIRST_LISTING_ENTRY = auto()


@dataclass(frozen=True)
class Provider:
    name: str
    readers: Sequence[type[PageReader]]
    row_per: RowGrain
    needs_complete_gallery: bool = False


def facts(**attributes: Column) -> Column:
    """Build a struct of restaurant attributes, filling missing ones with null."""
    null_value = lit(None)
    return struct(*(attributes.get(name, null_value) for name in ATTRIBUTE_TYPES)).cast(
        _ATTRIBUTES_SCHEMA
    )


def entry(pos: Column, entity_key: Column, **attributes: Column) -> Column:
    return struct(
        pos.alias("pos"),
        entity_key.alias("entity_key"),
        facts(**attributes).alias("facts"),
    )


def links(link_kind: str, urls: Column) -> Column:
    """Build a link struct for each non-null URL, preserving its original position."""
    indexed_links = transform(
        urls,
        lambda url, pos: struct(
            lit(link_kind).alias("link_kind"), pos.alias("pos"), url.alias("url")
        ),
    )
    return F.filter(indexed_links, lambda link: link.url.isNotNull())


def suggestion(is_match: Column, target: Column) -> Column:
    return struct(is_match.alias("matches"), target.alias("target"))


def menu_item(
    uuid: Column,
    restaurant_uuid: Column,
    name: Column,
    description: Column,
    images: Column,
) -> Column:
    return struct(
        uuid.alias("uuid"),
        restaurant_uuid.alias("restaurant_uuid"),
        text.null_to_empty(name).alias("name"),
        text.null_to_empty(description).alias("description"),
        images.alias("images"),
    )


def clean_address(address: Column) -> Column:
    return text.trim(text.remove(address, "Address:"))
