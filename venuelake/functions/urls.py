"""Column functions for parsing and rewriting provider URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substring_index,
    transform,
    url_decode,
    when,
)

from venuelake.functions import text
from venuelake.functions.columns import ColumnOrName, as_column


def absolute(base_url: str, link: ColumnOrName) -> Column:
    return concat(lit(base_url), link)


def to_absolute_urls(base_url: str, links: ColumnOrName) -> Column:
    return transform(links, lambda link: absolute(base_url, link))


def percent_decode(encoded: ColumnOrName) -> Column:
    """Decode ``%XX`` escapes once, as UTF-8. Unlike form decoding, this preserves ``+`` and any unescaped ``%``."""
    escaped = regexp_replace(encoded, r"%(?![0-9A-Fa-f]{2})", "%25")
    return url_decode(text.replace(escaped, "+", "%2B"))


def canonicalize_url(base_url: str, link: ColumnOrName) -> Column:
    """Return the redirect target for an ad link, otherwise the absolute URL without its query string."""
    link = as_column(link)
    redirect_url = percent_decode(regexp_extract(link, r"redirect_url=([^&]*)", 1))
    return when(link.contains("redirect_url="), redirect_url).otherwise(
        substring_index(absolute(base_url, link), "?", 1)
    )


def map_point(url: ColumnOrName) -> Column:
    """Extract ``struct<latitude, longitude>`` from the first URL segment with an ``@``; null unless both are numeric."""
    segment = regexp_extract(url, r"(?:\A|/)([^/@]*+@[^/]*+)", 1)
    fields = split(text.remove(segment, "@"), ",")
    latitude = text.to_number(get(fields, 0))
    longitude = text.to_number(get(fields, 1))
    return when(
        latitude.isNotNull() & longitude.isNotNull(),
        struct(latitude.alias("latitude"), longitude.alias("longitude")),
    )


def review_ids(url: ColumnOrName) -> Column:
    """Extract ``struct<area_id, detail_id>`` from a restaurant review page URL; null if it does not match."""
    pattern = r"Restaurant_Review-g([0-9]+)-d([0-9]+)"
    ids = struct(
        regexp_extract(url, pattern, 1).alias("area_id"),
        regexp_extract(url, pattern, 2).alias("detail_id"),
    )
    return when(as_column(url).rlike(pattern), ids)


def css_image(style: ColumnOrName) -> Column:
    """Extract the URL from the first ``url("...")`` in a CSS style; null if there is none."""
    return get(regexp_extract_all(style, lit(r'(?s)url\("(.*?)"\)')), 0)


def full_size(image_url: ColumnOrName) -> Column:
    """Rewrite a thumbnail URL to request the image at 1920x1080."""
    return regexp_replace(image_url, r"w\d+-h\d+", "w1920-h1080")
