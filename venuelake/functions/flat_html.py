"""Extract HTML fields with native Spark expressions, for selectors that do not need a DOM tree.

Supported selectors are tag names with attribute predicates, joined by descendant combinators. Each step extracts
its elements from the page or from the previous step's matches, skipping comments, scripts and other tags.
Well-formed elements are used as is. A page only falls back to a full parse with ``html_fields`` if a selected
element is unclosed or its nesting cannot be resolved.
"""

from collections.abc import Callable, Mapping
from functools import reduce
from html import unescape
from html.entities import html5
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    conv,
    decode,
    exists,
    explode,
    flatten,
    get,
    isnull,
    length,
    lit,
    lower,
    lpad,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    split,
    struct,
    substr,
    transform,
    unhex,
    when,
)

from venuelake.functions import html_fields
from venuelake.functions.columns import constant, let
from venuelake.functions.html_fields import (
    IMPLIED_END_TAGS,
    TAG_ATTRIBUTES,
    VOID_TAGS,
    Field,
)

_MAX_NESTING = 6
_TAG_NAME_END = r"(?![^\s/>])"
_NOT_SELF_CLOSING = r"""(?<![ "']/)"""
_ANY_TAG = rf"</?[a-z][^\s/>]*+{TAG_ATTRIBUTES}>?"
_ANY_MARKUP = (
    rf"<(?<raw>script|style)(?=[\s/>]){TAG_ATTRIBUTES}>(?:[^<]++|<(?!/\k<raw>[\s/>]))*+(?:<[^>]*+>?)?"
    rf"|{_ANY_TAG}|<!--.*?(?:-->|\z)|<[!?][^>]*+>?"
)
_START_TAG = rf"\A<[^\s/>]++({TAG_ATTRIBUTES})>?"
_ATTRIBUTE = r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
# Legacy entities need no semicolon, and in text content they may be followed directly by other letters.
_LEGACY_ENTITIES = "|".join(
    sorted((name for name in html5 if not name.endswith(";")), key=len, reverse=True)
)


def with_fields(df: DataFrame, column: str, fields: Mapping[str, Field]) -> DataFrame:
    """Add a struct of ``fields`` extracted from an HTML column. Null is treated as an empty page."""
    html = coalesce(column, lit(""))
    if not all(map(_is_flat, fields.values())):
        return df.withColumn("fields", html_fields.select(html, fields))

    matches = struct(
        *(_extract_matches(html, field).alias(name) for name, field in fields.items())
    )
    match_cols = {name: col("matches")[name] for name in fields}
    needs_parser = reduce(
        or_, (exists(values, isnull) for values in match_cols.values())
    )
    field_cols = (
        (
            match_cols[name]
            if field.repeated
            else coalesce(get(match_cols[name], 0), lit(field.default))
        ).alias(name)
        for name, field in fields.items()
    )
    parsed = html_fields.select_by_layout(
        when(needs_parser, "page"), when(needs_parser, html), {"page": fields}
    )
    # Use explode to stop the optimizer from inlining the regex extraction at every reference.
    matches_df = df.select("*", explode(array(matches)).alias("matches"))
    return matches_df.withColumn(
        "fields", coalesce(parsed["page"], struct(*field_cols))
    ).drop("matches")


def _is_flat(field: Field) -> bool:
    def is_simple_step(combinator: str, tag: str, predicates: list) -> bool:
        return (
            not combinator
            and tag not in ("script", "style")
            and all(name for name, *_ in predicates)
        )

    is_text_or_attribute = isinstance(field.take, str) and (
        field.take == "text" or field.take.startswith("@")
    )
    return is_text_or_attribute and all(is_simple_step(*step) for step in field.steps)


def _extract_matches(html: Column, field: Field) -> Column:
    """Return a field's matched values (only the first unless repeated). Null marks a match that needs a full parse."""

    def apply_step(fragments: Column, step: tuple, target: str) -> Column:
        matches = transform(
            fragments,
            lambda fragment: coalesce(_select(fragment, step, target), array(fragment)),
        )
        return flatten(matches)

    ancestors = reduce(
        lambda fragments, step: apply_step(fragments, step, "markup"),
        field.steps[:-1],
        array(html),
    )
    values = apply_step(ancestors, field.steps[-1], field.take)
    return values if field.repeated else F.slice(values, 1, 1)


def _select(html: Column, step: tuple, target: str) -> Column:
    """Extract ``target`` (text, markup or an attribute) from each element that matches a selector step."""
    _, tag, predicates = step
    start = rf"<{tag}{_TAG_NAME_END}"
    # Exclude nested tags that would close the element early, and the same tag, whose matches would count twice.
    excluded_tags = {
        tag,
        "script",
        "style",
        *(
            other
            for other, (closed_tags, _) in IMPLIED_END_TAGS.items()
            if tag in closed_tags
        ),
    }
    rest = (
        ""
        if target.startswith("@") or tag in VOID_TAGS
        else rf"{_build_nested_pattern(excluded_tags)}</{tag}\s*+>"
    )
    element_pattern = rf"{start}(?:(?!/){TAG_ATTRIBUTES}{_NOT_SELF_CLOSING}>{rest}|{TAG_ATTRIBUTES}>?)"
    pattern = rf"(?is)\G(?:[^<]++|(?!{start})(?:{_ANY_MARKUP}|<))*+({element_pattern})"

    def attribute_matches(
        element: Column, name: str, operator: str, value: str
    ) -> Column:
        return (
            _get_attribute(element, name) == value
            if operator == "="
            else _get_attribute(element, name).contains(value)
        )

    def extract_content(element: Column) -> Column:
        after_start = nullif(regexp_replace(element, _START_TAG, ""), lit(""))
        return (
            after_start
            if target == "markup"
            else _decode_and_join(split(after_start, f"(?i){_ANY_TAG}"))
        )

    elements = regexp_extract_all(html, lit(pattern), 2)
    if predicates:
        elements = F.filter(
            elements,
            lambda element: reduce(
                and_, (attribute_matches(element, *pred[:3]) for pred in predicates)
            ),
        )
    if target.startswith("@"):
        return array_compact(
            transform(elements, lambda element: _get_attribute(element, target[1:]))
        )
    return transform(elements, extract_content)


def _build_nested_pattern(excluded_tags: set[str]) -> str:
    """Build a regex that matches text and well-formed elements up to ``_MAX_NESTING`` levels deep."""
    void_names = "|".join(sorted(VOID_TAGS))
    leaf = rf"[^<]++|<(?![a-z/!?])|<(?:{'|'.join(sorted(VOID_TAGS - excluded_tags))}){_TAG_NAME_END}{TAG_ATTRIBUTES}>"
    pattern = f"(?:{leaf})*+"
    for level in range(_MAX_NESTING):
        name = rf"(?!(?:{void_names}|{'|'.join(sorted(excluded_tags))}){_TAG_NAME_END})(?<tag{level}>[a-z][^\s/>]*+)"
        element = rf"<{name}(?!/){TAG_ATTRIBUTES}{_NOT_SELF_CLOSING}>{pattern}</\k<tag{level}>\s*+>"
        pattern = f"(?:{leaf}|{element})*+"
    return pattern


def _get_attribute(element: Column, name: str) -> Column:
    attributes = regexp_extract_all(
        regexp_extract(element, _START_TAG, 1), lit(_ATTRIBUTE), 0
    )
    matches = F.filter(
        attributes,
        lambda attr: lower(regexp_extract(attr, _ATTRIBUTE, 1)) == name.lower(),
    )
    value = regexp_replace(get(matches, 0), rf"\A{_ATTRIBUTE}", "$2$3$4")
    return let(value, lambda text: _decode_entities(text, in_attribute=True))


def _decode_and_join(texts: Column) -> Column:
    return array_join(
        transform(texts, lambda text: _decode_entities(text, in_attribute=False)), ""
    )


def _decode_entities(text: Column, in_attribute: bool) -> Column:
    """Decode HTML entities. In attributes, unlike in text, the ``&copy`` in ``&copyright=1`` is not an entity."""
    # Map lookups are linear scans, so put the short, commonly used names first.
    by_name = constant(
        dict(sorted(html5.items(), key=lambda entry: ord(entry[1][0]))),
        "map<string, string>",
    )
    special_cases = {
        str(n): unescape(f"&#{n};")
        for n in (*range(0xA0), *range(0xFDD0, 0xFDF0), 0xFFFE, 0xFFFF)
    }
    overrides = constant(
        {n: char for n, char in special_cases.items() if char != chr(int(n))},
        "map<string, string>",
    )
    legacy_pattern = (
        rf"\A(?:{_LEGACY_ENTITIES}){'(?![a-zA-Z0-9=])' if in_attribute else ''}"
    )

    def decode_code_point(code_point: Column) -> Column:
        is_valid = code_point.between(0, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
        decoded = when(
            is_valid, decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")
        )
        return coalesce(
            overrides[code_point.cast("string")],
            decoded,
            lit("\N{REPLACEMENT CHARACTER}"),
        )

    def decode_numeric_entity(entity: Column) -> Column:
        digits = regexp_extract(entity, r"(?i)#x?0*([0-9a-f]{1,9})", 1)
        code_point = when(
            lower(entity).startswith("#x"), conv(digits, 16, 10)
        ).otherwise(digits)
        return let(code_point.cast("long"), decode_code_point)

    def decode_part(part: Column) -> Column:
        def try_decode(pattern: str, decoder: Callable[[Column], Column]) -> Column:
            def replace_entity(entity: Column) -> Column:
                return when(
                    entity.isNotNull(),
                    concat(decoder(entity), substr(part, length(entity) + 1)),
                )

            return let(regexp_substr(part, lit(pattern)), replace_entity)

        return coalesce(
            try_decode(r"\A[a-zA-Z0-9]++;", lambda name: by_name[name]),
            try_decode(r"(?i)\A#(?:[0-9]++|x[0-9a-f]++);?", decode_numeric_entity),
            try_decode(legacy_pattern, lambda name: by_name[name]),
            concat(lit("&"), part),
        )

    parts = transform(
        split(text, "&"),
        lambda part, index: when(index == 0, part).otherwise(decode_part(part)),
    )
    return when(text.contains("&"), array_join(parts, "")).otherwise(text)
