"""Parse JSON against a declared layout with ``from_json``, rejecting invalid syntax but tolerating type mismatches.

A layout mirrors the structure of the document it describes::

    {"pager": {"total_pages": NUMBER}, "results": [{"name": TEXT, "cuisines": TEXTS}]}

``[x]`` is an array and ``{"*": x}`` an object with dynamic keys, parsed as ``(key, value)`` entries in
document order. A field that is missing, null or of the wrong type becomes null or an empty array
without affecting other fields. Objects are always parsed as structs, with an extra ``present`` field
indicating whether the object existed in the input.

This module works around three limitations of ``from_json``:

* It ignores trailing content after the first value. The text is therefore wrapped in an *envelope*
  whose final sentinel key is only reached if the text is exactly one value.
* When read as a string, ``1.50`` becomes ``1.5`` and the array ``[1]`` looks like the string ``"[1]"``.
  Numbers, booleans and ambiguous strings are therefore *tagged* first: ``"=1.50"``, ``"=[1]"``.
* One element of the wrong type discards the rest of its array. The few documents it reports as corrupt
  are therefore reparsed field by field.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    concat,
    element_at,
    from_json,
    lit,
    ltrim,
    map_entries,
    map_keys,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    to_json,
    transform,
    transform_values,
    when,
)

from venuelake.functions.columns import ColumnOrName, let

_STRING_BODY = r'(?>[^"\\]*)(?:\\.[^"\\]*)*+'
_AMBIGUOUS_START = r"[{\[=]|\\u00(?i:7b|5b|3d)"
_LITERAL = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+|true|false"
# Both patterns skip punctuation, nulls, keys and plain strings (group 1) up to the next value to rewrite.
_NEXT_VALUE_TO_TAG = (
    rf'\G((?:[ \t\r\n,:\[\]{{}}]+|"(?!{_AMBIGUOUS_START}){_STRING_BODY}"|"{_STRING_BODY}"\s*+:|null)*+)'
    rf'(?:"({_STRING_BODY})"|({_LITERAL})(?!\s*:))'
)
_NEXT_TAGGED_VALUE = rf'\G((?:[^"]++|"(?!=){_STRING_BODY}"|"{_STRING_BODY}":)*+)(?:(")=([{{\[=]{_STRING_BODY}")|"=([^"]*+)")'
_SENTINEL_KEY = "end of the enclosed document"
# Without these options, from_json silently returns null for very long strings or deeply nested documents.
NO_LIMIT_OPTIONS = {"maxStringLen": "2000000000", "maxNestingDepth": "2000000000"}
_STRICT_OPTIONS = {
    **NO_LIMIT_OPTIONS,
    "maxNumLen": "2000000000",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_DECIMAL_TEXT = r"(?U)\A\s*+(-?[0-9]+(?:\.[0-9]+)?)\s*+\z"
_JSON_WHITE_SPACE = " \t\r\n"


@dataclass(frozen=True)
class Leaf:
    """A decoder for one value in a layout: ``decode`` converts the tagged value to the result."""

    decode: Callable[[Column], Column]
    is_list: bool = False


Layout = Leaf | list | dict


def _is_container(value: Column) -> Column:
    return value.startswith("{") | value.startswith("[")


def _is_literal(value: Column) -> Column:
    return value.startswith("=") & ~value.substr(2, 1).isin("{", "[", "=")


def _strip_tag(value: Column) -> Column:
    return value.substr(2, 2**31 - 1)


def _decode_text(value: Column) -> Column:
    return when(value.startswith("="), _strip_tag(value)).when(
        ~_is_container(value), value
    )


def _decode_number(value: Column) -> Column:
    decimal_text = regexp_extract(value, _DECIMAL_TEXT, 1)
    return (
        when(value.startswith("="), _strip_tag(value))
        .otherwise(decimal_text)
        .try_cast("double")
    )


def _decode_container(value: Column) -> Column:
    untagged = when(
        value.contains('"='), regexp_replace(value, _NEXT_TAGGED_VALUE, "$1$2$3$4")
    ).otherwise(value)
    return when(_is_container(value), untagged)


def _decode_raw_json(value: Column) -> Column:
    return (
        when(_is_literal(value), _strip_tag(value))
        .when(_is_container(value), _decode_container(value))
        .otherwise(quote(_decode_text(value)))
    )


def _texts(values: Column) -> Column:
    return coalesce(
        F.filter(transform(values, _decode_text), lambda text: text.isNotNull()),
        array(),
    )


TEXT = Leaf(_decode_text)
"""A string's content, or the original text of any other scalar."""

TEXTS = Leaf(_texts, is_list=True)
"""The scalar elements of an array as text; other elements are skipped."""

STRING = Leaf(lambda value: when(~_is_literal(value), _decode_text(value)))
"""A string's content; null for numbers and booleans."""

NUMBER = Leaf(_decode_number)
"""A JSON number or plain decimal string, cast to double."""

FLAG = Leaf(lambda value: value.eqNullSafe("=true"))
"""Whether the value is JSON ``true``."""

NOT_NULL = Leaf(lambda value: value.isNotNull())
"""Whether the value is non-null, regardless of type."""

CONTAINER = Leaf(_decode_container)
"""An array or object as JSON text."""

RAW_JSON = Leaf(_decode_raw_json)
"""A value of any type as JSON text."""


def one_or_many(element: Leaf) -> Leaf:
    """Build a leaf that decodes an array, treating a single value as a one-element array."""
    return Leaf(
        lambda value: transform(
            coalesce(_parse_array(value), array(value)), element.decode
        )
    )


def views(**leaves: Leaf) -> Leaf:
    """Build a leaf that applies several decoders to the same value and returns a struct of the results."""
    return Leaf(
        lambda value: struct(
            [leaf.decode(value).alias(name) for name, leaf in leaves.items()]
        )
    )


def embedded(layout: Layout) -> Leaf:
    """Build a leaf that parses a JSON document embedded in a string."""
    return Leaf(lambda value: read(_decode_text(value), layout))


def parse(text: ColumnOrName, layout: Layout) -> Column:
    """Parse JSON into ``struct<shape, value>``: its :func:`shape` and its content in the given layout."""

    def parse_tagged(tagged: Column) -> Column:
        root_shape = _shape(tagged).alias("shape")
        fallback_result = struct(
            root_shape, _parse_by_field(tagged, layout).alias("content")
        )

        def choose_result(envelope: Column) -> Column:
            primary_result = struct(
                root_shape, envelope["members"]["content"].alias("content")
            )
            return when(_is_valid_envelope(envelope), primary_result).when(
                _is_json(tagged), fallback_result
            )

        return let(_parse_envelope(tagged, _build_schema(layout)), choose_result)

    def decode(document: Column) -> Column:
        return struct(
            document["shape"].alias("shape"),
            _decode(document["content"], layout).alias("value"),
        )

    return let(let(_tag_values(text), parse_tagged), decode)


def read(text: ColumnOrName, layout: Layout) -> Column:
    """Return the parsed content in the given layout. For invalid JSON, all fields are treated as missing."""
    return parse(text, layout)["value"]


def parse_string_array(text: ColumnOrName) -> Column:
    """Parse a JSON array, replacing non-string elements with null. Any other input returns an empty array."""
    return read(text, [STRING])


def shape(text: ColumnOrName) -> Column:
    """Return ``object``, ``list`` or ``scalar``; null unless the text is exactly one strictly valid JSON value."""
    return let(
        ltrim(text, lit(_JSON_WHITE_SPACE)),
        lambda trimmed: when(_is_json(trimmed), _shape(trimmed)),
    )


def root_node(text: ColumnOrName) -> Column:
    """Return the root *node* of a document with an unknown layout, for level-by-level traversal.

    A node is a string that any :class:`Leaf` can decode. The result is null unless the text is strictly valid JSON
    nested at most 1,000 levels deep, which is Spark's limit for serializing JSON.
    """
    return let(
        _parse_envelope(_tag_values(text), "string"),
        lambda envelope: when(
            _is_valid_envelope(envelope), envelope["members"]["content"]
        ),
    )


def has_children(node: Column) -> Column:
    """Return whether a node is an object or an array, even an empty one."""
    return _is_container(node).eqNullSafe(True)


def children(node: Column) -> Column:
    """Return child nodes as ``(key, value)`` entries, including duplicate keys. Array elements are keyed by index."""

    def to_entry(element: Column, index: Column) -> Column:
        return struct(index.cast("string").alias("key"), element.alias("value"))

    members = map_entries(from_json(node, "map<string, string>", NO_LIMIT_OPTIONS))
    return coalesce(transform(_parse_array(node), to_entry), members)


def quote(text: ColumnOrName) -> Column:
    """Encode text as a JSON string literal."""
    return btrim(to_json(array(text)), lit("[]"))


def build_object(
    members: Column, key: Callable[[Column], Column], source: Callable[[Column], Column]
) -> Column:
    """Serialize an array as a JSON object with one member per element; ``source`` returns each value as JSON."""
    serialized = transform(
        members, lambda member: concat(quote(key(member)), lit(":"), source(member))
    )
    return concat(lit("{"), array_join(serialized, ","), lit("}"))


def _tag_values(text: ColumnOrName) -> Column:
    return regexp_replace(
        ltrim(text, lit(_JSON_WHITE_SPACE)), _NEXT_VALUE_TO_TAG, '$1"=$2$3"'
    )


def _build_schema(layout: Layout) -> str:
    """Convert a layout to a DDL schema for ``from_json``, reading every scalar as a tagged string."""
    if isinstance(layout, Leaf):
        return "array<string>" if layout.is_list else "string"
    if isinstance(layout, list):
        return f"array<{_build_schema(layout[0])}>"
    if "*" in layout:
        return f"map<string, {_build_schema(layout['*'])}>"
    return (
        "struct<"
        + ", ".join(
            f"`{name}`: {_build_schema(field)}" for name, field in layout.items()
        )
        + ">"
    )


def _parse_by_field(text: Column, layout: Layout) -> Column:
    """Parse into the :func:`_build_schema` schema one field at a time, isolating ``from_json`` type mismatches."""
    if isinstance(layout, Leaf):
        return _parse_array(text) if layout.is_list else text
    if isinstance(layout, list):
        return transform(
            _parse_array(text), lambda element: _parse_by_field(element, layout[0])
        )
    if "*" in layout:
        members = from_json(text, "map<string, string>", NO_LIMIT_OPTIONS)
        parsed = transform_values(
            members, lambda _, value: _parse_by_field(value, layout["*"])
        )
    else:
        raw_fields = {
            name: from_json(text, f"struct<`{name}`: string>", NO_LIMIT_OPTIONS)[name]
            for name in layout
        }
        parsed = struct(
            [
                _parse_by_field(value, layout[name]).alias(name)
                for name, value in raw_fields.items()
            ]
        )
    return when(text.startswith("{"), parsed)


def _decode(value: Column, layout: Layout) -> Column:
    """Convert a value with the :func:`_build_schema` schema to the layout's output types."""
    if isinstance(layout, Leaf):
        return layout.decode(value)
    if isinstance(layout, list):
        return coalesce(
            transform(value, lambda element: _decode(element, layout[0])), array()
        )
    if "*" in layout:
        entries = transform(
            _last_per_key(value),
            lambda entry: struct(
                entry["key"].alias("key"),
                _decode(entry["value"], layout["*"]).alias("value"),
            ),
        )
        return coalesce(entries, array())
    fields = [_decode(value[name], field).alias(name) for name, field in layout.items()]
    return struct(*fields, value.isNotNull().alias("present"))


def _last_per_key(members: Column) -> Column:
    """Return a map's entries with only the last value per key, since ``from_json`` retains duplicate keys."""
    keys = array_distinct(map_keys(members))
    entries = map_entries(members)
    last_entries = transform(
        keys,
        lambda key: element_at(
            F.filter(entries, lambda entry: entry["key"] == key), -1
        ),
    )
    return when(size(keys) == size(members), entries).otherwise(last_entries)


def _parse_envelope(text: Column, schema: str) -> Column:
    wrapped = concat(
        lit('{"members":{"content":'), text, lit(f',"{_SENTINEL_KEY}":null}}}}')
    )
    return from_json(
        wrapped,
        f"struct<members: map<string, {schema}>, _corrupt: string>",
        _STRICT_OPTIONS,
    )


def _is_valid_envelope(envelope: Column) -> Column:
    return envelope["_corrupt"].isNull() & map_keys(envelope["members"]).eqNullSafe(
        lit(["content", _SENTINEL_KEY])
    )


def _is_json(text: Column) -> Column:
    """Return whether the text is exactly one JSON value.

    Only a single value is valid both after a key and inside an array. The parser skips both copies
    without materializing them.
    """
    probe_json = concat(lit('{"member":'), text, lit(',"list":['), text, lit("]}"))
    return let(
        _parse_envelope(probe_json, "struct<nothing: string>"), _is_valid_envelope
    )


def _shape(text: Column) -> Column:
    return (
        when(text.startswith("{"), "object")
        .when(text.startswith("["), "list")
        .otherwise("scalar")
    )


def _parse_array(text: Column) -> Column:
    return when(
        text.startswith("["), from_json(text, "array<string>", NO_LIMIT_OPTIONS)
    )
