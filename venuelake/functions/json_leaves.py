"""Flatten JSON documents of unknown schema and depth into their leaf values.

Spark expressions cannot recurse, so documents are flattened in a fixed number of iterations, each replacing every
object and array with its children. The rare documents that exceed this depth fall back to a Python UDF.
"""

import json
import re
import sys
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    exists,
    explode,
    flatten,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from venuelake.functions import strict_json
from venuelake.functions.columns import let

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_DEPTH = 32
_TOKEN = re.compile(r'("(?:[^"\\]++|\\.)*+")(\s*:)?|[\[\]{}]|[^\s,\[\]{}]+')
_LEAVES_TYPE = pa.list_(pa.struct({"key": pa.string(), "value": pa.string()}))


def with_leaves(
    df: DataFrame, column: str, wildcard_fields: Collection[str] | None = None
) -> DataFrame:
    """Add a ``leaves`` column holding each leaf's dotted path (``key``) and original scalar text (``value``).

    The column is null unless the input is a JSON object or array. Duplicate paths keep the last value. If
    ``wildcard_fields`` is given, ``*`` replaces all array indexes and the keys directly under those fields.
    """

    def expand_node(node: Column) -> Column:
        def build_child_node(child: Column) -> Column:
            is_wildcard = node["value"].startswith("[") | node["name"].isin(
                *wildcard_fields or []
            )
            segment = (
                child.key
                if wildcard_fields is None
                else when(is_wildcard, "*").otherwise(child.key)
            )
            return _node(concat_ws(".", node.key, segment), child.key, child["value"])

        child_nodes = transform(
            _last_per_key(strict_json.children(node["value"])), build_child_node
        )
        return when(strict_json.has_children(node["value"]), child_nodes).otherwise(
            array(node)
        )

    def has_nested_values(nodes: Column) -> Column:
        return exists(nodes["value"], strict_json.has_children)

    def flatten_level(nodes: Column, _level: Column) -> Column:
        return when(
            has_nested_values(nodes), flatten(transform(nodes, expand_node))
        ).otherwise(nodes)

    def to_leaves(nodes: Column) -> Column:
        def to_leaf(node: Column) -> Column:
            return struct(
                node.key.alias("key"),
                strict_json.TEXT.decode(node["value"]).alias("value"),
            )

        return when(~has_nested_values(nodes), transform(nodes, to_leaf))

    def flatten_document(root: Column) -> Column:
        null_string = lit(None).cast("string")
        initial_nodes = array(_node(null_string, null_string, root))
        levels = sequence(lit(1), lit(_MAX_DEPTH))
        return when(
            root.isNotNull(), aggregate(levels, initial_nodes, flatten_level, to_leaves)
        )

    @arrow_udf("array<struct<key: string, value: string>>")
    def flatten_deep_json(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                text and list(_iter_leaves(text, wildcard_fields))
                for text in texts.to_pylist()
            ],
            _LEAVES_TYPE,
        )

    text, flattened = col(column), col("unfolded")
    is_document = text.rlike(r"\A\s*+[\[{]") & strict_json.shape(text).isNotNull()
    native_result = when(
        is_document,
        struct(let(strict_json.root_node(text), flatten_document).alias("leaves")),
    )
    fallback_text = when(flattened.isNotNull() & flattened.leaves.isNull(), text)
    # Use a generator (explode) to stop the optimizer from inlining the flattening expression at every reference.
    flattened_df = df.select("*", explode(array(native_result)).alias("unfolded"))
    leaves = _last_per_key(coalesce(flattened.leaves, flatten_deep_json(fallback_text)))
    return flattened_df.withColumn("leaves", leaves).drop("unfolded")


def _node(path: Column, name: Column, value: Column) -> Column:
    return struct(path.alias("key"), name.alias("name"), value.alias("value"))


def _last_per_key(entries: Column) -> Column:
    """Deduplicate an array of structs by ``key``, keeping the last occurrence and preserving order."""

    def keep_last(sorted_keys: Column) -> Column:
        return F.filter(
            sorted_keys,
            lambda entry, index: ~entry.key.eqNullSafe(get(sorted_keys, index + 1).key),
        )

    def deduplicate(items: Column) -> Column:
        indexed_keys = transform(
            items.key, lambda key, index: struct(key.alias("key"), index.alias("at"))
        )
        deduplicated = transform(
            sort_array(let(sort_array(indexed_keys), keep_last)["at"]),
            lambda index: get(items, index),
        )
        return when(
            size(array_distinct(items.key)) < size(items), deduplicated
        ).otherwise(items)

    return let(entries, deduplicate)


def _iter_leaves(
    text: str, wildcard_fields: Collection[str] | None
) -> Iterator[tuple[bytes, bytes | None]]:
    """Yield the leaves of valid JSON in document order, without the nesting limit of ``json.loads``."""
    container_stack, key = [[]], None
    for token in _TOKEN.finditer(text):
        if token[2]:
            key = json.loads(token[1])
        elif token[0] in "]}":
            container_stack.pop()
        else:
            value = (
                json.loads(token[1])
                if token[1]
                else {"[": [], "{": {}, "null": None}.get(token[0], token[0])
            )
            if isinstance(parent := container_stack[-1], list):
                parent.append(value)
            else:
                parent.pop(key, None)
                parent[key] = value
            if token[0] in "[{":
                container_stack.append(value)

    node_stack = [("", None, container_stack[0][0])]
    while node_stack:
        path, name, value = node_stack.pop()
        if isinstance(value, dict | list):
            is_wildcard = wildcard_fields is not None and (
                isinstance(value, list) or name in wildcard_fields
            )
            children = list(
                enumerate(value) if isinstance(value, list) else value.items()
            )
            node_stack += [
                (f"{path}{'*' if is_wildcard else key}.", key, child)
                for key, child in reversed(children)
            ]
        else:
            # Lone surrogates such as \ud800 cannot be encoded as UTF-8.
            yield path[:-1].encode(errors="replace"), value and value.encode(
                errors="replace"
            )
