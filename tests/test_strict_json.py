"""Compare the JSON reader with Python's parser on generated edge-case and malformed documents."""

import json
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import map_from_entries

from tests.brute_force import values as v
from tests.helpers import column, evaluate
from venuelake.functions import json_leaves, strict_json
from venuelake.functions.strict_json import FLAG, NUMBER, STRING, TEXT, TEXTS

LAYOUT = {
    "a": TEXT,
    "b": [{"a": NUMBER, "b": TEXTS, "c": {"a": FLAG}}],
    "c": {"a": STRING, "b": {"*": [TEXT]}},
}
SCALARS = [
    "null",
    "true",
    "false",
    "0",
    "-0",
    "1.50",
    "1e3",
    "12345678901234567890.10",
    '""',
    '" 4.5 "',
    '"1e3"',
]
SCALARS += [
    '"[1]"',
    '"{x"',
    '"=y"',
    '"==["',
    '"\\u005b"',
    '"\\u003Dz"',
    '"\\"a\\":1.0\\\\"',
    '"é🍕"',
    '"true"',
]
INVALID_JSON_TEXTS = [
    "",
    " ",
    "[1] x",
    "[1]]",
    "[1,]",
    "{'a':1}",
    '{"a":1',
    '{"a":01}',
    '{"a":NaN}',
    '{"a":"\t"}',
    "{1:2}",
]
INVALID_JSON_TEXTS += [
    "1,2",
    '{"a":1},"x":2',
    '{"a":1}}}',
    '["x" "y"]',
    '{"b":["x":,"y"]}',
    "[tru]",
    '["\\x"]',
    "/**/[]",
    None,
]


def random_document(rng: random.Random, layout) -> str:
    """Generate JSON that mostly matches ``layout``, with duplicate keys and type mismatches."""
    if rng.random() < 0.15:
        layout = rng.choice([TEXT, [TEXT], {"a": TEXT}])
    if isinstance(layout, dict):
        keys = rng.choices(["a", "b", "c", "=["], k=rng.randrange(5))
        members = (
            f'"{key}" : {random_document(rng, layout.get(key, layout.get("*", TEXT)))}'
            for key in keys
        )
        return "{" + ",".join(members) + "}"
    if layout is TEXTS or isinstance(layout, list):
        element_layout = TEXT if layout is TEXTS else layout[0]
        return (
            "["
            + ",\n".join(
                random_document(rng, element_layout) for _ in range(rng.randrange(4))
            )
            + "]"
        )
    return rng.choice(SCALARS)


def damaged(rng: random.Random, text: str) -> str:
    index = rng.randrange(len(text))
    return (
        text[:index]
        + rng.choice(["", *',:"[]{} 1\\'])
        + text[index + rng.randrange(2) :]
    )


def expected_value(value, layout):
    if isinstance(layout, list):
        return [expected_value(item, layout[0]) for item in v.items(value)]
    if isinstance(layout, dict) and "*" in layout:
        return [
            {"key": key, "value": expected_value(item, layout["*"])}
            for key, item in v.members(value).items()
        ]
    if isinstance(layout, dict):
        fields = {
            name: expected_value(v.at(value, name), field)
            for name, field in layout.items()
        }
        return {**fields, "present": isinstance(value, dict)}
    string = value if type(value) is str else None
    leaves = {
        TEXT: v.text(value),
        NUMBER: v.number(value),
        TEXTS: v.texts(value),
        FLAG: value is True,
        STRING: string,
    }
    return leaves[layout]


def expected_shape(value):
    return (
        None
        if value is v.INVALID_JSON
        else {dict: "object", list: "list"}.get(type(value), "scalar")
    )


@pytest.mark.parametrize(
    "layout",
    [LAYOUT, [LAYOUT], {"*": TEXTS}, TEXTS],
    ids=["object", "list", "map", "texts"],
)
def test_parse_matches_python_parser(spark, layout):
    rng = random.Random(1)
    valid_texts = [random_document(rng, layout) for _ in range(1500)]
    texts = (
        valid_texts + [damaged(rng, text) for text in valid_texts] + INVALID_JSON_TEXTS
    )
    for text, actual in zip(
        texts, evaluate(spark, lambda column: strict_json.parse(column, layout), texts)
    ):
        assert actual == {
            "shape": expected_shape(v.loads(text)),
            "value": expected_value(v.loads(text), layout),
        }, text


def test_shape_requires_exactly_one_valid_json_value(spark):
    texts = [
        " [1]\n",
        "{}",
        "null",
        '"[1]"',
        '{"a":1,"a":2}',
        "[" * 1200 + "1" * 1200 + "]" * 1200,
        *INVALID_JSON_TEXTS,
    ]
    assert evaluate(spark, strict_json.shape, texts) == [
        expected_shape(v.loads(text)) for text in texts
    ]


numbers = st.integers() | st.floats(allow_nan=False, allow_infinity=False)
json_values = st.recursive(
    st.none() | st.booleans() | numbers | st.text('=[]{}"\\:, aé\n'),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text('=["a', max_size=2), inner, max_size=3),
)


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(json_values, min_size=100, max_size=100))
def test_raw_json_round_trips(spark, values):
    texts = [json.dumps({"a": value}) for value in values]
    raw_values = evaluate(
        spark, lambda text: strict_json.read(text, {"a": strict_json.RAW_JSON}).a, texts
    )
    assert [json.loads(raw_value) for raw_value in raw_values] == values


def test_reads_large_document_without_truncation(spark):
    document = {
        "a": '\\"🍕\n' * 1_000_000,
        "c": {"b": {"x": ["=", "y", 1.5] * 100_000}, "a": "x" * 21_000_000},
    }
    (actual,) = evaluate(
        spark,
        lambda text: strict_json.read(text, LAYOUT),
        [json.dumps(document, ensure_ascii=False)],
    )
    is_complete = actual == expected_value(v.loads(json.dumps(document)), LAYOUT)
    assert is_complete


def test_embedded_documents_are_parsed_strictly(spark):
    layout = {"data": strict_json.embedded({"id": TEXT})}
    texts = [
        json.dumps({"data": data})
        for data in ['{"id": 1.10}', '{"id": 1} x', {"id": 1}]
    ]
    assert evaluate(
        spark, lambda text: strict_json.read(text, layout).data.id, texts
    ) == ["1.10", None, None]


def test_leaves_preserve_nulls_and_number_literals_and_keep_last_duplicate_path(spark):
    cases = {
        '{"a":[1.50,{"b":null}],"c":{},"d":"[1]"}': {
            "a.0": "1.50",
            "a.1.b": None,
            "d": "[1]",
        },
        '{"a":{"b":1},"a.b":true}': {"a.b": "true"},
        '{"a":{"b":1,"c":1},"a.b":2,"a":{"b":3}}': {"a.b": "3"},
        "[" * 300 + "7" + "]" * 300: {".".join("0" * 300): "7"},
        '["\\ud800"]': {"0": "?"},
        "{}": {},
        **dict.fromkeys(["7", "[NaN]", "[1] x", None]),
    }
    df = json_leaves.with_leaves(
        spark.createDataFrame(enumerate(cases), "id int, text string"), "text"
    )
    actual = column(df.withColumn("leaves", map_from_entries("leaves")), "leaves")
    assert [None if leaves is None else dict(leaves) for leaves in actual] == list(
        cases.values()
    )
