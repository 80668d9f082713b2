"""Plain-Python helpers for parsing individual JSON, HTML and text values."""

import hashlib
import json
import math
import re
import unicodedata
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, TreeBuilder

DAYS = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
INVALID_JSON = object()


class Number(str):
    """A JSON number that preserves its source text."""


def _reject_constant(name):
    raise ValueError(name)


def loads(source):
    try:
        return json.loads(
            source,
            parse_int=Number,
            parse_float=Number,
            parse_constant=_reject_constant,
        )
    except (TypeError, ValueError):
        return INVALID_JSON


def at(value, *path):
    for key in path:
        if isinstance(key, int):
            value = value[key] if isinstance(value, list) and key < len(value) else None
        else:
            value = value.get(key) if isinstance(value, dict) else None
    return value


def text(value, *path):
    value = at(value, *path)
    if isinstance(value, bool):
        return json.dumps(value)
    return str(value) if isinstance(value, str) else None


def number(value, *path):
    value = at(value, *path)
    if isinstance(value, Number) or (
        isinstance(value, str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value.strip())
    ):
        return float(value)
    return None


def items(value, *path) -> list:
    value = at(value, *path)
    return value if isinstance(value, list) else []


def members(value, *path) -> dict:
    value = at(value, *path)
    return value if isinstance(value, dict) else {}


def texts(value, *path) -> list[str]:
    return present(text(item) for item in items(value, *path))


def present(values) -> list:
    return [value for value in values if value is not None]


def concat_or_none(*parts):
    return None if None in parts else "".join(parts)


def stored_form(value):
    return (value or "").replace("\\", "")


def content_key(value):
    return hashlib.md5(value.upper().strip().encode()).hexdigest()


def fold_case_and_accents(value):
    return "".join(
        c
        for c in unicodedata.normalize("NFD", value.casefold())
        if not 0x300 <= ord(c) < 0x370
    )


def dish(name):
    return (name or "").strip().lower() or None


def distance(a, b):
    (lat1, lon1), (lat2, lon2) = (map(math.radians, point) for point in (a, b))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(min(1, math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term)))
    )


class _TreeParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.builder, self.open = TreeBuilder(), []

    def handle_starttag(self, tag, attributes):
        self.builder.start(tag, {name: value or "" for name, value in attributes})
        self.open.append(tag)
        if tag in ("br", "img", "meta", "hr", "link", "input"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        while tag in self.open:
            if self.builder.end(self.open.pop()).tag == tag:
                break

    def handle_data(self, data):
        self.builder.data(data)


def tree(html) -> Element:
    parser = _TreeParser()
    parser.feed(f"<document>{html or ''}")
    parser.close()
    parser.handle_endtag("document")
    return parser.builder.close()


def inner(element):
    return None if element is None else "".join(element.itertext())


def filter_by_attribute(elements, attribute, substring) -> list[Element]:
    return [element for element in elements if substring in element.get(attribute, "")]


def attribute(root, path, name):
    return next(
        iter(present(element.get(name) for element in root.findall(path))), None
    )
