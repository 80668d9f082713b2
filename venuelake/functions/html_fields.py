"""Extract columns from HTML pages using CSS-style selectors.

Spark's ``xpath`` functions require well-formed XML, so web pages are parsed in a Python Arrow UDF
instead. Each page is parsed once for all fields, and only raw values are returned; all further
processing uses Spark expressions. ``flat_html`` avoids the UDF for selectors that do not need a
DOM tree.

Selectors are tag names joined by a space (descendant), ``>`` (child) or ``~`` (subsequent sibling),
each with any of ``[name]``, ``[name=value]``, ``[name*=value]``, ``:contains(own text)`` and
``:nth-of-type(n)``.
"""

import re
import sys
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from html import unescape
from html.entities import html5
from itertools import chain
from operator import attrgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TAG_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
BLOCK_TAGS = (
    "address article aside blockquote body div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
    "main nav ol p pre section table ul"
).split()

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Start tag -> (tags it implicitly closes, boundary tags that prevent this if opened more recently).
IMPLIED_END_TAGS = {
    **dict.fromkeys(BLOCK_TAGS, ({"p"}, {"button", "td", "th"})),
    **dict.fromkeys(
        ("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot"}, {"table"})
    ),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, {"dl"})),
    "tr": ({"tr"}, {"table"}),
    "li": ({"li"}, {"ol", "ul"}),
    "option": ({"option"}, {"select"}),
    "a": ({"a"}, {"td", "th"}),
}
_TAG = re.compile(
    rf"""<(?: (script|style)(?=[\s/>]) ({TAG_ATTRIBUTES}) > ((?:[^<]++|<(?!/\1[\s/>]))*+) (?:<[^>]*+>?)?
            | (/?) ([a-z][^\s/>]*+) ({TAG_ATTRIBUTES}) >?
            | !--.*?(?:-->|\Z)
            | [!?][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(#\w+;?|[a-zA-Z0-9]++(?:;|(?!=)))")
_SELECTOR_PREDICATE = re.compile(
    r"""\[([\w:-]+)(?:(\*?=)"?([^\]"]*)"?)?\]|:(contains|nth-of-type)\(([^)]*)\)"""
)
_SELECTOR_STEP = re.compile(
    rf"\s*([>~]?)\s*([\w-]++)((?:{_SELECTOR_PREDICATE.pattern})*)"
)
_POSITION = attrgetter("opened")


@dataclass(frozen=True)
class Field:
    """A selector and the value to extract from its matches. Create one with :func:`first` or :func:`every`."""

    steps: tuple
    take: str | Mapping[str, "Field"]
    repeated: bool
    default: str | None = None


def first(selector: str, extraction: str = "text", default: str | None = None) -> Field:
    """Define a field that extracts the first non-null value from the matching elements.

    ``extraction`` is ``text`` (including descendants, entities decoded), ``own_text`` (the first
    direct text node), ``markup`` (the inner HTML) or an attribute such as ``@href``.
    """
    return Field(
        _parse_selector(selector), _validate_extraction(extraction), False, default
    )


def every(selector: str, extraction: str | Mapping[str, Field] = "text") -> Field:
    """Define a field that extracts all non-null values, or one struct per match if given nested fields."""
    return Field(_parse_selector(selector), _validate_extraction(extraction), True)


def select(html: Column, fields: Mapping[str, Field]) -> Column:
    """Extract the given fields into a struct. Null input is treated as an empty page."""
    return select_by_layout(lit("page"), html, {"page": fields})["page"]


def select_by_layout(
    layout: Column, html: Column, layouts: Mapping[str, Mapping[str, Field]]
) -> Column:
    """Parse mixed pages in one pass into a struct with one field per layout; only the row's layout is populated."""
    result_type = pa.struct(
        {name: _arrow_type(fields) for name, fields in layouts.items()}
    )

    @arrow_udf(from_arrow_type(result_type))
    def html_fields(layout_names: pa.Array, pages: pa.Array) -> pa.Array:
        rows = [
            (
                None
                if name is None
                else {name: _Page(page.as_py() or "").read(layouts[name])}
            )
            for name, page in zip(layout_names.to_pylist(), pages)
        ]
        return pa.array(rows, result_type)

    return html_fields(layout, html)


def _parse_selector(selector: str) -> tuple:
    if not re.fullmatch(f"(?:{_SELECTOR_STEP.pattern})+", selector):
        raise ValueError(f"unsupported selector: {selector!r}")
    return tuple(
        (step[1], step[2].lower(), _SELECTOR_PREDICATE.findall(step[3]))
        for step in _SELECTOR_STEP.finditer(selector)
    )


def _validate_extraction(
    extraction: str | Mapping[str, Field],
) -> str | Mapping[str, Field]:
    if isinstance(extraction, str) and not re.fullmatch(
        r"text|own_text|markup|@\S+", extraction
    ):
        raise ValueError(f"cannot take {extraction!r} from an element")
    return extraction


def _arrow_type(fields: Mapping[str, Field]) -> pa.DataType:
    field_types = {}
    for name, field in fields.items():
        value_type = (
            pa.string() if isinstance(field.take, str) else _arrow_type(field.take)
        )
        field_types[name] = pa.list_(value_type) if field.repeated else value_type
    return pa.struct(field_types)


class _Element:
    """An element stored as page offsets: ``opened:closed`` is its outer HTML and ``start:end`` its inner HTML."""

    __slots__ = ("tag", "attributes", "parent", "opened", "start", "end", "closed")

    def __init__(
        self,
        tag: str,
        attributes: str,
        parent: "_Element | None",
        outer_start: int,
        start: int,
    ):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.opened = outer_start
        self.start = self.end = self.closed = start

    def attribute(self, attribute_name: str) -> str | None:
        for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
            self.attributes
        ):
            if name.lower() == attribute_name.lower():
                value = double_quoted or single_quoted or unquoted
                return (
                    _ENTITY.sub(_decode_whole_entity, value) if "&" in value else value
                )
        return None


def _decode(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Raised for a numeric entity with thousands of digits; one malformed page must not fail the job.
        return text


def _decode_whole_entity(entity: re.Match) -> str:
    """Decode complete entities only. Unlike in text, ``&copy`` in a URL's ``&copyright=1`` is not an entity."""
    return (
        _decode(entity[0])
        if entity[1].startswith("#") or entity[1] in html5
        else entity[0]
    )


class _Page:
    """A parsed HTML page, with its elements indexed by tag in document order."""

    def __init__(self, html: str):
        self.html = html
        self.by_tag = defaultdict(list)
        self.open_by_tag = defaultdict(list)
        self.root = self.innermost = _Element("", "", None, 0, 0)
        # Hot loop: this runs for every tag of every page, so properly nested tags are handled inline.
        for token in _TAG.finditer(html):
            raw_tag, raw_attributes, _, closing_slash, tag, attributes = token.groups()
            if closing_slash:
                tag, element = tag.lower(), self.innermost
                if element.tag == tag:
                    element.end, element.closed = token.span()
                    self.innermost = self.open_by_tag[tag].pop().parent
                else:
                    self._close({tag}, (), *token.span())
            elif tag:
                tag, (outer_start, start) = tag.lower(), token.span()
                if tag in IMPLIED_END_TAGS:
                    tags_to_close, boundary_tags = IMPLIED_END_TAGS[tag]
                    if any(map(self.open_by_tag.get, tags_to_close)):
                        self._close(
                            tags_to_close, boundary_tags, outer_start, outer_start
                        )
                element = _Element(tag, attributes, self.innermost, outer_start, start)
                self.by_tag[tag].append(element)
                if tag not in VOID_TAGS and attributes[-2:] not in (
                    "/",
                    " /",
                    '"/',
                    "'/",
                ):
                    self.innermost = element
                    self.open_by_tag[tag].append(element)
            elif raw_tag:
                element = _Element(
                    raw_tag.lower(), raw_attributes, self.innermost, *token.span()
                )
                element.start, element.end = token.span(3)
                self.by_tag[element.tag].append(element)
        while self.innermost:
            self.innermost.end = self.innermost.closed = len(html)
            self.innermost = self.innermost.parent

    @cached_property
    def children(self) -> dict[_Element, list[_Element]]:
        """Map each element to its children. Computed lazily because few selectors need it."""
        children = defaultdict(list)
        for element in sorted(chain.from_iterable(self.by_tag.values()), key=_POSITION):
            children[element.parent].append(element)
        return children

    @cached_property
    def nth_of_type(self) -> dict[_Element, int]:
        """Map each element to its 1-based position among siblings with the same tag."""
        positions, sibling_counts = {}, defaultdict(int)
        for element in chain.from_iterable(self.by_tag.values()):
            sibling_counts[element.parent, element.tag] += 1
            positions[element] = sibling_counts[element.parent, element.tag]
        return positions

    def _close(
        self, tags: set[str], boundary_tags: set[str] | tuple, end: int, outer_end: int
    ) -> None:
        """Close the innermost open element matching ``tags``, along with its unclosed descendants."""
        target = self.innermost
        if target.tag not in tags:
            if not any(map(self.open_by_tag.get, tags)):
                return
            candidates = (
                self.open_by_tag[tag][-1]
                for tag in (*tags, *boundary_tags)
                if self.open_by_tag[tag]
            )
            if (target := max(candidates, key=_POSITION)).tag in boundary_tags:
                return
        while self.innermost is not target.parent:
            self.innermost.end = self.innermost.closed = end
            self.open_by_tag[self.innermost.tag].pop()
            self.innermost = self.innermost.parent
        target.closed = outer_end

    def read(self, fields: Mapping[str, Field], scope: _Element | None = None) -> dict:
        row = {}
        for name, field in fields.items():
            values = []
            for element in self._find(field.steps, scope or self.root):
                if (value := self._take(element, field.take)) is not None:
                    values.append(value)
                    if not field.repeated:
                        break
            row[name] = (
                values if field.repeated else values[0] if values else field.default
            )
        return row

    def _find(self, steps: tuple, scope: _Element) -> list[_Element]:
        matches = [scope]
        for combinator, tag, predicates in steps:
            candidates = self.by_tag[tag]
            low = bisect_left(candidates, scope.start, key=_POSITION)
            high = bisect_left(candidates, scope.end, key=_POSITION)
            # Every element within the scope's offsets is already known to be its descendant.
            skip_filter = not combinator and matches == [scope]
            matches = (
                candidates[low:high]
                if skip_filter
                else list(
                    _filter_by_combinator(candidates[low:high], combinator, matches)
                )
            )
            for predicate in predicates:
                matches = [
                    element for element in matches if self._passes(element, *predicate)
                ]
            if not matches:
                break
        return matches

    def _passes(
        self,
        element: _Element,
        name: str,
        operator: str,
        value: str,
        pseudo_class: str,
        argument: str,
    ) -> bool:
        if pseudo_class == "contains":
            return any(argument in text for text in self._own_texts(element))
        if pseudo_class == "nth-of-type":
            return self.nth_of_type[element] == int(argument)
        if value not in element.attributes and "&" not in element.attributes:
            return False
        actual = element.attribute(name)
        return actual is not None and (
            actual == value if operator == "=" else value in actual
        )

    def _take(
        self, element: _Element, extraction: str | Mapping[str, Field]
    ) -> str | dict | None:
        if extraction == "text":
            content = self.html[element.start : element.end]
            is_plain_text = "<" not in content and "&" not in content
            return (
                content
                if is_plain_text
                else "".join(self._texts(element, element.start, element.end))
            )
        if extraction == "own_text":
            return next(self._own_texts(element), None)
        if extraction == "markup":
            return self.html[element.start : element.end]
        return (
            element.attribute(extraction[1:])
            if isinstance(extraction, str)
            else self.read(extraction, element)
        )

    def _texts(self, element: _Element, start: int, end: int) -> Iterator[str]:
        if element.tag in ("script", "style"):
            yield self.html[start:end]
            return
        for token in _TAG.finditer(self.html, start, end):
            yield _decode(self.html[start : token.start()]) + (token[3] or "")
            start = token.end()
        yield _decode(self.html[start:end])

    def _own_texts(self, element: _Element) -> Iterator[str]:
        starts = [element.start, *(child.closed for child in self.children[element])]
        ends = [*(child.opened for child in self.children[element]), element.end]
        for start, end in zip(starts, ends):
            yield from filter(None, self._texts(element, start, end))


def _filter_by_combinator(
    candidates: list[_Element], combinator: str, anchors: list[_Element]
) -> Iterator[_Element]:
    """Yield the candidates that are a child, subsequent sibling or descendant of an anchor, in a single pass."""
    if combinator == ">":
        parents = set(anchors)
        yield from (element for element in candidates if element.parent in parents)
    elif combinator == "~":
        first_offset_by_parent = {
            anchor.parent: anchor.opened for anchor in reversed(anchors)
        }
        yield from (
            element
            for element in candidates
            if first_offset_by_parent.get(element.parent, sys.maxsize) < element.opened
        )
    else:
        anchor_stack, max_end = anchors[::-1], 0
        for element in candidates:
            while anchor_stack and anchor_stack[-1].start <= element.opened:
                max_end = max(max_end, anchor_stack.pop().end)
            if element.opened < max_end:
                yield element
