import gc
import random
import sys
import time

import pytest
from pyspark.sql.functions import lit

from tests.brute_force import pages
from tests.helpers import capture, column, evaluate
from venuelake.functions import flat_html, html_fields
from venuelake.functions.html_fields import every, first
from venuelake.providers import yelp

# Maps each case name to (field, input HTML, expected result).
CASES = {
    "descendant_text": (
        first("h1"),
        "<h1> A <b>&amp; B</b><!-- c --> </h1><h1>x</h1>",
        " A & B ",
    ),
    "hidden_markup": (
        first("h1"),
        '<!-- <h1>a</h1> --><script>"<h1>b</h1>"</script><style><h1></style><h1>c',
        "c",
    ),
    "script_is_raw": (
        first("script:contains(a<b)"),
        "<script>x</script><script>a<b &amp;</SCRIPT >",
        "a<b &amp;",
    ),
    "names_ignore_case": (
        first("div[class=ad]", "@id"),
        "<div class=AD id=1><DIV CLASS='ad' ID=2>",
        "2",
    ),
    "exact_attribute": (
        every("p[class=a]"),
        '<p class="a b">1<p class="a">2<p data-class="a">3',
        ["2"],
    ),
    "partial_attribute": (
        every('p[class*="a "]'),
        '<p class="a b">1<p class="a">2',
        ["1"],
    ),
    "bracket_in_attribute": (first("a", "@href"), '<a title="1 > 0" href=/x/>', "/x/"),
    "attribute_entities": (
        first("a", "@href"),
        '<a href="?a&amp;b&copy=1&notes&#39;">',
        "?a&b&copy=1&notes'",
    ),
    "missing_attribute": (
        every("a", "@href"),
        "<a name=x></a><a href></a><a href=y></a>",
        ["", "y"],
    ),
    "unclosed_items": (
        every("ul > li"),
        "<ul><li>a<li>b<ol><li>c</ol></ul>d",
        ["a", "bc"],
    ),
    "unclosed_links": (every("nav a"), "<nav><a>1<a>2</nav><a>3", ["1", "2"]),
    "unclosed_cells": (
        every("tr > td:nth-of-type(2)"),
        "<table><tr><td>a<td>b<tr><th>c<td>d<td>e</table>",
        ["b", "e"],
    ),
    "stray_end_tags": (first("div"), "</p><div>a</b></br>b</div></div>", "ab"),
    "nested_matches_once": (
        every("div p"),
        "<div><div><p>a</p></div><p>b</p></div><p>c</p>",
        ["a", "b"],
    ),
    "children_only": (
        every("div > b"),
        "<div><i><b>a</b></i><img><span/><b>c</b></div>",
        ["c"],
    ),
    "later_sibling": (
        first("div:contains(About) ~ div", "own_text"),
        "<div>x</div><div><b>About</b></div><div>y</div><div>About us</div><p></p><div><b>z</b>a<br>b</div>",
        "a",
    ),
    "markup": (
        first("h4", "markup"),
        "<h4 id=1>a &amp; <b>c</b></h4>",
        "a &amp; <b>c</b>",
    ),
    "blocks": (
        every("li", {"b": first("b")}),
        "<li><b>1</b></li><b>2</b><li></li>",
        [{"b": "1"}, {"b": None}],
    ),
    "literal_bracket": (first("p"), "<p>a < b <3</p>", "a < b <3"),
    "cut_off": (first("p"), '<p>a<a href="x', "a"),
    "deep": (first("b"), "<div>" * 20_000 + "<b>x", "x"),
    "default": (first("p", default="none"), None, "none"),
}


@pytest.fixture(scope="module")
def results(spark):
    fields = {name: field for name, (field, _, _) in CASES.items()}
    rows = evaluate(
        spark,
        lambda html: html_fields.select(html, fields),
        [page for _, page, _ in CASES.values()],
    )
    return {name: row[name] for name, row in zip(CASES, rows)}


@pytest.mark.parametrize("name", CASES)
def test_selector(results, name):
    assert results[name] == CASES[name][2]


def test_select_tolerates_malformed_html(spark):
    # Synthetic fragments that combine into malformed HTML.
    fragments = [
        "<",
        ">",
        "</",
        "<!--",
        "-->",
        "<?",
        "&#",
        "&",
        "=",
        '"',
        "'",
        " ",
        "/",
        "é",
        "9" * 5000,
        "href",
        "About",
    ]
    fragments += [
        f"<{slash}{tag}>"
        for tag in "a p li ul tr td table div script h1 br".split()
        for slash in ("", "/")
    ]
    rng = random.Random(9)
    malformed_pages = ["".join(rng.choices(fragments, k=40)) for _ in range(3000)]
    fields = {name: field for name, (field, _, _) in CASES.items()}
    assert None not in evaluate(
        spark, lambda html: html_fields.select(html, fields).default, malformed_pages
    )


FLAT_FIELDS = {
    "heading": first("h1", default="none"),
    "adverts": every("div[class=ad]"),
    "marked": first('p[class*="a"][id]', "@ID"),
    "links": every("nav a", "@href"),
    "items": every("nav li b"),
}


def generate_html_page(rng: random.Random, tags: list[str]) -> str:
    """Generate well-nested HTML with varied character entities and tag-like text that must not be parsed as tags."""
    texts = [
        "x",
        " é\n",
        "a < b",
        "&amp;lt;",
        "&copy",
        "&copy=1",
        "&notit;",
        "&#39;",
        "&#x1F355",
        "&#150;",
        "&#0;",
    ]
    texts += [
        "&",
        "&#xD800;",
        "&#99999999999;",
        "&nosuch;",
        "&NotEqualTilde;",
        "<br>",
        "<img alt='<h1>'>",
    ]
    attributes = [
        "",
        " class=ad",
        " CLASS='b a' id",
        ' id="1>0" class="ad"',
        " href=/?a&copy=1&amp;b&#39;&lt",
    ]
    parts = rng.choices(texts, k=2)
    for tag in rng.sample(tags, min(len(tags), 2)):
        content = generate_html_page(rng, tags[tags.index(tag) + 1 :])
        parts.append(
            f"<{rng.choice([tag, tag.upper()])}{rng.choice(attributes)}>{content}</{tag}>"
        )
    return "".join(parts)


def test_flat_fields_match_parser_and_fall_back_only_for_irregular_html(
    spark, monkeypatch
):
    rng = random.Random(1)
    ignored_markup = "<!DOCTYPE html><!-- <h1>a</h1> --><script>'<h1>b</h1>'</script>"
    well_formed = [
        ignored_markup
        + generate_html_page(rng, ["div", "nav", "li", "h1", "p", "a", "b"][n % 2 :])
        for n in range(300)
    ]
    irregular = [page[: rng.randrange(len(page))] for page in well_formed] + [
        page for _, page, _ in CASES.values()
    ]
    expected = evaluate(
        spark,
        lambda html: html_fields.select(html, FLAT_FIELDS),
        well_formed + irregular,
    )

    def extract_fields(texts):
        pages_df = spark.createDataFrame(enumerate(texts), "id int, html string")
        return column(flat_html.with_fields(pages_df, "html", FLAT_FIELDS), "fields")

    assert extract_fields(well_formed + irregular) == expected and all(
        any(row[name] for row in expected) for name in FLAT_FIELDS
    )
    parse = html_fields.select_by_layout
    monkeypatch.setattr(
        html_fields,
        "select_by_layout",
        lambda layout, _, fields: parse(layout, lit(""), fields),
    )
    assert extract_fields(well_formed) == expected[: len(well_formed)]


@pytest.mark.parametrize(
    "selector, take",
    [("div.ad", "text"), ("a + b", "text"), ("", "text"), ("a", "href")],
)
def test_rejects_unsupported_fields_at_definition_time(selector, take):
    with pytest.raises(ValueError):
        first(selector, take)


def test_blocked_page_detection_matches_reference_parser(spark):
    notice, error_message = yelp.BLOCKED_MESSAGES.values()
    bodies = [
        f"<h1>{notice}</h1>",
        f'<H1 title="a > b"><span>{notice}</span></H1>',
        f"<h1>{notice.replace('not', '<b>not</b><!-- x -->')}</h1>",
        f"<p>{error_message.replace('!', '&#33;').replace('O', '&#x4F;')}</p>",
        f"<body><p>{error_message}</body>",
        f"<p>{error_message}",
        f"<h1>{notice} today</h1>",
        f"<h1><span>{notice}</span>.</h1>",
        f"<h1> {notice}</h1>",
        f"<h2>{notice}</h2><pre>{error_message}</pre><p>{notice}</p>",
        f"<p></p>{error_message}",
        f"<!-- <h1>{notice}</h1> --><script>'<p>{error_message}</p>'</script>",
        "",
        None,
    ]
    expected = [
        pages.is_blocked(capture(1, "yelp_com", "detail", "a", body)) for body in bodies
    ]
    assert expected == [True] * 6 + [False] * 8
    assert (
        evaluate(spark, lambda body: yelp.is_blocked(lit(200), body), bodies)
        == expected
    )


def test_blocked_message_must_match_full_element_text(spark):
    notice = "This page is not available"
    cases = {
        f"<h1><div>{notice}</div></h1>": True,
        "<h1>This page is not&#32available</h1>": True,
        f"<div><h1>{notice}</div>more": True,
        "<p>" * 50_000 + f"<h1>{notice}</h1>": True,
        f"<h1>{notice}<div> in French</div></h1>": False,
        f"<h1><div>{notice}</div> in French</h1>": False,
        f'<a title="<h1>{notice}</h1>">': False,
    }
    assert evaluate(
        spark, lambda body: yelp.is_blocked(lit(200), body), list(cases)
    ) == list(cases.values())
    headings = evaluate(
        spark,
        lambda body: html_fields.select(body, {"h1": first("h1")})["h1"],
        list(cases),
    )
    assert [heading == notice for heading in headings] == list(cases.values())


def test_parses_row_of_100_000_cells_in_linear_time(spark):
    page = "<table><tr>" + "".join(f"<td>{n}" for n in range(100_000))
    start_time = time.monotonic()
    assert evaluate(
        spark,
        lambda body: html_fields.select(body, {"n": first("td:nth-of-type(2)")})["n"],
        [page],
    ) == ["1"]
    assert time.monotonic() - start_time < 60


def test_parses_100_000_deeply_nested_items_in_linear_time(spark):
    page = "<li><ul>" + "<b>" * 100_000 + "<li>x</li>" * 100_000 + "<i>end"
    start_time = time.monotonic()
    assert evaluate(
        spark, lambda body: html_fields.select(body, {"i": first("i")})["i"], [page]
    ) == ["end"]
    assert time.monotonic() - start_time < 60


def test_well_nested_page_takes_one_python_call_per_element():
    html = "<div><b>x</b></div>" * 500 + "<h1>Menu</h1>"
    fields = {"title": first("h1")}
    events = []
    # Collect garbage first so finalizers of earlier tests' Spark objects don't run during the scan and get counted.
    gc.collect()
    sys.setprofile(lambda _frame, event, _arg: events.append(event))
    try:
        row = html_fields._Page(html).read(fields)
    finally:
        sys.setprofile(None)
    assert row == {"title": "Menu"} and events.count("call") < 1100
