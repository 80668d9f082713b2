"""Small test tables of malformed and edge-case data. All corruption is synthetic."""

import json
import random
import re
from datetime import date, datetime

from tests.helpers import capture, dish, record, restaurant, stored, write_tables

FUZZ_VALUES = [
    None,
    "",
    " ",
    7,
    -1,
    True,
    "[x",
    "a\\b",
    [],
    {},
    [None, 3, [], {}],
    {"a": ["b"]},
]
# Matches JSON embedded in a response body.
EMBEDDED_JSON_PATTERN = re.compile(
    r'(?s)\A[\[{].*|(?<=pageManifest:).*?(?=\};)|(?<=ld\+json">).*?(?=</script>)'
)


def fuzz_value(rng: random.Random, value, rate: float):
    """Recursively replace parts of the value with random FUZZ_VALUES, each with probability `rate`."""
    if rng.random() < rate:
        return rng.choice(FUZZ_VALUES)
    if isinstance(value, dict):
        return {key: fuzz_value(rng, item, rate) for key, item in value.items()}
    if isinstance(value, list):
        return [fuzz_value(rng, item, rate) for item in value]
    return (
        fuzz_json_text(rng, value, rate)
        if isinstance(value, str) and value.startswith("{")
        else value
    )


def fuzz_json_text(rng: random.Random, text: str, rate: float) -> str:
    try:
        return json.dumps(fuzz_value(rng, json.loads(text), rate))
    except ValueError:
        return text


def generate_fuzzed_captures(sample_dir: str) -> list[dict]:
    """Return several independently fuzzed copies of each sample crawl, plus fixed edge cases."""
    rng, rows = random.Random(2), []
    for copy_index in range(8):
        for row in stored(sample_dir, "captures"):
            row["capture_id"] = (row["capture_id"] - 50) * 2**36 + copy_index
            row["run_id"] += 100 * (copy_index // 2)
            row["body"] = row["body"] and EMBEDDED_JSON_PATTERN.sub(
                lambda match: fuzz_json_text(rng, match[0], 0.04), row["body"]
            )
            null_column = rng.choice(
                ["chain", "final_url", "status", "body", *[None] * 30]
            )
            if rng.random() < 0.8:
                rows.append({**row, null_column: None})
    next_page = '<ul><img class="photo-box-img" src="a"></ul><a class="next " href="x">'
    padding = (
        f"<script>{'🍕 <p>' * 200_000}</script><!-- {'é-' * 200_000} -->"
        + "<b title='🍕'>x</b>" * 20_000
    )
    return rows + [
        capture(
            9,
            "yelp_com",
            "detail",
            "long",
            padding + "<h1>This page is not available</h1>",
        ),
        capture(10, "yelp_com", "photos", "long", padding + next_page),
        capture(11, "unheard_of", "geocode", "a", "<html>"),
        capture(12, "grubhub", "photos", "a", "7"),
        capture(13, "yelp_com", "photos", "a", next_page, page_no=0),
        capture(14, "yelp_com", "photos", "a", next_page, page_no=3),
        capture(15, "yelp_com", "photos", "a", next_page, chain="ignored"),
        capture(16, "yelp_com", "detail", "a", "<p>first", page_no=2),
        capture(
            17,
            "yelp_com",
            "detail",
            "a",
            "<p>second",
            fetched_at=datetime(2024, 3, 10, 2, 30, 0, 1),
        ),
    ]


def generate_fuzzed_records() -> list[dict]:
    payloads = [
        dish(
            "early",
            77,
            name="Before its parent",
            **{"Location ": "POINT(1.5, -2)", "price": "$1"},
        ),
        restaurant(
            77,
            name="[None]",
            address="1\\ Oak",
            rating=" 4.5 ",
            types=["a", "a"],
            **{"a b": 1, "a-b": ""},
        ),
        dish(
            "m1",
            "77",
            name="Fri\\es",
            rating=3,
            images=["=x"],
            **{"scraping date": "2024-02-30"},
        ),
        restaurant(
            "77",
            description="None",
            open_closed_time={"Monday": ["{", 1.5]},
            **{"A_B": [1], "Name": "x"},
        ),
        restaurant(
            "a",
            latitude="1.5",
            open_closed_time=[],
            **{"": "blank", "größe": " . ", "record id": None},
        ),
        dish("fries", "a", name=None),
        dish("m1", "b"),
        dish("lost", None),
        dish("stray", "nobody"),
        '{"SHEET": "\\u0072estaurants", "uuid": "escaped"}',
        restaurant(""),
        {"SHEET": "offers/é", "uuid": "o"},
        {"uuid": "untagged"},
        '{"SHEET": "restaurants", "uuid": "trailing"} x',
        "[]",
        None,
        {
            "SHEET": "Menu_Items",
            "uuid": 1,
            "Rating": "1e3",
            "ID": 9,
            "image": {"a": 1},
            "geo location": [1, 2],
            " ": 0,
        },
        {
            "SHEET": "Menu_Items",
            "uuid": 2,
            "rating": " 4.5",
            "address": "1\\ Oak",
            "record id": [1],
            "image": "x",
        },
        {"SHEET": "Menu_Items", "uuid": 3, "scraping date": "2024-01-02"},
        *(restaurant(f"new {i}", address=f"{i % 5} Elm") for i in range(12)),
        restaurant(
            "blank",
            address=" ",
            cells="b",
            action="c",
            **{"location x": "clash", "_corrupt_record": "a"},
        ),
        {
            "SHEET": "rating_log",
            "uuid": 4,
            "Location Y": [3, 4],
            "rating": "x",
            "scraping date": "0001-01-01",
        },
        {
            "SHEET": "rating_log",
            "uuid": 5,
            "location x": "clash",
            "location y x": "again",
        },
    ]
    rows = [record((i - 3) * 2**40, payload) for i, payload in enumerate(payloads)]
    return rows[::-1] + rows[:3]


def generate_fuzzed_restaurants() -> list[dict]:
    rng = random.Random(3)
    values_by_column = {
        "provider": ["grubhub", "google_restaurant", "yelp_com", "ubereats"],
        "uuid": ["a", "b", "A", "", None, *map(str, range(20))],
        "name": [
            "Café",
            "CAFE",
            "Cafe\N{COMBINING ACUTE ACCENT}",
            "Cafe ",
            "",
            " ",
            None,
            *map(str, range(9)),
        ],
        "address": ["1 Oak", "1 OAK", "1\N{NO-BREAK SPACE}Oak", "", None],
        "description": ["<p>a</p>\tb\r\n", "\\'\" ", None],
        "rating": [0.0, 1.0, 4.5, 9.9, None],
        "scraping_date": [date(2024, 3, 23), date(2024, 3, 31), date(2024, 4, 1), None],
        "latitude": [0.0, 90.0, 35.0, 35.0005, 35.001, None],
        "longitude": [0.0, 180.0, -179.9995, 179.9995, 12.0, None],
        "types": [
            '["Thai", " thai", "", 7, null]',
            '["[Bar]"]',
            '"Thai"',
            "null",
            "['Thai']",
            "[1] x",
            "",
            None,
        ],
        "images": ['[""]', "[]", '["a", "a", "b"]', "{}", None],
        "open_closed_time": [
            '{"Monday": ["1 - 2pm, 1pm - 2PM", 5], "Funday": "1am - 2am"}',
            '{"Friday": ["é/"]}',
            "{}",
            "[]",
            None,
        ],
    }
    ids = rng.sample(range(-20, 200), 120)
    return [
        {
            "id": n * 5000,
            **{name: rng.choice(values) for name, values in values_by_column.items()},
        }
        for n in ids
    ]


def write_fuzzed_tables(output_dir, sample_dir: str) -> str:
    rng = random.Random(4)
    restaurants = generate_fuzzed_restaurants()
    restaurant_ids = [None, 999_999, *(row["id"] for row in restaurants[:6])]
    menu_items = [
        {
            "id": i,
            "uuid": rng.choice([None, "", "fries", *"uvwxyz"]),
            "restaurant_uuid": rng.choice([None, "a"]),
            "name": rng.choice([None, " ", "Fries", " FRIES", "CafÃ©", "Soup", "Tea"]),
            "description": rng.choice([None, ""]),
            "images": rng.choice([None, "[]", "a.jpg"]),
            "scraping_date": rng.choice(
                [None, *(date(2024, month, 1) for month in (1, 2, 3, 6))]
            ),
            "restaurant_id": rng.choice(restaurant_ids),
        }
        for i in range(200)
    ]
    timestamps = [
        None,
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 23, 59),
        datetime(2024, 4, 6),
        datetime(2024, 4, 7),
    ]
    ratings = [
        {
            "id": i,
            "uuid": rng.choice("abcA"),
            "provider": rng.choice(["grubhub", "yelp_com"]),
            "rating": rng.choice([None, 0.0, 2.0, 3.5]),
            "restaurant_id": rng.choice(restaurant_ids),
            "created_at": rng.choice(timestamps),
        }
        for i in range(80)
    ]
    geocodes = [
        ("1 Oak", 1, None, 3.0),
        ("1 Oak", 2, 5.0, 1.0),
        ("1 Oak", 2, 4.0, 2.0),
        ("1\\ Oak", 1, 6.0, 6.0),
        ("", 1, None, None),
    ]

    def build_response(lat, lng="2.5"):
        return json.dumps(
            {
                "status": "OK",
                "results": [{"geometry": {"location": {"lat": lat, "lng": lng}}}],
            }
        )

    responses = [
        *(
            ("0 Elm", status, body)
            for status, body in [
                (500, build_response(9)),
                (200, "<html>"),
                (200, build_response(1)),
            ]
        ),
        *(
            ("1 Elm", 200, body)
            for body in [
                build_response(91),
                build_response(1, None),
                '{"error": 1}',
                build_response(1),
            ]
        ),
        *(
            ("2 Elm", 200, body)
            for body in ['{"status": "ZERO_RESULTS"}', build_response(1)]
        ),
        ("3 Elm", 200, build_response(1)),
    ]
    return write_tables(
        output_dir,
        captures=generate_fuzzed_captures(sample_dir),
        spider_records=generate_fuzzed_records(),
        restaurants=restaurants,
        menu_items=menu_items,
        rating_log=ratings,
        geocodes=[
            dict(zip(("address", "rank", "latitude", "longitude"), row))
            for row in geocodes * 2
        ]
        + stored(sample_dir, "geocodes"),
        geocoder_replies=[
            dict(zip(("address", "status", "body"), row), reply_id=n)
            for n, row in enumerate(responses)
        ],
        search_places=stored(sample_dir, "search_places") * 2,
        pages=[
            {"page_id": 1},
            {
                "page_id": 2,
                "html": "<HTML LANG=x><nav><a>no</a><a href=''><b>&lt;</nav><h1>open",
            },
        ],
    )
