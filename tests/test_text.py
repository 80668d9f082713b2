import hashlib
import unicodedata
from datetime import date

import pytest

from tests.helpers import evaluate
from venuelake.functions import text, urls

NBSP = "\N{NO-BREAK SPACE}"
ACUTE = "\N{COMBINING ACUTE ACCENT}"

# The mojibake below is intentional test data.
CASES = {
    text.trim: {f"\t{NBSP} a  b\N{IDEOGRAPHIC SPACE}\n": "a  b", " ": "", None: None},
    text.has_content: {f" {NBSP}\n": False, "": False, None: False, " a": True},
    text.stored_form: {" a\\b\\\\ ": " ab ", None: "", "None": "None"},
    text.content_key: {
        f" abc{NBSP}": "902fbdd2b1df0c4f70b4a5d23525e932",
        "Weißwurst": hashlib.md5(b"WEISSWURST").hexdigest(),
    },
    text.fold: {
        **{
            "Café": "cafe",
            f"CAFE{ACUTE}": "cafe",
            "Phở": "pho",
            "İzmir": "izmir",
            f"A{NBSP}b ": f"a{NBSP}b ",
        },
        **dict.fromkeys(["Straße", "STRAẞE", "STRASSE"], "strasse"),
    },
    text.label_key: {f" CAFÉ Latte{NBSP}": "café latte", " ": None},
    text.to_number: {
        " -4.50 ": -4.5,
        "007": 7.0,
        **dict.fromkeys(["4,5", "1e3", "NaN", ".5", "5.", "+1", "٤", "", "1d"]),
    },
    text.to_date: {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            [
                "2023-02-29",
                "2024-2-9",
                "2024-02-09 10:00",
                "2024-02-09\n",
                "0000-01-01",
                "",
            ]
        ),
    },
    text.html_to_text: {
        "<p>a</p> <p>b<br>c</p>": "a\nbc",
        "<h4> <a>Fish &amp; Chips</a> </h4>": "Fish &amp; Chips",
        f"2^3 ^{NBSP}^ 4": "2\n3\n4",
        "<a\nhref=x>link</a> <b\r>x": "<a href=x>link\nx",
        "<" * 200_000: "<" * 200_000,
        None: "",
    },
    text.squash_whitespace: {
        "a\tb\r\nc": "ab, c",
        f" a {NBSP} b\n": "a b,",
        None: None,
    },
    text.keep_digits: {"-$1,234.50": "1234.50", "٤": ""},
    text.keep_letters: {"a_b 9-C é": "a_bC"},
    text.safe_name: {" delivery fee ($) ": "delivery_fee____", "café🍕": "caf__"},
    text.repair_encoding: {
        "CafÃ©": "Café",
        "CafÃ\x83Â©": "CafÃ©",
        **{
            value: value
            for value in ["Café", "CafÃ© 炒", "Ã", "\xed\xa0\x80", "\xc0\xaf", "", None]
        },
    },
    text.words: {
        "Joe's Café & Bar-B-Q": ["joes", "cafe", "and", "bar", "b", "q"],
        None: [],
    },
    urls.percent_decode: {
        "a+b%20c%2520": "a+b c%20",
        "100% %zz%4": "100% %zz%4",
        "%C3%A9": "é",
    },
    urls.map_point: {
        "/place/A/@35.5,-97.25,17z/x": {"latitude": 35.5, "longitude": -97.25},
        **dict.fromkeys(["/a@b/@1,2", "/@1", "/@1,x", "/1,2", None]),
    },
    urls.review_ids: {
        "/Restaurant_Review-g012-d34-x": {"area_id": "012", "detail_id": "34"},
        "/restaurant_review-g1-d2": None,
    },
    urls.css_image: {'background-image: url("p=w80");': "p=w80", "color: red": None},
    urls.full_size: {"p=w80-h60-k": "p=w1920-h1080-k"},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_function_returns_expected_values(spark, function):
    cases = CASES[function]
    assert dict(zip(cases, evaluate(spark, function, list(cases)))) == cases


def test_canonicalize_url_extracts_redirect_target_or_strips_query(spark):
    links = [
        "/biz/a?osq=x",
        "/r?redirect_url=https%3A%2F%2Fb.example%2Fa%3Fq%3D1&s=2",
        None,
    ]
    actual = evaluate(
        spark, lambda link: urls.canonicalize_url("https://a.example", link), links
    )
    assert actual == ["https://a.example/biz/a", "https://b.example/a?q=1", None]


def test_typo_keys_overlap_only_within_one_edit(spark):
    base_keys, *variant_keys = map(
        set,
        evaluate(spark, text.typo_keys, ["burrito", "burito", "burriot", "burrata"]),
    )
    assert [bool(base_keys & keys) for keys in variant_keys] == [True, True, False]


def test_fold_removes_accents_but_not_vowel_signs(spark):
    folded = evaluate(
        spark,
        text.fold,
        ["Café", "CAFE", "Cafe\N{COMBINING ACUTE ACCENT}", "กิน", "กัน", "कुल", "कल"],
    )
    assert folded[:3] == ["cafe"] * 3 and len(set(folded[3:])) == 4


def test_fold_treats_nfc_and_nfd_as_equal_in_every_script(spark):
    composed = [
        c for c in map(chr, range(0x110000)) if not unicodedata.is_normalized("NFD", c)
    ]
    # The Thai and Arabic samples have combining marks in an equivalent but non-canonical order.
    texts = [
        "がんこ",
        "かんこ",
        "김밥",
        "\u0e2a\u0e48\u0e39",
        "\u0628\u0651\u064e\n🍕",
        "\N{EN QUAD}Ё",
    ]
    texts += [
        "".join(composed[start : start + 50]) for start in range(0, len(composed), 50)
    ]
    forms = [
        texts,
        *(
            [unicodedata.normalize(form, value) for value in texts]
            for form in ("NFC", "NFD")
        ),
    ]
    folded_original, *folded_normalized = (
        evaluate(spark, text.fold, values) for values in forms
    )
    assert folded_normalized == [folded_original] * 2 and len(
        set(folded_original)
    ) == len(texts)
