import pytest

from tests.helpers import evaluate
from venuelake.functions import hours
from venuelake.providers import grubhub, yelp


def span(open_minute: int, close_minute: int) -> dict:
    return {"open_minute": open_minute, "close_minute": close_minute}


CASES = {
    hours.clock_label: {
        "0:0": "12am",
        "12:00": "12pm",
        "21:5": "9:05pm",
        **dict.fromkeys(["24:00", "9:60", "9", "", None]),
    },
    grubhub.local_range: {
        "15:00-03:30": "10am - 10:30PM",
        "5:0-17:01": "12am - 12:01PM",
        "All day": "All day",
        **dict.fromkeys(["15:00-24:00", "1:00-2:00-3:00", "15:00 - 16:00", "-", None]),
    },
    yelp.short_shift: {
        "09:00 AM - 02:30 AM (Next day)": "09am - 2:30am",
        "10:00 AM - 10:05 PM": "10am - 10:05pm",
        **{
            text: text
            for text in [
                "Closed",
                "9 AM - 5 PM",
                "1:00 AM - 2:00 AM - 3:00 AM",
                "9:00 am - 5:00 pm",
                "",
            ]
        },
    },
    hours.minute_interval: {
        "5 - 9:30PM": span(1020, 1290),
        "09am - 2:30am": span(540, 1590),
        "12am - 12am": span(0, 1440),
        "11:15AM - 12Pm": span(675, 720),
        "Open 24 hours": span(0, 1440),
        **dict.fromkeys(
            [
                "Closed",
                "13am - 2pm",
                "0am - 2pm",
                "9am - 5",
                "9 am - 5 pm",
                "9am-5pm",
                "",
                None,
            ]
        ),
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_function_returns_expected_results(spark, function):
    cases = CASES[function]
    assert dict(zip(cases, evaluate(spark, function, list(cases)))) == cases


def test_stored_week_starts_on_sunday_and_keeps_last_duplicate_day(spark):
    stored_json = '{"Monday": "a", "Holiday": "b", "Sunday": ["it\'s \\"c\\""], "Friday": [], "Monday": ["d", "e"]}'
    (actual,) = evaluate(
        spark,
        lambda text: hours.week_to_json(
            hours.build_week_keep_last(hours.parse_stored_days(text))
        ),
        [stored_json],
    )
    assert actual == '{"Sunday":"it\'s \\"c\\"","Monday":["d","e"],"Friday":[]}'
