"""Column functions for parsing and formatting opening hours.

A *week* is an ``array<struct<day_no: int, shifts: array<string>>>`` ordered from Sunday (0) to
Saturday (6), omitting days with no data. Each provider converts its own format to this schema.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    concat_ws,
    element_at,
    find_in_set,
    flatten,
    get,
    lit,
    lower,
    lpad,
    pmod,
    right,
    sequence,
    size,
    split,
    struct,
    substring_index,
    to_json,
    transform,
    when,
)

from venuelake.functions import strict_json
from venuelake.functions.columns import ColumnOrName, as_column, let

DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
DAY_ABBREVIATIONS = ("sun", "mon", "tue", "wed", "thu", "fri", "sat")
MINUTES_PER_DAY = 1440

HOUR_MINUTE = r"\A([01]?\d|2[0-3]):[0-5]?\d\z"
HOUR_MINUTE_SECOND = r"\A([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d\z"

_TWELVE_HOUR = r"(0?[1-9]|1[0-2])(?::([0-5]\d))?"
_LABELLED_RANGE = rf"(?i)\A{_TWELVE_HOUR}([ap]m)? - {_TWELVE_HOUR}([ap]m)\z"


def day_number(name: ColumnOrName, day_names: Sequence[str] = DAY_NAMES) -> Column:
    """Map a day name to 0 (Sunday) through 6 (Saturday), or -1 if it is not recognized."""
    return find_in_set(name, lit(",".join(day_names))) - 1


def day_name(day_no: ColumnOrName) -> Column:
    return get(lit(list(DAY_NAMES)), as_column(day_no))


def day(day_no: Column, shifts: Column) -> Column:
    return struct(day_no.alias("day_no"), shifts.alias("shifts"))


def build_week_keep_last(days: Column) -> Column:
    """Build a week from unordered :func:`day` structs, keeping the last entry for each day."""
    return transform(_group_by_weekday(days), lambda entries: element_at(entries, -1))


def build_week_keep_all(days: Column) -> Column:
    """Build a week from unordered :func:`day` structs, concatenating the shifts of duplicate days."""
    return transform(
        _group_by_weekday(days),
        lambda entries: day(entries[0].day_no, flatten(entries.shifts)),
    )


def _group_by_weekday(days: Column) -> Column:
    def group(entries: Column) -> Column:
        return transform(
            sequence(lit(0), lit(6)),
            lambda day_no: F.filter(entries, lambda d: d.day_no == day_no),
        )

    return F.filter(let(days, group), lambda entries: size(entries) > 0)


def clock_label(
    time: Column, pattern: str = HOUR_MINUTE, offset_hours: int = 0
) -> Column:
    """Offset a 24-hour time and format it as ``9am`` or ``9:05pm``; null if it does not match the pattern."""

    def format_time(parts: Column) -> Column:
        hour = pmod(parts[0] + offset_hours, 24)
        minute = parts[1]
        minute_suffix = when(
            minute > 0, concat(lit(":"), lpad(minute.cast("string"), 2, "0"))
        )
        return concat_ws(
            "",
            ((hour + 11) % 12 + 1).cast("string"),
            minute_suffix,
            when(hour < 12, "am").otherwise("pm"),
        )

    return when(
        time.rlike(pattern), let(split(time, ":").cast("array<int>"), format_time)
    )


def shift_label(open_time: Column, close_time: Column) -> Column:
    """Format a shift as ``open_time - close_time``; null if either time is null."""
    return concat(open_time, lit(" - "), close_time)


def week_to_json(week: ColumnOrName) -> Column:
    """Serialize a week for storage as a JSON object mapping each day name to a single shift or an array of shifts."""
    return strict_json.build_object(
        as_column(week),
        key=lambda entry: day_name(entry.day_no),
        source=lambda entry: when(
            size(entry.shifts) == 1, strict_json.quote(entry.shifts[0])
        ).otherwise(to_json(entry.shifts)),
    )


def parse_stored_days(json_text: ColumnOrName) -> Column:
    """Parse stored hours into :func:`day` structs; null unless the text is a JSON object.

    Unknown day names map to -1, and non-string shifts become null.
    """
    document = strict_json.parse(
        json_text, {"*": strict_json.one_or_many(strict_json.STRING)}
    )
    return let(
        document,
        lambda parsed: when(
            parsed["shape"] == "object",
            transform(
                parsed["value"],
                lambda entry: day(day_number(entry.key), entry["value"]),
            ),
        ),
    )


def minute_interval(label: Column) -> Column:
    """Parse a label such as ``5 - 9:30PM`` into ``struct<open_minute, close_minute>``; null if it is invalid.

    Minutes are counted from midnight on the opening day, so an overnight shift closes after minute 1440.
    """

    def to_minutes(time: Column, am_pm_text: Column) -> Column:
        hour_minute = btrim(time, lit("apmAPM"))
        minute = when(
            hour_minute.contains(":"), right(hour_minute, lit(2)).cast("int")
        ).otherwise(0)
        pm_offset = when(lower(am_pm_text).endswith("pm"), 720).otherwise(0)
        return (
            substring_index(hour_minute, ":", 1).cast("int") % 12 * 60
            + minute
            + pm_offset
        )

    def build_interval(open_minute: Column, duration: Column) -> Column:
        return struct(
            open_minute.alias("open_minute"),
            (open_minute + duration).alias("close_minute"),
        )

    start = substring_index(label, " ", 1)
    end = substring_index(label, " ", -1)
    open_minute = to_minutes(
        start, when(lower(start).endswith("m"), start).otherwise(end)
    )
    duration = pmod(to_minutes(end, end) - open_minute - 1, MINUTES_PER_DAY) + 1
    all_day = build_interval(lit(0), lit(MINUTES_PER_DAY))
    return when(label == "Open 24 hours", all_day).when(
        label.rlike(_LABELLED_RANGE), build_interval(open_minute, duration)
    )
