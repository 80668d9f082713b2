"""Reference parsers that extract data from a single capture."""

import re
from datetime import datetime, timedelta
from urllib.parse import unquote

from tests.brute_force import values as v

BASE_URLS = {
    "grubhub": "https://order.example",
    "tripadvisor": "https://travel.example",
    "ubereats": "https://eats.example",
    "yelp_com": "https://reviews.example",
}
DAYS_BY_ABBREVIATION = {day[:3].lower(): day for day in v.DAYS}


def is_blocked(capture) -> bool:
    if capture["provider"] != "yelp_com":
        return False
    page = v.tree(capture["body"])
    return (
        capture["status"] == 503
        or "This page is not available" in map(v.inner, page.iter("h1"))
        or "Oops! Something went wrong. Please try again."
        in map(v.inner, page.iter("p"))
    )


def script(capture, marker) -> str:
    return next(
        (
            s.text
            for s in v.tree(capture["body"]).iter("script")
            if marker in (s.text or "")
        ),
        "",
    )


def manifest(capture):
    source, terminator, _ = (
        script(capture, "__WEB_CONTEXT__").partition("pageManifest:")[2].partition("};")
    )
    return v.loads(source if terminator else None)


def parse_cached_responses(capture) -> list:
    return [
        v.loads(v.text(result, "data"))
        for result in v.members(manifest(capture), "urqlCache", "results").values()
    ]


def find_cached_restaurant(capture):
    key = "RestaurantPresentation_searchRestaurantsByGeo"
    return next(
        (
            venue
            for resp in parse_cached_responses(capture)
            for venue in v.items(resp, key, "restaurants")
        ),
        None,
    )


def has_session(capture) -> bool:
    source = (
        script(capture, "page-model").rpartition("return")[2].rpartition("; });")[0]
    )
    return bool(v.text(v.loads(source), "session", "uid"))


def store(capture):
    return v.loads(
        v.inner(v.tree(capture["body"]).find(".//main[@id='main-content']/script"))
    )


def is_shop(capture) -> bool:
    return bool(
        {"Convenience", "Retail"} & set(v.texts(store(capture), "servesCuisine"))
    )


def media_url(record):
    base, name, extension = (
        v.text(record, "media_image", key)
        for key in ("base_url", "public_id", "format")
    )
    return v.concat_or_none(base, name, ".", extension)


def business_url(card):
    link = v.text(card, "businessUrl")
    if link is None:
        return None
    if "redirect_url=" in link:
        return unquote(link.partition("redirect_url=")[2].partition("&")[0])
    return (BASE_URLS["yelp_com"] + link).partition("?")[0]


def suggestions(capture) -> list[tuple]:
    """Return (pos, target) for each suggestion that matches the capture's search place."""
    body = v.loads(capture["body"])
    place = capture["entity_key"]
    match capture["provider"]:
        case "grubhub":
            candidates = [
                (name.partition(",")[0] == place, name) for name in v.texts(body)
            ]
        case "tripadvisor":
            results = [
                v.at(r, "details")
                for r in v.items(body, 0, "data", "Typeahead_autocomplete", "results")
            ]
            base_url = BASE_URLS["tripadvisor"]
            candidates = [
                (
                    v.text(r, "localizedName") == place,
                    v.concat_or_none(base_url, v.text(r, "RESTAURANTS_URL")),
                )
                for r in results
            ]
        case "ubereats":
            candidates = [
                (
                    v.text(r, "addressLine1") == place
                    and "USA" in (v.text(r, "addressLine2") or ""),
                    v.text(r, "id"),
                )
                for r in v.items(body, "data")
            ]
        case _:
            candidates = []
    return [
        (pos, target) for pos, (is_match, target) in enumerate(candidates) if is_match
    ]


def entries(capture) -> list[tuple]:
    """Return (pos, entity key, link, parsed JSON or None) for each listing entry."""
    body = v.loads(capture["body"])
    base_url = BASE_URLS.get(capture["provider"])
    match capture["provider"]:
        case "grubhub":
            results = [
                (v.text(result, "restaurant_id"), result)
                for result in v.items(body, "results")
            ]
            return [
                (pos, key, v.concat_or_none(base_url, "/restaurants/", key), result)
                for pos, (key, result) in enumerate(results)
            ]
        case "ubereats":
            stores = enumerate(
                v.at(item, "store") for item in v.items(body, "data", "feedItems")
            )
            return [
                (
                    pos,
                    v.text(s, "storeUuid"),
                    v.concat_or_none(base_url, v.text(s, "actionUrl")),
                    s,
                )
                for pos, s in stores
                if isinstance(s, dict)
            ]
        case "yelp_com":
            cards = v.members(
                body,
                "searchPageProps",
                "rightRailProps",
                "searchMapProps",
                "hovercardData",
            )
            return [
                (pos, key, business_url(card), card)
                for pos, (key, card) in enumerate(cards.items())
            ]
        case "tripadvisor":
            listing_divs = v.tree(capture["body"]).findall(
                ".//div[@data-test-target='restaurants-list']//div"
            )
            cards = v.filter_by_attribute(listing_divs, "data-test", "_list_item")
        case _:
            cards = v.filter_by_attribute(
                v.tree(capture["body"]).iter("div"), "jsaction", "mouseover:pane"
            )
    links = [
        v.concat_or_none(base_url or "", v.attribute(card, ".//a", "href"))
        for card in cards
    ]
    return [(pos, link, link, None) for pos, link in enumerate(links)]


def next_link(capture):
    page = v.tree(capture["body"])
    pager_links = [
        a
        for div in v.filter_by_attribute(page.iter("div"), "class", "pagination")
        for a in div.iter("a")
    ]
    next_links = v.filter_by_attribute(
        pager_links, "class", "next"
    ) + v.filter_by_attribute(page.iter("a"), "class", "sprite-pageNext")
    return next(iter(v.present(a.get("href") for a in next_links)), None)


def links(capture) -> list[tuple]:
    """Return (link_kind, pos, url) for each link to crawl from the capture."""
    provider, outlinks, paths = capture["provider"], [], {}
    if capture["kind"] == "listing":
        outlinks = [
            ("detail", pos, link)
            for pos, _, link, _ in entries(capture)
            if link is not None
        ]
        if provider == "yelp_com":
            routes = {"photos": "/biz_photos/", "menu": "/menu/"}
            outlinks += [
                (kind, pos, url.replace("/biz/", routes[kind]))
                for _, pos, url in outlinks
                for kind in routes
            ]
        if provider == "tripadvisor":
            page = v.tree(capture["body"])
            tile_paths = [
                v.attribute(tile, ".//a", "href")
                for tile in page.findall(".//div[@class='geo_entry']")
            ]
            list_paths = [
                a.get("href") for a in page.findall(".//ul[@class='geoList']/li/a")
            ]
            paths = {"region": tile_paths + list_paths, "next": [next_link(capture)]}
    elif (provider, capture["kind"], capture["page_no"]) == ("yelp_com", "menu", 1):
        paths = {
            "submenu": [
                a.get("href")
                for a in v.tree(capture["body"]).findall(".//ul[@class='sub-menus']//a")
            ]
        }
    return outlinks + [
        (kind, pos, BASE_URLS[provider] + p)
        for kind in paths
        for pos, p in enumerate(v.present(paths[kind]))
    ]


def images(capture) -> list[str]:
    page = v.tree(capture["body"])
    match capture["provider"]:
        case "tripadvisor":
            return v.present(image.get("data-lazyurl") for image in page.iter("img"))
        case "yelp_com":
            return v.present(
                image.get("src")
                for image in page.findall(".//ul//img[@class='photo-box-img']")
            )
    matches = v.present(
        re.search(r'url\("(.*?)"\)', d.get("style", ""))
        for d in page.findall(".//div[@role='img']")
    )
    return [re.sub("w[0-9]+-h[0-9]+", "w1920-h1080", match[1]) for match in matches]


def has_next_page(capture) -> bool:
    body = v.loads(capture["body"])
    match capture["provider"], capture["kind"]:
        case "grubhub", "listing":
            current = v.number(body, "pager", "current_page")
            total = v.number(body, "pager", "total_pages")
            return None not in (current, total) and current < total
        case "ubereats", "listing":
            return v.at(body, "data", "meta", "hasMore") is True
        case "yelp_com", "listing":
            return len(entries(capture)) > 5
        case "tripadvisor", "listing":
            return next_link(capture) is not None
        case "tripadvisor", "photos":
            return len(images(capture)) >= 48
        case "yelp_com", "photos":
            return bool(
                v.filter_by_attribute(
                    v.tree(capture["body"]).findall(".//a[@href]"), "class", "next "
                )
            )
    return False


def menu(capture):
    """Yield (uuid, restaurant_uuid, name, description, images) for each menu item."""
    entity = capture["entity_key"]
    match capture["provider"], capture["kind"]:
        case "grubhub", "detail":
            for category in v.items(
                v.loads(capture["body"]), "restaurant", "menu_category_list"
            ):
                for item in v.items(category, "menu_item_list"):
                    uuid, item_id, *rest = (
                        v.text(item, k)
                        for k in ("uuid", "id", "restaurant_id", "name", "description")
                    )
                    yield item_id if uuid is None else uuid, *rest, v.present(
                        [media_url(item)]
                    )
        case "tripadvisor", "detail":
            restaurant = find_cached_restaurant(capture)
            restaurant_id = v.text(restaurant, "external_reference", "id")
            if (
                restaurant_id is None
                or not has_session(capture)
                or v.at(restaurant, "menu", "has_provider") is not True
            ):
                return
            menus = [
                m
                for r in parse_cached_responses(capture)
                for m in v.items(r, "menuResponse", "providerMenu", "menu")
            ]
            for item in (
                item
                for m in menus
                for section in v.items(m, "sections")
                for item in v.items(section, "items")
            ):
                for price in v.items(item, "prices"):
                    name = " ".join(
                        filter(
                            None,
                            [
                                v.text(item, "title"),
                                v.text(price, "title"),
                                v.text(price, "unit"),
                            ],
                        )
                    )
                    yield v.content_key(name), restaurant_id, name.strip(), v.text(
                        item, "description"
                    ), []
        case "ubereats", "detail" if store(
            capture
        ) is not v.INVALID_JSON and not is_shop(capture):
            source = (
                v.inner(
                    v.tree(capture["body"]).find(
                        ".//script[@id='__REACT_QUERY_STATE__']"
                    )
                )
                or ""
            )
            state = v.loads(
                re.sub(
                    r"\\u([0-9a-fA-F]{4})", lambda m: chr(int(m[1], 16)), source
                ).replace("%5C", "\\")
            )
            for query in v.items(state, "queries"):
                section_groups = v.members(
                    query, "state", "data", "catalogSectionsMap"
                ).values()
                for section in (
                    section for group in section_groups for section in v.items(group)
                ):
                    for item in v.items(
                        section, "payload", "standardItemsPayload", "catalogItems"
                    ):
                        uuid, name, description, image = (
                            v.text(item, k)
                            for k in ("uuid", "title", "itemDescription", "imageUrl")
                        )
                        if "getStoreV1" in (v.text(query, "queryHash") or ""):
                            yield uuid, entity, name, description, (
                                [image] if (image or "").strip() else []
                            )
        case "yelp_com", "menu":
            titles = iter(re.findall(r"(?s)<h4[^>]*>(.*?)</h4>", capture["body"]))
            blocks = v.tree(capture["body"]).findall(
                ".//div[@class='menu-sections']/div/div"
            )
            for block in v.filter_by_attribute(blocks, "class", "menu-item"):
                lines = re.split(
                    r"</[^>]*>|\^", "" if block.find(".//h4") is None else next(titles)
                )
                name = "\n".join(
                    filter(
                        None,
                        (
                            " ".join(re.sub("<[^>]*>", "", line).split())
                            for line in lines
                        ),
                    )
                )
                description = v.inner(
                    block.find(".//p[@class='menu-item-details-description']")
                )
                photos = v.present(
                    i.get("src")
                    for i in block.findall(
                        ".//a[@data-analytics-label='biz-photo']/img"
                    )
                )
                yield v.content_key(entity + name), entity, name, description, photos


def _format_time(time_str, time_format, hours_to_subtract=0):
    try:
        parsed = datetime.strptime(time_str, time_format) - timedelta(
            hours=hours_to_subtract
        )
    except (TypeError, ValueError):
        return None
    return f"{parsed.hour % 12 or 12}{f':{parsed.minute:02}' if parsed.minute else ''}{'ap'[parsed.hour // 12]}m"


def _clean_hours_label(label):
    return label.translate({0x202F: None, 0x2013: None}).replace("u202f", "")


def _format_shift(shift):
    matches = [
        re.match(r"([0-9]{1,2}):([0-9]{2}) (AM|PM)", time_str)
        for time_str in shift.split(" - ")
    ]
    if len(matches) != 2 or None in matches:
        return shift
    return " - ".join(
        (m[1] if m[2] == "00" else f"{int(m[1])}:{m[2]}") + m[3].lower()
        for m in matches
    )


def label_hours(capture) -> dict[str, list[str]]:
    hours_divs = v.filter_by_attribute(
        v.tree(capture["body"]).iter("div"), "aria-label", "Hide open hours"
    )
    day_entries = (
        [entry.split(",") for entry in hours_divs[0].get("aria-label").split(";")]
        if hours_divs
        else []
    )
    return {
        fields[0].strip(): [
            _clean_hours_label(
                fields[1]
                .replace("Hide open hours for the week", "")
                .replace("to", "-")
                .strip()
            )
        ]
        for fields in day_entries
        if len(fields) > 1 and fields[0].strip() in v.DAYS
    }


def hours(capture) -> dict[str, list[str]]:
    schedule = {}
    match capture["provider"]:
        case "google_restaurant":
            for table in v.filter_by_attribute(
                v.tree(capture["body"]).iter("table"), "class", "fontBodyMedium"
            ):
                for row in table.findall("tbody/tr"):
                    label = v.attribute(row, "td[2]", "aria-label") or ""
                    schedule[v.inner(row.find("td[1]//div"))] = [
                        _clean_hours_label(label).replace("to", "-")
                    ]
        case "grubhub":
            for element in v.items(
                v.loads(capture["body"]), "restaurant_availability", "available_hours"
            ):
                day, label = v.number(element, "day_of_week"), v.at(
                    v.texts(element, "time_ranges"), 0
                )
                if label and "-" in label:
                    times = [_format_time(t, "%H:%M", 5) for t in label.split("-", 1)]
                    label = (
                        None
                        if None in times
                        else " - ".join(t.upper() if ":" in t else t for t in times)
                    )
                if day in range(1, 8) and label is not None:
                    schedule[v.DAYS[int(day) % 7]] = [label]
        case "tripadvisor":
            for day, shifts in v.members(
                find_cached_restaurant(capture), "open_hours", "schedule"
            ).items():
                ranges = [
                    [
                        _format_time(v.text(s, key), "%H:%M:%S")
                        for key in ("open_time", "close_time")
                    ]
                    for s in v.items(shifts)
                ]
                schedule[DAYS_BY_ABBREVIATION.get(day)] = [
                    ", ".join(" - ".join(pair) for pair in ranges if None not in pair)
                ]
        case "ubereats":
            for element in v.items(store(capture), "openingHoursSpecification"):
                times = [
                    _format_time(v.text(element, key), "%H:%M")
                    for key in ("opens", "closes")
                ]
                for day in (
                    v.texts(element, "dayOfWeek") + [v.text(element, "dayOfWeek")]
                    if None not in times
                    else []
                ):
                    schedule.setdefault(day, []).append(" - ".join(times))
        case "yelp_com":
            rows = [
                row
                for row in v.tree(capture["body"]).findall(".//tbody/tr")
                if row.find("th/p") is not None
            ]
            for row in rows[:7]:
                day = DAYS_BY_ABBREVIATION.get(v.inner(row.find("th/p")).lower())
                schedule[day] = [
                    _format_shift(v.inner(shift)) for shift in row.findall("td/ul/li/p")
                ]
    return {day: schedule[day] for day in v.DAYS if day in schedule}


def leaves(value, path=(), wildcards=False):
    if isinstance(value, (dict, list)):
        use_wildcard = wildcards and (
            isinstance(value, list) or path[-1:] == ("hovercardData",)
        )
        for key, child in (
            value.items() if isinstance(value, dict) else enumerate(value)
        ):
            yield from leaves(
                child, (*path, "*" if use_wildcard else str(key)), wildcards
            )
    elif path:
        yield ".".join(path), v.text(value)
