"""Brute-force references for table and record queries that have no SQL version, each named after its query."""

import hashlib
import json
import re
from collections import Counter, defaultdict
from datetime import date
from itertools import groupby
from statistics import fmean

from tests.brute_force import values as v
from tests.brute_force.crawl import Crawl, select_fields
from tests.helpers import stored

TYPE_RULES = [
    ("restaurant_id", "bigint"),
    ("open_closed_time|types|image", "json"),
    ("description", "text"),
    ("scraping_date", "date"),
    ("latitude|longitude|rating", "double"),
    ("location", "point"),
    ("", "varchar"),
]


def group(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def point(row):
    return (
        None
        if None in (row["latitude"], row["longitude"])
        else (row["latitude"], row["longitude"])
    )


def spelling(row):
    return (
        None
        if None in (row["name"], row["address"])
        else (
            v.fold_case_and_accents(row["name"]),
            v.fold_case_and_accents(row["address"]),
        )
    )


def mean(ratings):
    non_null = v.present(ratings)
    return fmean(non_null) if non_null else None


def connected_components(nodes, edges) -> dict:
    adjacency, component_ids = defaultdict(list), {}
    for a, b in edges:
        adjacency[a].append(b)
        adjacency[b].append(a)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += adjacency[node]
    return component_ids


def neighbours(rows, radius) -> dict[int, list[tuple]]:
    """Map each site to the (distance, id) of every other site within the radius."""
    sites = {
        min(row["id"] for row in members): coords
        for coords, members in group(rows, point).items()
        if coords
    }
    return {
        site: [
            (metres, other)
            for other, other_coords in sites.items()
            if other != site
            and abs(coords[0] - other_coords[0]) < 0.1
            and (metres := v.distance(coords, other_coords)) <= radius
        ]
        for site, coords in sites.items()
    }


def read_valid_records(data_dir) -> list[tuple[int, str, dict]]:
    payloads = {
        r["record_id"]: v.members(v.loads(r["payload"]))
        for r in stored(data_dir, "spider_records")
    }
    return [
        (record_id, payload.pop("SHEET"), payload)
        for record_id, payload in sorted(payloads.items())
        if v.text(payload, "SHEET") in ("restaurants", "menu_items")
        and v.text(payload, "uuid")
    ]


def column_name(key):
    return re.sub("[^A-Za-z0-9]", "_", key.strip())


def nearby_duplicates(data_dir):
    named_rows = [
        row for row in stored(data_dir, "restaurants") if (row["name"] or "").strip()
    ]
    for same_name_rows in group(
        named_rows, lambda row: v.fold_case_and_accents(row["name"])
    ).values():
        for site, nearby in neighbours(same_name_rows, 100).items():
            yield from (
                {"left_id": site, "right_id": other, "distance_m": m}
                for m, other in nearby
                if site < other
            )


def nearest_restaurants(data_dir):
    for site, nearby in neighbours(stored(data_dir, "restaurants"), 1000).items():
        for rank, (metres, other) in enumerate(
            sorted(nearby, key=lambda n: (round(n[0] * 1000), n[1]))[:5], start=1
        ):
            yield {
                "site_id": site,
                "place": rank,
                "neighbour_id": other,
                "distance_m": metres,
            }


def dining_districts(data_dir):
    neighbours_by_site = neighbours(stored(data_dir, "restaurants"), 150)
    cores = {site for site in neighbours_by_site if len(neighbours_by_site[site]) >= 4}
    district_ids = connected_components(
        cores,
        [
            (site, other)
            for site in cores
            for _, other in neighbours_by_site[site]
            if other in cores
        ],
    )
    for site, nearby in neighbours_by_site.items():
        district_id = district_ids.get(
            site,
            min(
                (district_ids[other] for _, other in nearby if other in cores),
                default=None,
            ),
        )
        role = (
            "core" if site in cores else "isolated" if district_id is None else "border"
        )
        yield {
            "site_id": site,
            "role": role,
            "district_id": district_id,
            "neighbours": len(nearby),
        }


def transitive_duplicates(data_dir):
    rows = stored(data_dir, "restaurants")
    match_keys = (
        point,
        spelling,
        lambda row: None if row["uuid"] is None else (row["provider"], row["uuid"]),
    )
    groups = [
        members
        for key in match_keys
        for value, members in group(rows, key).items()
        if value
    ]
    cluster_ids = connected_components(
        [row["id"] for row in rows],
        [(g[0]["id"], row["id"]) for g in groups for row in g],
    )
    for cluster_id, members in group(rows, lambda row: cluster_ids[row["id"]]).items():
        stats = {
            "cluster_size": len(members),
            "cluster_rating": mean(row["rating"] for row in members),
        }
        yield from (
            {"id": row["id"], "cluster_id": cluster_id, **stats} for row in members
        )


def refresh_catalog(data_dir):
    crawl, rows, menu = (
        Crawl(data_dir),
        stored(data_dir, "restaurants"),
        stored(data_dir, "menu_items"),
    )
    used_ids = [row["id"] for row in rows] + v.present(
        r["restaurant_id"] for r in stored(data_dir, "rating_log")
    )

    def collect_in_capture_order(*queries):
        return sorted(
            (row for query in queries for row in query()),
            key=lambda r: (r["capture_id"], r.get("pos")),
        )

    new_restaurants = collect_in_capture_order(
        crawl.ingest_google,
        crawl.ingest_grubhub,
        crawl.ingest_tripadvisor,
        crawl.ingest_ubereats,
        crawl.ingest_yelp,
    )
    providers = {c["capture_id"]: c["provider"] for c in stored(data_dir, "captures")}
    first_new_id = max(used_ids, default=0) + 1
    rows += [
        {**row, "id": n, "provider": providers[row["capture_id"]]}
        for n, row in enumerate(new_restaurants, first_new_id)
    ]
    rows = [
        {**row, "absorbed": [row["id"]]}
        for row in sorted(rows, key=lambda row: row["id"])
    ]

    parents = {
        row["uuid"]: row["id"] for row in reversed(rows) if row["uuid"] is not None
    }
    dishes = collect_in_capture_order(
        crawl.grubhub_menu, crawl.tripadvisor_menu, crawl.ubereats_menu, crawl.yelp_menu
    )
    menu.sort(key=lambda row: row["id"])
    menu += [
        {**d, "restaurant_id": parents[d["restaurant_uuid"]]}
        for d in dishes
        if d["restaurant_uuid"] in parents
    ]
    items_by_uuid = group(menu, lambda row: row["uuid"])
    menu_counts = Counter(
        row["restaurant_id"]
        for uuid, items in items_by_uuid.items()
        for row in (items if uuid is None else items[:1])
    )

    for row in _merge_restaurants(rows):
        yield select_fields(
            row,
            "id",
            "provider",
            "uuid",
            "name",
            "address",
            "rating",
            "latitude",
            "longitude",
        ) | {
            "merged_rows": len(row["absorbed"]),
            "menu_count": sum(menu_counts[member] for member in row["absorbed"]),
            "new_rows": sum(member >= first_new_id for member in row["absorbed"]),
        }


def _merge_restaurants(rows):
    for key in (point, spelling):
        groups = group(rows, lambda row: key(row) or row["id"]).values()
        rows = [
            members[0] if len(members) == 1 else _merge_group(members)
            for members in groups
        ]
    return rows


def _read_unmerged_restaurants(data_dir):
    return [
        {**row, "absorbed": [row["id"]]}
        for row in sorted(stored(data_dir, "restaurants"), key=lambda r: r["id"])
    ]


def _get_best_coordinates(data_dir):
    geocodes = [
        tuple(geocode.values())
        for geocode in stored(data_dir, "geocodes")
        if None not in geocode.values()
    ]
    return {
        address: (latitude, longitude)
        for address, _, latitude, longitude in sorted(geocodes, reverse=True)
    }


def _build_new_rows(data_dir, parents, geocodes):
    """Build new restaurant and menu rows from the records, given existing ``(id, uuid)`` parents and geocodes."""
    used_ids = [r["id"] for r in _read_unmerged_restaurants(data_dir)] + [
        r["restaurant_id"] for r in stored(data_dir, "rating_log")
    ]
    last_menu_id = max(row["id"] for row in stored(data_dir, "menu_items"))
    parents = {
        uuid: parent_id
        for parent_id, uuid in sorted(
            (p for p in parents if p[1] is not None), reverse=True
        )
    }
    restaurants = []
    menu = []
    last_id = max(v.present(used_ids))
    for record_id, sheet, payload in read_valid_records(data_dir):
        row = {
            name: v.stored_form(v.text(payload, name))
            for name in ("provider", "uuid", "name", "address")
        }
        row |= {"record_id": record_id, "payload": payload}
        if sheet == "restaurants":
            new_id = last_id + len(restaurants) + 1
            coords = dict(
                zip(
                    ("latitude", "longitude"),
                    geocodes.get(v.text(payload, "address"), (None, None)),
                )
            )
            restaurants.append(
                row
                | coords
                | {
                    "id": new_id,
                    "rating": v.number(payload, "rating"),
                    "absorbed": [new_id],
                }
            )
            parents.setdefault(row["uuid"], new_id)
        elif v.text(payload, "restaurant_id") in parents:
            parent_id = parents[v.text(payload, "restaurant_id")]
            row["restaurant_uuid"] = v.stored_form(v.text(payload, "restaurant uuid"))
            menu.append(
                row | {"id": last_menu_id + len(menu) + 1, "restaurant_id": parent_id}
            )
    return restaurants, menu


def _deduplicate_menu(menu):
    items_by_uuid = group(
        sorted(menu, key=lambda row: row["id"]), lambda row: row["uuid"]
    )
    return [
        row
        for uuid, items in items_by_uuid.items()
        for row in (items if uuid is None else items[:1])
    ]


def merged_tables(
    tables: dict[str, list[dict]], per_restaurant: bool
) -> dict[str, list[dict]]:
    """Return the three tables after a full merge. Each restaurant lists its source row ids in ``absorbed``."""
    rows = _merge_restaurants(
        [
            {"absorbed": [row["id"]]} | row
            for row in sorted(tables["restaurants"], key=lambda r: r["id"])
        ]
    )
    venues = {
        member: row
        for row in rows
        for member in row["absorbed"]
        if len(row["absorbed"]) > 1
    }

    def remap_foreign_key(table, column, source_column):
        updates = {
            member: {column: venue[source_column]} for member, venue in venues.items()
        }
        return [row | updates.get(row["restaurant_id"], {}) for row in table]

    remapped_menu = remap_foreign_key(tables["menu_items"], "restaurant_id", "id")
    menus = group(remapped_menu, lambda row: per_restaurant and row["restaurant_id"])
    return {
        "restaurants": rows,
        "menu_items": [
            row for menu in menus.values() for row in _deduplicate_menu(menu)
        ],
        "rating_log": remap_foreign_key(
            tables["rating_log"], "restaurant_uuid", "uuid"
        ),
    }


class _ReplayGeocoder:
    """Replay recorded geocoder responses, making up to three attempts per lookup."""

    def __init__(self, data_dir):
        responses = sorted(
            stored(data_dir, "geocoder_replies"),
            key=lambda response: response["reply_id"],
        )
        self.waiting = group(responses, lambda response: response["address"])

    def ask(self, address) -> tuple[str, tuple, int]:
        for attempt in (1, 2, 3):
            response = self.waiting[address].pop(0) if self.waiting[address] else {}
            body = v.loads(response["body"]) if response.get("status") == 200 else None
            lat, lon = (
                v.number(body, "results", 0, "geometry", "location", axis)
                for axis in ("lat", "lng")
            )
            if v.text(body, "status") == "ZERO_RESULTS":
                return "miss", (None, None), attempt
            if (
                v.text(body, "status") == "OK"
                and None not in (lat, lon)
                and abs(lat) <= 90
                and abs(lon) <= 180
            ):
                return "found", (lat, lon), attempt
        return "failed", (None, None), 3


def _record_addresses(data_dir) -> set[str]:
    addresses = (
        v.text(payload, "address")
        for _, sheet, payload in read_valid_records(data_dir)
        if sheet == "restaurants"
    )
    return {address for address in addresses if (address or "").strip()}


def geocode_new_addresses(data_dir):
    geocoder = _ReplayGeocoder(data_dir)
    for address in _record_addresses(data_dir) - {
        row["address"] for row in stored(data_dir, "geocodes")
    }:
        status, (lat, lon), n_requests = geocoder.ask(address)
        yield {
            "address": address,
            "latitude": lat,
            "longitude": lon,
            "requests": n_requests,
            "status": status,
        }


def stream_geocode_records(data_dir):
    geocoder = _ReplayGeocoder(data_dir)
    cache = {
        address: ("known", coords, 0)
        for address, coords in _get_best_coordinates(data_dir).items()
    }
    for row in _build_new_rows(data_dir, [], {})[0]:
        address, no_address_result = v.text(row["payload"], "address") or "", (
            "no_address",
            (None, None),
            0,
        )
        outcome, coords, n_requests = (
            (cache.get(address) or geocoder.ask(address))
            if address.strip()
            else no_address_result
        )
        if outcome != "failed":
            cache[address] = outcome, coords, 0
        result = {
            "outcome": outcome,
            "latitude": coords[0],
            "longitude": coords[1],
            "requests": n_requests,
        }
        yield select_fields(row, "record_id", "id") | result


def retract_loads(data_dir):
    def in_date_range(row):
        return row["scraping_date"] is not None and date(2024, 1, 1) <= row[
            "scraping_date"
        ] <= date(2024, 3, 23)

    rows = _read_unmerged_restaurants(data_dir)
    menu = stored(data_dir, "menu_items")
    provider_rows = {row["id"]: row for row in rows if row["provider"] == "ubereats"}
    retained_id_by_uuid = {
        row["uuid"]: row["id"]
        for row in reversed(provider_rows.values())
        if not in_date_range(row) and row["uuid"] is not None
    }
    replacement_ids = {
        row["id"]: retained_id_by_uuid.get(row["uuid"])
        for row in provider_rows.values()
        if in_date_range(row)
    }
    remaining_menu = [
        row
        | {
            "restaurant_id": replacement_ids.get(
                row["restaurant_id"], row["restaurant_id"]
            )
        }
        for row in menu
        if not (row["restaurant_id"] in provider_rows and in_date_range(row))
        and replacement_ids.get(row["restaurant_id"], 0) is not None
    ]
    menus = group(_deduplicate_menu(remaining_menu), lambda row: row["restaurant_id"])
    ids_before, menu_ids_before = (
        {row["id"] for row in table}
        for table in (_merge_restaurants(rows), _deduplicate_menu(menu))
    )
    rows_after = {
        row["id"]: row
        for row in _merge_restaurants(
            [row for row in rows if row["id"] not in replacement_ids]
        )
    }
    for key in ids_before - rows_after.keys():
        null_fields = dict.fromkeys(
            ("uuid", "rating", "merged_rows", "menu_count", "restored_menu_rows")
        )
        yield {"id": key, "action": "removed"} | null_fields
    for key, row in rows_after.items():
        menu_ids = [dish["id"] for member in row["absorbed"] for dish in menus[member]]
        yield select_fields(row, "id", "uuid", "rating") | {
            "action": "kept" if key in ids_before else "restored",
            "merged_rows": len(row["absorbed"]),
            "menu_count": len(menu_ids),
            "restored_menu_rows": len(set(menu_ids) - menu_ids_before),
        }


def publish_all_sheets(data_dir):
    parents = [(row["id"], row["uuid"]) for row in _read_unmerged_restaurants(data_dir)]
    restaurants, menu = _build_new_rows(
        data_dir, parents, _get_best_coordinates(data_dir)
    )
    first_rating_id = max(row["id"] for row in stored(data_dir, "rating_log")) + 1
    rows = {
        ("restaurants", row["id"]): row | {"rating_id": n}
        for n, row in enumerate(restaurants, first_rating_id)
    }
    rows |= {("menu_items", row["id"]): row for row in menu}
    texts = defaultdict(list)
    for cell in stream_widen_tables(data_dir):
        texts[cell["table_name"], cell["id"]] += [
            f"{cell['column_name']}={cell['value']}"
        ] * bool(cell["value"])
    for cell in load_other_sheets(data_dir):
        rows[cell["sheet"], cell["id"]] = cell
        texts[cell["sheet"], cell["id"]] += [
            f"{cell['column_name']}={cell['text_value']}"
        ] * bool(cell["text_value"])
    for key, row in rows.items():
        output_fields = {
            name: row.get(name)
            for name in ("id", "restaurant_id", "rating_id", "latitude", "longitude")
        }
        yield output_fields | {"sheet": key[0], "texts": sorted(texts[key])}


def update_merged_catalog(data_dir):
    geocodes = _get_best_coordinates(data_dir)
    geocoder = _ReplayGeocoder(data_dir)
    results = {
        address: geocoder.ask(address)
        for address in _record_addresses(data_dir) - geocodes.keys()
    }
    new_geocodes = {
        address: coords
        for address, (outcome, coords, _) in results.items()
        if outcome == "found"
    }

    uuids = {row["id"]: row["uuid"] for row in _read_unmerged_restaurants(data_dir)}
    rows = _merge_restaurants(_read_unmerged_restaurants(data_dir))
    parents = [
        (row["id"], uuid)
        for row in rows
        for uuid in (row["uuid"], *map(uuids.get, row["absorbed"]))
    ]
    restaurants, menu = _build_new_rows(data_dir, parents, geocodes | new_geocodes)
    counters = {
        "new_rows": Counter(row["id"] for row in restaurants),
        "service_rows": Counter(
            row["id"]
            for row in restaurants
            if v.text(row["payload"], "address") in new_geocodes
        ),
        "new_menu_rows": Counter(row["restaurant_id"] for row in menu),
        "menu_count": Counter(
            row["restaurant_id"]
            for row in _deduplicate_menu(stored(data_dir, "menu_items") + menu)
        ),
    }
    for row in _merge_restaurants(rows + restaurants):
        counts = {
            name: sum(counter[member] for member in row["absorbed"])
            for name, counter in counters.items()
        }
        output_fields = select_fields(
            row,
            "id",
            "provider",
            "uuid",
            "name",
            "address",
            "rating",
            "latitude",
            "longitude",
        )
        yield output_fields | counts | {"merged_rows": len(row["absorbed"])}


def _extra_field_cells(rows, known_columns):
    """Yield (row, column name, first row with that column, value) for payload fields not in ``known_columns``."""
    new_columns = {}
    for row in rows:
        for name in map(column_name, row["payload"]):
            if name and name.lower() not in known_columns:
                new_columns.setdefault(name.lower(), (name, row))
    for row in rows:
        values = {
            column_name(key).lower(): value for key, value in row["payload"].items()
        }
        yield from (
            (row, name, first_row, values.get(key))
            for key, (name, first_row) in new_columns.items()
        )


def stream_widen_tables(data_dir):
    parents = [(row["id"], row["uuid"]) for row in _read_unmerged_restaurants(data_dir)]
    for table, rows in zip(
        ("restaurants", "menu_items"), _build_new_rows(data_dir, parents, {})
    ):
        for row, name, first_row, value in _extra_field_cells(
            rows, stored(data_dir, table)[0]
        ):
            text = None if row["id"] < first_row["id"] else v.stored_form(v.text(value))
            yield select_fields(row, "id", "record_id") | {
                "table_name": table,
                "column_name": name,
                "value": text,
            }


def sync_database(data_dir):
    old_restaurants = _read_unmerged_restaurants(data_dir)
    restaurants, menu = _build_new_rows(
        data_dir,
        [(row["id"], row["uuid"]) for row in old_restaurants],
        _get_best_coordinates(data_dir),
    )
    old_ids = {r["id"] for r in old_restaurants}
    old_menu = stored(data_dir, "menu_items")
    old_ratings = stored(data_dir, "rating_log")
    ratings = [
        {
            "id": n,
            "uuid": v.content_key(row["uuid"]),
            "restaurant_id": row["id"],
            "restaurant_uuid": row["uuid"],
        }
        for n, row in enumerate(restaurants, max(row["id"] for row in old_ratings) + 1)
    ]
    merged_restaurants = _merge_restaurants(old_restaurants + restaurants)
    venues = {
        member: row for row in merged_restaurants for member in row["absorbed"]
    } | {None: {"id": None, "absorbed": []}}
    uuid_updates = {
        member: {"restaurant_uuid": row["uuid"]}
        for member, row in venues.items()
        if len(row["absorbed"]) > 1
    }
    valid_menu = [
        row
        for row in _deduplicate_menu(old_menu + menu)
        if row["restaurant_id"] in venues
    ]
    states = {
        "restaurants": (old_restaurants, merged_restaurants),
        "menu_items": (
            [
                row
                for row in old_menu
                if row["restaurant_id"] in old_ids or row["restaurant_id"] is None
            ],
            [
                row | {"restaurant_id": venues[row["restaurant_id"]]["id"]}
                for row in valid_menu
            ],
        ),
        "rating_log": (
            old_ratings,
            [
                row | uuid_updates.get(row["restaurant_id"], {})
                for row in old_ratings + ratings
            ],
        ),
    }
    extras = group(
        (cell for cell in stream_widen_tables(data_dir) if cell["value"]),
        lambda c: (c["table_name"], c["id"]),
    )
    for table, state in states.items():
        before, after = ({row["id"]: row for row in rows} for rows in state)
        for key in before.keys() | after.keys():
            matched_action = "kept" if before.get(key) == after.get(key) else "updated"
            yield {
                name: after.get(key, {}).get(name)
                for name in ("uuid", "restaurant_id", "restaurant_uuid")
            } | {
                "table_name": table,
                "id": key,
                "action": (
                    "inserted"
                    if key not in before
                    else matched_action if key in after else "deleted"
                ),
                "extras": sorted(
                    f"{cell['column_name']}={cell['value']}"
                    for cell in extras[table, key]
                    if key in after
                ),
            }


def load_other_sheets(data_dir):
    def parse_date(text):
        try:
            return (
                date.fromisoformat(text)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "")
                else None
            )
        except ValueError:
            return None

    def to_json(value):
        if isinstance(value, dict):
            return (
                "{"
                + ",".join(
                    f"{to_json(key)}:{to_json(item)}" for key, item in value.items()
                )
                + "}"
            )
        if isinstance(value, list):
            return f"[{','.join(map(to_json, value))}]"
        return (
            value
            if isinstance(value, v.Number)
            else json.dumps(value, ensure_ascii=False)
        )

    payloads = {
        r["record_id"]: v.members(v.loads(r["payload"]))
        for r in stored(data_dir, "spider_records")
    }
    sheets = defaultdict(list)
    geocodes = _get_best_coordinates(data_dir)
    for record_id, payload in sorted(payloads.items()):
        sheet = v.text(payload.pop("SHEET", None))
        if (
            sheet
            and sheet not in ("restaurants", "menu_items")
            and v.text(payload, "uuid")
        ):
            sheets[sheet].append(
                {
                    "id": len(sheets[sheet]) + 1,
                    "record_id": record_id,
                    "payload": payload,
                }
            )
    for sheet, rows in sheets.items():
        for row, name, first_row, value in _extra_field_cells(
            rows, ("id", "latitude", "longitude", "location")
        ):
            inferred_type = next(
                dtype
                for pattern, dtype in TYPE_RULES[1:]
                if re.search(pattern, name.lower())
            )
            column_type = inferred_type if first_row["id"] == 1 else "text"
            is_text = (
                column_type in ("varchar", "text") and row["id"] >= first_row["id"]
            )
            yield {
                **{"sheet": sheet, "column_name": name, "column_type": column_type}
                | select_fields(row, "id", "record_id"),
                **dict(
                    zip(
                        ("latitude", "longitude"),
                        geocodes.get(v.text(row["payload"], "address"), (None, None)),
                    )
                ),
                "text_value": v.stored_form(v.text(value)) if is_text else None,
                "number_value": v.number(value) if column_type == "double" else None,
                "date_value": (
                    parse_date(v.text(value)) if column_type == "date" else None
                ),
                "json_value": (
                    to_json(value)
                    if column_type == "json" and isinstance(value, (dict, list))
                    else None
                ),
            }


def reconcile_hours(data_dir):
    intervals = group(opening_intervals(data_dir), lambda row: row["id"])
    providers = {
        row["id"]: row["provider"] for row in _read_unmerged_restaurants(data_dir)
    }
    for venue in _merge_restaurants(_read_unmerged_restaurants(data_dir)):
        latest_hours = {
            providers[member]: intervals[member]
            for member in sorted(venue["absorbed"])
            if member in intervals
        }
        providers_by_minute = [set() for _ in range(10080)]
        for provider, shifts in latest_hours.items():
            for shift in shifts:
                for minute in range(shift["open_minute"], shift["close_minute"]):
                    providers_by_minute[(shift["day_no"] * 1440 + minute) % 10080].add(
                        provider
                    )
        for open_providers, (start, *rest) in groupby(
            range(10080), providers_by_minute.__getitem__
        ):
            if open_providers:
                yield {
                    "venue_id": venue["id"],
                    "start_minute": start,
                    "end_minute": start + 1 + len(rest),
                } | {
                    "open_providers": sorted(open_providers),
                    "reporting": len(latest_hours),
                    "majority": 2 * len(open_providers) > len(latest_hours),
                }


def _merge_group(members):
    return members[0] | {
        "rating": mean(row["rating"] for row in members),
        "uuid": hashlib.md5(
            ", ".join(str(row["id"]) for row in members).encode()
        ).hexdigest(),
        "absorbed": [member for row in members for member in row["absorbed"]],
    }


def create_tables_from_records(data_dir):
    columns, first_record_ids = {}, {}
    for record_id, sheet, payload in read_valid_records(data_dir):
        for name, value in {
            column_name(key): value for key, value in payload.items()
        }.items():
            inferred_type = next(
                dtype
                for pattern, dtype in TYPE_RULES[sheet != "menu_items" :]
                if re.search(pattern, name.lower())
            )
            column_type = (
                inferred_type
                if first_record_ids.setdefault(sheet, record_id) == record_id
                else "text"
            )
            new_column = {
                "sheet": sheet,
                "column_name": name,
                "column_type": column_type,
                "first_record_id": record_id,
                "filled": 0,
            }
            columns.setdefault((sheet, name), new_column)["filled"] += value not in (
                None,
                "",
            )
    return columns.values()


def evolve_schema(data_dir):
    known_columns = "id provider uuid name address description rating scraping_date latitude longitude location types url"
    known_columns = [*known_columns.split(), "open_closed_time", "images"]
    records = [
        (record_id, payload)
        for record_id, sheet, payload in read_valid_records(data_dir)
        if sheet == "restaurants"
    ]
    new_columns = {}
    for record_id, payload in records:
        for name in map(column_name, payload):
            if name.lower() not in known_columns:
                new_columns.setdefault(name.lower(), (name, record_id))
    for record_id, payload in records:
        cells = {column_name(key).lower(): value for key, value in payload.items()}
        for key, (name, first_record_id) in new_columns.items():
            value = (
                None
                if record_id < first_record_id
                else v.stored_form(v.text(cells, key))
            )
            yield {"record_id": record_id, "column_name": name, "value": value}


def infer_column_types(data_dir):
    type_counts = defaultdict(Counter)
    for _, sheet, payload in read_valid_records(data_dir):
        for field, value in payload.items():
            non_digits = (
                None
                if v.text(value) is None
                else re.sub("[0-9]", "", v.text(value).strip())
            )
            type_counts[sheet, field][
                {"": "INT", ".": "FLOAT"}.get(non_digits, "TEXT")
            ] += (value is not None)
    for (sheet, field), counts in type_counts.items():
        widest_type = next(
            (dtype for dtype in ("TEXT", "FLOAT", "INT") if counts[dtype]), None
        )
        totals = {
            f"{dtype.lower()}_values": counts[dtype]
            for dtype in ("INT", "FLOAT", "TEXT")
        }
        yield {"sheet": sheet, "field": field, "column_type": widest_type, **totals}


def encode_json_columns(data_dir):
    def is_string_list(value):
        return isinstance(value, list) and all(type(item) is str for item in value)

    def to_compact_json(value):
        return json.dumps(value, ensure_ascii=False, separators=(",", ":"))

    for row in stored(data_dir, "restaurants"):
        list_columns = {name: v.loads(row[name]) for name in ("types", "images")}
        schedule, hours_json = v.loads(row["open_closed_time"]), None
        if isinstance(schedule, dict) and all(
            type(shifts) is str or is_string_list(shifts)
            for shifts in schedule.values()
        ):
            shifts_by_day = {day: schedule[day] for day in v.DAYS if day in schedule}
            hours_json = to_compact_json(
                {
                    day: shifts[0] if len(shifts) == 1 else shifts
                    for day, shifts in shifts_by_day.items()
                }
            )
        encoded = {
            name: to_compact_json(value) if is_string_list(value) else None
            for name, value in list_columns.items()
        }
        yield {"id": row["id"], **encoded, "open_closed_time": hours_json}


def opening_intervals(data_dir):
    def parse_interval(time_range):
        if time_range == "Open 24 hours":
            return 0, 1440
        matches = [
            re.fullmatch("([0-9]{1,2})(?::([0-5][0-9]))?(am|pm)?", bound.lower())
            for bound in time_range.split(" - ")
        ]
        if (
            len(matches) != 2
            or None in matches
            or not matches[1][3]
            or not all(1 <= int(m[1]) <= 12 for m in matches)
        ):
            return None
        start, end = (
            int(m[1]) % 12 * 60
            + int(m[2] or 0)
            + 720 * ((m[3] or matches[1][3]) == "pm")
            for m in matches
        )
        return start, end if end > start else end + 1440

    for row in stored(data_dir, "restaurants"):
        schedule = v.loads(row["open_closed_time"])
        for day_no, day in enumerate(v.DAYS):
            time_ranges = ",".join(
                v.texts(schedule, day) + [v.text(schedule, day) or ""]
            ).split(",")
            for start, end in set(
                v.present(
                    parse_interval(time_range.strip()) for time_range in time_ranges
                )
            ):
                yield {
                    "id": row["id"],
                    "day_no": day_no,
                    "open_minute": start,
                    "close_minute": end,
                }


def repair_encoding(data_dir):
    def fix_mojibake(value):
        try:
            return value and value.encode("latin-1").decode()
        except UnicodeError:
            return value

    for row in stored(data_dir, "menu_items"):
        repaired = {name: fix_mojibake(row[name]) for name in ("name", "description")}
        yield {
            "id": row["id"],
            **repaired,
            "repaired": repaired != select_fields(row, "name", "description"),
        }


def extract_html_fields(data_dir):
    for row in stored(data_dir, "pages"):
        page = v.tree(row["html"])
        links = page.findall(".//nav//a[@href]")
        yield {
            "page_id": row["page_id"],
            "title": v.inner(page.find(".//title")) or "",
            "heading": v.inner(page.find(".//h1")) or "",
            "lang": v.attribute(page, ".//html", "lang") or "",
            "advert": v.inner(page.find(".//div[@class='ad']")) or "",
            "links": [link.get("href") for link in links],
            "link_texts": [v.inner(link) for link in links],
        }
