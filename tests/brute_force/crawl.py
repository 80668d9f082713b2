"""Reference queries over captures. Each public ``Crawl`` method produces the rows of the query with the same name."""

import re
from collections import Counter, defaultdict
from itertools import count

from tests.brute_force import pages
from tests.brute_force import values as v
from tests.helpers import stored


def page_of(capture, step=0) -> tuple:
    kind = capture["kind"]
    chain = capture["chain"] if kind in ("suggest", "geocode", "listing") else None
    page_no = None if kind == "detail" else capture["page_no"] + step
    return (
        capture["provider"],
        capture["run_id"],
        kind,
        capture["entity_key"],
        chain,
        page_no,
    )


def select_fields(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


class Crawl:
    def __init__(self, data_dir: str):
        self._data_dir = data_dir
        self._captures = sorted(
            stored(data_dir, "captures"), key=lambda c: c["capture_id"]
        )
        self._usable = [
            c
            for c in self._captures
            if c["status"] == 200 and c["body"] and not pages.is_blocked(c)
        ]
        self._by_page = {page_of(c): c for c in self._usable}
        self._attempts = Counter(map(page_of, self._captures))
        latest_first = sorted(
            self._captures, key=lambda c: c["fetched_at"], reverse=True
        )
        self._run_dates = {
            (c["provider"], c["run_id"]): c["fetched_at"].date() for c in latest_first
        }
        geocodes = [g for g in stored(data_dir, "geocodes") if None not in g.values()]
        geocodes.sort(
            key=lambda g: (g["rank"], g["latitude"], g["longitude"]), reverse=True
        )
        self._points = {
            g["address"]: select_fields(g, "latitude", "longitude") for g in geocodes
        }

    def _current(self, provider=None, kind=None) -> list[dict]:
        matches = [
            c
            for c in self._by_page.values()
            if provider in (None, c["provider"]) and kind in (None, c["kind"])
        ]
        return sorted(matches, key=lambda c: c["capture_id"])

    def _detail(self, capture, entity):
        return self._by_page.get(
            (capture["provider"], capture["run_id"], "detail", entity, None, None)
        )

    def _gallery(self, provider, run_id, entity) -> dict:
        images = []
        for page_no in count(1):
            page = self._by_page.get(
                (provider, run_id, "photos", entity, None, page_no)
            )
            if page is None:
                return {"pages": page_no - 1, "complete": False, "images": images}
            images += pages.images(page)
            if not pages.has_next_page(page):
                return {"pages": page_no, "complete": True, "images": images}

    def _whole_gallery(self, capture, entity):
        gallery = self._gallery(capture["provider"], capture["run_id"], entity)
        return gallery["images"] if gallery["complete"] else None

    def _menu(self, provider):
        for c in self._current(provider):
            for pos, (uuid, restaurant_uuid, name, description, images) in enumerate(
                pages.menu(c)
            ):
                yield {
                    "capture_id": c["capture_id"],
                    "pos": pos,
                    "uuid": uuid,
                    "restaurant_uuid": restaurant_uuid,
                    "name": name or "",
                    "description": description or "",
                    "images": images,
                    "scraping_date": self._run_dates[provider, c["run_id"]],
                }

    def _hours(self, provider, single, read=pages.hours):
        for c in self._current(provider, "detail"):
            for day, shifts in read(c).items():
                hours_fields = {"hours": shifts[0]} if single else {"shifts": shifts}
                yield {
                    "capture_id": c["capture_id"],
                    "day": day,
                    "day_no": v.DAYS.index(day),
                    **hours_fields,
                }

    def _restaurant(self, capture, address, rating, types, images, **texts) -> dict:
        address = address and address.replace("Address:", "").strip()
        return {
            "capture_id": capture["capture_id"],
            **{
                name: v.stored_form(value)
                for name, value in {
                    "description": "",
                    **texts,
                    "address": address,
                }.items()
            },
            "rating": rating,
            "types": types,
            "images": images,
            "scraping_date": self._run_dates[capture["provider"], capture["run_id"]],
            **self._points.get(address, {"latitude": None, "longitude": None}),
        }

    def grubhub_menu(self):
        return self._menu("grubhub")

    def tripadvisor_menu(self):
        return self._menu("tripadvisor")

    def ubereats_menu(self):
        return self._menu("ubereats")

    def yelp_menu(self):
        return self._menu("yelp_com")

    def google_hours(self):
        return self._hours("google_restaurant", single=True)

    def google_hours_from_label(self):
        return self._hours("google_restaurant", single=True, read=pages.label_hours)

    def grubhub_hours(self):
        return self._hours("grubhub", single=True)

    def tripadvisor_hours(self):
        return self._hours("tripadvisor", single=True)

    def ubereats_hours(self):
        return self._hours("ubereats", single=False)

    def yelp_hours(self):
        return self._hours("yelp_com", single=False)

    def ingest_google(self):
        for c in self._current("google_restaurant", "detail"):
            page, url = v.tree(c["body"]), c["entity_key"]
            name = v.inner(page.find(".//h1"))
            address = v.attribute(
                page, ".//button[@data-item-id='address']", "aria-label"
            )
            rating = v.inner(
                page.find(
                    ".//div[@jsaction='pane.reviewChart.moreReviews']//div[@class='fontDisplayLarge']"
                )
            )
            category = v.inner(page.find(".//button[@jsaction='pane.rating.category']"))
            if None not in (
                name,
                address,
                rating,
                re.search(r"/@-?[0-9.]+,-?[0-9]", c["final_url"] or ""),
            ):
                types = [] if category is None else [category.strip()]
                images = self._whole_gallery(c, url) or []
                texts = {"uuid": v.content_key(url), "name": name.strip(), "url": url}
                yield self._restaurant(
                    c, address, v.number(rating), types, images, **texts
                )

    def ingest_grubhub(self):
        seen = set()
        for c in self._current("grubhub", "listing"):
            for pos, key, _, entry in pages.entries(c):
                detail = self._detail(c, key)
                if (
                    (c["run_id"], key) in seen
                    or not detail
                    or not isinstance(v.loads(detail["body"]), dict)
                ):
                    continue
                seen.add((c["run_id"], key))
                fields = (
                    "street_address",
                    "address_locality",
                    "address_region",
                    "postal_code",
                )
                description = v.text(entry, "description")
                yield {"pos": pos} | self._restaurant(
                    c,
                    "{} {}, {} {}".format(
                        *(v.text(entry, "address", field) or "" for field in fields)
                    ),
                    v.number(entry, "ratings", "rating_bayesian10_point"),
                    v.texts(entry, "cuisines"),
                    [pages.media_url(entry) or ""],
                    uuid=key,
                    name=v.text(entry, "name"),
                    description="" if description == "null" else description,
                    url=f"https://order.example/restaurant/{v.text(entry, 'merchant_url_path') or ''}/{key}",
                )

    def ingest_tripadvisor(self):
        for c in self._current("tripadvisor", "detail"):
            venue, gallery = pages.find_cached_restaurant(c), self._whole_gallery(
                c, c["entity_key"]
            )
            uuid = v.text(venue, "external_reference", "id")
            rating = v.number(venue, "reviewSummary", "rating")
            if uuid is None or gallery is None or not pages.has_session(c):
                continue
            rows = [parent.findall("div") for parent in v.tree(c["body"]).iter()]
            about = next(
                (
                    b.text
                    for row in rows
                    for a, b in zip(row, row[1:])
                    if "About" in (a.text or "")
                ),
                None,
            )
            tags = [
                tag
                for tag in v.items(venue, "topTags")
                if v.text(tag, "secondary_name") is None
            ]
            yield self._restaurant(
                c,
                v.text(venue, "localizedRealtimeAddress"),
                0.0 if rating == -1 else rating,
                v.present(v.text(tag, "tag", "localizedName") for tag in tags),
                gallery,
                uuid=uuid,
                name=v.text(venue, "name"),
                description=about,
                url=c["final_url"],
            )

    def ingest_ubereats(self):
        for c in self._current("ubereats", "listing"):
            for pos, key, _, entry in pages.entries(c):
                detail = self._detail(c, key)
                store = detail and pages.store(detail)
                fields = (
                    "streetAddress",
                    "addressLocality",
                    "addressRegion",
                    "postalCode",
                    "addressCountry",
                )
                address_parts = [v.text(store, "address", field) for field in fields]
                if None not in address_parts and not pages.is_shop(detail):
                    yield {"pos": pos} | self._restaurant(
                        c,
                        "{}, {}, {} {}, {}".format(*address_parts),
                        v.number(store, "aggregateRating", "ratingValue"),
                        v.texts(store, "servesCuisine"),
                        v.texts(store, "image")[-1:],
                        uuid=key,
                        name=v.text(entry, "title", "text"),
                        url=v.text(store, "@id"),
                    )

    def ingest_yelp(self):
        for c in self._current("yelp_com", "listing"):
            for pos, key, url, card in pages.entries(c):
                detail = self._detail(c, key)
                gallery = self._whole_gallery(c, key)
                if detail and gallery is not None:
                    description = v.attribute(
                        v.tree(detail["body"]),
                        ".//meta[@property='og:description']",
                        "content",
                    )
                    yield {"pos": pos} | self._restaurant(
                        c,
                        " ".join(v.texts(card, "addressLines")),
                        v.number(card, "rating"),
                        v.present(
                            v.text(category, "title")
                            for category in v.items(card, "categories")
                        ),
                        gallery,
                        uuid=key,
                        name=v.text(card, "name"),
                        description=(description or "").replace("Specialties:", ""),
                        url=url,
                    )

    def ingest_quarantine(self):
        def build_row(c, pos, entity, reasons):
            reason = next(
                (reason for reason, applies in reasons.items() if applies), None
            )
            return select_fields(c, "capture_id", "provider", "run_id", "kind") | {
                "pos": pos,
                "entity": entity,
                "reason": reason,
            }

        rows, seen = [], set()
        for c in self._current(kind="listing"):
            for pos, key, _, _ in pages.entries(c):
                detail = self._detail(c, key)
                reasons = {"no_entity": key is None, "no_detail": not detail}
                if detail and c["provider"] == "grubhub":
                    reasons["malformed"] = not isinstance(v.loads(detail["body"]), dict)
                    reasons["repeat"] = (c["run_id"], key) in seen
                    seen.add((c["run_id"], key))
                elif detail and c["provider"] == "ubereats":
                    fields = (
                        "streetAddress",
                        "addressLocality",
                        "addressRegion",
                        "postalCode",
                        "addressCountry",
                    )
                    store = pages.store(detail)
                    reasons["malformed"] = not isinstance(store, dict)
                    reasons["no_address"] = None in [
                        v.text(store, "address", field) for field in fields
                    ]
                    reasons["shop"] = pages.is_shop(detail)
                elif c["provider"] == "yelp_com":
                    reasons["gallery_incomplete"] = self._whole_gallery(c, key) is None
                rows.append(build_row(c, pos, key, reasons))
        for c in self._current("google_restaurant", "detail"):
            page = v.tree(c["body"])
            chart_xpath = ".//div[@jsaction='pane.reviewChart.moreReviews']"
            reasons = {
                "no_name": page.find(".//h1") is None,
                "no_address": v.attribute(
                    page, ".//button[@data-item-id='address']", "aria-label"
                )
                is None,
                "no_rating": page.find(f"{chart_xpath}//div[@class='fontDisplayLarge']")
                is None,
                "no_coordinates": not re.search(
                    r"/@-?[0-9.]+,-?[0-9]", c["final_url"] or ""
                ),
            }
            rows.append(build_row(c, 0, c["entity_key"], reasons))
        for c in self._current("tripadvisor", "detail"):
            reasons = {
                "malformed": not isinstance(pages.manifest(c), dict),
                "no_session": not pages.has_session(c),
                "no_id": v.text(
                    pages.find_cached_restaurant(c), "external_reference", "id"
                )
                is None,
                "gallery_incomplete": self._whole_gallery(c, c["entity_key"]) is None,
            }
            rows.append(build_row(c, 0, c["entity_key"], reasons))
        return [row for row in rows if row["reason"]]

    def delisted_restaurants(self):
        truncated_ids = {row["capture_id"] for row in self.missing_pages()}
        search_validity = {}
        searches_by_entity = defaultdict(set)
        for c in (c for c in self._captures if c["kind"] == "listing"):
            search, current = (
                c["provider"],
                c["run_id"],
                c["entity_key"],
            ), self._by_page.get(page_of(c))
            is_valid = (
                bool(current)
                and self._state(current) == "ok"
                and c["capture_id"] not in truncated_ids
            )
            search_validity[search] = search_validity.get(search, True) and is_valid
            for entity in (
                v.present(entry[1] for entry in pages.entries(c))
                if c is current
                else []
            ):
                searches_by_entity[c["provider"], entity].add(search)
        nonempty_searches = set().union(*searches_by_entity.values())
        for (provider, entity), searches in searches_by_entity.items():
            runs, places = [search[1] for search in searches], {
                search[2] for search in searches
            }
            later_searches = [
                s
                for s in search_validity
                if s[0] == provider and s[1] > max(runs) and s[2] in places
            ]
            valid_count = sum(
                search_validity[search] and search in nonempty_searches
                for search in later_searches
            )
            if later_searches:
                yield {
                    "provider": provider,
                    "entity": entity,
                    "first_run": min(runs),
                    "last_run": max(runs),
                } | {
                    "later_searches": len(later_searches),
                    "sound_searches": valid_count,
                    "status": "delisted" if valid_count else "unconfirmed",
                }

    def search_place_coverage(self):
        planned = {
            (row["provider"], row["place"])
            for row in stored(self._data_dir, "search_places")
        }
        runs, listed, detailed, places_by_entity = (defaultdict(set) for _ in range(4))
        for c in self._captures:
            if c["kind"] in ("suggest", "geocode", "listing"):
                runs[c["provider"], c["entity_key"]].add(c["run_id"])
        for (provider, _, entity), occurrences in self._sightings().items():
            for c, _ in occurrences:
                listed[provider, c["entity_key"]].add(entity)
                places_by_entity[provider, entity].add(c["entity_key"])
                if self._detail(c, entity):
                    detailed[provider, c["entity_key"]].add(entity)
        for key in planned | set(runs):
            exclusive = sum(
                len(places_by_entity[key[0], entity]) == 1 for entity in listed[key]
            )
            checks = {
                "never_searched": runs[key],
                "no_results": listed[key],
                "redundant": exclusive,
                "productive": False,
            }
            yield {
                **{"provider": key[0], "place": key[1], "planned": key in planned},
                **{"runs": len(runs[key]), "last_run": max(runs[key], default=None)},
                **{
                    "listed": len(listed[key]),
                    "detailed": len(detailed[key]),
                    "exclusive": exclusive,
                },
                "status": next(status for status in checks if not checks[status]),
            }

    def classify_captures(self):
        for c in self._captures:
            yield {
                **select_fields(c, "capture_id", "provider", "kind"),
                "state": self._state(c),
            }

    def _state(self, c) -> str:
        if pages.is_blocked(c):
            return "blocked"
        if c["status"] != 200:
            return "no_answer" if c["status"] is None else "http_error"
        if self._by_page.get(page_of(c)) is not c:
            return "superseded" if c["body"] else "empty"
        match c["provider"], c["kind"]:
            case (
                (_, "suggest" | "geocode")
                | ("grubhub", _)
                | ("ubereats" | "yelp_com", "listing")
            ):
                document = v.loads(c["body"])
            case "tripadvisor", "detail":
                document = pages.manifest(c)
            case "ubereats", "detail":
                document = pages.store(c)
            case _:
                document = {}
        return "ok" if isinstance(document, (dict, list)) else "malformed"

    def match_search_places(self):
        planned = {
            (row["provider"], row["place"])
            for row in stored(self._data_dir, "search_places")
        }
        for c in self._current(kind="suggest"):
            for pos, target in (
                pages.suggestions(c)
                if (c["provider"], c["entity_key"]) in planned
                else []
            ):
                yield {
                    **select_fields(c, "capture_id", "provider"),
                    "pos": pos,
                    "place": c["entity_key"],
                    "target": target,
                }

    def listing_links(self):
        for c in self._current():
            for link_kind, pos, url in pages.links(c):
                yield {
                    **select_fields(c, "capture_id", "provider", "run_id"),
                    "link_kind": link_kind,
                    "pos": pos,
                    "url": url,
                }

    def _sightings(self, provider=None) -> dict[tuple, list]:
        occurrences_by_entity = defaultdict(list)
        for c in self._current(provider, "listing"):
            for pos, entity, *_ in pages.entries(c):
                if entity is not None:
                    occurrences_by_entity[c["provider"], c["run_id"], entity].append(
                        (c, pos)
                    )
        return occurrences_by_entity

    def distinct_links(self):
        visits = Counter()
        for (_, run_id, url), occurrences in self._sightings(
            "google_restaurant"
        ).items():
            visits[run_id] += 1
            first = {
                "first_capture_id": occurrences[0][0]["capture_id"],
                "first_pos": occurrences[0][1],
            }
            yield {
                "run_id": run_id,
                "url": url,
                **first,
                "visit_order": visits[run_id],
                "times_seen": len(occurrences),
            }

    def attach_details(self):
        for (provider, run_id, entity), occurrences in self._sightings().items():
            yield {
                "provider": provider,
                "run_id": run_id,
                "entity_key": entity,
                "entries": len(occurrences),
                "first_listing_id": occurrences[0][0]["capture_id"],
                "detail_capture_id": v.at(
                    self._detail(occurrences[0][0], entity), "capture_id"
                ),
                "detail_attempts": self._attempts[
                    provider, run_id, "detail", entity, None, None
                ],
            }

    def missing_pages(self):
        for c in self._current():
            if pages.has_next_page(c) and page_of(c, 1) not in self._by_page:
                gap = {
                    "missing_page_no": c["page_no"] + 1,
                    "failed_attempts": self._attempts[page_of(c, 1)],
                }
                yield select_fields(
                    c, "capture_id", "provider", "run_id", "kind", "entity_key"
                ) | gap

    def collect_galleries(self):
        photos = [
            c
            for c in self._captures
            if c["kind"] == "photos" and c["provider"] not in ("grubhub", "ubereats")
        ]
        for key in {(c["provider"], c["run_id"], c["entity_key"]) for c in photos}:
            yield dict(zip(("provider", "run_id", "entity_key"), key)) | self._gallery(
                *key
            )

    def fallback_coordinates(self):
        axes = ("latitude", "longitude")
        for c in self._current("grubhub", "listing"):
            geocode = self._by_page.get(
                ("grubhub", c["run_id"], "geocode", c["entity_key"], c["chain"], 1)
            )
            for pos, key, _, entry in pages.entries(c):
                coords = {axis: v.number(entry, "address", axis) for axis in axes}
                centre = {
                    axis: v.number(v.loads(v.at(geocode, "body")), 0, axis)
                    for axis in axes
                }
                point = {
                    axis: centre[axis] if coords[axis] is None else coords[axis]
                    for axis in axes
                }
                yield {
                    "capture_id": c["capture_id"],
                    "pos": pos,
                    "uuid": key,
                    **point,
                    "from_centre": point != coords,
                }

    def flatten_json(self):
        for c in self._captures:
            for path, value in dict(pages.leaves(v.loads(c["body"]))).items():
                yield {"capture_id": c["capture_id"], "path": path, "value": value}

    def payload_drift(self):
        runs_by_kind = defaultdict(list)
        runs_by_path = defaultdict(list)
        for c in self._current():
            if isinstance(document := v.loads(c["body"]), (dict, list)):
                runs_by_kind[c["provider"], c["kind"]].append(c["run_id"])
                for path in dict(pages.leaves(document, wildcards=True)):
                    runs_by_path[c["provider"], c["kind"], path].append(c["run_id"])
        for (provider, kind, path), run_ids in runs_by_path.items():
            yield {
                "provider": provider,
                "kind": kind,
                "path": path,
                "captures": len(run_ids),
                "first_run": min(run_ids),
                "last_run": max(run_ids),
                "appeared": min(run_ids) > min(runs_by_kind[provider, kind]),
                "vanished": max(run_ids) < max(runs_by_kind[provider, kind]),
            }

    def crawl_depth(self):
        outlinks = defaultdict(set)
        for c in self._current("tripadvisor", "listing"):
            outlinks[c["run_id"], c["url"]] |= {
                (c["run_id"], url) for *_, url in pages.links(c)
            }
        seeds = self._current("tripadvisor", "suggest")
        frontier = {
            (c["run_id"], url)
            for c in seeds
            for _, url in pages.suggestions(c)
            if url is not None
        }
        fetched = {
            (c["run_id"], c["url"])
            for c in self._usable
            if c["provider"] == "tripadvisor"
        }
        visited, depth = set(), 0
        while frontier:
            for run_id, url in frontier:
                yield {
                    "run_id": run_id,
                    "url": url,
                    "depth": depth,
                    "captured": (run_id, url) in fetched,
                }
            visited |= frontier
            frontier, depth = {
                target for node in frontier for target in outlinks[node]
            } - visited, depth + 1

    def url_fields(self):
        for c in self._captures:
            url = c["final_url"] or ""
            fields = (
                next((part for part in url.split("/") if "@" in part), "")
                .replace("@", "")
                .split(",")
            )
            point = [v.number(fields, 0), v.number(fields, 1)]
            id_match = re.search("Restaurant_Review-g([0-9]+)-d([0-9]+)", url)
            parsed = [
                *([None, None] if None in point else point),
                *(id_match.groups() if id_match else [None, None]),
            ]
            yield dict(
                zip(
                    ("capture_id", "latitude", "longitude", "area_id", "detail_id"),
                    [c["capture_id"], *parsed],
                )
            )

    def stream_assemble_restaurants(self):
        listing_ids_by_entity = {}
        for c in (c for c in self._usable if c["provider"] == "yelp_com"):
            if c["kind"] in ("detail", "photos"):
                listing_ids_by_entity.setdefault((c["run_id"], c["entity_key"]), [])
            for _, entity, *_ in pages.entries(c) if c["kind"] == "listing" else []:
                listing_ids_by_entity.setdefault((c["run_id"], entity), []).append(
                    c["capture_id"]
                )
        for (run_id, entity), listing_ids in listing_ids_by_entity.items():
            run = {"provider": "yelp_com", "run_id": run_id}
            detail = self._detail(run, entity)
            gallery = self._whole_gallery(run, entity)
            missing = {
                "no_listing": not listing_ids,
                "no_detail": not detail,
                "gallery_incomplete": gallery is None,
            }
            yield {
                "run_id": run_id,
                "entity_key": entity,
                "listing_capture_id": min(listing_ids, default=None),
                "detail_capture_id": v.at(detail, "capture_id"),
                "image_count": None if gallery is None else len(gallery),
                "state": next((state for state in missing if missing[state]), "ready"),
            }
