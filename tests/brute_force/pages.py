"""Brute-force reference implementations for the saved-page jobs, using html.parser and XPath."""

import re
from datetime import UTC, timedelta
from functools import cache
from html.parser import HTMLParser
from xml.etree import ElementTree

from tests.brute_force.terms import KEY, fold, form, group_by, pick, trim, values

PATHS = {
    "address": "div[1]/div[5]",
    "roll_id": "div[1]/div[4]/span",
    "location_text": "div[1]/div[6]/div[1]",
    "land_use": "div[1]/div[6]/div[3]",
    "revaluation": "div[1]/div[6]/div[2]/span",
    "total_text": "div[2]/div[2]/span",
    "taxable_text": "div[2]/div[3]/span",
    "exempt_text": "div[2]/div[4]/span",
}
LABELS = {
    "area_code": "código área homogénea",
    "size_range": "rango superficie predial (en m²)",
    "fiscal_m2_text": "valor m² de terreno",
    "market_m2_text": "valor comercial m² de suelo",
}
CELLS = ("due_text", "currency", "balance_text")
CLOSED_BY_START_TAG = {
    "td": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tfoot": {"td", "tr", "tbody"},
    "li": {"li"},
    "option": {"option"},
}


class _TreeParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.builder = ElementTree.TreeBuilder()
        self.root = self.builder.start("document", {})
        self.open = ["document"]
        self.feed(html or "")
        self.close()
        self.handle_endtag("document")

    def handle_starttag(self, tag, attrs):
        while self.open[-1] in CLOSED_BY_START_TAG.get(tag, ()):
            self.builder.end(self.open.pop())
        self.builder.start(tag, {name: value or "" for name, value in attrs[::-1]})
        self.open.append(tag)
        if tag in ("br", "hr", "img", "input", "meta"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        while tag in self.open and self.builder.end(self.open.pop()).tag != tag:
            pass

    def handle_data(self, data):
        if self.open[-1] != "script":
            self.builder.data(data)


def _text(element):
    return None if element is None else trim("".join(element.itertext()))


def _find_labelled_value(root, label):
    for element in root.iter():
        direct_text = "".join(
            filter(None, [element.text, *(child.tail for child in element)])
        )
        if label in direct_text.lower():
            parent = next(parent for parent in root.iter() if element in list(parent))
            return _text(parent.find(".//div"))
    return None


@cache
def read_details(tables):
    pages = tables.rows("detail_pages")
    for page in pages:
        root = _TreeParser(page["html"]).root
        preview = root.find(".//*[@id='preview']")
        page["is_usable"] = preview is not None
        if page["is_usable"]:
            page.update(
                {name: _text(preview.find(path)) for name, path in PATHS.items()}
            )
            page.update(
                {
                    name: _find_labelled_value(root, label)
                    for name, label in LABELS.items()
                }
            )
    return pages


@cache
def read_statements(tables):
    pages = tables.rows("treasury_pages")
    for page in pages:
        table = _TreeParser(page["html"]).root.find(".//table[@id='example']")
        rows = (
            []
            if table is None
            else [row.findall("td") for row in table.findall("tbody/tr")]
        )
        page["is_usable"] = table is not None
        page["body_rows"] = [
            {"row_no": n, "n_cells": len(row)}
            | pick(dict(zip(CELLS, map(_text, row[4:]))), *CELLS)
            for n, row in enumerate(rows, 1)
        ]
    return pages


def detail_fields(tables):
    return [
        pick(p, "page_id", *KEY, "is_usable", *PATHS, *LABELS)
        for p in read_details(tables)
    ]


def positional_fields(tables):
    return [pick(page, "page_id", "is_usable", *PATHS) for page in read_details(tables)]


def labelled_fields(tables):
    return [
        pick(page, "page_id", "is_usable", *LABELS) for page in read_details(tables)
    ]


def nested_tables(tables):
    return [
        pick(page, "page_id", "is_usable", "body_rows")
        for page in read_statements(tables)
    ]


def treasury_rows(tables):
    for page in read_statements(tables):
        for row in page["body_rows"]:
            yield pick(page | row, "page_id", "row_no", *KEY, "n_cells", *CELLS)


def options(tables):
    for page in tables.rows("menu_pages"):
        root = _TreeParser(page["html"]).root
        listboxes = root.findall(".//ul[@role='listbox']")
        menus = [e for e in root.iter() if e.tag == "select" or e in listboxes]
        for list_no, menu in enumerate(menus, 1):
            is_select = menu.tag == "select"
            for option_no, item in enumerate(
                menu.iter("option" if is_select else "li"), 1
            ):
                yield {
                    "page_id": page["page_id"],
                    "list_no": list_no,
                    "option_no": option_no,
                    "list_name": menu.get("id", menu.get("name")),
                    "option_value": (
                        item.get("value", _text(item)) if is_select else None
                    ),
                    "option_label": is_select and item.get("label") or _text(item),
                    "form_field": menu.get("name") if is_select else None,
                    "value_attribute": item.get("value") if is_select else None,
                }


def catalogue(tables):
    for option in options(tables):
        del option["form_field"], option["value_attribute"]
        yield {**option, "folded_label": fold(option["option_label"])}


def list_option_occurrences(tables):
    pages = {page["page_id"]: page for page in tables.rows("menu_pages")}
    rows = [pages[option["page_id"]] | option for option in options(tables)]
    return sorted(
        rows, key=lambda r: values(r, ["fetched_at", "page_id", "list_no", "option_no"])
    )


def crosswalk(tables):
    records_by_name = {}
    for option in list_option_occurrences(tables):
        label = option["option_label"]
        match = re.fullmatch(r"(.*) \[([0-9]{1,9})\]", label, re.DOTALL)
        if not trim(option["option_value"]):
            continue
        if option["list_name"] == "comunaSeleccionada":
            records_by_name.setdefault(form(label), {}).update(
                commune_name=label, region_name=option["chosen"]
            )
        elif option["list_name"] == "comunas" and match:
            record = records_by_name.setdefault(form(match[1]), {})
            record.update(treasury_label=label, treasury_code=int(match[2]))
    known_names = {form(commune["commune_name"]) for commune in tables.rows("communes")}
    for name, record in records_by_name.items():
        fields = pick(
            record, "commune_name", "region_name", "treasury_label", "treasury_code"
        )
        yield {"name_form": name, **fields, "in_dictionary": name in known_names}


def _is_incomplete(page):
    if "body_rows" in page:
        return any(row["n_cells"] < 7 for row in page["body_rows"])
    return not all(
        values(page, ["roll_id", "total_text", "area_code", "market_m2_text"])
    )


def health(tables):
    for portal, pages in ("detail", read_details(tables)), (
        "treasury",
        read_statements(tables),
    ):
        usable = group_by(page for page in pages if page["is_usable"])
        dated_pages = [
            page | {"day": page["fetched_at"].astimezone(UTC).date()} for page in pages
        ]
        for (fetch_day,), day_pages in group_by(dated_pages, ["day"]).items():
            failed = [page for page in day_pages if not page["is_usable"]]
            unrecovered = [
                page
                for page in failed
                if all(
                    other["fetched_at"] < page["fetched_at"]
                    for other in usable[values(page)]
                )
            ]
            yield {
                "portal": portal,
                "fetch_day": fetch_day,
                "n_pages": len(day_pages),
                "n_blank": sum(not trim(page["html"]) for page in failed),
                "n_unusable": sum(bool(trim(page["html"])) for page in failed),
                "n_incomplete": sum(
                    page["is_usable"] and _is_incomplete(page) for page in day_pages
                ),
                "n_lost_keys": len(group_by(unrecovered)),
            }


def service_times(tables):
    portals = [
        group_by(read(tables), ["request_id"])
        for read in (read_details, read_statements)
    ]
    for request in tables.query("SELECT DISTINCT * FROM report_requests"):
        requested_at = request["requested_at"]
        detail_times, statement_times = (
            [
                page["fetched_at"]
                for page in pages[(request["request_id"],)]
                if page["is_usable"]
                and requested_at
                <= page["fetched_at"]
                <= requested_at + timedelta(minutes=30)
            ]
            for pages in portals
        )
        first_times = min(detail_times, default=None), min(
            statement_times, default=None
        )
        yield {
            "request_id": request["request_id"],
            "n_detail_pages": len(detail_times),
            "n_treasury_pages": len(statement_times),
            "first_detail_at": first_times[0],
            "first_treasury_at": first_times[1],
            "wait_seconds": (
                (max(first_times) - requested_at).seconds if all(first_times) else None
            ),
        }
