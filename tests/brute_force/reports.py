"""Brute-force reference implementations for valuations, statements and per-request reports."""

from datetime import UTC, datetime

from lotledger.plans.matching_sql import ADDRESS_RESOLUTION
from lotledger.plans.terms_sql import CURRENT_ROLL, LATEST_CAPTURES, LATEST_DETAILS
from tests.brute_force import terms
from tests.brute_force.documents import histories, mined_files
from tests.brute_force.pages import CELLS, LABELS, PATHS, read_details, read_statements
from tests.brute_force.terms import (
    KEY,
    group_by,
    get_latest_by_key,
    money,
    pesos,
    pick,
    trim,
    values,
)

BLOCK = KEY[:2]
CUTOFF = datetime(2025, 5, 1, tzinfo=UTC)


def _get_latest_usable_pages(pages):
    return get_latest_by_key(
        (page for page in pages if page["is_usable"]), "fetched_at", "page_id"
    )


def _parse_valuation(page):
    fiscal = money(page.get("fiscal_m2_text"))
    market = money(page.get("market_m2_text"))
    display = percentage = None
    if market is not None:
        display = f"{int(terms.round_half_up(market * 39235, 0)):_}".replace("_", ".")
    if market and fiscal is not None:
        percentage = terms.round_half_up(
            terms.DECIMAL_CONTEXT.divide(100 * fiscal, market * 39235), 2
        )
    return {
        **pick(page, "roll_id", "location_text", "land_use", "revaluation"),
        **{
            f"assessed_{k}": pesos(page.get(f"{k}_text"))
            for k in ("total", "taxable", "exempt")
        },
        **pick(page, "area_code"),
        **{
            name: page.get(name) or "NO APLICA"
            for name in ("size_range", "fiscal_m2_text")
        },
        **pick(page, "market_m2_text"),
        "market_m2_display": display,
        "fiscal_to_market_pct": percentage,
    }


def valuations(tables):
    for page in _get_latest_usable_pages(read_details(tables)).values():
        block, lot = terms.pieces(page["roll_id"], 2)
        yield {
            **pick(page, *KEY),
            "shown_block": block,
            "shown_lot": lot,
            **_parse_valuation(page),
        }


def merged_details(tables):
    stored = [
        row
        | {
            "origin": "stored",
            "origin_id": row["detail_id"],
            "read_at": row["captured_at"],
        }
        for row in tables.rows(LATEST_DETAILS)
    ]
    fetched = [
        page
        | {
            "origin": "page",
            "origin_id": page["page_id"],
            "read_at": page["fetched_at"],
        }
        for page in _get_latest_usable_pages(read_details(tables)).values()
    ]
    for row in get_latest_by_key(stored + fetched, "read_at").values():
        text_fields = {
            name: trim(row[name]) for name in [*PATHS, *LABELS] if name != "address"
        }
        yield pick(row, *KEY, "origin", "origin_id", "read_at") | text_fields


def reconciliation(tables):
    roll = get_latest_by_key(tables.rows(CURRENT_ROLL))
    details = _get_latest_usable_pages(read_details(tables))
    for key in roll | details:
        row, page = roll.get(key, {}), details.get(key, {})
        totals = row.get("assessed_total"), pesos(page.get("total_text"))
        difference = None if None in totals else totals[1] - totals[0]
        status = {None: "unreadable", 0: "equal"}.get(difference, "differs")
        addresses = [
            terms.form(side["address"])
            for side in (row, page)
            if trim(side.get("address"))
        ]
        yield {
            **dict(zip(KEY, key)),
            "status": status if row and page else "roll_only" if row else "portal_only",
            "roll_total": totals[0],
            "portal_total": totals[1],
            "difference": difference,
            "address_agrees": (
                addresses[0] == addresses[1] if len(addresses) == 2 else None
            ),
        }


def _get_owed_instalments(page):
    return [
        page | row | {"due_date": due_date, "balance": money(row["balance_text"])}
        for row in page.get("body_rows", [])
        if all(values(row, CELLS)) and row["balance_text"] != "0"
        if (due_date := terms.parse_date(row["due_text"]))
    ]


def records(tables):
    details = _get_latest_usable_pages(read_details(tables))
    ledgers = _get_latest_usable_pages(read_statements(tables))
    certificates = group_by(
        file for file in mined_files(tables) if file["status"] == "ok"
    )
    assessment_cols = ("tax_year", "semester", "amount")
    owed_cols = ("row_no", "due_date", *CELLS[1:], "balance")
    for lot in tables.rows(CURRENT_ROLL):
        page, ledger = details.get(values(lot), {}), ledgers.get(values(lot), {})
        assessments = sorted(
            values(file, assessment_cols) for file in certificates[values(lot)]
        )
        yield {
            **pick(lot, *KEY),
            "roll_address_form": lot["address"] and terms.form(lot["address"]),
            "detail_page_id": page.get("page_id"),
            "treasury_page_id": ledger.get("page_id"),
            **pick(page, *PATHS, *LABELS),
            "owed": [pick(row, *owed_cols) for row in _get_owed_instalments(ledger)],
            "assessments": [
                dict(zip(assessment_cols, assessment)) for assessment in assessments
            ],
        }


def statements(tables):
    for page in _get_latest_usable_pages(read_statements(tables)).values():
        owed = _get_owed_instalments(page)
        overdue = [
            row | {"status": "overdue"}
            for row in owed
            if row["due_date"] <= terms.TODAY
        ]
        upcoming = [
            row | {"status": "next_due"}
            for row in owed
            if row["due_date"] > terms.TODAY
        ]
        for row in overdue + sorted(upcoming, key=lambda row: row["due_date"])[:1]:
            yield pick(row, *KEY, "row_no", "status", "due_date", *CELLS[1:], "balance")


def refreshed_ledger(tables):
    stored = [
        rows[0]
        | {"origin": "stored", "read_at": rows[0]["captured_at"], "body_rows": rows}
        for rows in group_by(tables.rows(LATEST_CAPTURES)).values()
    ]
    fetched = [
        page | {"origin": "page", "read_at": page["fetched_at"]}
        for page in _get_latest_usable_pages(read_statements(tables)).values()
    ]
    for statement in get_latest_by_key(stored + fetched, "read_at").values():
        for row in statement["body_rows"]:
            cells = {name: trim(row[name]) for name in CELLS}
            yield pick(statement | row, *KEY, "row_no", "origin", "read_at") | cells


def _get_requested_properties(tables):
    resolved = tables.query(f"FROM ({ADDRESS_RESOLUTION}) WHERE status = 'ok'")
    return [pick(request, "request_id", *KEY) for request in resolved]


def neighbours(tables):
    lots_by_block = group_by(tables.query(f"FROM {CURRENT_ROLL} ORDER BY lot"), BLOCK)
    details = _get_latest_usable_pages(read_details(tables))
    for subject in _get_requested_properties(tables):
        for lot in lots_by_block[values(subject, BLOCK)]:
            page = details.get(values(lot), {})
            yield subject | {
                "lot": lot["lot"],
                "address": page.get("address"),
                "assessed_total": pesos(page.get("total_text")),
                "is_subject": lot["lot"] == subject["lot"],
            }


def reports(tables):
    details = _get_latest_usable_pages(read_details(tables))
    series = get_latest_by_key(histories(tables))
    due = group_by(statements(tables), [*KEY, "status"])
    lots_by_request = group_by(neighbours(tables), ["request_id"])
    for subject in _get_requested_properties(tables):
        key = values(subject)
        history = series.get(key, {"labels": [], "amounts": []})
        yield {
            **subject,
            **(
                _parse_valuation(details[key])
                if key in details
                else dict.fromkeys(_parse_valuation({}))
            ),
            **{
                status: [
                    pick(row, "due_date", "currency", "balance")
                    for row in due[*key, status]
                ]
                for status in ("overdue", "next_due")
            },
            "history": {"labels": history["labels"], "values": history["amounts"]},
            "comparables": [
                pick(lot, "lot", "address", "assessed_total", "is_subject")
                for lot in lots_by_request[(subject["request_id"],)]
            ],
        }


def stale_reports(tables):
    new_detail_keys, new_statement_keys = (
        {
            key
            for key, page in _get_latest_usable_pages(read(tables)).items()
            if page["fetched_at"] >= CUTOFF
        }
        for read in (read_details, read_statements)
    )
    new_file_keys = {
        values(file) for file in mined_files(tables) if file["modified_at"] >= CUTOFF
    }
    requested_at = {
        row["request_id"]: row["requested_at"] for row in tables.rows("report_requests")
    }
    other_lots = group_by(
        (lot for lot in neighbours(tables) if not lot["is_subject"]), ["request_id"]
    )
    for subject in _get_requested_properties(tables):
        block_neighbours = other_lots[(subject["request_id"],)]
        flags = {
            "new_detail": values(subject) in new_detail_keys,
            "new_neighbour": any(
                values(lot) in new_detail_keys for lot in block_neighbours
            ),
            "new_statement": values(subject) in new_statement_keys,
            "new_certificate": values(subject) in new_file_keys,
        }
        if requested_at[subject["request_id"]] < CUTOFF and any(flags.values()):
            yield subject | flags


def answers(tables):
    reports_by_id = {report["request_id"]: report for report in reports(tables)}
    roll = get_latest_by_key(tables.rows(CURRENT_ROLL))
    roll_fields = {"year": "tax_year", "semester": "semester", "address": "address"}
    for request in tables.query(ADDRESS_RESOLUTION):
        roll_row, report = roll.get(values(request), {}), reports_by_id.get(
            request["request_id"], {}
        )
        response = pick(request, "request_id", "status", *KEY)
        response |= {
            f"roll_{name}": roll_row.get(field) for name, field in roll_fields.items()
        }
        response["roll_total"] = roll_row.get("assessed_total")
        columns = next(iter(reports_by_id.values()))
        yield response | {
            name: report.get(name) for name in columns if name not in response
        }


def page_plan(tables):
    requested_at = {
        row["request_id"]: row["requested_at"] for row in tables.rows("report_requests")
    }
    portals = {
        "detail": (neighbours, read_details),
        "treasury": (_get_requested_properties, read_statements),
    }
    for portal, (get_required_properties, read) in portals.items():
        pages = group_by(read(tables))
        for key, requests in group_by(get_required_properties(tables)).items():
            needed_at = max(requested_at[request["request_id"]] for request in requests)
            usable_times = [
                page["fetched_at"] for page in pages[key] if page["is_usable"]
            ]
            attempts = [
                page["is_usable"]
                for page in pages[key]
                if page["fetched_at"] >= needed_at
            ]
            statuses = dict(
                fresh=any(attempts),
                given_up=len(attempts) >= 5,
                retry=attempts,
                stale=usable_times,
            )
            yield {
                "portal": portal,
                **dict(zip(KEY, key)),
                "n_requests": len(requests),
                "needed_at": needed_at,
                "last_usable_at": max(usable_times, default=None),
                "n_failed": attempts.count(False),
                "status": next(filter(statuses.get, statuses), "missing"),
            }
