"""Brute-force reference implementations for the roll's JSON indexes and master table upsert."""

import json

from lotledger.plans.roll_sql import NATIONAL_ROLL_LOAD, ROLL_INDEX_EXPORT
from lotledger.plans.terms_sql import DEDUPLICATED_SNAPSHOTS
from tests.brute_force.terms import (
    KEY,
    PERIOD,
    group_by,
    get_latest_by_key,
    pick,
    pieces,
    trim,
    values,
)

FIELD_BITS = {
    "tax_year": 32,
    "semester": 32,
    "refuse_flag": None,
    "address": None,
    "series_code": None,
    "quarterly_tax": 64,
    "assessed_total": 64,
    "assessed_exempt": 64,
    "exemption_end_year": 32,
    "location_code": None,
    "use_code": None,
}


def _parse_members(document):
    try:
        parsed = json.loads(
            document, object_pairs_hook=tuple, parse_constant={"NaN": None}.__getitem__
        )
    except (ValueError, KeyError):
        return ()
    return parsed if isinstance(parsed, tuple) else ()


def _validate_field_value(value, bit_width):
    if bit_width is None:
        return value if isinstance(value, str) else None
    return value if type(value) is int and value.bit_length() < bit_width else None


def index_entries(tables):
    for file in tables.rows("index_files"):
        text = file["json_text"]
        is_jsonl = file["file_name"].endswith(".jsonl")
        documents = filter(trim, text.split("\n")) if is_jsonl else [text]
        members = [
            member for document in documents for member in _parse_members(document)
        ]
        for entry_no, (key, value) in enumerate(members, 1):
            record = dict(value) if isinstance(value, tuple) else {}
            yield {
                "file_name": file["file_name"],
                "entry_no": entry_no,
                "property_key": key,
                **dict(zip(KEY, pieces(key, 3)[::-1])),
                **{
                    name: _validate_field_value(record.get(name), bits)
                    for name, bits in FIELD_BITS.items()
                },
            }


def index_keys(tables):
    for entry in index_entries(tables):
        yield pick(entry, "file_name", "entry_no", "property_key", *KEY[::-1])


def index_lines(tables):
    for row in tables.query(ROLL_INDEX_EXPORT):
        entry = {row["property_key"]: pick(row, *KEY, *FIELD_BITS)}
        yield {
            "json_line": json.dumps(entry, ensure_ascii=False, separators=(",", ":"))
        }


def master(tables):
    stored = get_latest_by_key(tables.rows(DEDUPLICATED_SNAPSHOTS), *PERIOD)
    merged = {key: (row, "kept") for key, row in stored.items()}
    for key, incoming in get_latest_by_key(
        tables.query(NATIONAL_ROLL_LOAD), *PERIOD, "line_id"
    ).items():
        if key not in stored:
            merged[key] = incoming, "inserted"
        elif values(incoming, PERIOD) >= values(stored[key], PERIOD):
            merged[key] = incoming, "updated"
    for row, outcome in merged.values():
        yield {**pick(row, *KEY, *FIELD_BITS), "outcome": outcome}


def restored(tables):
    archived = sorted(
        index_entries(tables), key=lambda row: (row["file_name"], row["entry_no"])
    )
    entries = [row | {"origin": "archive"} for row in archived]
    entries += [row | {"origin": "export"} for row in tables.query(ROLL_INDEX_EXPORT)]
    for group_key, rows in group_by(entries, [*KEY, *PERIOD]).items():
        if None not in group_key and group_key[-1] in (1, 2):
            yield pick(rows[-1], *KEY, *FIELD_BITS, "origin") | {"n_entries": len(rows)}
