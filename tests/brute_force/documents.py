"""Brute-force reference implementations for the certificate jobs, parsing PDFs line by line."""

import math
import re
from itertools import pairwise, product

import numpy as np

from lotledger.plans.certificates_sql import CERTIFICATE_INVENTORY
from lotledger.plans.terms_sql import CERTIFIED_TOTALS, CURRENT_ROLL
from tests.brute_force.pages import list_option_occurrences
from tests.brute_force.terms import (
    KEY,
    PERIOD,
    SPACES,
    form,
    group_by,
    integer,
    pick,
    pieces,
    values,
)

STATEMENT = re.compile(
    "AVAL[ÚU]O TOTAL al (?P<half>primer|segundo) semestre de (?P<year>[0-9]{4})"
    f"[{SPACES}]*:[$][{SPACES}]*(?P<amount>[0-9.,]+)"
)


def parse_first_statement(text):
    match = STATEMENT.search(text)
    if match is None:
        return {
            "status": "no_statement",
            "tax_year": None,
            "semester": None,
            "amount": None,
        }
    amount = integer("".join(filter(str.isdigit, match["amount"])))
    return {
        "status": "bad_amount" if amount is None else "ok",
        "tax_year": int(match["year"]),
        "semester": ["primer", "segundo"].index(match["half"]) + 1,
        "amount": amount,
    }


def _extract_page_texts(content):
    if not content.startswith(b"%PDF-") or b"%%EOF" not in content:
        return None
    pages = []
    for line in content.decode("cp1252").split("\n"):
        if line == "stream":
            pages.append("")
        elif line.startswith("("):
            pages[-1] += re.sub(r"\\(.)", r"\1", line[1 : line.rindex(") Tj")]) + "\n"
    return pages


def pages_of_all_files(tables):
    for file in tables.rows("certificate_files"):
        pages = _extract_page_texts(file["file_bytes"])
        numbered_pages = [(0, None)] if pages is None else enumerate(pages, 1)
        for page_no, text in numbered_pages:
            page = {
                "file_path": file["file_path"],
                "page_no": page_no,
                "page_text": text,
            }
            yield {**page, "failure": None if page_no else "damaged"}


def _get_pdfs_by_path(tables):
    return {file["file_path"]: file for file in tables.query(CERTIFICATE_INVENTORY)}


def page_texts(tables):
    pdfs = _get_pdfs_by_path(tables)
    for page in pages_of_all_files(tables):
        if page["file_path"] in pdfs:
            keyed_page = page | pdfs[page["file_path"]]
            yield pick(keyed_page, "file_path", "page_no", *KEY, "page_text", "failure")


def mined_files(tables):
    pages = group_by(page_texts(tables), ["file_path"])
    for path, file in _get_pdfs_by_path(tables).items():
        parsed = parse_first_statement(
            "".join(page["page_text"] or "" for page in pages[(path,)])
        )
        if None in values(file):
            parsed["status"] = "keyless"
        elif file["is_damaged"]:
            parsed["status"] = "damaged"
        yield pick(file, "file_path", "modified_at", *KEY) | parsed


def histories(tables):
    for files in group_by(
        f for f in mined_files(tables) if f["status"] != "keyless"
    ).values():
        recent = [
            f for f in files if f["status"] == "ok" and 2020 <= f["tax_year"] <= 2025
        ]
        points = sorted(values(file, [*PERIOD, "amount"]) for file in recent)
        yield {
            **pick(files[0], *KEY),
            "n_files": len(files),
            "labels": [f"{year} - {semester}" for year, semester, _ in points],
            "amounts": [amount for *_, amount in points],
        }


def newest_certificates(tables):
    valid_files = (file for file in mined_files(tables) if file["status"] == "ok")
    for files in group_by(valid_files, KEY + PERIOD).values():
        latest = max(files, key=lambda file: values(file, ["modified_at", "file_path"]))
        record = pick(latest, *KEY, *PERIOD, "amount", "file_path", "modified_at")
        yield {**record, "n_files": len(files)}


def offered_grid(tables):
    semesters = (
        opt
        for opt in list_option_occurrences(tables)
        if opt["form_field"] == "semestreCertifAnt"
    )
    offered = {(integer(opt["chosen"]), opt["value_attribute"]) for opt in semesters}
    for lot, year, semester in product(
        tables.rows(CURRENT_ROLL), range(2020, 2026), (1, 2)
    ):
        is_offered = (year, str(semester)) in offered
        yield {
            **pick(lot, *KEY),
            "tax_year": year,
            "semester": semester,
            "is_offered": is_offered,
        }


def fetch_plan(tables):
    stored = group_by(
        (f for f in _get_pdfs_by_path(tables).values() if not f["is_damaged"]),
        KEY + PERIOD,
    )
    for row in offered_grid(tables):
        missing_status = "to_fetch" if row.pop("is_offered") else "not_offered"
        yield {
            **row,
            "status": "held" if values(row, KEY + PERIOD) in stored else missing_status,
        }


def repeat_index(tables):
    totals = tables.query(f"FROM {CERTIFIED_TOTALS} ORDER BY period")
    for (commune,), commune_totals in group_by(totals, ["commune_code"]).items():
        pairs = [
            (
                values(earlier, PERIOD),
                values(later, PERIOD),
                later["amount"] / earlier["amount"],
            )
            for series in group_by(commune_totals).values()
            for earlier, later in pairwise(series)
        ]
        if not pairs:
            continue
        linked = [min(pairs)[0]]
        for period in linked:
            linked.extend(
                {p for *edge, _ in pairs if period in edge for p in edge} - set(linked)
            )
        design = np.array(
            [[(p == end) - (p == start) for p in linked] for start, end, _ in pairs]
        )
        log_levels = np.linalg.lstsq(
            design[:, 1:], [math.log(ratio) for *_, ratio in pairs]
        )[0]
        for period, log_level, column in zip(linked, [0, *log_levels], design.T):
            fit = {
                "index_value": 100 * math.exp(log_level),
                "n_pairs": int(abs(column).sum()),
            }
            yield {"commune_code": commune, **dict(zip(PERIOD, period)), **fit}


def placements(tables):
    communes = tables.query(
        "FROM communes WHERE commune_name IS NOT NULL ORDER BY ord DESC"
    )
    codes = {
        form(commune["commune_name"]): commune["commune_code"] for commune in communes
    }
    for file in tables.rows("certificate_files"):
        path = file["file_path"]
        pages = _extract_page_texts(file["file_bytes"])
        text, (*folders, name) = "".join(pages or []), path.split("/")
        fields = dict(
            line.split(":", 1) for line in reversed(text.split("\n")) if ":" in line
        )
        key = [codes.get(form(fields.get("Comuna", ""))), *pieces(fields.get("Rol"), 2)]
        year, semester = values(parse_first_statement(text), PERIOD)
        partitions = dict(
            folder.split("=", 1) for folder in reversed(folders) if "=" in folder
        )
        path_key = [integer(partitions.get(column)) for column in KEY]
        stem = f"certificado_aval_ant_{year}_{semester}"
        is_identified = None not in (*key, year)
        error_flags = {
            "damaged": pages is None,
            "unidentified": not is_identified,
            "stray": None in path_key,
            "wrong_property": path_key != key,
            "misnamed": not (name.startswith(stem) and name.endswith(".pdf")),
        }
        target_path = "commune_code={}/block={}/lot={}/{}.pdf".format(*key, stem)
        yield dict(
            zip(["file_path", *KEY, *PERIOD], [path, *key, year, semester]),
            status=next(filter(error_flags.get, error_flags), "in_place"),
            target_path=target_path if is_identified else None,
        )
