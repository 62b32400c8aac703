"""Test data builders for roll lines, pages and PDFs. All content, valid or not, is synthetic."""

from datetime import UTC, datetime, timedelta

LABELS = {
    "area_code": "C&oacute;digo Área Homogénea",
    "size_range": "RANGO SUPERFICIE PREDIAL (EN M&sup2;):",
    "fiscal_m2_text": "Valor m² de Terreno",
    "market_m2_text": "Valor comercial m² de suelo (2022)",
}


def timestamp_at(minutes: float = 0) -> datetime:
    """Return the timestamp ``minutes`` after 2025-05-01 00:00 UTC."""
    return datetime(2025, 5, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def key(lot=1, block=1, commune_code=15108) -> dict:
    return {"commune_code": commune_code, "block": block, "lot": lot}


def roll_line(
    lot=1,
    block=1,
    commune_code=15108,
    period="20251",
    address="PRAT 10",
    total=1000,
    exempt=0,
    end_year=0,
    use="H",
) -> str:
    prefix = f"{commune_code:0>5}{period}A------{address:<40}{block:0>5}{lot:0>5}"
    return f"{prefix}N{25:013}{total:>15}{exempt:>15}{end_year:>4}U{use}"


def build_line_rows(*lines: str, file_name="roll.txt", first_id=1) -> list[dict]:
    numbered_lines = enumerate(lines, first_id)
    return [
        {"line_id": n, "file_name": file_name, "line_text": line}
        for n, line in numbered_lines
    ]


def build_detail_page(**fields: str | None) -> str:
    def render_element(tag: str, name: str) -> str:
        return "" if fields.get(name) is None else f"<{tag}>\n {fields[name]} </{tag}>"

    def render_amount(name: str) -> str:
        return f"<div>Monto<br>{render_element('span', name)}</div>"

    labelled_html = "".join(
        f"<div><label>{label}</label>{render_element('div', name)}</div>"
        for name, label in LABELS.items()
        if fields.get(name) is not None
    )
    return (
        "<html><head><script>x = '<div id=\"preview\"><b>Valor m² de Terreno</b>'</script></head>"
        "<body><!-- <div id=preview> --><DIV class='a>b' ID=preview>"
        f"<div><div></div><hr><div></div><div></div>{render_amount('roll_id')}"
        f"<div>{fields.get('address') or ''}</div>"
        f"<div><div>URBANA</div>{render_amount('revaluation')}{render_element('div', 'land_use')}</div></div>"
        f"<div><div></div>{render_amount('total_text')}"
        f"{render_amount('taxable_text')}{render_amount('exempt_text')}</div>"
        f"<div>{labelled_html}</div></DIV></body></html>"
    )


def build_treasury_page(rows: list[tuple], closed: bool = True) -> str:
    """Build a statement page whose rows end with the given cells, with optional closing tags."""
    end_cell, end_row = ("</td>", "</tr>") if closed else ("", "")
    body = "".join(
        "<tr>"
        + "".join(f"<td>{c or ''}{end_cell}" for c in ("<input>", "", 1, 2, *row))
        + end_row
        for row in rows
    )
    return (
        "<table id=other><tbody><tr><td>1</td></tr></tbody></table>"
        f'<table id="example"><thead><tr><th>Vence</th></tr></thead><tbody>{body}</tbody>'
        "<tfoot><tr><td colspan=7>Fin</td></tr></tfoot></table>"
    )


def format_assessment_line(year=2024, semester=1, amount="1.000") -> str:
    ordinal = "primer" if semester == 1 else "segundo"
    return f"AVALÚO TOTAL al {ordinal} semestre de {year} :$ {amount}"


def build_pdf(*pages: list[str]) -> bytes:
    """Build a minimal uncompressed PDF with the given text lines on each page."""

    def render_line(line: str) -> str:
        escaped = "".join(f"\\{c}" if c in "\\()" else c for c in line)
        return f"({escaped}) Tj T*\n"

    contents = ("".join(map(render_line, lines)) for lines in pages)
    streams = (
        f"<< /Length 0 >>\nstream\nBT\n{content}ET\nendstream\n" for content in contents
    )
    return f"%PDF-1.4\n{''.join(streams)}%%EOF\n".encode("cp1252")


def build_certificate_path(
    lot=1, block=1, commune_code=15108, name="2024_1.pdf"
) -> str:
    return f"commune_code={commune_code}/block={block}/lot={lot}/certificado_aval_ant_{name}"


def build_stored_row(lot: int, tax_year: int, semester: int, total: int) -> dict:
    period = {"tax_year": tax_year, "semester": semester}
    return {
        "row_id": total,
        **key(lot),
        **period,
        "refuse_flag": "",
        "assessed_total": total,
    }


def page(page_id: int, html: str | None, lot=1, minutes=0) -> dict:
    return {
        "page_id": page_id,
        **key(lot),
        "fetched_at": timestamp_at(minutes),
        "html": html,
    }


def build_certificate_row(path: str, content: bytes) -> dict:
    return {"file_path": path, "modified_at": timestamp_at(), "file_bytes": content}


def build_commune_row(name="C", commune_code=15108) -> dict:
    return dict(
        ord=commune_code, region_name="R", commune_name=name, commune_code=commune_code
    )


def request(request_id: int, number=10, commune_name="c", minutes=0) -> dict:
    address = {"region_name": "r", "commune_name": commune_name, "street": "prat"}
    return dict(
        request_id=request_id,
        requested_at=timestamp_at(minutes),
        **address,
        house_number=str(number),
    )
