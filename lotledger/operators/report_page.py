"""Render reports as self-contained HTML pages that need no JavaScript or network access."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    date_format,
    format_string,
    get,
    lit,
    size,
    substring_index,
    transform,
    translate,
    try_divide,
    try_element_at,
    when,
)

from lotledger.domain import LOT_KEY
from lotledger.functions.numbers import with_thousands
from lotledger.functions.text import escape_html

_MISSING_PLACEHOLDER = "–"
_STYLE = (
    "body{font:15px/1.5 system-ui,sans-serif;color:#1c1c1a;max-width:46em;margin:2em auto}"
    "table{border-collapse:collapse;width:100%}"
    "th,td{padding:.3em .6em;border-bottom:1px solid #ddd;text-align:left}"
    "td:last-child,thead th:last-child{text-align:right}"
    ".subject{font-weight:700;background:#fff3c4}"
    "svg text{font-size:12px;fill:#555}svg line{stroke:#ddd}"
    "polyline{fill:none;stroke:#2a6fc9;stroke-width:2}circle{fill:#2a6fc9;stroke:#fff}"
)
# Chart dimensions and plot area bounds.
_WIDTH, _HEIGHT = 690, 230
_LEFT, _RIGHT, _TOP, _BOTTOM = 120, 660, 15, 200


def _concat_html(*parts: Column | str) -> Column:
    """Concatenate columns and literal markup."""
    return concat(*[lit(part) if isinstance(part, str) else part for part in parts])


def _render_each(
    items: Column | str, render: Callable[..., Column], separator: str = ""
) -> Column:
    return array_join(transform(items, render), separator)


def _render_value(value: Column) -> Column:
    return coalesce(escape_html(value.cast("string")), lit(_MISSING_PLACEHOLDER))


def _format_pesos(amount: Column | str) -> Column:
    return _concat_html("$", with_thousands(amount))


def _render_cells(*values: Column) -> Column:
    return _concat_html(
        *[_concat_html("<td>", _render_value(value), "</td>") for value in values]
    )


def _render_key_value_table(title: str, fields: Mapping[str, Column]) -> Column:
    rows = [
        _concat_html(f"<tr><th>{name}</th>", _render_cells(value), "</tr>")
        for name, value in fields.items()
    ]
    return _concat_html(f"<h2>{title}</h2><table>", *rows, "</table>\n")


def _render_table(
    headings: Sequence[str], items: str, render_row: Callable[..., Column]
) -> Column:
    header = "".join(f"<th>{heading}</th>" for heading in headings)
    table = _concat_html(
        f"<table><thead><tr>{header}</tr></thead>",
        _render_each(items, render_row),
        "</table>\n",
    )
    return when(size(items) > 0, table).otherwise("<p>None on record.</p>\n")


def _render_instalments(items: str) -> Column:
    def render_row(item: Column) -> Column:
        formatted_balance = call_function(
            "format_number", item["balance"], lit("#,##0.####")
        )
        due_date = date_format(item["due_date"], "dd-MM-yyyy")
        cells = _render_cells(
            due_date, item["currency"], translate(formatted_balance, ",.", ".,")
        )
        return _concat_html("<tr>", cells, "</tr>")

    return _render_table(["Due", "Currency", "Balance"], items, render_row)


def _render_history_chart() -> Column:
    """Render a line chart with a zero-based y-axis. Missing semesters still take up x-axis space."""
    labels = col("history.labels")
    values = col("history.values")
    first = get(labels, 0)
    last = try_element_at(labels, lit(-1))
    max_value = col("peak")

    def to_period_number(label: Column) -> Column:
        year, semester = (
            substring_index(label, " - ", side).cast("int") for side in (1, -1)
        )
        return 2 * year + semester

    def to_coordinates(value: Column, index: Column) -> tuple[Column, Column]:
        elapsed = to_period_number(get(labels, index)) - to_period_number(first)
        x_ratio = coalesce(
            try_divide(elapsed, to_period_number(last) - to_period_number(first)),
            lit(1),
        )
        y_ratio = coalesce(try_divide(value, max_value), lit(0))
        x = _LEFT + x_ratio * (_RIGHT - _LEFT)
        y = _BOTTOM - y_ratio * (_BOTTOM - _TOP)
        return F.round(x, 1), F.round(y, 1)

    def render_marker(value: Column, index: Column) -> Column:
        markup = '<circle cx="%s" cy="%s" r="4.5"><title>%s: %s</title></circle>'
        return format_string(
            markup,
            *to_coordinates(value, index),
            get(labels, index),
            _format_pesos(value),
        )

    def render_label(x: int, y: int, anchor: str, text: Column) -> Column:
        return _concat_html(
            f'<text x="{x}" y="{y}" text-anchor="{anchor}">', text, "</text>"
        )

    def render_gridline(y: int, amount: Column) -> Column:
        line = f'<line x1="{_LEFT}" x2="{_RIGHT}" y1="{y}" y2="{y}"/>'
        return _concat_html(
            line, render_label(_LEFT - 10, y + 4, "end", _format_pesos(amount))
        )

    chart = _concat_html(
        f'<svg viewBox="0 0 {_WIDTH} {_HEIGHT}" role="img" aria-label="Assessment by semester">',
        render_gridline(_TOP, max_value),
        render_gridline(_BOTTOM, lit(0)),
        render_label(
            _LEFT, _HEIGHT - 8, "middle", when(first != last, first).otherwise("")
        ),
        render_label(_RIGHT, _HEIGHT - 8, "middle", last),
        '<polyline points="',
        _render_each(
            values,
            lambda value, index: concat_ws(",", *to_coordinates(value, index)),
            " ",
        ),
        '"/>',
        _render_each(values, render_marker),
        "</svg>\n",
    )
    return when(size(values) > 0, chart).otherwise("")


def _render_history_row(value: Column, index: Column) -> Column:
    return _concat_html(
        "<tr>",
        _render_cells(get("history.labels", index), _format_pesos(value)),
        "</tr>",
    )


def _render_comparable_row(lot: Column) -> Column:
    opening_tag = when(lot["is_subject"], '<tr class="subject">').otherwise("<tr>")
    cells = _render_cells(
        lot["lot"], lot["address"], _format_pesos(lot["assessed_total"])
    )
    return _concat_html(opening_tag, cells, "</tr>")


def _render_valuation() -> Column:
    property_fields = {
        "Roll id": col("roll_id"),
        "Location": col("location_text"),
        "Use": col("land_use"),
        "Revaluation": col("revaluation"),
    }
    assessment_fields = {
        "Total": _format_pesos("assessed_total"),
        "Taxable": _format_pesos("assessed_taxable"),
        "Exempt": _format_pesos("assessed_exempt"),
    }
    land_fields = {
        "Homogeneous area": col("area_code"),
        "Lot size range (m²)": col("size_range"),
        "Fiscal value per m²": col("fiscal_m2_text"),
        "Market value per m², as quoted": col("market_m2_text"),
        "Market value per m², in pesos": _concat_html("$", col("market_m2_display")),
        "Fiscal as a share of market": _concat_html(
            translate("fiscal_to_market_pct", ".", ","), "%"
        ),
    }
    sections = {
        "Property": property_fields,
        "Assessment": assessment_fields,
        "Land values": land_fields,
    }
    return _concat_html(
        *[_render_key_value_table(title, fields) for title, fields in sections.items()]
    )


def render_pages(reports: DataFrame) -> DataFrame:
    """Render one file per report: ``request_id``, property key, ``file_path`` and ``file_bytes``."""
    title = format_string(
        "Tax report %d: commune %d, block %d, lot %d", "request_id", *LOT_KEY
    )
    page = _concat_html(
        '<!DOCTYPE html>\n<html lang="en"><head><meta charset="utf-8"><title>',
        title,
        f"</title><style>{_STYLE}</style></head>\n<body><h1>",
        title,
        "</h1>\n",
        _render_valuation(),
        "<h2>Overdue instalments</h2>",
        _render_instalments("overdue"),
        "<h2>Next instalment</h2>",
        _render_instalments("next_due"),
        "<h2>Total assessment by semester</h2>",
        _render_history_chart(),
        _render_table(
            ["Semester", "Total assessment"], "history.values", _render_history_row
        ),
        "<h2>Lots on the block</h2>",
        _render_table(
            ["Lot", "Address", "Total assessment"],
            "comparables",
            _render_comparable_row,
        ),
        "</body></html>\n",
    )
    return reports.withColumn("peak", array_max("history.values")).select(
        "request_id",
        *LOT_KEY,
        format_string("report_%d.html", "request_id").alias("file_path"),
        page.cast("binary").alias("file_bytes"),
    )
