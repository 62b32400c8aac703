"""Small synthetic test tables with many ties, nulls and malformed values.

Values are sampled with a fixed seed from short lists of edge cases. Keys are skewed so that a
third of each table's rows belong to one block.
"""

import json
import random
import unicodedata
from itertools import pairwise

from tests import builders
from tests.builders import timestamp_at

NBSP = "\N{NO-BREAK SPACE}"
STREETS = [
    "PEÑÓN",
    "peñón ",
    unicodedata.normalize("NFD", "Peñón"),
    "AV  SUR",
    f"AV{NBSP}SUR",
    'EL "ROBLE" \\ 2',
    "AV SOR",
    "O",
]
TYPOS = [
    "PENO",
    "EPNON",
    "XPENONX",
    "AV SU",
    "VA SUR",
    "AVSIR",
    "Q",
    "ZZZZZZ",
    "LARGA " * 60,
]
NUMBERS = [
    "10",
    "010",
    "110",
    "111",
    "9950",
    "10040",
    "10 DP 3",
    "10 bx 1",
    "S/N",
    "1234567890",
]
MONEY = [
    *[
        "$ 1.000",
        f"${NBSP}2.000",
        "1000",
        "3.000,5",
        "41,25 UF",
        "41.25",
        "\n 7,00005 ",
        "12,",
    ],
    *[
        "UF 41,25",
        "-500",
        "-2,5",
        "+8",
        "0",
        "0,00",
        "$ -",
        "",
        " ",
        None,
        "9" * 16,
        "0,0001",
    ],
]
DUE_DATES = [
    *[
        "30-04-2022",
        "30-06-2022",
        "01-07-2022",
        "30-06-2023",
        "30-06-2024",
        "29-06-2024",
    ],
    *[
        "30-11-2024",
        "31-03-2025",
        "01-04-2025",
        "30-04-2025",
        " 30-06-2025\n",
        "01-07-2025",
    ],
    *[
        "30-09-2025",
        "01-01-0001",
        "31-02-2025",
        "1-4-2025",
        "01-01-0000",
        "2025-04-30",
        "",
        None,
    ],
]
TIMES = [
    timestamp_at(-2000),
    timestamp_at(-1e-6),
    timestamp_at(0),
    timestamp_at(0),
    timestamp_at(30),
    timestamp_at(30.001),
    timestamp_at(60),
    timestamp_at(1440),
]
COMMUNES = [
    ("REGIÓN DEL SUR ALTO", "ÑUBLE (ORIENTE)", None, "NUBLE (ORIENTE) [999]"),
    ("REGIÓN DEL SUR ALTO", "ÑUBLE", 99, "NUBLE [999]"),
    ("REGIÓN DEL SUR", "VALLE", 7401, None),
    ("REGIÓN CENTRAL", "LOS CÓNDORES", 15108, "LOS CONDORES [71]"),
    ("REGIÓN CENTRAL", "LOS CÓNDORES BAJOS", 7401, "BAJOS [x]"),
    ("REGIÓN DEL SUR ALTO", "ALIAS 100%", 15108, "ALIAS [7] B"),
]
PLACES = [
    *[("central", "los condores"), ("REGION CENTRAL", "cóndores baj"), ("r", "100%")]
    * 4,
    *[("del sur", "valle"), ("sur", "ñuble"), ("norte", "valle"), (" central ", "los")],
    *[("central", "L_S"), (NBSP, "valle"), ("central", None), (None, "")],
]
SELECT_ATTRIBUTES = [
    "id=comunaSeleccionada name=c",
    "id='comunas'",
    "name=semestreCertifAnt",
    "",
]
# Only the first semester is available here: the second has no value attribute.
SEMESTER_SELECT_HTML = (
    "<select id=s name=semestreCertifAnt><option value=1>Primero<option>2</select>"
)


def _make_heading_lines(path: str) -> list[str]:
    """Build the commune and lot heading lines. The lot usually matches the one in ``path``."""
    block, lot = (folder.partition("=")[2] for folder in path.split("/")[1:3])
    choose = random.Random(path).choice
    commune = choose(
        ["Comuna: los  condores "] * 3 + ["Comuna:VALLE", "Comuna:", "COMUNA:VALLE"]
    )
    return [
        commune,
        choose([f"Rol: 0{block} - {lot}"] * 3 + ["Rol: 9-9-9", "Rol: 7", " Rol: 1-1"]),
    ]


class _TestDataGenerator:
    def __init__(self):
        self.random = random.Random(7)

    def any(self, *choices):
        return self.random.choice(choices)

    def some(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self.random.randint(0, max_count))]

    def key(self) -> dict:
        if self.random.random() < 1 / 3:
            return builders.key(self.random.randint(1, 30))
        return builders.key(
            self.any(1, 9, 10), self.any(1, 2, 3, 10), self.any(15108, 7401, 99, 5)
        )

    def address(self) -> str:
        return self.any(
            *[f"{self.any(*STREETS)} {self.any(*NUMBERS)}"] * 12, "", NBSP, "DP 4"
        )

    def total(self):
        return self.any(100, 100, 100, 101, 99, 110, 90, 120, 135, 5000, 10**14, 0, -5)

    def roll_line(self) -> str:
        line = builders.roll_line(
            **self.key(),
            period=self.any(*["20251"] * 8, "20242", "20242", "20253", "20X51"),
            address=self.address(),
            total=self.any(*[self.total()] * 8, "12.0", "", "1e3", f"{NBSP}+7"),
            exempt=self.any(0, 50, 200, -1),
            end_year=self.any(0, 2024, 2025, 2030, ""),
            use=self.any("H", "H", "H", "C", " "),
        )
        malformed = [
            line[:60],
            line[:90],
            f"{line}EXTRA",
            f" {line}",
            f"ABCDE{line[5:]}",
            "*** FIN",
        ]
        return self.any(*[line] * 30, *malformed, "", f" \t{NBSP}")

    def snapshot(self, row_id: int) -> dict:
        row = {
            **self.key(),
            "tax_year": self.any(2021, 2023, 2024, 2024, 2024, 2024, 2025),
            "semester": self.any(1, 1, 2, 2, 2, 2, 2, 3),
            "address": self.address(),
            "series_code": "N",
            "quarterly_tax": self.any(25, 25, 0, -3),
            "assessed_total": self.total(),
            "assessed_exempt": self.any(0, 50),
            "exemption_end_year": 0,
            "location_code": self.any("U", "U", "U", "R"),
            "use_code": self.any(*["H"] * 8, "h", "C"),
        }
        non_null_fields = {
            name: value for name, value in row.items() if self.random.random() > 0.03
        }
        return {
            "row_id": row_id,
            "refuse_flag": self.any("A", "A", ""),
            **non_null_fields,
        }

    def request(self, request_id: int) -> dict:
        region, commune = self.any(*PLACES)
        return {
            "request_id": request_id,
            "requested_at": self.any(*TIMES),
            "region_name": region,
            "commune_name": commune,
            "street": self.any(*STREETS * 3, *TYPOS, " ", None),
            "house_number": self.any(*["10"] * 6, *NUMBERS, "", None),
        }

    def detail_strings(self) -> dict:
        amount_columns = [
            "total_text",
            "taxable_text",
            "exempt_text",
            "fiscal_m2_text",
            "market_m2_text",
        ]
        return {
            "roll_id": self.any(
                "1-1", " 001 - 9", "2-10-K", "1", "-1", "S/R", "", None
            ),
            "land_use": self.any("HABITACIONAL", " COMERCIO ", None),
            "revaluation": self.any("REAVALÚO 2022", ""),
            "area_code": self.any("A1", "A1", " A1\n", "a1", NBSP, None),
            "size_range": self.any("100 - 500", "", None),
            **{name: self.any(*MONEY, *MONEY[:8] * 2) for name in amount_columns},
        }

    def cells(self) -> tuple:
        currency = self.any(*["CLP"] * 8, " CLP ", "UTM", "clp", "", None)
        return self.any(*DUE_DATES), currency, self.any(*MONEY, *["0"] * 6, f" 0{NBSP}")

    def page(self, page_id: int, html: str) -> dict:
        return {
            "page_id": page_id,
            "request_id": self.any(None, 9999, *range(20)),
            **self.key(),
            "fetched_at": self.any(*TIMES),
            "html": self.any(
                *[html] * 12, None, "", " \n", "<h1>503</h1><div id=example>"
            ),
        }

    def treasury_html(self) -> str:
        rows = self.some(lambda: self.cells()[: self.any(*[3] * 12, 1)], 12)
        return builders.build_treasury_page(rows, closed=self.any(True, False))

    def menu_page(self, page_id: int) -> dict:
        def make_option() -> str:
            value = self.any("", ' value=""', " value=1", ' VALUE="2"', ' value=" 1"')
            label = self.any("", "", "", ' label=""', ' label="VALLE [12]"')
            text = self.any(
                "&#209;uble", " VALLE ", "NUBLE [999]", "O  [5]", "X [1234567890]", ""
            )
            return f"<option{value}{label}>{text}{self.any('', '</OPTION>')}"

        def make_select() -> str:
            attributes = self.any(*SELECT_ATTRIBUTES)
            return f"<select {attributes}>{''.join(self.some(make_option, 4))}</select>"

        lists_html = (
            "<ul><li>Inicio</ul><ul role=listbox><li><b>VA</b>LLE<li> Ñuble</ul>"
        )
        return {
            "page_id": page_id,
            "fetched_at": self.any(*TIMES),
            "chosen": self.any(
                "2020", " 02023", "2025", "2019", "REGIÓN CENTRAL", None
            ),
            "html": self.any(
                *["".join(self.some(make_select, 3)) + lists_html] * 8, None, "<p>"
            ),
        }

    def certificate_text(self) -> str:
        typical_amount = f"{self.random.randint(1, 30)}.000"
        amount = self.any(*[typical_amount] * 9, "1.234,56", "0", ".", "9" * 20)
        year = self.any(2019, 2021, 2024, 2024, 2025, 2026)
        text = builders.format_assessment_line(year, self.any(1, 2), amount)
        malformed = [
            text.lower(),
            text.replace(":$", ": $"),
            text.replace(" :$ ", f"\n:${NBSP}"),
            "",
        ]
        preamble = self.any("", "Copia \\ (sin valor) endstream “€”\n" * 3)
        return (
            preamble
            + self.any(*[text] * 9, *malformed)
            + self.any("", "\n" + builders.format_assessment_line())
        )

    def certificate_file(self) -> dict:
        stem = f"{self.any(2020, 2023, 2025)}_{self.any(1, 2, 3)}"
        suffix = self.any(*[".pdf"] * 6, " (1).pdf", ".PDF", ".pdf.tmp")
        path = builders.build_certificate_path(**self.key(), name=stem + suffix)
        lines = self.certificate_text().split("\n")
        content = builders.build_pdf(
            [*_make_heading_lines(path), *lines[:1]], *self.any([], [[]]), lines[1:]
        )
        replacements = {"lot=": "lot=00", "block=": "b", "ado": ""}
        path_variants = [
            path.replace(*replacement) for replacement in replacements.items()
        ]
        invalid_pdfs = [builders.build_pdf([]), content[:-7], content[1:], b""]
        return {
            "file_path": self.any(*[path] * 9, *path_variants),
            "modified_at": self.any(*TIMES),
            "file_bytes": self.any(*[content] * 12, *invalid_pdfs),
        }

    def document(self, number: int) -> list[dict]:
        text, document_key = self.certificate_text(), {
            **self.key(),
            "file_name": f"{number}.pdf",
        }
        text = self.any(*[text] * 12, unicodedata.normalize("NFD", text))
        page_breaks = sorted(self.some(lambda: self.random.randint(0, len(text)), 4))
        step = self.any(1, 4, 700)
        return [
            {**document_key, "page_no": n * step, "page_text": text[start:end] or None}
            for n, (start, end) in enumerate(pairwise([0, *page_breaks, len(text)]), 1)
        ]

    def capture(self) -> list[dict]:
        capture_key = {**self.key(), "captured_at": self.any(*TIMES)}
        step = self.any(1, 1, 500)
        n_rows = self.any(1, 3, 12, 12, 25, 25, 130)
        columns = ["due_text", "currency", "balance_text"]
        rows = [dict(zip(columns, self.cells())) for _ in range(n_rows)]
        return [
            {**capture_key, "row_no": n * step, **row} for n, row in enumerate(rows)
        ]

    def index_file(self, number: int) -> dict:
        def make_json_member() -> str:
            record = {
                "lot": 77,
                "tax_year": self.any(2022, "2022", 2022.0, 2**40, None),
                "address": self.any(
                    self.address(), 'NaN "NaN"', float("nan"), 12, {"a": [1]}
                ),
                "assessed_total": self.any(
                    self.total(), float("nan"), 2**70, True, [1]
                ),
                "use_code": "H",
            }
            name = self.any("1-1-5", "1-1-5", "<NA>-02-5", "7-8", "1-2-3-4", "NaN")
            value = self.any(*[record] * 8, None, 5, "x", {})
            return f'"{name}": {json.dumps(value, ensure_ascii=self.any(False, True))}'

        def make_json_document() -> str:
            text = "{" + ", ".join(self.some(make_json_member, 3)) + "}"
            malformed = [
                text[:-1],
                f"{text} x",
                f"[{text}]",
                f"{text},{text}",
                text.replace('"', "'"),
            ]
            return self.any(
                *[text] * 14, *malformed, '{"1-1-1": Infinity}', "null", "", NBSP
            )

        if number % 2:
            return {
                "file_name": f"{number}.json",
                "json_text": make_json_document().replace(", ", ",\n "),
            }
        return {
            "file_name": f"{number}.jsonl",
            "json_text": "\r\n".join(self.some(make_json_document, 5)),
        }

    def redelivered(self, rows: list) -> list:
        rows = rows + self.random.choices(rows, k=len(rows) // 4)
        return self.random.sample(rows, len(rows))


def _make_adjacent_blocks(n_blocks: int) -> list[dict]:
    """Build a chain of adjacent blocks in which lot addresses shift one block between semesters."""
    rows = [
        {
            **builders.key(lot, block, 42),
            "semester": semester,
            "address": f"VIA {street} {number}",
        }
        for block in range(n_blocks)
        for lot, semester, street, number in (
            (1, 2, block, 1),
            (2, 2, block + 1, 2),
            (1, 1, block + 1, 1),
        )
    ]
    return [
        {"row_id": -n, "refuse_flag": "", "tax_year": 2024, **r}
        for n, r in enumerate(rows, 1)
    ]


def generate_edge_case_rows() -> dict[str, list[dict]]:
    """Generate edge-case rows for every landed table, keyed by table name."""
    generator = _TestDataGenerator()
    commune_columns = ["region_name", "commune_name", "commune_code", "treasury_label"]
    files = {
        file["file_path"]: file
        for file in (generator.certificate_file() for _ in range(250))
    }
    captures = {
        str(list(c[0].values())[:4]): c
        for c in (generator.capture() for _ in range(120))
    }
    details = [{**generator.key(), **generator.detail_strings()} for _ in range(250)]
    details += [
        {**builders.key(1, n, 42), "market_m2_text": f"{n + 1}"} for n in (0, 6)
    ]
    single_semester_page = {
        "page_id": -1,
        "fetched_at": timestamp_at(),
        "chosen": "2022",
        "html": SEMESTER_SELECT_HTML,
    }
    return {
        "communes": [
            {"ord": n, **dict(zip(commune_columns, c))} for n, c in enumerate(COMMUNES)
        ],
        "roll_lines": builders.build_line_rows(
            *generator.redelivered([generator.roll_line() for _ in range(220)])
        ),
        "roll_snapshots": [generator.snapshot(n) for n in range(700)]
        + _make_adjacent_blocks(11),
        "index_files": [generator.index_file(n) for n in range(60)],
        "report_requests": generator.redelivered(
            [generator.request(n) for n in range(300)]
        ),
        "menu_pages": [generator.menu_page(n) for n in range(40)]
        + [single_semester_page],
        "detail_pages": [
            generator.page(
                n,
                builders.build_detail_page(
                    address=generator.address(), **generator.detail_strings()
                ),
            )
            for n in range(120)
        ],
        "treasury_pages": [
            generator.page(n, generator.treasury_html()) for n in range(100)
        ],
        "certificate_files": list(files.values()),
        "property_details": [
            {"detail_id": n, "captured_at": generator.any(*TIMES), **row}
            for n, row in enumerate(details)
        ],
        "movements": generator.redelivered(
            [row for rows in captures.values() for row in rows]
        ),
        "certificate_pages": generator.redelivered(
            [p for n in range(300) for p in generator.document(n)]
        ),
        "redrawn_rolls": [generator.snapshot(n) for n in range(150)],
    }
