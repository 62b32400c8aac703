"""Shared constants and parsing, normalisation and row helpers, using only the standard library."""

import re
import unicodedata
from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

KEY = ("commune_code", "block", "lot")
PERIOD = ("tax_year", "semester")
TODAY = date(2025, 6, 30)
SPACES = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)
DECIMAL_CONTEXT = Context(prec=200, rounding=ROUND_HALF_UP)


def trim(text):
    return None if text is None else text.strip(SPACES)


def fold(text):
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(c for c in decomposed if not 0x300 <= ord(c) <= 0x36F).upper()


def form(text):
    return trim(re.sub(f"[{SPACES}]+", " ", fold(text)))


def integer(text):
    if (
        re.fullmatch(r"[+-]?[0-9]+", trim(text) or "")
        and -(2**63) <= int(trim(text)) < 2**63
    ):
        return int(trim(text))
    return None


def pieces(text, n_parts):
    return [
        integer(part) for part in [*(text or "").split("-"), *[""] * n_parts][:n_parts]
    ]


def round_half_up(amount, scale):
    return amount.quantize(Decimal(10) ** -scale, context=DECIMAL_CONTEXT)


def money(text):
    match = re.match(r"[+-]?[0-9]+(,[0-9]+)?", trim(re.sub(r"[.$]", "", text or "")))
    if match is None:
        return None
    amount = round_half_up(Decimal(match[0].replace(",", ".")), 4)
    return amount if abs(amount) < 10**15 else None


def pesos(text):
    return None if money(text) is None else int(round_half_up(money(text), 0))


def parse_date(text):
    match = re.fullmatch(r"([0-9]{2})-([0-9]{2})-([0-9]{4})", trim(text) or "")
    try:
        return match and date(*map(int, match.groups()[::-1]))
    except ValueError:
        return None


def pick(row, *columns):
    return {column: row.get(column) for column in columns}


def values(row, columns=KEY):
    return tuple(row[column] for column in columns)


def group_by(rows, columns=KEY):
    groups = defaultdict(list)
    for row in rows:
        groups[values(row, columns)].append(row)
    return groups


def get_latest_by_key(rows, *order):
    return {
        values(row): row for row in sorted(rows, key=lambda row: values(row, order))
    }
