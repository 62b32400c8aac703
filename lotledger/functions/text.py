"""Whitespace trimming, accent folding and address normalization for matching."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    isnull,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    rlike,
    substring_index,
    translate,
    trim,
    upper,
    when,
)

from lotledger.functions.decomposition import decomposed

# The characters with Unicode's White_Space property, which is also what (?U)\s matches.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_ACCENTS = r"[\u0300-\u036f]"
_NOT_LATIN = r"[^\x00-ſ̀-ͯ]"
_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0x180))
    if not unicodedata.is_normalized("NFD", letter)
}
# Matches a flat, office, shop, parking space or storeroom at the end of an address.
_UNIT_SUFFIX = r"(?:^| )(?:DP|OF|LC|BX|BD) [^ ]+\z"
_STREET_AND_NUMBER = r"^(.+) ([0-9]{1,9})\z"


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` only removes plain spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only whitespace. Never returns null."""
    return isnull(text) | ~rlike(text, lit(r"(?U)\S"))


def folded(text: Column | str) -> Column:
    """Normalize to NFD, strip accents and uppercase: ``Ñuñoa`` becomes ``NUNOA``.

    As fast paths, ASCII text is only uppercased and Latin text uses a per-character translation.
    """
    is_ascii = octet_length(text) == length(text)
    latin_folded = translate(
        text, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    normalized = when(rlike(text, lit(_NOT_LATIN)), decomposed(text)).otherwise(
        latin_folded
    )
    return upper(
        coalesce(when(~is_ascii, regexp_replace(normalized, _ACCENTS, "")), text)
    )


def address_form(text: Column | str) -> Column:
    """Normalize an address: strip accents, uppercase, collapse whitespace and trim."""
    return trim(regexp_replace(folded(text), r"(?U)\s+", " "))


def strip_unit_suffix(address: Column | str) -> Column:
    """Remove a normalized address's unit suffix: ``PRAT 12 DP 301`` becomes ``PRAT 12``."""
    return regexp_replace(address, _UNIT_SUFFIX, "")


def split_street_and_number(address: Column | str) -> dict[str, Column]:
    """Split a normalized address with no unit suffix into ``street`` and ``street_number``.

    Both are null if the address has no street number.
    """
    has_number = rlike(address, lit(_STREET_AND_NUMBER))
    return {
        "street": when(has_number, regexp_extract(address, _STREET_AND_NUMBER, 1)),
        "street_number": when(
            has_number, substring_index(address, " ", -1).try_cast("bigint")
        ),
    }


def escape_html(text: Column) -> Column:
    """Escape text for use inside an HTML element or a double-quoted attribute."""
    for character, entity in (
        ("&", "&amp;"),
        ("<", "&lt;"),
        (">", "&gt;"),
        ('"', "&quot;"),
    ):
        text = replace(text, lit(character), lit(entity))
    return text
