"""Unicode canonical decomposition (NFD) using built-in expressions, as Spark has no NFD function."""

import unicodedata
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, expr

# A Hangul syllable's code point encodes its leading consonant, vowel and any trailing consonant.
_HANGUL_SYLLABLES = range(0xAC00, 0xD7A4)
_LEADING = range(0x1100, 0x1113)
_VOWELS = range(0x1161, 0x1176)
_TRAILING = range(0x11A8, 0x11C3)
# Higher planes contain no characters that need decomposing or reordering.
_CODE_POINT_LIMIT = 0x30000


@cache
def _build_unicode_tables() -> tuple[dict[str, str], dict[str, int]]:
    """Build lookup tables of non-Hangul decompositions and of each mark's combining class."""
    characters = [
        chr(code_point)
        for code_point in range(_CODE_POINT_LIMIT)
        if code_point not in _HANGUL_SYLLABLES
    ]
    composed = (c for c in characters if not unicodedata.is_normalized("NFD", c))
    return (
        {character: unicodedata.normalize("NFD", character) for character in composed},
        {
            mark: unicodedata.combining(mark)
            for mark in filter(unicodedata.combining, characters)
        },
    )


def _sql_string_literal(code_points: Iterable[int]) -> str:
    return f"r'{''.join(map(chr, code_points))}'"


def _split_chars_sql(text: str) -> str:
    return f"regexp_extract_all({text}, '(?s).', 0)"


@cache
def _build_decompose_sql() -> str:
    """Build the NFD lambda as a SQL string, which takes one JVM call instead of hundreds."""
    decompositions, combining_classes = _build_unicode_tables()
    composed = "".join(decompositions)
    marks = "".join(combining_classes)
    syllable_index = f"(ascii(c) - {_HANGUL_SYLLABLES.start})"
    n_trailing = len(_TRAILING) + 1
    char_sql = f"""
        CASE WHEN {syllable_index} BETWEEN 0 AND {len(_HANGUL_SYLLABLES) - 1} THEN concat(
                 substr({_sql_string_literal(_LEADING)}, int({syllable_index} div {n_trailing * len(_VOWELS)}) + 1, 1),
                 substr({_sql_string_literal(_VOWELS)}, int({syllable_index} div {n_trailing}) % {len(_VOWELS)} + 1, 1),
                 right(left({_sql_string_literal(_TRAILING)}, {syllable_index} % {n_trailing}), 1))
             ELSE coalesce(split_part('{" ".join(decompositions.values())}', ' ',
                                      nullif(instr('{composed}', c), 0)), c) END"""
    decomposed_sql = (
        f"array_join(transform({_split_chars_sql('text')}, c -> {char_sql}), '')"
    )
    ranks = _sql_string_literal(0x100 + rank for rank in combining_classes.values())
    a_rank, b_rank = (f"ascii(translate({mark}, '{marks}', {ranks}))" for mark in "ab")
    sorted_sql = f"array_sort({_split_chars_sql('run')}, (a, b) -> {a_rank} - {b_rank})"
    runs_sql = f"regexp_extract_all({decomposed_sql}, '(?s)[{marks}]++|.', 0)"
    return (
        f"text -> array_join(flatten(transform({runs_sql}, run -> {sorted_sql})), '')"
    )


def decomposed(text: Column | str) -> Column:
    """Normalize text to NFD: decompose characters and put combining marks in canonical order."""
    return call_function("transform", array(text), expr(_build_decompose_sql()))[0]
