"""Tests for column functions, using known edge cases and Python references on generated text."""

import random
import unicodedata
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat_ws

from lotledger.domain import Period
from lotledger.functions.dates import as_date, utc_day
from lotledger.functions.decomposition import decomposed
from lotledger.functions.keys import build_composite_key, split_composite_key
from lotledger.functions.numbers import (
    as_integer,
    as_money,
    as_whole_pesos,
    with_thousands,
)
from lotledger.functions.text import (
    WHITE_SPACE,
    address_form,
    folded,
    is_blank,
    split_street_and_number,
    trimmed,
    strip_unit_suffix,
)
from tests.brute_force import terms
from tests.builders import timestamp_at
from tests.support import settings

BATCH_TEST_SETTINGS = hypothesis_settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def apply_column_function(spark, column_fn, inputs) -> list:
    df = spark.createDataFrame(pa.table({"value": list(inputs)}))
    return df.select(column_fn(col("value"))).toArrow()[0].to_pylist()


def assert_maps(spark, column_fn, cases: dict) -> None:
    assert dict(zip(cases, apply_column_function(spark, column_fn, cases))) == cases


def batches(alphabet: str):
    return st.lists(st.text(alphabet, max_size=12), min_size=60, max_size=60)


def test_integer_parsing_is_strict(spark):
    cases = {
        "00782": 782,
        "\xa0-7\t": -7,
        "+3": 3,
        str(2**63 - 1): 2**63 - 1,
        "0" * 30 + "1": 1,
    }
    invalid = [
        "AB",
        "",
        "12.0",
        "1e3",
        "1 2",
        "٣",
        "-",
        "\x011",
        "1\x7f",
        str(2**63),
        None,
    ]
    assert_maps(spark, as_integer, cases | dict.fromkeys(invalid))


def test_money_parsing_extracts_leading_number(spark):
    cases = {
        "$ 1.234.567": Decimal(1234567),
        "37,67 UF": Decimal("37.67"),
        "37.67": Decimal(3767),
        "-0,00005": Decimal("-0.0001"),
        "0,000049999": Decimal(0),
        "0" * 50 + "1," + "9" * 50: Decimal(2),
    }
    invalid = [
        "UF 37,67",
        "NO APLICA",
        "$ -",
        ",5",
        "9" * 15 + ",99995",
        "9" * 60,
        None,
    ]
    assert_maps(spark, as_money, cases | dict.fromkeys(invalid))


def test_amount_formatting_rounds_half_away_from_zero(spark):
    cases = {"2.5": "3", "-2.5": "-3", "-0.4": "0", "1477982.45": "1.477.982"}
    assert_maps(
        spark,
        with_thousands,
        {Decimal(raw): expected for raw, expected in cases.items()},
    )


def test_date_parsing_requires_valid_zero_padded_dates(spark):
    cases = {" 29-02-2024\n": date(2024, 2, 29), "10-10-1582": date(1582, 10, 10)}
    invalid = [
        "29-02-2025",
        "1-4-2025",
        "2025-04-01",
        "01-01-0000",
        "01/04/2025",
        "",
        None,
    ]
    assert_maps(spark, as_date, cases | dict.fromkeys(invalid))


def test_utc_day_ignores_session_time_zone(spark):
    with settings(spark, {"spark.sql.session.timeZone": "America/Santiago"}):
        assert_maps(
            spark,
            utc_day,
            {timestamp_at(0): date(2025, 5, 1), timestamp_at(-1e-6): date(2025, 4, 30)},
        )


def test_splits_address_into_street_and_number(spark):
    def format_address_parts(address):
        return concat_ws(
            "|", *split_street_and_number(strip_unit_suffix(address)).values()
        )

    cases = {
        "PRAT 012": "PRAT|12",
        "PJE 2 NORTE 101 DP 4-B": "PJE 2 NORTE|101",
        "TOP 5": "TOP|5",
    }
    unnumbered = [
        "12",
        "PRAT S/N",
        "PRAT DP 4",
        "DP 4",
        "PRAT 1234567890",
        "PRAT 12-A",
        "",
    ]
    assert_maps(spark, format_address_parts, cases | dict.fromkeys(unnumbered, ""))


def test_whitespace_matches_unicode_definition():
    assert WHITE_SPACE == terms.SPACES


def test_period_parsing_and_formatting_round_trip():
    assert str(Period.parse("2024-2")) == "2024-2"
    assert Period(2024, 2).number + 1 == Period(2025, 1).number
    with pytest.raises(ValueError, match="not a period"):
        Period.parse("2024-3")


@BATCH_TEST_SETTINGS
@given(texts=batches("añÑüßǆİйが한🏠\N{COMBINING TILDE}\x1f" + WHITE_SPACE))
def test_text_functions_match_python_reference(spark, texts):
    references = {folded: terms.fold, address_form: terms.form, trimmed: terms.trim}
    for column_fn, python_fn in {
        **references,
        is_blank: lambda text: not terms.trim(text),
    }.items():
        assert apply_column_function(spark, column_fn, texts) == list(
            map(python_fn, texts)
        )


def test_decomposition_matches_nfd_in_every_script(spark):
    chars = [
        chr(n)
        for n in range(0x30000)
        if unicodedata.category(chr(n)) not in ("Cs", "Cn")
    ]
    affected = [
        c for c in chars if unicodedata.combining(c) or unicodedata.decomposition(c)
    ]
    shuffled = random.Random(0).sample(
        affected + chars[::97], len(affected) + len(chars[::97])
    )
    texts = [
        "",
        "".join(chars[:0x180]),
        *("".join(shuffled[start::200]) for start in range(200)),
    ]
    assert apply_column_function(spark, decomposed, texts) == [
        unicodedata.normalize("NFD", text) for text in texts
    ]
    assert apply_column_function(spark, folded, texts) == list(map(terms.fold, texts))


@BATCH_TEST_SETTINGS
@given(texts=batches("0159.,$+- \xa0\x1fU"))
def test_number_functions_match_python_reference(spark, texts):
    references = {
        as_integer: terms.integer,
        as_money: terms.money,
        as_whole_pesos: terms.pesos,
    }
    for column_fn, python_fn in references.items():
        assert apply_column_function(spark, column_fn, texts) == list(
            map(python_fn, texts)
        )


@BATCH_TEST_SETTINGS
@given(amounts=st.lists(st.integers(1 - 10**15, 10**15 - 1), min_size=40, max_size=40))
def test_formatted_amounts_round_trip(spark, amounts):
    assert (
        apply_column_function(
            spark, lambda amount: as_whole_pesos(with_thousands(amount)), amounts
        )
        == amounts
    )


def test_composite_keys_round_trip(spark):
    parts_df = spark.createDataFrame(
        [(9, 782), (9, None), (None, 0)], "a bigint, b bigint"
    )
    keyed_df = parts_df.withColumn("key", build_composite_key("a", "b"))
    assert keyed_df.withColumns(split_composite_key("key", "a", "b")).collect() == [
        (9, 782, "9-782"),
        (9, None, "9-<NA>"),
        (None, 0, "<NA>-0"),
    ]
