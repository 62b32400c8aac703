"""Determine the correct path for each downloaded certificate from its text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, isnull, min_by

from lotledger.domain import LOT_KEY, PERIOD_KEY
from lotledger.functions.keys import split_composite_key
from lotledger.functions.logic import any_of, first_matching_rule
from lotledger.functions.numbers import regexp_extract_or_null
from lotledger.functions.text import address_form
from lotledger.operators.certificates import (
    extract_assessments,
    parse_file_name_period,
    parse_path_key,
    canonical_path,
)
from lotledger.operators.joins import lookup_skewed
from lotledger.operators.rows import with_parsed_columns
from lotledger.sources.pdf import Decoder, decode_documents

UNFILEABLE_STATUSES = ("damaged", "unidentified")


def _extract_after_prefix(prefix: str) -> Column:
    return regexp_extract_or_null("text", rf"(?md)^{prefix}(.*)", 1)


def plan_refiling(files: DataFrame, communes: DataFrame, decode: Decoder) -> DataFrame:
    """Return each file's extracted property key and period, ``status`` and ``target_path``."""
    decoded = decode_documents(files, decode).withColumn(
        "text", array_join("pages", "")
    )
    # These prefixes mark the certificate lines containing the commune and the ``block-lot``.
    parsed = with_parsed_columns(
        decoded,
        {
            "commune": _extract_after_prefix("Comuna:"),
            "roll_id": _extract_after_prefix("Rol:"),
        },
    )
    extracted = extract_assessments(parsed).select(
        "file_path",
        "failure",
        address_form("commune").alias("commune_form"),
        "roll_id",
        *PERIOD_KEY,
    )
    commune_codes = communes.groupBy(
        address_form("commune_name").alias("commune_form")
    ).agg(min_by("commune_code", "ord").alias("commune_code"))
    enriched = lookup_skewed(
        extracted, commune_codes.dropna(subset="commune_form"), ["commune_form"]
    )

    def has_mismatch(path_values: dict[str, Column]) -> Column:
        return any_of(
            ~value.eqNullSafe(col(name)) for name, value in path_values.items()
        )

    status_rules = {
        "damaged": col("failure") == "damaged",
        "unidentified": any_of(map(isnull, LOT_KEY + PERIOD_KEY)),
        "stray": any_of(map(isnull, parse_path_key().values())),
        "wrong_property": has_mismatch(parse_path_key()),
        "misnamed": has_mismatch(parse_file_name_period())
        | ~col("file_path").endswith(".pdf"),
    }
    return enriched.withColumns(split_composite_key("roll_id", "block", "lot")).select(
        "file_path",
        *LOT_KEY,
        *PERIOD_KEY,
        first_matching_rule(status_rules, "in_place").alias("status"),
        canonical_path().alias("target_path"),
    )
