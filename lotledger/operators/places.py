"""Region and commune lookups, and matching of user-entered names against the reference list."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    regexp_extract,
    sort_array,
    split,
    struct,
    substring,
    when,
)

from lotledger.domain import UNKNOWN_PLACE
from lotledger.functions.logic import first_matching_rule
from lotledger.functions.numbers import as_integer, regexp_extract_or_null
from lotledger.functions.text import address_form, folded, is_blank
from lotledger.operators.joins import lookup_skewed
from lotledger.operators.quality import require_fields

# Names of the commune dropdowns on the tax portal and the treasury portal.
TAX_PORTAL_DROPDOWN = "comunaSeleccionada"
TREASURY_DROPDOWN = "comunas"
_TREASURY_LABEL_PATTERN = r"(?s)^(.*) \[[0-9]{1,9}\]\z"


def normalise_names(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add case- and accent-insensitive match keys. ``columns`` maps output to source column names."""
    return df.withColumns({name: folded(source) for name, source in columns.items()})


def treasury_code(label: Column | str) -> Column:
    """Extract a treasury label's trailing bracketed number. This is not the roll's commune code."""
    return as_integer(regexp_extract_or_null(label, r"\[([^\[\]]*)\]\z"))


def _lookup_commune_column(
    df: DataFrame, communes: DataFrame, column: str
) -> DataFrame:
    """Add ``column`` from the first commune, by ``ord``, whose ``commune_name`` matches exactly."""
    lookup_df = communes.groupBy("commune_name").agg(
        min_by(column, "ord").alias(column)
    )
    return lookup_skewed(df, lookup_df, ["commune_name"])


def lookup_commune_code(df: DataFrame, communes: DataFrame) -> DataFrame:
    """Add the roll's commune code, as a number and as display text, by exact ``commune_name`` match."""
    with_code = _lookup_commune_column(df, communes, "commune_code")
    display_text = coalesce(col("commune_code").cast("string"), lit(UNKNOWN_PLACE))
    return with_code.withColumn("commune_code_text", display_text)


def lookup_treasury_label(df: DataFrame, communes: DataFrame) -> DataFrame:
    """Add the treasury label and code by exact ``commune_name`` match."""
    with_label = _lookup_commune_column(df, communes, "treasury_label")
    return with_label.withColumn("treasury_code", treasury_code("treasury_label"))


def match_first_containing(
    df: DataFrame,
    query_col: str,
    options: DataFrame,
    label_col: str,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add the columns of the first option, by ``ord``, whose ``label_col`` contains the query text.

    Matching ignores case and accents, and a blank query matches nothing. Only options with the
    same ``scope`` column values as the row are considered.

    Options are indexed by scope and by each character in their label. Each row looks up candidates
    by its query's first character, then filters them on the full query. This is an equi-join that
    preserves the row count. Each scope's options are a dropdown list and must fit in one array.
    """
    value_cols = [name for name in options.columns if name not in ("ord", *scope)]
    label_chars = array_union(split("_label", ""), array(lit("")))
    inverted_index = (
        normalise_names(options, {"_label": label_col})
        .withColumn("_letter", explode(label_chars))
        .groupBy(*scope, "_letter")
        .agg(
            sort_array(collect_list(struct("ord", "_label", *value_cols))).alias(
                "_options"
            )
        )
    )
    queries = df.withColumn("_typed", when(~is_blank(query_col), folded(query_col)))
    probes = queries.withColumn("_letter", substring("_typed", 1, 1))
    matches = F.filter(
        "_options", lambda option: option["_label"].contains(col("_typed"))
    )
    joined = lookup_skewed(probes, inverted_index, [*scope, "_letter"]).withColumn(
        "_hit", get(matches, 0)
    )
    return joined.select(*df.columns, *[f"_hit.{name}" for name in value_cols])


def match_region_and_commune(requests: DataFrame, communes: DataFrame) -> DataFrame:
    """Match each request's region, then its commune within that region, and add a ``status``."""
    commune_options = communes.withColumnsRenamed(
        {"region_name": "matched_region", "commune_name": "matched_commune"}
    )
    region_options = commune_options.groupBy("matched_region").agg(
        F.min("ord").alias("ord")
    )
    region_matches = match_first_containing(
        requests, "region_name", region_options, "matched_region"
    )
    commune_matches = match_first_containing(
        region_matches,
        "commune_name",
        commune_options,
        "matched_commune",
        scope=["matched_region"],
    )
    failure_rules = {
        "unknown_region": isnull("matched_region"),
        "unknown_commune": isnull("matched_commune"),
        "no_commune_code": isnull("commune_code"),
    }
    return commune_matches.withColumn(
        "status", first_matching_rule(failure_rules, "ok")
    )


def build_crosswalk(options: DataFrame, communes: DataFrame) -> DataFrame:
    """Match the two portals' communes by normalised name, using the latest observation from each."""
    label = col("option_label")
    is_tax_portal = col("list_name") == TAX_PORTAL_DROPDOWN
    is_treasury = (col("list_name") == TREASURY_DROPDOWN) & label.rlike(
        _TREASURY_LABEL_PATTERN
    )
    name = when(is_tax_portal, label).otherwise(
        regexp_extract(label, _TREASURY_LABEL_PATTERN, 1)
    )
    observation = struct(
        "fetched_at", "page_id", "list_no", "option_no", "option_label", "chosen"
    )
    latest_by_name = (
        require_fields(options, ["option_value"])
        .filter(is_tax_portal | is_treasury)
        .withColumn("name_form", address_form(name))
        .groupBy("name_form")
        .agg(
            F.max(when(is_tax_portal, observation)).alias("tax_portal"),
            F.max(when(~is_tax_portal, observation)).alias("treasury"),
        )
    )
    known_names = communes.select(
        address_form("commune_name").alias("name_form"), lit(True).alias("known")
    ).distinct()
    return latest_by_name.join(known_names, "name_form", "left").select(
        "name_form",
        col("tax_portal.option_label").alias("commune_name"),
        col("tax_portal.chosen").alias("region_name"),
        col("treasury.option_label").alias("treasury_label"),
        treasury_code("treasury.option_label").alias("treasury_code"),
        isnotnull("known").alias("in_dictionary"),
    )


def with_region(df: DataFrame, communes: DataFrame) -> DataFrame:
    """Add ``region_name`` from the first commune, by ``ord``, with the row's ``commune_code``."""
    regions = communes.groupBy("commune_code").agg(
        min_by("region_name", "ord").alias("_region")
    )
    joined = lookup_skewed(df, regions.dropna(subset="commune_code"), ["commune_code"])
    region = coalesce("_region", lit(UNKNOWN_PLACE))
    return joined.withColumn("region_name", region).drop("_region")
