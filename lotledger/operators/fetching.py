"""Determine which portal pages the requests need and the fetch status of each."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, when

from lotledger.domain import BLOCK_KEY, LOT_KEY
from lotledger.functions.logic import first_matching_rule
from lotledger.operators.joins import build_key_prefilter, lookup_skewed
from lotledger.operators.portals import parse_detail_pages, parse_statement_pages
from lotledger.session import checkpointed

PORTAL_PAGE_KEY = ["portal", *LOT_KEY]


def _union_portals(detail: DataFrame, treasury: DataFrame) -> DataFrame:
    return detail.withColumn("portal", lit("detail")).unionByName(
        treasury.withColumn("portal", lit("treasury"))
    )


def _required_pages(subjects: DataFrame, roll: DataFrame) -> DataFrame:
    """Return the required pages, aggregating requests by block before the join to avoid fan-out."""
    request_aggs = [
        count("*").alias("n_requests"),
        F.max("requested_at").alias("needed_at"),
    ]
    blocks = subjects.groupBy(*BLOCK_KEY).agg(*request_aggs)
    block_lots = lookup_skewed(roll.select(*LOT_KEY), blocks, BLOCK_KEY, "inner")
    return _union_portals(block_lots, subjects.groupBy(*LOT_KEY).agg(*request_aggs))


def plan_page_fetches(
    subjects: DataFrame,
    roll: DataFrame,
    detail_pages: DataFrame,
    treasury_pages: DataFrame,
    max_attempts: int,
) -> DataFrame:
    """Return one row per page that resolved requests need, with a fetch summary and ``status``."""
    filter_to_requested_blocks = build_key_prefilter(subjects.select(*BLOCK_KEY))
    fetches = _union_portals(
        parse_detail_pages(filter_to_requested_blocks(detail_pages), fields=()),
        parse_statement_pages(
            filter_to_requested_blocks(treasury_pages), cells={}
        ).drop("body_rows"),
    )
    required_pages = checkpointed(_required_pages(subjects, roll))
    is_usable = col("is_usable")
    fetched_at = col("fetched_at")
    needed_at = col("needed_at")
    attempts = (
        lookup_skewed(fetches, required_pages, PORTAL_PAGE_KEY, "inner")
        .groupBy(*PORTAL_PAGE_KEY)
        .agg(
            F.max(when(is_usable, fetched_at)).alias("last_usable_at"),
            count_if(~is_usable & (fetched_at >= needed_at)).alias("n_failed"),
        )
    )
    status_rules = {
        "fresh": col("last_usable_at") >= needed_at,
        "given_up": col("n_failed") >= max_attempts,
        "retry": col("n_failed") > 0,
        "stale": isnotnull("last_usable_at"),
    }
    plan = required_pages.join(attempts, PORTAL_PAGE_KEY, "left").fillna(
        {"n_failed": 0}
    )
    return plan.withColumn("status", first_matching_rule(status_rules, "missing"))
