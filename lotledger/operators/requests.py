"""Analytics on raw report requests: demand, popular streets and resubmission sessions."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    floor,
    greatest,
    isnotnull,
    lag,
    lit,
    min_by,
    struct,
    unix_micros,
    when,
)

from lotledger.functions.dates import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    time_slot,
    utc_day,
)
from lotledger.functions.text import address_form
from lotledger.operators.quality import has_blank, require_fields

REQUEST_FIELDS = ["region_name", "commune_name", "street", "house_number"]
REQUEST_ADDRESS_KEY = ["commune_form", "address_form"]


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(batch["request_id"], return_index=True)
        yield batch.take(first_indices)


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate redelivered requests. Redeliveries are assumed to be exact copies."""
    if not requests.isStreaming:
        return requests.distinct()
    # Deduplicate locally first: streaming deduplication would shuffle every copy of a request to
    # the single task that holds its state.
    return requests.mapInArrow(
        _deduplicate_within_batches, requests.schema
    ).dropDuplicates(["request_id"])


def normalise_request_address() -> Column:
    """Combine the request's street and house number into a normalised address."""
    return address_form(concat("street", lit(" "), "house_number"))


def daily_demand(requests: DataFrame) -> DataFrame:
    """Aggregate requests by UTC day and user-entered commune."""
    keyed_requests = deduplicate_requests(requests).withColumns(
        {
            "request_day": utc_day("requested_at"),
            "commune_form": coalesce(address_form("commune_name"), lit("")),
        }
    )
    return keyed_requests.groupBy("request_day", "commune_form").agg(
        count("*").alias("n_requests"),
        count_if(has_blank(REQUEST_FIELDS)).alias("n_incomplete"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
    )


def popular_streets(requests: DataFrame, min_share: float) -> DataFrame:
    """Return the streets that account for at least ``min_share`` of the requests.

    The counts are exact: with one counter per street and task, a sketch would save nothing.
    """
    complete = require_fields(requests, ["commune_name", "street"])
    deduplicated = deduplicate_requests(
        complete.select("request_id", "commune_name", "street")
    )
    street_counts = (
        deduplicated.select(
            address_form("commune_name").alias("commune_form"),
            address_form("street").alias("street_form"),
        )
        .groupBy("commune_form", "street_form")
        .agg(count("*").alias("approx_requests"))
    )
    with_total = street_counts.withColumn(
        "total_requests", street_counts.agg(F.sum("approx_requests")).scalar()
    )
    return with_total.filter(
        col("approx_requests") / col("total_requests") >= min_share
    )


def bucket_requests(requests: DataFrame, gap_minutes: int) -> DataFrame:
    """Aggregate requests by user-entered address into time buckets of ``gap_minutes``.

    A session gap cannot fit inside a bucket, so a bucket never spans two sessions. This leaves
    ``sessionise_requests`` only a few rows per day to sort, even for the busiest address.
    """
    complete = require_fields(requests, ["commune_name", "street", "house_number"])
    bucketed = deduplicate_requests(complete).withColumns(
        {
            "commune_form": address_form("commune_name"),
            "address_form": normalise_request_address(),
            "slot": time_slot("requested_at", gap_minutes * MICROS_PER_MINUTE),
        }
    )
    return bucketed.groupBy(*REQUEST_ADDRESS_KEY, "slot").agg(
        F.min(struct("requested_at", "request_id"))["request_id"].alias(
            "first_request_id"
        ),
        F.min("requested_at").alias("started_at"),
        F.max("requested_at").alias("ended_at"),
        count("*").alias("n_requests"),
    )


def sessionise_requests(buckets: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each address's time buckets into sessions, splitting on gaps over ``gap_minutes``."""
    window = Window.partitionBy(*REQUEST_ADDRESS_KEY).orderBy("slot")
    idle_micros = unix_micros("started_at") - unix_micros(lag("ended_at").over(window))
    flagged = buckets.withColumn(
        "after_pause", idle_micros > gap_minutes * MICROS_PER_MINUTE
    )
    numbered = flagged.withColumn("burst", count_if("after_pause").over(window))
    sessions = numbered.groupBy(*REQUEST_ADDRESS_KEY, "burst").agg(
        min_by("first_request_id", "slot").alias("first_request_id"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_requests").alias("n_requests"),
    )
    return sessions.select(
        "first_request_id", *REQUEST_ADDRESS_KEY, "started_at", "ended_at", "n_requests"
    )


def _micros_since_request(timestamp: Column) -> Column:
    return unix_micros(timestamp) - unix_micros("asked")


def filter_timely_events(
    requests: DataFrame, pages: DataFrame, limit_minutes: int
) -> DataFrame:
    """Union deduplicated requests with the page events that follow them within the time limit.

    ``pages`` has ``request_id``, ``happened_at`` and ``kind`` (detail or treasury). The last two
    are null on request rows. Every row has the request timestamp in ``asked``.
    """
    request_events = deduplicate_requests(
        requests.select("request_id", col("requested_at").alias("asked"))
    )
    within_limit = _micros_since_request(col("happened_at")).between(
        0, limit_minutes * MICROS_PER_MINUTE
    )
    page_events = pages.join(request_events, "request_id").filter(within_limit)
    return page_events.unionByName(request_events, allowMissingColumns=True)


def service_times(timely_events: DataFrame) -> DataFrame:
    """Compute each request's page count per portal and the latency until both portals responded.

    Expects the output of ``filter_timely_events``.
    """
    kind = col("kind")
    event_time = col("happened_at")
    request_stats = timely_events.groupBy("request_id", "asked").agg(
        count_if(kind == "detail").alias("n_detail_pages"),
        count_if(kind == "treasury").alias("n_treasury_pages"),
        F.min(when(kind == "detail", event_time)).alias("first_detail_at"),
        F.min(when(kind == "treasury", event_time)).alias("first_treasury_at"),
    )
    latency = (
        _micros_since_request(greatest("first_detail_at", "first_treasury_at"))
        / MICROS_PER_SECOND
    )
    has_both_pages = isnotnull("first_detail_at") & isnotnull("first_treasury_at")
    return request_stats.withColumn(
        "wait_seconds", when(has_both_pages, floor(latency))
    ).drop("asked")
