"""Reader for the paginated market feed. Each poll lands as numbered pages, each a JSON array of records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    min_by,
    when,
)

from quoteloom.functions.documents import element_count, field_names, get_string_field
from quoteloom.functions.json_text import extract_raw_elements
from quoteloom.functions.numbers import ratio
from quoteloom.functions.times import iso_text
from quoteloom.operators.latest import last_per_key
from quoteloom.operators.ordered import OrderedGroups, sum_before
from quoteloom.operators.parsing import with_parsed_json
from quoteloom.sources.landing import (
    HTTP_OK,
    explode_blocks,
    split_into_blocks,
    with_parsed_response,
    with_payload,
)
from quoteloom.storage.scratch import materialize_counting
from quoteloom.tables import POLL_KEY

_RESPONSE_KEY = (*POLL_KEY, "page", "attempt")


def read_pages(landed: DataFrame) -> DataFrame:
    """Return the latest attempt for each page, with the ``record_count`` it contributes to the poll.

    Pages are read in order from page 1 until one is missing or is not a JSON array; ``is_read`` flags the pages read.
    A poll fails only if page 1 is missing or has an error, in which case one of its rows has an ``error_message``.
    """
    size = coalesce(
        element_count("framed", 0), array_size(extract_raw_elements(col("json")))
    )
    responses = with_parsed_response(landed).select(
        *_RESPONSE_KEY, size.alias("size"), col("transport_error").alias("error")
    )
    latest_responses = last_per_key(
        responses, [*POLL_KEY, "page"], ["attempt"], ["attempt", "size", "error"]
    )
    pages, row_count = materialize_counting(latest_responses)

    page = col("page")
    is_valid = col("size").isNotNull()
    # Sort invalid page numbers (below 1) last so that they cannot interrupt the page sequence.
    scanned = OrderedGroups(pages, POLL_KEY, [page < 1, page], rows=row_count).scan(
        pages,
        good_before=sum_before(is_valid),
        first_pages_before=sum_before(page == 1),
        first_ordinal=sum_before(col("size")),
    )
    is_read = is_valid & (col("good_before") + 1 == page)
    error = when(page == 1, col("error")).when(
        col("first_pages_before") == 0, "Page 1 is missing"
    )
    return scanned.select(
        *_RESPONSE_KEY,
        "first_ordinal",
        is_read.alias("is_read"),
        when(is_read, col("size")).otherwise(0).alias("record_count"),
        error.alias("error_message"),
    )


def scan_records(landed: DataFrame) -> DataFrame:
    """Return one row per JSON array element, stopping at each poll's first missing or invalid page."""
    return with_parsed_json(
        explode_blocks(_get_record_blocks(landed), "raw_json"), "raw_json"
    ).select(
        *POLL_KEY,
        "page",
        "position",
        get_string_field("document", "id").alias("record_id"),
        F.size(field_names("document")).alias("field_count"),
        "raw_json",
    )


def summarize_polls(landed: DataFrame) -> DataFrame:
    """Return each poll's page, record and retry counts, and its outcome: failed, empty, partial or complete."""
    request_counts = landed.groupBy(*POLL_KEY).agg(
        count_distinct("page", "attempt").alias("requests")
    )
    polls = (
        read_pages(landed)
        .groupBy(*POLL_KEY)
        .agg(
            count("*").alias("pages_landed"),
            count_if("is_read").alias("pages_read"),
            F.sum("record_count").alias("records"),
            count("error_message").alias("errors"),
        )
    )
    outcome = (
        when(col("errors") > 0, "failed")
        .when(col("records") == 0, "empty")
        .when(col("pages_read") < col("pages_landed"), "partial")
        .otherwise("complete")
    )
    return polls.join(request_counts, list(POLL_KEY)).select(
        *POLL_KEY,
        "pages_landed",
        "pages_read",
        "records",
        (col("requests") - col("pages_landed")).alias("retries"),
        outcome.alias("outcome"),
    )


def summarize_retries(landed: DataFrame) -> DataFrame:
    """Return retry counts and recovery rates for pages whose first request failed, grouped by failure cause."""
    pages = (
        landed.select(
            *POLL_KEY,
            "page",
            "attempt",
            coalesce("http_status", lit(0)).alias("status"),
        )
        .distinct()
        .groupBy(*POLL_KEY, "page")
        .agg(
            min_by("status", "attempt").alias("first_status"),
            max_by("status", "attempt").alias("last_status"),
            (count("*") - 1).alias("retries"),
        )
    )
    first_status = col("first_status")
    cause = when(first_status == 0, "timeout").otherwise(first_status.cast("string"))
    retried_count = count_if(col("retries") > 0)
    recovered_count = count_if(col("last_status") == HTTP_OK)
    return (
        pages.filter(first_status != HTTP_OK)
        .groupBy(cause.alias("cause"))
        .agg(
            count("*").alias("pages"),
            retried_count.alias("retried_pages"),
            F.sum("retries").alias("retries"),
            recovered_count.alias("recovered_pages"),
            ratio(recovered_count, retried_count).alias("recovery_rate"),
        )
    )


def read_new(landed: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Return pages in the connector schema. Every poll is a full snapshot, so the cursor only records the poll time."""
    return _get_record_blocks(landed).withColumns(
        {
            "next_cursor": iso_text("polled_at"),
            "first_ordinal": col("first_ordinal") + col("block_start"),
        }
    )


def _get_record_blocks(landed: DataFrame) -> DataFrame:
    pages = with_payload(read_pages(landed), landed, _RESPONSE_KEY, "body")
    return split_into_blocks(
        pages, _RESPONSE_KEY, when(col("is_read"), extract_raw_elements(col("body")))
    )
