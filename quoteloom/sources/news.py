"""Reader for news feeds. Each poll lands a document of items, newest first, and the last seen item ID is the cursor."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    get,
    isnull,
    lit,
    size,
    struct,
    transform,
    try_parse_json,
    when,
)

from quoteloom.functions.documents import (
    get_field,
    get_string_field,
    get_element_strings,
)
from quoteloom.functions.json_text import (
    extract_raw_elements,
    is_object_text,
    extract_raw_field,
)
from quoteloom.functions.text import null_if_empty
from quoteloom.operators.ordered import OrderedGroups, last_before
from quoteloom.operators.parsing import with_pushdown_barrier, with_parsed_json
from quoteloom.sources.landing import (
    explode_blocks,
    split_into_blocks,
    with_parsed_response,
    with_payload,
)
from quoteloom.storage.scratch import materialize_counting
from quoteloom.tables import NEWS, POLL_KEY


def read_polls(landed: DataFrame) -> DataFrame:
    """Return one row per poll with its first item's ID (``top_id``), if any, or an ``error_message`` if it failed."""
    # Use the parsed body where possible. Fall back to raw text extraction only if it exceeds the parser's limits.
    unparsed_body = when(isnull("framed"), col("json"))
    ids = coalesce(
        get_element_strings("framed", "items", "id", within=(0,)),
        transform("items", _item_id),
    )
    responses = with_pushdown_barrier(
        _with_items(with_parsed_response(landed), unparsed_body), "ids", ids
    )
    has_items = (
        get_field("framed", 0, "items").isNotNull() | col("items_text").isNotNull()
    )
    schema_error = when(
        ~is_object_text(col("json")), "The body is not a JSON object"
    ).when(isnull("ids") & has_items, "The items are not an array")
    return responses.select(
        *POLL_KEY,
        when(size("ids") > 0, coalesce(get("ids", 0), lit(""))).alias("top_id"),
        coalesce("transport_error", schema_error).alias("error_message"),
    ).distinct()


def scan_items(landed: DataFrame) -> DataFrame:
    """Return every item from each successful poll, with its position in the feed."""
    polls = _with_items(
        with_parsed_response(landed.dropDuplicates(list(POLL_KEY))), col("json")
    )
    return with_parsed_json(
        explode_blocks(split_into_blocks(polls, POLL_KEY, col("items")), "raw_json"),
        "raw_json",
    ).select(
        *POLL_KEY,
        "position",
        get_string_field("document", "id").alias("item_id"),
        *(
            get_string_field("document", name).alias(name)
            for name in ("url", "title", "date_published")
        ),
        "raw_json",
    )


def advance_cursors(landed: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Return one row per poll with the cursor before and after it.

    A non-empty poll always sets the cursor to its first item, which is either new or already the cursor. Each poll
    therefore depends only on the previous non-null ``top_id``, so all polls can be read in parallel. The stored
    cursor is included as a poll with a null timestamp, which sorts first.
    """
    stored_cursors = checkpoints.filter(col("source") == NEWS).select(
        "feed", col("last_cursor").alias("top_id")
    )
    history, row_count = materialize_counting(
        read_polls(landed).unionByName(stored_cursors, allowMissingColumns=True)
    )
    scanned = OrderedGroups(history, ["feed"], ["polled_at"], rows=row_count).scan(
        history, last_seen=last_before(col("top_id"))
    )
    return scanned.filter(col("polled_at").isNotNull()).select(
        *POLL_KEY,
        "error_message",
        coalesce("last_seen", lit("")).alias("cursor_before"),
        coalesce("top_id", "last_seen", lit("")).alias("cursor_after"),
    )


def get_new_items(landed: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Return the items in each poll that are listed before the feed's last seen item."""
    items = explode_blocks(_get_new_blocks(landed, checkpoints), "item").withColumn(
        "item_id", _item_id(col("item"))
    )
    return items.select(
        *POLL_KEY, "position", "item_id", "cursor_before", "cursor_after"
    )


def read_new(landed: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Return each poll's new items in the connector schema."""
    return _get_new_blocks(landed, checkpoints).withColumns(
        {"next_cursor": col("cursor_after"), "first_ordinal": col("block_start")}
    )


def _get_new_blocks(landed: DataFrame, checkpoints: DataFrame) -> DataFrame:
    polls = with_payload(advance_cursors(landed, checkpoints), landed, POLL_KEY, "body")
    # An unchanged, non-empty cursor means the poll has no new items, so skip item extraction.
    may_have_new_items = ~null_if_empty("cursor_before").eqNullSafe(col("cursor_after"))
    polls = _with_items(
        polls, when(isnull("error_message") & may_have_new_items, col("body"))
    )
    return split_into_blocks(
        polls,
        POLL_KEY,
        F.slice(
            "items", 1, _count_items_before("items", null_if_empty("cursor_before"))
        ),
    )


def _count_items_before(items_column: str, last_seen_id: Column) -> Column:
    """Count the items before the first match of ``last_seen_id``, or all if none match. Later items are not parsed."""

    def build_state(count: Column, found: Column) -> Column:
        return struct(count.alias("count"), found.alias("found"))

    def update_state(acc: Column, item: Column) -> Column:
        return when(acc["found"], acc).otherwise(
            build_state(acc["count"] + 1, is_last_seen(item))
        )

    def is_last_seen(item: Column) -> Column:
        return last_seen_id.isNotNull() & _item_id(item).eqNullSafe(last_seen_id)

    initial_state = build_state(lit(0), lit(False))
    return aggregate(
        items_column,
        initial_state,
        update_state,
        lambda acc: acc["count"] - acc["found"].cast("int"),
    )


def _with_items(polls: DataFrame, well_formed_body: Column) -> DataFrame:
    with_items_text = with_pushdown_barrier(
        polls, "items_text", extract_raw_field(well_formed_body, "items")
    )
    return with_pushdown_barrier(
        with_items_text, "items", extract_raw_elements(col("items_text"))
    )


def _item_id(item: Column) -> Column:
    return get_string_field(try_parse_json(item), "id")
