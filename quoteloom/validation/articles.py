"""Extraction of news article fields that are not part of the unified coin schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, substring

from quoteloom.functions.documents import get_string_field
from quoteloom.functions.text import null_if_empty
from quoteloom.validation.formats import NEWS_AUTHORS, NEWS_FORMAT
from quoteloom.validation.records import is_valid, validate_records

EXCERPT_LENGTH = 500


def extract_article_details(raw_df: DataFrame) -> DataFrame:
    """Extract the URL, full title, excerpt, authors and image from each valid news record."""
    document = col("document")
    excerpt = substring(get_string_field(document, "content_text"), 1, EXCERPT_LENGTH)
    articles_df = validate_records(raw_df, [NEWS_FORMAT]).filter(is_valid())
    return articles_df.select(
        "raw_id",
        "coin.external_id",
        get_string_field(document, "url").alias("url"),
        get_string_field(document, "title").alias("title"),
        null_if_empty(excerpt).alias("content_text"),
        coalesce(NEWS_AUTHORS.names(document), array()).alias("authors"),
        get_string_field(document, "image").alias("image"),
        get_string_field(document, "date_published").alias("date_published"),
        lit("news_article").alias("type"),
    )
