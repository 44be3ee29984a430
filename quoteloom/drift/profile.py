"""Profile the fields and JSON types observed in each source's payloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, posexplode_outer

from quoteloom.functions.documents import entries, json_type
from quoteloom.functions.numbers import ratio
from quoteloom.operators.joins import lookup
from quoteloom.operators.parsing import with_pushdown_barrier, with_parsed_json
from quoteloom.storage.scratch import materialize


def profile_field_types(raw: DataFrame) -> DataFrame:
    """Return one row per source, top-level field and JSON type, with its share of the source's object payloads."""
    json_objects = with_pushdown_barrier(
        with_parsed_json(raw, "raw_json"), "entries", entries("document")
    ).filter(col("entries").isNotNull())
    exploded = json_objects.select(
        "source",
        "ingested_at",
        posexplode_outer("entries").alias("index", "field", "value"),
    )
    # Count each payload at its first field to get the totals without parsing the archive again.
    counts = materialize(
        exploded.groupBy("source", "field", json_type("value").alias("json_type")).agg(
            count("*").alias("records"),
            count_if(coalesce("index", lit(0)) == 0).alias("payloads_begun"),
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
        )
    )
    totals = counts.groupBy("source").agg(F.sum("payloads_begun").alias("payloads"))
    return lookup(
        counts.filter(col("field").isNotNull()), totals, ["source"], spread_by="field"
    ).select(
        "source",
        "field",
        "json_type",
        "records",
        ratio(col("records"), col("payloads")).alias("share"),
        "first_seen",
        "last_seen",
    )
