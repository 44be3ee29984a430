"""Jobs that build, audit and query the master entities."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from quoteloom import defaults
from quoteloom.coins.timeline import UPDATE_ORDER
from quoteloom.entities import clusters, election, merging, pricing, reports, resolution
from quoteloom.entities.confidence import score_links
from quoteloom.entities.duplicates import find_near_duplicate_entities
from quoteloom.entities.mentions import find_mentions
from quoteloom.sources.stored import (
    bootstrap_tables,
    has_table,
    read_coins_and_updates,
    read_table,
)
from quoteloom.storage.scratch import materialize
from quoteloom.storage.warehouse import Warehouse
from quoteloom.tables import (
    COIN_KEY,
    COIN_UPDATES,
    COINS,
    ENTITIES,
    KNOWN_SYMBOLS,
    MAPPINGS,
)


def resolve_master_entities(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Create an entity for each unmatched symbol in the update log, and return all entities."""
    coins = read_table(spark, data_dir, COINS)
    # The primary coin may not be stored yet, so new entities also record its external ID.
    table = ENTITIES.with_columns(primary_external_id="string")
    with Warehouse(spark, output_dir).transaction() as transaction:
        bootstrap_tables(transaction, data_dir, ENTITIES)
        stored_entities = transaction.read(table)
        new_entities = resolution.create_entities_from_ingested(
            _apply_stored_aliases(read_table(spark, data_dir, COIN_UPDATES), data_dir),
            UPDATE_ORDER,
            coins,
            stored_entities,
            read_table(spark, data_dir, KNOWN_SYMBOLS),
        )
        inserted = transaction.append(table, new_entities).withColumn(
            "is_new", lit(True)
        )

    existing = resolution.with_primary_coin(
        stored_entities, coins.select("coin_id", "external_id")
    ).withColumns(
        {
            "primary_external_id": coalesce(
                "primary.external_id", "primary_external_id"
            ),
            "is_new": lit(False),
        }
    )
    return inserted.unionByName(existing.drop("primary")).select(
        "canonical_symbol",
        "canonical_name",
        "entity_type",
        "primary_source",
        "primary_external_id",
        "created_at",
        "is_new",
    )


def backfill_entities(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Create missing entities for stored coins, and return the inserted entities."""
    with Warehouse(spark, output_dir).transaction() as transaction:
        bootstrap_tables(transaction, data_dir, ENTITIES)
        new_entities = resolution.create_entities(
            _apply_stored_aliases(read_table(spark, data_dir, COINS), data_dir),
            ["created_at", "coin_id"],
            transaction.read(ENTITIES),
            read_table(spark, data_dir, KNOWN_SYMBOLS),
        )
        inserted = transaction.append(
            ENTITIES.with_columns(coins="bigint"),
            new_entities.withColumnRenamed("records", "coins"),
        )
    return inserted.drop("entity_id", "created_at", "updated_at")


def link_entity_mappings(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the table that maps each coin to one entity, relinking coins whose symbol changed."""
    links = resolution.relink_coins(
        *(
            _apply_stored_aliases(records, data_dir)
            for records in read_coins_and_updates(spark, data_dir)
        )
    )
    table = MAPPINGS.with_columns(previous_symbol="string", action="string")
    return (
        Warehouse(spark, output_dir)
        .publish(table, links)
        .select(
            *COIN_KEY,
            "canonical_symbol",
            "previous_symbol",
            "action",
            "is_primary",
            "confidence",
        )
    )


def entity_records(
    spark: SparkSession, data_dir: str, *, symbol: str | None = None
) -> DataFrame:
    """List each entity's records from all sources, ranked newest first and optionally filtered by ``symbol``."""
    return reports.rank_records_by_entity(
        *_read_entities_and_coins(spark, data_dir), symbol
    )


def multi_source_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the entities reported by multiple sources."""
    return reports.find_multi_source_entities(
        *_read_entities_and_coins(spark, data_dir)
    )


def primary_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each entity's records from the market feed."""
    return reports.get_primary_source_records(
        *_read_entities_and_coins(spark, data_dir)
    )


def entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entities, mappings and referential integrity violations."""
    return reports.audit_links(*_read_entities_and_coins(spark, data_dir))


def symbol_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols shared by multiple coins within one source."""
    return reports.find_symbol_collisions(read_table(spark, data_dir, COINS))


def entity_quality_report(
    spark: SparkSession,
    data_dir: str,
    *,
    stale_before: datetime = defaults.STALE_BEFORE,
    conflict_threshold: float = 0.05,
) -> DataFrame:
    """Report data quality per entity: source coverage, missing prices, freshness and price conflicts."""
    return reports.compute_quality_metrics(
        *_read_entities_and_coins(spark, data_dir), stale_before, conflict_threshold
    )


def price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's price spread across sources."""
    return pricing.compute_price_spreads(*_read_entities_and_coins(spark, data_dir))


def consensus_price(
    spark: SparkSession,
    data_dir: str,
    *,
    outlier_threshold: float = 0.5,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute a consensus price per entity, and write outliers relative to the median to a review table."""
    flagged_quotes = pricing.flag_outliers(
        *_read_entities_and_coins(spark, data_dir), outlier_threshold
    )
    Warehouse(spark, output_dir).publish(
        pricing.PRICE_REVIEW, flagged_quotes.filter("is_outlier")
    )
    return pricing.compute_consensus_prices(flagged_quotes)


def similar_tickers(
    spark: SparkSession, data_dir: str, *, max_name_distance: int = 2
) -> DataFrame:
    """Find merge candidates by fuzzy matching entities on both ticker and name."""
    return find_near_duplicate_entities(
        read_table(spark, data_dir, ENTITIES), max_name_distance
    )


def news_entity_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each news article to the known assets mentioned in its headline."""
    return find_mentions(
        read_table(spark, data_dir, COINS), read_table(spark, data_dir, KNOWN_SYMBOLS)
    )


def entity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster coins that are directly or transitively connected by shared IDs, symbols or names."""
    return clusters.cluster_coins(read_table(spark, data_dir, COINS))


def ticker_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers that are related through renames and reuse."""
    return clusters.cluster_tickers(
        read_table(spark, data_dir, COINS), read_table(spark, data_dir, COIN_UPDATES)
    )


def match_confidence_model(
    spark: SparkSession,
    data_dir: str,
    *,
    train_before: datetime = defaults.MATCH_TRAINING_END,
) -> DataFrame:
    """Train the match confidence model and score each coin against its entity's primary coin."""
    return score_links(*_read_entities_and_coins(spark, data_dir), train_before)


def elect_primary_sources(
    spark: SparkSession,
    data_dir: str,
    *,
    train_before: datetime = defaults.MATCH_TRAINING_END,
    output_dir: str | None = None,
) -> DataFrame:
    """List each entity's sources with their mean match confidence, and set the highest-scoring one as primary."""
    entities, coins = _read_entities_and_coins(spark, data_dir)
    scored_coins = materialize(
        election.with_confidence(coins, score_links(entities, coins, train_before))
    )
    source_selection = materialize(
        election.select_primary_sources(entities, scored_coins)
    )
    with Warehouse(spark, output_dir).transaction() as transaction:
        transaction.replace(
            MAPPINGS, election.build_scored_mappings(scored_coins, source_selection)
        )
        transaction.replace(
            ENTITIES, election.update_primary_sources(entities, source_selection)
        )
    return source_selection


def merge_duplicate_entities(
    spark: SparkSession,
    data_dir: str,
    *,
    max_name_distance: int = 2,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge near-duplicate entities, remap their coins to the survivor, and store retired tickers as aliases."""
    entities, coins = _read_entities_and_coins(spark, data_dir)
    merge_plan = materialize(merging.plan_merges(entities, coins, max_name_distance))
    with Warehouse(spark, output_dir).transaction() as transaction:
        bootstrap_tables(transaction, data_dir, merging.ALIASES)
        transaction.replace(
            ENTITIES, merging.drop_retired_entities(entities, merge_plan)
        )
        transaction.replace(MAPPINGS, merging.build_merged_mappings(coins, merge_plan))
        transaction.replace(
            merging.ALIASES,
            merging.build_merged_aliases(transaction.read(merging.ALIASES), merge_plan),
        )
    return merge_plan


def _read_entities_and_coins(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, ENTITIES), _apply_stored_aliases(
        read_table(spark, data_dir, COINS), data_dir
    )


def _apply_stored_aliases(records: DataFrame, data_dir: str) -> DataFrame:
    """Replace each retired symbol with its surviving entity's symbol, if the alias table exists."""
    if not has_table(records.sparkSession, data_dir, merging.ALIASES):
        return records
    return merging.resolve_symbol_aliases(
        records, read_table(records.sparkSession, data_dir, merging.ALIASES)
    )
