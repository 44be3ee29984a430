"""Model the probability that a coin is the same asset as its entity's primary coin."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, length, levenshtein, log, lower

from quoteloom.entities.resolution import (
    ENTITY_KEY,
    with_canonical_symbol,
    with_primary_coin,
)
from quoteloom.functions.numbers import ratio
from quoteloom.functions.text import normalize_name, null_if_empty
from quoteloom.functions.times import timestamp_literal
from quoteloom.operators.joins import lookup
from quoteloom.operators.logistic import (
    BinnedFeature,
    fit_logistic_regression,
    binary_feature,
)
from quoteloom.storage.scratch import materialize
from quoteloom.tables import NEWS

# Bin edges for edit distance divided by the longer name's length. The first edge isolates exact matches.
_NAME_DISTANCE_SPLITS = (0.001, 0.2, 0.4, 0.6)
# Bin edges for the absolute log ratio of two amounts: about 2%, 10%, 30% and a factor of 2.7.
_AMOUNT_DISTANCE_SPLITS = (0.02, 0.1, 0.3, 1.0)


def score_links(
    entities: DataFrame, coins: DataFrame, train_before: datetime
) -> DataFrame:
    """Pair each coin with its entity's primary coin and estimate the ``confidence`` that they are the same asset.

    The label is whether the external IDs match. Features use only names, amounts and sources, so the model can also
    score coins whose sources use different IDs. Coins created at or after ``train_before`` are held out.
    """
    pairs = materialize(
        _build_link_pairs(entities, coins).withColumn(
            "held_out", col("created_at") >= timestamp_literal(train_before)
        )
    )
    features = [
        BinnedFeature(col("name_gap"), _NAME_DISTANCE_SPLITS),
        BinnedFeature(col("price_gap"), _AMOUNT_DISTANCE_SPLITS),
        BinnedFeature(col("cap_gap"), _AMOUNT_DISTANCE_SPLITS),
        binary_feature(col("same_source")),
    ]
    confidence = fit_logistic_regression(
        pairs.filter(~col("held_out")), "same_asset", features
    )
    return pairs.select(
        "coin_id",
        "primary_coin_id",
        "canonical_symbol",
        "same_asset",
        "held_out",
        confidence.alias("confidence"),
    )


def _build_link_pairs(entities: DataFrame, coins: DataFrame) -> DataFrame:
    assets = coins.filter(col("source") != NEWS)
    match_attributes = assets.select(
        "coin_id", "source", "external_id", "name", "current_price", "market_cap"
    )
    primary_coins = (
        with_primary_coin(entities, match_attributes)
        .filter(col("primary").isNotNull())
        .select(*ENTITY_KEY, "primary_coin_id", "primary")
    )
    pairs = lookup(
        with_canonical_symbol(assets), primary_coins, ENTITY_KEY, spread_by="coin_id"
    )
    return pairs.filter(col("coin_id") != col("primary_coin_id")).select(
        "coin_id",
        "primary_coin_id",
        "canonical_symbol",
        "created_at",
        (lower("external_id") == lower("primary.external_id")).alias("same_asset"),
        (col("source") == col("primary.source")).alias("same_source"),
        _name_distance().alias("name_gap"),
        _amount_distance("current_price").alias("price_gap"),
        _amount_distance("market_cap").alias("cap_gap"),
    )


def _name_distance() -> Column:
    name = null_if_empty(normalize_name("name"))
    primary_name = null_if_empty(normalize_name("primary.name"))
    return ratio(
        levenshtein(name, primary_name), greatest(length(name), length(primary_name))
    )


def _amount_distance(amount_col: str) -> Column:
    """Return the absolute log ratio to the primary coin's amount, or null unless the ratio is positive."""
    return F.abs(log(ratio(col(amount_col), col(f"primary.{amount_col}"))))
