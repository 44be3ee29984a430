-- Each source's coins and market cap, from the full state at the end of every day.
WITH timeline AS (
    SELECT source, external_id, market_cap, NULL::TIMESTAMP AS ingested_at, coin_id AS id FROM coins
    UNION ALL
    SELECT source, external_id, market_cap, timezone('UTC', ingested_at), update_id FROM coin_updates
), days AS (
    SELECT unnest(generate_series(min(ingested_at)::DATE, max(ingested_at)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM timeline
), states AS (
    SELECT source, day, coalesce(market_cap, 0) AS cap
    FROM days JOIN timeline ON ingested_at IS NULL OR ingested_at::DATE <= day
    QUALIFY row_number() OVER (
        PARTITION BY day, source, external_id ORDER BY ingested_at DESC NULLS LAST, id DESC
    ) = 1
), calendar AS (
    SELECT source, unnest((SELECT list(day) FROM days)) AS day FROM (SELECT DISTINCT source FROM timeline)
)
SELECT source, day, count(cap) AS coins, coalesce(sum(cap), 0) AS total_market_cap
FROM calendar LEFT JOIN states USING (source, day)
GROUP BY source, day
