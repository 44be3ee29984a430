-- The stretches in which each coin kept its symbol and name.
WITH timeline AS (
    SELECT source, external_id, symbol, name, 0 AS stage, updated_at AS seen_at, coin_id AS id FROM coins
    UNION
    SELECT source, external_id, symbol, name, 1, ingested_at, update_id FROM coin_updates
), marked AS (
    SELECT *, symbol IS DISTINCT FROM lag(symbol) OVER coin OR name IS DISTINCT FROM lag(name) OVER coin AS starts
    FROM timeline
    WINDOW coin AS (PARTITION BY source, external_id ORDER BY stage, seen_at, id)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY source, external_id ORDER BY stage, seen_at, id) AS version
    FROM marked
), versions AS (
    SELECT source, external_id, version, symbol, name, max(seen_at) FILTER (starts) AS valid_from,
           count(*) AS observations
    FROM numbered
    GROUP BY ALL
)
SELECT source, external_id, version, symbol, name, valid_from,
       lead(valid_from) OVER (PARTITION BY source, external_id ORDER BY version) AS valid_to, observations
FROM versions
