-- Each coin's last update before March 24, and every later update once.
WITH updates AS (
    SELECT DISTINCT *, ingested_at < TIMESTAMPTZ '2025-03-24 00:00:00+00' AS is_old FROM coin_updates
)
SELECT * EXCLUDE (is_old), min(ingested_at) OVER coin AS first_ingested_at, count(*) OVER coin AS folded_updates
FROM updates
WHERE is_old
WINDOW coin AS (PARTITION BY source, external_id)
QUALIFY row_number() OVER (PARTITION BY source, external_id ORDER BY ingested_at DESC, update_id DESC) = 1
UNION ALL
SELECT * EXCLUDE (is_old), ingested_at, 1 FROM updates WHERE NOT is_old
