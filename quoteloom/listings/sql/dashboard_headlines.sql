-- The 30 newest headlines.
SELECT row_number() OVER (ORDER BY last_updated DESC, external_id)::INTEGER AS position,
       coalesce(nullif(name, ''), 'No title') AS headline, last_updated AS published_at,
       left(external_id, 20) || '...' AS short_id
FROM coins
WHERE source = 'rss_feed'
QUALIFY position <= 30
