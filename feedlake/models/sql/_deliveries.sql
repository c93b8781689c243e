-- Each staged row with its entry's fields and its publication time.
-- uses: _published_times
WITH fields AS (
    SELECT *,
           try_cast(rss_entry AS JSON) AS entry,
           entry ->> '$.link' AS link,
           entry ->> '$.source' AS source,
           entry ->> '$.title' AS title,
           entry ->> '$.summary' AS summary_html,
           entry ->> '$.published' AS published
    FROM feed_staging
)
SELECT *,
       coalesce(stated_at, load_timestamp) AS published_at,
       coalesce(stated_local, timezone('UTC', load_timestamp)) AS published_local
FROM fields LEFT JOIN _published_times USING (published)
