-- uses: _articles
WITH sources AS (
    SELECT source_id, source AS source_name,
           first(feed_url ORDER BY load_timestamp DESC, feed_url) FILTER (feed_url IS NOT NULL) AS feed_url,
           min(published_at) AS first_seen, max(published_at) AS last_seen, max(load_timestamp) AS load_timestamp
    FROM _articles
    WHERE source IS NOT NULL
    GROUP BY ALL
)
SELECT source_id, source_name, nullif(regexp_extract(feed_url, '://([^/:?#]*)', 1), '') AS domain,
       feed_url, first_seen, last_seen,
       last_seen >= (SELECT max(load_timestamp) FROM feed_staging) - INTERVAL 720 HOUR AS active_flag,
       load_timestamp
FROM sources
