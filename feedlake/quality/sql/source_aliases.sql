-- uses: _deliveries
WITH names AS (
    SELECT feed_url, source, count(*) AS delivery_count,
           min(load_timestamp) AS first_loaded, max(load_timestamp) AS last_loaded
    FROM _deliveries
    WHERE feed_url IS NOT NULL AND source IS NOT NULL
    GROUP BY ALL
), renamed AS (
    SELECT *, first(source) OVER newest_first AS current_name
    FROM names
    WINDOW newest_first AS (
        PARTITION BY feed_url ORDER BY source = 'Unknown', last_loaded DESC, delivery_count DESC, source DESC)
    QUALIFY count(*) OVER (PARTITION BY feed_url) > 1
)
SELECT *,
       CASE WHEN source = 'Unknown' THEN 'placeholder'
            WHEN source = current_name THEN 'current'
            WHEN lower(trim(source, ' ')) = lower(trim(current_name, ' ')) THEN 'spelling'
            ELSE 'former'
       END AS relation
FROM renamed
