-- uses: _deliveries
WITH numbered AS (
    SELECT *, row_number() OVER (
               PARTITION BY link ORDER BY load_timestamp, id NULLS FIRST, rss_entry, feed_url NULLS FIRST) AS n,
           count(*) OVER (PARTITION BY link) AS total
    FROM _deliveries
    WHERE link IS NOT NULL
), starts AS (
    SELECT * FROM numbered
    QUALIFY [title, summary_html] IS DISTINCT FROM lag([title, summary_html]) OVER (PARTITION BY link ORDER BY n)
)
SELECT link, (row_number() OVER versions)::INT AS version, title,
       load_timestamp AS valid_from, lead(load_timestamp) OVER versions AS valid_to,
       coalesce(lead(n) OVER versions, total + 1) - n AS delivery_count, valid_to IS NULL AS is_current
FROM starts
WINDOW versions AS (PARTITION BY link ORDER BY n)
