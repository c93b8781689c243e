-- uses: _deliveries
WITH judged AS (
    SELECT timezone('UTC', load_timestamp)::DATE AS load_date, rss_entry,
           load_timestamp < max(load_timestamp) OVER () - INTERVAL 720 HOURS AND row_number() OVER (
               PARTITION BY link
               ORDER BY load_timestamp DESC, id DESC NULLS LAST, rss_entry DESC NULLS LAST, feed_url DESC NULLS LAST
           ) > 1 AS moves
    FROM _deliveries
)
SELECT load_date, count(*) FILTER (NOT moves) AS kept_count, count(*) FILTER (moves) AS archived_count,
       coalesce(sum(strlen(rss_entry)) FILTER (moves), 0)::BIGINT AS archived_bytes
FROM judged
GROUP BY load_date
