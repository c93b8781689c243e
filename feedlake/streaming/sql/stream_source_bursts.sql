-- uses: _deliveries
WITH starts AS (
    SELECT source, load_timestamp AS first_loaded
    FROM _deliveries
    QUALIFY coalesce(
        load_timestamp > lag(load_timestamp) OVER (PARTITION BY source ORDER BY load_timestamp) + INTERVAL 2 HOUR, true)
)
SELECT d.source, first_loaded, max(load_timestamp) AS last_loaded, count(*) AS delivery_count,
       count(*) - count(title) AS untitled_count
FROM _deliveries d ASOF JOIN starts ON d.source = starts.source AND load_timestamp >= first_loaded
GROUP BY ALL
