WITH loads AS (SELECT DISTINCT load_timestamp FROM feed_staging)
SELECT lag(load_timestamp) OVER (ORDER BY load_timestamp) AS stopped_at, load_timestamp AS resumed_at,
       (epoch_us(resumed_at) - epoch_us(stopped_at)) // 1000000 AS gap_seconds
FROM loads
QUALIFY epoch_us(resumed_at) - epoch_us(stopped_at) > 3600000000
