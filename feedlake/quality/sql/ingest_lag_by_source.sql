-- uses: _deliveries
WITH lags AS (
    SELECT source, link, epoch_us(min(load_timestamp)) - epoch_us(min(stated_at)) AS micros,
           micros // 1000000 - (micros % 1000000 < 0)::INT AS lag
    FROM _deliveries
    WHERE link IS NOT NULL AND stated_at IS NOT NULL
    GROUP BY ALL
)
SELECT source, count(*) AS link_count,
       list(lag ORDER BY lag)[ceil(0.5 * link_count)::BIGINT] AS p50_seconds,
       list(lag ORDER BY lag)[ceil(0.9 * link_count)::BIGINT] AS p90_seconds,
       list(lag ORDER BY lag)[ceil(0.99 * link_count)::BIGINT] AS p99_seconds,
       max(lag) AS max_seconds,
       round(100000 * count(*) FILTER (lag BETWEEN 0 AND 3600) // link_count * 0.001, 2)::DECIMAL(23, 2)
            AS within_hour_pct
FROM lags
GROUP BY source
