-- uses: _text_scores
SELECT source, window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS delivery_count,
       count(*) FILTER (label = 'negative') AS negative_count,
       round(100000 * negative_count // delivery_count * 0.001, 2)::DECIMAL(23, 2) AS negative_pct
FROM (
    SELECT source, label, to_timestamp((floor(epoch(load_timestamp) / 21600) - unnest([0, 1, 2, 3])) * 21600)
           AS window_start
    FROM _deliveries JOIN _text_scores ON text = coalesce(title, '')
)
WHERE source IS NOT NULL
GROUP BY source, window_start
HAVING delivery_count >= 3 AND 2 * negative_count >= delivery_count
