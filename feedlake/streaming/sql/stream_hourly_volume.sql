-- uses: _text_scores
WITH timed AS (
    SELECT to_timestamp(floor(epoch(published_at) / 3600) * 3600) AS hour_start,
           CASE WHEN load_timestamp > published_at + INTERVAL 24 HOUR THEN 'late'
                WHEN load_timestamp < published_at - INTERVAL 24 HOUR THEN 'early'
                ELSE label
           END AS kind
    FROM _deliveries JOIN _text_scores ON text = coalesce(title, '')
)
SELECT hour_start,
       count(*) FILTER (kind = 'positive') AS positive_count,
       count(*) FILTER (kind = 'neutral') AS neutral_count,
       count(*) FILTER (kind = 'negative') AS negative_count,
       positive_count + neutral_count + negative_count AS total_count,
       count(*) FILTER (kind = 'late') AS late_count,
       count(*) FILTER (kind = 'early') AS early_count
FROM timed
GROUP BY hour_start
